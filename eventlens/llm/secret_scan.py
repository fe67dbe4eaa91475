"""Scan texts for secrets once per content, with a ledger of what was scanned.

Every version of every text is addressed by the SHA-256 of its content.  The
ledger is a Parquet table with one row per content and rule version, holding
the spans found.  A scan reads only contents that the ledger doesn't have for
the current rule version, appends them, and joins the ledger back to all rows,
so unchanged files, copies and old versions cost a lookup.  A new rule version
scans everything again and leaves the earlier rows as they are.

Only Spark SQL functions are used.  Rows with unusual content:

* null text counts as empty and has no secrets;
* copies share one ledger row, however many there are;
* an empty table gives no rows and adds nothing to the ledger;
* all other columns are kept by ``redact`` and ignored by ``scan``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_VERSION = "2"
SPAN = "struct<start:int,rule:int,end:int>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    name: str
    pattern: str
    group: int
    shortest: int


#: Credentials assigned to a name, cloud access keys, and long hexadecimal keys.
#: The last two ask for their length in the pattern, which gives the same
#: matches and passes over the many short runs.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def content_id(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def rule_spans(text: Column, number: int, rule: Rule) -> Column:
    """Spans of a rule's matches in code points, end exclusive.

    Spark returns matches without positions.  The pieces between them have the
    missing lengths, so a running sum over both gives every start.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        found = F.when(F.length(part["value"]) >= rule.shortest, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], found).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    spans = F.aggregate(parts, start, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def ledger_rows(spark: SparkSession, ledger: str, version: str) -> DataFrame | None:
    """The ledger's rows for a rule version, or None if there is no ledger yet."""
    try:
        rows = spark.read.parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.where(F.col("rule_version") == version)


def update(
    texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, version: str = RULE_VERSION
) -> DataFrame:
    """Scan the contents of ``text`` that the ledger lacks; return its rows for this version."""
    spark = texts.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    contents = texts.select(content_id(text).alias("content_id"), text.alias("text"))
    known = ledger_rows(spark, ledger, version)
    if known is not None:
        wanted = contents.select("content_id").distinct().join(known, "content_id", "left_anti")
        contents = contents.join(wanted, "content_id", "left_semi")
    unseen = contents.groupBy("content_id").agg(F.first("text").alias("text"))
    spans = [rule_spans(F.col("text"), n, rule) for n, rule in enumerate(rules)]
    unseen.select(
        "content_id", F.lit(version).alias("rule_version"),
        F.array_sort(F.concat(*spans)).alias("spans"),
    ).write.mode("append").parquet(ledger)
    return ledger_rows(spark, ledger, version).dropDuplicates(["content_id"])


def scan(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
         version: str = RULE_VERSION) -> DataFrame:
    """``doc_id`` and ``spans`` of every row, scanning only what is new.

    A span has the code points ``start`` and ``end`` and the number of its
    ``rule``; spans are in order of start, then rule.
    """
    found = update(documents, ledger, rules, version)
    found = found.where(F.size("spans") > 0).select("content_id", "spans")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (
        documents.select("doc_id", content_id(text).alias("content_id"))
        .join(found, "content_id", "left")
        .select("doc_id", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))
    )


def redact(documents: DataFrame, ledger: str, mark: str = "[removed]") -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by ``mark``."""
    found = update(documents, ledger).where(F.size("spans") > 0)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    unused = "_" * max(map(len, documents.columns))  # makes names longer than those of the documents
    content, spans = f"{unused}content", f"{unused}spans"
    joined = documents.withColumn(content, content_id(text)).join(
        found.select(F.col("content_id").alias(content), F.col("spans").alias(spans)), content, "left"
    )

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"]))
        new = F.concat(gap, F.when(span["start"] >= state["at"], F.lit(mark)).otherwise(F.lit("")))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.concat(state["text"], new).alias("text"),
        )

    clean = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
        lambda state: F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))),
    )
    return joined.withColumn(
        "text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(clean)
    ).select(*(f"`{name}`" for name in documents.columns))
