"""Readers for the raw event files: headerless CSV lines and web server logs.

Each CSV kind has a fixed field order and schema.  Batch readers number the
rows as ``seq`` with ``monotonically_increasing_id``: unique, and rising
with line order within a file (files themselves come in the order Spark
plans their splits), giving the same columns as the raw tables.
Stream readers expect ``seq`` as a last field, as an exporter that numbers
arrivals writes it, because ids made per micro-batch would repeat.

``mode`` says what a malformed line does: ``FAILFAST`` (the default) stops
the job, ``DROPMALFORMED`` skips the line, and ``PERMISSIVE`` keeps it with
NULL fields and the raw text in ``_corrupt_record``.  Spark parses only the
columns a query reads, so a line is checked on those columns: a bad field in
a column that no step uses does not drop or fail the line.

Text written here has no quoting of its own and keeps spaces, so a NULL and
an empty string read back alike (as NULL; an order's ``tx_id`` as empty).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventlens import schemas

CORRUPT = "_corrupt_record"

# Field order of each headerless CSV kind, without the arrival number.
CSV_KINDS = {
    "behavior_log": ["user_id", "item_id", "category_id", "behavior", "epoch_s"],
    "ad_click_log": ["user_id", "ad_id", "province", "city", "epoch_s"],
    "login_log": ["user_id", "ip", "login_state", "epoch_s"],
    "order_log": ["order_id", "event_type", "tx_id", "epoch_s"],
    "receipt_log": ["tx_id", "pay_channel", "epoch_s"],
    "app_marketing": ["user_id", "behavior", "channel", "epoch_ms"],
}


def csv_schema(kind: str, with_seq: bool = False, corrupt: bool = False) -> StructType:
    """The CSV line schema of ``kind``, typed as the raw table."""
    types = {f.name: f.dataType for f in schemas.TABLES[kind].fields}
    fields = [StructField(name, types[name]) for name in CSV_KINDS[kind]]
    if with_seq:
        fields.append(StructField("seq", LongType()))
    if corrupt:
        fields.append(StructField(CORRUPT, StringType()))
    return StructType(fields)


def _csv_options(mode: str) -> dict[str, str]:
    options = {"header": "false", "mode": mode, "emptyValue": "", "nullValue": ""}
    if mode == "PERMISSIVE":
        options["columnNameOfCorruptRecord"] = CORRUPT
    return options


def read_events_csv(spark: SparkSession, path: str, kind: str, mode: str = "FAILFAST") -> DataFrame:
    """A folder or file of headerless CSV lines as the raw table of ``kind``.

    ``seq`` rises with the line's place in its file.  The empty ``tx_id`` of an
    order create stays an empty string, as in the raw table.
    """
    keep_corrupt = mode == "PERMISSIVE"
    rows = spark.read.options(**_csv_options(mode)).schema(
        csv_schema(kind, corrupt=keep_corrupt)
    ).csv(path)
    if kind == "order_log":
        rows = rows.withColumn("tx_id", F.coalesce("tx_id", F.lit("")))
    numbered = rows.withColumn("seq", F.monotonically_increasing_id())
    columns = schemas.TABLES[kind].fieldNames() + ([CORRUPT] if keep_corrupt else [])
    return numbered.select(*columns)


def read_events_csv_stream(
    spark: SparkSession, folder: str, kind: str, mode: str = "DROPMALFORMED", files_per_batch: int = 1
) -> DataFrame:
    """Arriving CSV files of ``kind`` with ``seq`` as their last field, as a stream."""
    rows = (
        spark.readStream.options(**_csv_options(mode))
        .schema(csv_schema(kind, with_seq=True))
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(folder)
    )
    return rows.select(*schemas.TABLES[kind].fieldNames())


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """Web server log text as the raw line table: ``seq, line`` in file order."""
    lines = spark.read.text(path)
    return lines.select(F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line"))


def write_events_csv(rows: DataFrame, path: str, kind: str, with_seq: bool = True) -> None:
    """Write a raw table as headerless CSV lines in ``kind``'s field order."""
    columns = CSV_KINDS[kind] + (["seq"] if with_seq else [])
    rows.select(*columns).write.options(
        header="false",
        emptyValue="",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    ).csv(path)


def show_labelled(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    """Print a table's first rows, tagged with ``label`` when given."""
    (df.select(F.lit(label).alias("label"), "*") if label else df).show(n, truncate=False)


def start_console(df: DataFrame, label: str | None = None, output_mode: str = "append", trigger: dict | None = None):
    """Print every micro-batch of a stream to the console, tagged with ``label``."""
    tagged = df.select(F.lit(label).alias("label"), "*") if label else df
    return (
        tagged.writeStream.format("console")
        .option("truncate", "false")
        .outputMode(output_mode)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )
