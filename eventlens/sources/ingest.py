"""Idempotent loading of events into a table keyed by arrival number.

The target is a Parquet folder partitioned by ranges of the key.  A load
collapses copies, removes keys already present (an anti join that touches
only the key-range partitions the new rows fall in) and appends the rest.
Rerunning a load, or resuming after a failed one, therefore adds no key
twice: files of an uncommitted write are never visible to the next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from eventlens.operators.dedupe import one_per_key

RANGE_COL = "key_range"


def _existing(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.parquet(target)
    except AnalysisException:
        return None


def merge_by_key(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    key: str = "seq",
    range_width: int = 1 << 20,
) -> DataFrame:
    """Append the rows whose ``key`` is not yet in ``target``; return the table."""
    fresh = one_per_key(rows, [key]).withColumn(
        RANGE_COL, F.floor(F.col(key) / F.lit(range_width)).cast("long")
    )
    existing = _existing(spark, target)
    if existing is not None:
        present = existing.select(F.col(RANGE_COL).cast("long").alias(RANGE_COL), key)
        fresh = fresh.join(present, [RANGE_COL, key], "left_anti")
    fresh.write.mode("append").partitionBy(RANGE_COL).parquet(target)
    return read_merged(spark, target, rows.schema)


def read_merged(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The merged table with its original columns (the range column dropped).

    The schema is given, so a table that holds no rows yet reads as empty.
    """
    stored = StructType([*schema.fields, StructField(RANGE_COL, LongType())])
    return spark.read.schema(stored).parquet(target).select(*schema.fieldNames())
