"""Hot pages and their late output on a stream of web server log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventlens.functions.time import duration_micros
from eventlens.operators.sequence import prior_max
from eventlens.plans.weblog import ALLOWED_LATENESS, WATERMARK_DELAY, late_rows, page_requests
from eventlens.sources.weblog import parsed_requests
from eventlens.streaming.core import BatchTable, start_batches
from eventlens.streaming.items import (
    ranking_change_stream,
    read_changes,
    read_current_ranking,
)

LATE_ROWS = StructType(
    [
        StructField("seq", LongType()),
        StructField("ip", StringType()),
        StructField("ts", TimestampType()),
        StructField("method", StringType()),
        StructField("url", StringType()),
    ]
)

MARK = StructType([StructField("mark_us", LongType())])


def weblog_late_rows_stream(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    size: str = "10 minutes",
    slide: str = "5 seconds",
    delay: str = WATERMARK_DELAY,
    lateness: str = ALLOWED_LATENESS,
    arrival_bucket: int = 1 << 20,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Page requests too late for every window that holds them, in arrival order.

    A request's mark is the largest time among parsed requests that arrived
    before it.  Within a micro-batch that is a bucketed running maximum over
    ``seq``; across micro-batches it is carried in ``{path}/marks``, one row
    per batch, read back as the maximum over the earlier batches, so
    replaying a batch sees the same mark.  Late rows go to ``{path}/late``.
    """
    marks = BatchTable(f"{path}/marks", MARK)
    late = BatchTable(f"{path}/late", LATE_ROWS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = marks.read(spark, before=batch_id).agg(F.max("mark_us")).first()[0]
        timed = parsed_requests(batch).withColumn("_t", F.unix_micros("ts")).persist()
        marked = prior_max(timed, "seq", "_t", arrival_bucket, "_in")
        carry = F.lit(carried).cast("long")
        marked = marked.withColumn("_mark", F.greatest("_in", carry))
        rows = late_rows(marked, size, slide, delay, lateness, "_mark")
        late.write(rows.select(*LATE_ROWS.fieldNames()), batch_id)
        top = timed.agg(F.max("_t")).first()[0]
        newest = max(v for v in (carried, top, -(1 << 62)) if v is not None)
        marks.write(spark.createDataFrame([(newest,)], MARK), batch_id)
        timed.unpersist()

    return start_batches(lines, handle, checkpoint, trigger=trigger)


def read_late_rows(spark: SparkSession, path: str) -> DataFrame:
    return BatchTable(f"{path}/late", LATE_ROWS).rows(spark)


def hot_pages_stream(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    n: int = 3,
    size: str = "10 minutes",
    slide: str = "5 seconds",
    delay: str = WATERMARK_DELAY,
    lateness: str = ALLOWED_LATENESS,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Top ``n`` pages per sliding window, revised as allowed late requests arrive.

    Pages are ranked under a watermark of ``delay + lateness``: a window keeps accepting requests until the watermark passes
    its end, and each micro-batch revises the rankings of the windows it
    touched (``{path}/ranking`` holds the current ranking, ``{path}/changes``
    the retractions and additions).  A second query writes the requests too
    late for every window to ``{path}/late``.
    """
    watermark = f"{(duration_micros(delay) + duration_micros(lateness)) // 1000} milliseconds"
    pages = page_requests(parsed_requests(lines))
    ranking = ranking_change_stream(
        pages, "url", path, f"{checkpoint}/ranking", n, size, slide, watermark,
        key_type=StringType(), trigger=trigger,
    )
    late = weblog_late_rows_stream(
        lines, path, f"{checkpoint}/late", size, slide, delay, lateness, trigger=trigger
    )
    return [ranking, late]


def read_page_ranking(spark: SparkSession, path: str) -> DataFrame:
    """The current hot pages ranking written by ``hot_pages_stream``."""
    return read_current_ranking(spark, path, "url", StringType())


def read_page_changes(spark: SparkSession, path: str) -> DataFrame:
    """The ranking revisions of ``hot_pages_stream`` with their batch ids."""
    return read_changes(spark, path, "url", StringType())
