"""An id of its own for every document, also where several rows share one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import stored


def own_ids(documents: DataFrame) -> tuple[DataFrame, bool]:
    """``id, document`` for every row, and whether the rows had to be numbered.

    ``document`` holds all columns.  The id is ``doc_id`` where no two rows
    share one.  Otherwise the rows are numbered by ``doc_id``, then by a hash of
    their text, and written down, so that a task that runs again finds the same
    numbers.  Rows without a ``doc_id`` get no id.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("document"))
    most = rows.where("id is not null").groupBy("id").count().agg(F.max("count")).first()[0]
    if (most or 0) < 2:
        return rows, False
    numbered = rows.orderBy("id", F.xxhash64("document.text")).select(
        F.when(F.col("id").isNotNull(), F.monotonically_increasing_id()).alias("id"), "document"
    )
    return stored(numbered, "numbered_documents"), True


def texts(rows: DataFrame) -> DataFrame:
    """``doc_id, text`` of such rows, under their own ids."""
    return rows.select(F.col("id").alias("doc_id"), F.col("document.text").alias("text"))
