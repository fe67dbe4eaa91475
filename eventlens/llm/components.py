"""Connected components of a link table, and tables that cut a plan's history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens import session


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, written below the shared checkpoint folder and read back."""
    spark = frame.sparkSession
    path = session.job_folder(spark, name, fresh=True) + "/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``a, b``: the smallest node it is linked with.

    Each round takes the smallest label among a node's neighbours and then that
    label's own label, so the distance covered doubles.
    """
    both = stored(
        links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links"
    )
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("_a")).agg(
            F.min("label").alias("near")
        )
        smaller = labels.join(near, F.col("node") == F.col("_a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        jump = labels.select(F.col("node").alias("_node"), F.col("label").alias("further"))
        moved = stored(
            smaller.join(jump, F.col("label") == F.col("_node"), "left").select(
                "node", "old", F.least("label", "further").alias("label")
            ),
            "labels",
        )
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels
