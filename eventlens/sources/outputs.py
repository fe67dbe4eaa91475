"""Several outputs of one run, which become valid together.

The result and those of its rows that a side output repeats are written in one
pass, partitioned by output.  Side outputs with rows of their own follow.  Then
a pointer file names the run, so a reader never combines outputs of two runs,
and a failed run leaves the last complete one in place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventlens.sources import versions

RESULT = "result"
OUTPUT = "_output"


def write(
    folder: str, result: DataFrame, sides: Mapping[str, str] | None = None, others: Mapping[str, DataFrame] | None = None
) -> None:
    """Write ``result``, its rows that meet each condition of ``sides``, and ``others``."""
    spark, run = result.sparkSession, uuid.uuid4().hex
    names = [F.when(F.expr(condition), F.lit(name)) for name, condition in (sides or {}).items()]
    rows = result.select("*", F.explode(F.array_compact(F.array(F.lit(RESULT), *names))).alias(OUTPUT))
    rows.write.partitionBy(OUTPUT).parquet(f"{folder}/{run}/rows")
    stored = {name: {"path": "rows", "schema": result.schema.json()} for name in (RESULT, *(sides or {}))}
    for name, other in (others or {}).items():
        other.write.parquet(f"{folder}/{run}/{name}")
        stored[name] = {"path": name, "schema": other.schema.json()}
    versions.replace(spark, folder, {"run": run, "outputs": stored})


def read(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All outputs of the last complete run, by name; none before the first."""
    state = versions.current(spark, folder) or {"outputs": {}}
    found = {}
    for name, output in state["outputs"].items():
        schema = StructType.fromJson(json.loads(output["schema"]))
        path = f"{folder}/{state['run']}/{output['path']}"
        if output["path"] == "rows":
            tagged = StructType([*schema.fields, StructField(OUTPUT, StringType())])
            found[name] = spark.read.schema(tagged).parquet(path).where(F.col(OUTPUT) == name).drop(OUTPUT)
        else:
            found[name] = spark.read.schema(schema).parquet(path)
    return found
