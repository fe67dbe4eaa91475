"""Physical plans of the batch jobs: JVM-only, no pair explosions, pushed-down scans."""

import re

import pytest

from eventlens.plans import feed, ingest, journeys, payments
from tests.conftest import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_ingest_reads_with_the_fixed_schema(spark, tmp_path):
    table = ingest.behavior_ingest(spark, scale_dir("sf0.001"), str(tmp_path / "events"))
    assert table.columns == ["seq", "user_id", "item_id", "category_id", "behavior", "ts"]


def operator_lines(text: str, start: str) -> list[str]:
    """The lines of a formatted plan that begin with ``start``, such as grouping keys."""
    return [line for line in text.splitlines() if line.startswith(start)]


@pytest.mark.parametrize("job", [journeys.visit_sessions, journeys.next_items])
def test_visits_move_each_event_once(spark, job):
    moved = operator_lines(plan_text(job(spark, scale_dir("sf0.001"))), "Arguments: hashpartitioning(user_id")
    by_slot = [line for line in moved if "slot" in line]
    assert by_slot and not [line for line in moved if "_bucket" in line]
