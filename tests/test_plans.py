"""Physical plans of the main jobs: no Python in the hot path, no cartesian products,
small sides broadcast, and predicates and column pruning reaching the Parquet scan."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from haulbox.plans import inbound, outbound, upkeep


@pytest.fixture(scope="module")
def generated(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "carrier_drafts": lambda s, d: outbound.carrier_drafts(s, d),
    "inbound_replies": lambda s, d: inbound.inbound_replies(s, d),
    "mailbox_upkeep": lambda s, d: upkeep.mailbox_upkeep(s, d, dt.date(2026, 9, 15), 6),
    "purge_folders": lambda s, d: upkeep.purge_folders(s, d),
    "mark_read_before_cutoff": lambda s, d: upkeep.mark_read_before_cutoff(s, d, dt.date(2026, 9, 15), 6),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_cartesian_product(spark, generated, name):
    plan = _plan(JOBS[name](spark, generated))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan, f"{name} plans {op}"


def test_outbound_broadcasts_directories(spark, generated):
    plan = _plan(outbound.carrier_drafts(spark, generated))
    assert "BroadcastHashJoin" in plan


def test_unread_filter_reaches_the_scan(spark, generated):
    plan = _plan(inbound.inbound_replies(spark, generated))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "unread" in line]
    assert pushed and all("EqualTo(unread,true)" in line for line in pushed)


def test_purge_reads_only_the_columns_it_needs(spark, generated):
    plan = _plan(upkeep.purge_folders(spark, generated))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "messages" in line]
    assert scan and all("body" not in line and "html_body" not in line for line in scan)


def test_whole_report_rows_are_shuffled_twice_at_most(spark, generated):
    """Without broadcasts, cells pass through the join with the sheets and the rollup only."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        execution = outbound.carrier_drafts(spark, generated)._jdf.queryExecution()
        text = execution.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = [node.splitlines()[1] for node in text.split("\n\n") if re.match(r"\(\d+\) Exchange", node.strip())]
    heavy = [line for line in shuffled if re.search(r"\b(notes|html|html_body|table_rows)#|collect_list", line)]
    assert len(shuffled) > 5 and len(heavy) <= 2, heavy
