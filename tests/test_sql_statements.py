"""Every query with a SQL statement returns the same rows as DuckDB running that statement.

Runs over the smallest generated folder and over the folder of odd rows
(nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from haulbox.plans import follow_up, follow_up_sql, inbound, inbound_sql, load_tracking, load_tracking_sql
from haulbox.plans import near_names, near_names_sql, outbound, outbound_sql, upkeep, upkeep_sql

from compare import diff, duck

PAIRS = [
    (name[: -len("_SQL")].lower(), plan, sql_module)
    for plan, sql_module in (
        (outbound, outbound_sql), (upkeep, upkeep_sql), (inbound, inbound_sql), (follow_up, follow_up_sql),
        (load_tracking, load_tracking_sql), (near_names, near_names_sql),
    )
    for name in vars(sql_module)
    if name.endswith("_SQL")
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name,plan,sql_module", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_statement(spark, tables, name, plan, sql_module):
    folder, con = tables
    df = getattr(plan, name)(spark, folder)
    problem = diff(df, con, getattr(sql_module, f"{name.upper()}_SQL"))
    assert problem is None, f"{name}: {problem}"
