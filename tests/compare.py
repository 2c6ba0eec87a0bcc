"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "report_sheets", "report_rows", "carrier_contacts", "dest_groups", "templates", "signature_files",
    "folder_rules", "messages", "folders", "panel_words",
]


def data_dir(scale: str) -> str:
    """A table folder below the test data root named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def canon(v):
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return canon(v.item())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(canon(x) for x in r) for r in rows)


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(canon(x) for x in r) for r in cur.fetchall())


def diff(spark_df, con, sql: str, show: int = 3) -> str | None:
    """None when both results hold the same rows; else a short description."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    if scols != dcols:
        return f"columns differ: spark {scols} vs sql {dcols}"
    if srows == drows:
        return None
    only_s = list((srows - drows).elements())[:show]
    only_d = list((drows - srows).elements())[:show]
    return (
        f"rows differ: spark {sum(srows.values())} sql {sum(drows.values())}; "
        f"only in spark {only_s!r:.1500}; only in sql {only_d!r:.1500}"
    )
