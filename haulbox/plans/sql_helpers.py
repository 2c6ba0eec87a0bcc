"""Pieces shared by the SQL statements that state the jobs' results.

Each job module has a companion ``*_sql`` module holding, per query, one
DuckDB statement over views named after the tables.  The tests run those
statements next to the Spark plans and compare the rows.
"""

from __future__ import annotations

# Unicode White_Space characters, as a class for RE2.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace(CAST({expr} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g')"


def escape_sql(expr: str) -> str:
    return f"replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def list_literal_sql(expr: str) -> str:
    return f"'[' || array_to_string(list_transform({expr}, lambda x: '''' || x || ''''), ', ') || ']'"


def ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


_TS = "'%Y-%m-%d %H:%M:%S'"
CELL_TEXTS = [
    "coalesce(load_id, '')",
    "coalesce(carrier_name, '')",
    "coalesce(dest_name, '')",
    "coalesce(status, '')",
    f"coalesce(strftime(pickup_at, {_TS}), '')",
    f"coalesce(strftime(delivery_due, {_TS}), '')",
    "coalesce(notes, '')",
]
HEADERS = ["load_id", "carrier_name", "dest_name", "status", "pickup_at", "delivery_due", "notes"]
STYLE = (
    "<style>.loads {border-spacing: 0; font-size: 90%} .loads th {background: #e8eef4; text-align: left} "
    ".loads th, .loads td {border-bottom: 1px solid #b8c4d0; padding: 3px 9px}</style>"
)
TABLE_HEAD = (
    STYLE + '<table class="loads"><thead><tr>'
    + "".join(f"<th>{h}</th>" for h in HEADERS) + "</tr></thead><tbody>"
)



def with_ctes(*ctes: str) -> str:
    """A WITH clause of the given common table expressions."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
