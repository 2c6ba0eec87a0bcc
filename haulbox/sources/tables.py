"""Declared schemas and scans of the exported desk tables.

Every table is read with a fixed schema, so no inference pass runs over the
data and Parquet column pruning and filter pushdown apply.  Only ``messages``
can hold repeated rows; :func:`distinct_messages` removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_STRS = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "report_sheets": _schema(
        ("report_id", _L), ("sheet_idx", _I), ("sheet_name", _S), ("file_name", _S),
        ("mailbox", _S), ("run_at", _TS),
    ),
    "report_rows": _schema(
        ("report_id", _L), ("sheet_idx", _I), ("row_idx", _L), ("load_id", _S),
        ("carrier_name", _S), ("dest_name", _S), ("status", _S), ("pickup_at", _TS),
        ("delivery_due", _TS), ("notes", _S),
    ),
    "carrier_contacts": _schema(("row_idx", _L), ("carrier", _S), ("contacts", _S)),
    "dest_groups": _schema(("row_idx", _L), ("dest_name", _S), ("email_group", _S)),
    "templates": _schema(("template_key", _S), ("subject", _S), ("body", _S)),
    "signature_files": _schema(("mailbox", _S), ("file_path", _S), ("content", _S)),
    "folder_rules": _schema(("rule_id", _I), ("job", _S), ("rule", _S)),
    "messages": _schema(
        ("message_id", _L), ("mailbox", _S), ("folder_path", _STRS), ("received_at", _TS),
        ("unread", T.BooleanType()), ("sender", _S), ("to_addrs", _STRS), ("cc_addrs", _STRS),
        ("subject", _S), ("body", _S), ("html_body", _S), ("exported_at", _TS),
    ),
    "folders": _schema(("mailbox", _S), ("folder_path", _STRS)),
    "panel_words": _schema(
        ("load_id", _S), ("page_width", _I), ("line_no", _I), ("x", _I), ("word", _S),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Tables without array columns may also arrive as CSV exports with a header row.
CSV_TABLES = {"report_sheets", "report_rows", "carrier_contacts", "dest_groups", "templates", "signature_files",
              "folder_rules", "panel_words"}


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one exported table with its declared schema.

    ``fmt`` is ``parquet`` (``NAME.parquet``, a file or a folder) or ``csv``
    (``NAME.csv``: header row, UTF-8, quoted multi-line cells, timestamps as
    ``yyyy-MM-dd HH:mm:ss[.SSSSSS]``; empty cells are NULL).  No inference
    pass runs in either case.
    """
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "parquet":
        # A table stored partitioned (snapshots by mailbox) lists its partition
        # column last; the projection restores the declared order.
        return reader.parquet(table_path(tables_dir, name)).select(*SCHEMAS[name].fieldNames())
    if fmt == "csv":
        if name not in CSV_TABLES:
            raise ValueError(f"{name} has array columns and cannot be read from CSV")
        return (
            reader.option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(f"{tables_dir.rstrip('/')}/{name}.csv")
        )
    raise ValueError(f"unknown table format {fmt!r}")


class Tables:
    """Lazy accessor for the tables of one export folder.

    Each table's files are listed once per accessor; later uses of the same
    table reuse that DataFrame.  Tables in ``given`` take the place of files.
    """

    def __init__(
        self, spark: SparkSession, tables_dir: str, formats: dict[str, str] | None = None,
        given: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.formats = formats or {}
        self.__dict__.update(given or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        df = read_table(self.spark, self.tables_dir, name, self.formats.get(name, "parquet"))
        self.__dict__[name] = df
        return df


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``message_id``; repeated export rows are identical copies.

    The deduplication is a sort aggregate with a map-side partial step, so a
    message exported many times collapses before the shuffle.
    """
    return messages.dropDuplicates(["message_id"])


def message_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported messages, one row per message, values unchanged."""
    return distinct_messages(read_table(spark, tables_dir, "messages"))
