"""Load reports: sheet catalog, routing into sections, carrier groups, tables.

A workbook's sheet count decides how its sheets become sections and which
request template each section uses.  Rows of a section are grouped by the raw
carrier name; each group becomes one status request listing its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbox.functions.text import cell_text, html_escape, wall_clock

HOT_LOADS = "hot_loads"
OVERNIGHT_UPDATE = "overnight_update"
MAX_SHEETS = 4

# Columns of a report sheet shown in a request table, in display order.
TABLE_COLUMNS = ["load_id", "carrier_name", "dest_name", "status", "pickup_at", "delivery_due", "notes"]

GROUP_KEYS = ["report_id", "section_idx", "carrier_name"]

# Rows of one carrier group are first combined in slices of this many
# consecutive row_idx values, in parallel, and the slices are then joined in
# order.  A very large group therefore never sorts or renders in one task.
SLICE_ROWS = 4096

TABLE_STYLE = (
    "<style>.loads {border-spacing: 0; font-size: 90%} .loads th {background: #e8eef4; text-align: left} "
    ".loads th, .loads td {border-bottom: 1px solid #b8c4d0; padding: 3px 9px}</style>"
)


def with_sheet_count(report_sheets: DataFrame) -> DataFrame:
    """Attach each report's sheet count, empty sheets included."""
    per_report = Window.partitionBy("report_id")
    return report_sheets.withColumn("n_sheets", F.count(F.lit(1)).over(per_report).cast("int"))


def sheet_catalog(report_sheets: DataFrame) -> DataFrame:
    """Per report: sheet count, sheet names in workbook order, file and mailbox."""
    return report_sheets.groupBy("report_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_sheets"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("sheet_idx", "sheet_name"))),
            lambda s: s["sheet_name"],
        ).alias("sheet_names"),
        F.any_value("file_name").alias("file_name"),
        F.any_value("mailbox").alias("mailbox"),
    )


def sheet_limit(report_sheets: DataFrame) -> DataFrame:
    """Sheets below position four, with the full sheet count taken first."""
    return with_sheet_count(report_sheets).where(F.col("sheet_idx") < MAX_SHEETS)


def sheet_routing(report_sheets: DataFrame) -> DataFrame:
    """Section and template of every used sheet.

    1-2 sheets: each sheet, hot loads.  3 sheets: sheet 0 overnight, the rest
    hot loads.  4 sheets: sheets 0 and 1 merge into overnight section 0, the
    rest hot loads.  5 or more: the first four sheets, each hot loads.
    """
    n = F.col("n_sheets")
    idx = F.col("sheet_idx")
    overnight = ((n == 3) & (idx == 0)) | ((n == 4) & (idx <= 1))
    return sheet_limit(report_sheets).select(
        "report_id",
        "sheet_idx",
        F.when((n == 4) & (idx == 1), F.lit(0)).otherwise(idx).cast("int").alias("section_idx"),
        F.when(overnight, F.lit(OVERNIGHT_UPDATE)).otherwise(F.lit(HOT_LOADS)).alias("template_key"),
        "n_sheets",
        "mailbox",
        "run_at",
    )


def section_rows(report_rows: DataFrame, routing: DataFrame) -> DataFrame:
    """Report rows of used sheets with their section and template."""
    return report_rows.join(
        routing.select("report_id", "sheet_idx", "section_idx", "template_key", "mailbox", "run_at"),
        ["report_id", "sheet_idx"],
    )


def sheet_union(report_sheets: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Rows of the two overnight sheets of four-sheet reports, both in section 0."""
    overnight = (
        sheet_routing(report_sheets)
        .where((F.col("n_sheets") == 4) & (F.col("sheet_idx") <= 1))
        .select("report_id", "sheet_idx", "section_idx")
    )
    return report_rows.join(overnight, ["report_id", "sheet_idx"]).select(
        "report_id", "section_idx", "sheet_idx", "row_idx", "load_id", "carrier_name"
    )


def null_fill(report_rows: DataFrame) -> DataFrame:
    """Every payload cell as display text; NULL shows as ''."""
    types = dict(report_rows.dtypes)
    return report_rows.select(
        "row_idx", *[cell_text(F.col(c), types[c]).alias(c) for c in TABLE_COLUMNS]
    )


def _escaped_cells(df: DataFrame) -> list:
    types = dict(df.dtypes)
    return [html_escape(cell_text(F.col(c), types[c])) for c in TABLE_COLUMNS]


def _ordered(parts, field: str):
    """Sort an array of structs by its leading fields and keep one field."""
    return F.transform(F.array_sort(parts), lambda p: p[field])


def carrier_group_rollup(rows: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Roll the rows of each carrier group up into its counts, lists and table.

    ``rows`` are section rows with a non-NULL carrier name; ``template_key``,
    ``mailbox`` and ``run_at``, where present, are carried.  Output, one row per
    ``(report_id, section_idx, carrier_name)``: the carried columns, ``n_rows``, ``row_idxs`` and ``cells`` in sheet then row order,
    ``dest_names`` and ``load_ids`` (distinct and sorted), and
    ``table_rows`` (the body rows of the HTML table).  Unused outputs are pruned
    by the optimizer.
    """
    carry = [c for c in ("template_key", "mailbox", "run_at") if c in rows.columns]
    escaped = _escaped_cells(rows)
    cells = F.array(*escaped)
    tds = [part for c in escaped for part in (F.lit("<td>"), c, F.lit("</td>"))]
    tr = F.concat(F.lit("<tr>"), *tds, F.lit("</tr>"))
    sliced = rows.select(
        *GROUP_KEYS, *carry, "sheet_idx", "row_idx", "dest_name", "load_id",
        F.expr(f"row_idx div {int(slice_rows)}").alias("slice"),
        cells.alias("cells"),
        tr.alias("tr"),
    )
    # Level 1: one row per group, sheet and slice of consecutive rows.
    slices = sliced.groupBy(*GROUP_KEYS, "sheet_idx", "slice").agg(
        *[F.any_value(c).alias(c) for c in carry],
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("row_idx")).alias("row_idxs"),
        F.flatten(_ordered(F.collect_list(F.struct("row_idx", "cells")), "cells")).alias("cells"),
        F.array_join(_ordered(F.collect_list(F.struct("row_idx", "tr")), "tr"), "").alias("html"),
        F.collect_set("dest_name").alias("dest_names"),
        F.collect_set("load_id").alias("load_ids"),
    )
    # Level 2: join the slices of each group in sheet and row order.
    return slices.groupBy(*GROUP_KEYS).agg(
        *[F.any_value(c).alias(c) for c in carry],
        F.sum("n").alias("n_rows"),
        F.flatten(_ordered(F.collect_list(F.struct("sheet_idx", "slice", "row_idxs")), "row_idxs")).alias("row_idxs"),
        F.flatten(_ordered(F.collect_list(F.struct("sheet_idx", "slice", "cells")), "cells")).alias("cells"),
        F.array_join(_ordered(F.collect_list(F.struct("sheet_idx", "slice", "html")), "html"), "").alias("table_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("dest_names")))).alias("dest_names"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("load_ids")))).alias("load_ids"),
    )


def header_cells():
    return F.array(*[F.lit(c) for c in TABLE_COLUMNS])


def html_table(table_rows) -> "F.Column":
    """A style block and one table: header row, then the rendered body rows."""
    head = "".join(f"<th>{c}</th>" for c in TABLE_COLUMNS)
    return F.concat(
        F.lit(f'{TABLE_STYLE}<table class="loads"><thead><tr>{head}</tr></thead><tbody>'),
        table_rows,
        F.lit("</tbody></table>"),
    )


def deferred_send_time(run_at, hours: int = 3):
    """Run time plus the delivery delay, to the minute (seconds dropped)."""
    return wall_clock(run_at + F.expr(f"INTERVAL {int(hours)} HOURS"), len("yyyy-MM-dd HH:mm"))
