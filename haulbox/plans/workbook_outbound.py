"""The outbound job from files: load reports and both contact directories arrive as workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbox.plans.outbound import Outbound
from haulbox.sources.tables import Tables
from haulbox.sources.workbooks import directory_table, report_tables, scan_workbooks, sheet_faults

# Headers of the two directory workbooks.
CARRIER_HEADERS = {"Carrier": "carrier", "AFTERHOUR CONTACTS": "contacts"}
DESTINATION_HEADERS = {"Dest Name": "dest_name", "Email Group": "email_group"}


def workbook_faults(cells: DataFrame) -> DataFrame:
    """Unreadable workbooks and sheets as exceptions of the outbound job, keyed by path and sheet."""
    return sheet_faults(cells).select(
        F.lit("workbook_ingest").alias("job"),
        F.concat_ws("/", "path", F.col("sheet_idx").cast("string")).alias("item_key"),
        "reason",
    )


def outbound_from_workbooks(
    spark: SparkSession, reports: str, carriers: str, destinations: str, runs: DataFrame, tables_dir: str
) -> tuple[Outbound, DataFrame]:
    """The outbound job over workbooks, and the exceptions of its run (``job``, ``item_key``, ``reason``).

    ``reports`` is a folder of load reports, ``carriers`` and ``destinations``
    are the directory workbooks, and ``runs`` gives ``report_id``, ``mailbox``
    and ``run_at`` of each report.  Templates and signatures come from
    ``tables_dir``.  Files that cannot be read become exceptions and change
    nothing else.  The workbooks are only read.
    """
    cells = scan_workbooks(spark, reports)
    sheets, rows = report_tables(cells, runs)
    given = {
        "report_sheets": sheets,
        "report_rows": rows,
        "carrier_contacts": directory_table(scan_workbooks(spark, carriers), CARRIER_HEADERS),
        "dest_groups": directory_table(scan_workbooks(spark, destinations), DESTINATION_HEADERS),
    }
    # Each table is read by several parts of the job, which should not decode the sheets again.
    given = {name: table.checkpoint() for name, table in given.items()}
    job = Outbound(spark, tables_dir, tables=Tables(spark, tables_dir, given=given))
    return job, workbook_faults(cells).unionByName(job.exceptions.select("job", "item_key", "reason"))
