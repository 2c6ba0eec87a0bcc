"""The outbound job: one status-request draft per report, section and carrier.

Plan shape: the sheet routing and both directories are joined to the report
rows without hints, so the planner broadcasts them while their measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution checks
again with run-time sizes) and shuffles both sides beyond it.  Whole report
rows pass only through the two-level carrier-group rollup; contacts, mail
groups and signatures are looked up for the groups' keys.  Templates, fixed-size
configuration, are broadcast onto the rolled-up groups.  Draft numbers come from
the group keys alone (a window per report over keys only), so a report's
rendered drafts never pass through one task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbox.functions.text import empty_strings, strip_ws
from haulbox.operators import directories as D
from haulbox.operators import reports as R
from haulbox.operators import signatures as S
from haulbox.session import new_work_dir
from haulbox.sources.tables import Tables


DRAFT_COLUMNS = [
    *R.GROUP_KEYS, "template_key", "mailbox", "to_list", "cc_list", "subject", "n_rows", "deferred_until", "seq", "html_body",
]


class Outbound:
    """Plans of the outbound job over one export folder, or over ``tables`` given in its place."""

    def __init__(
        self, spark: SparkSession, tables_dir: str, slice_rows: int = R.SLICE_ROWS, tables: Tables | None = None
    ):
        self.spark = spark
        self.t = tables or Tables(spark, tables_dir)
        self.slice_rows = slice_rows

    @cached_property
    def routing(self) -> DataFrame:
        return R.sheet_routing(self.t.report_sheets)

    @cached_property
    def section_rows(self) -> DataFrame:
        """All rows of used sheets, with section, template, mailbox and run time."""
        return R.section_rows(self.t.report_rows, self.routing)

    @cached_property
    def carrier_rows(self) -> DataFrame:
        return self.section_rows.where(F.col("carrier_name").isNotNull())

    @cached_property
    def carriers(self) -> DataFrame:
        return D.carrier_directory(self.t.carrier_contacts)

    @cached_property
    def destinations(self) -> DataFrame:
        return D.destination_directory(self.t.dest_groups)

    @cached_property
    def groups(self) -> DataFrame:
        """Every carrier group with its template and row count."""
        return D.carrier_groups_keys(self.carrier_rows)

    @cached_property
    def groups_with_contact(self) -> DataFrame:
        return D.attach_contacts(self.groups, self.carriers, "inner")

    @cached_property
    def groups_without_contact(self) -> DataFrame:
        return D.attach_contacts(self.groups, self.carriers, "left_anti")

    def rollup(self, rows: DataFrame) -> DataFrame:
        return R.carrier_group_rollup(rows, self.slice_rows)

    @cached_property
    def group_ccs(self) -> DataFrame:
        """The distinct, sorted mail groups of each carrier group, from its distinct destinations."""
        named = self.carrier_rows.where(F.col("dest_name").isNotNull()).select(*R.GROUP_KEYS, "dest_name").distinct()
        found = named.join(self.destinations, "dest_name")
        return found.groupBy(*R.GROUP_KEYS).agg(F.array_sort(F.collect_set("email_group")).alias("email_groups"))

    @cached_property
    def all_groups(self) -> DataFrame:
        """Rolled-up groups of all carrier rows, with their CC groups."""
        return self.with_ccs(self.rollup(self.carrier_rows))

    def with_ccs(self, groups: DataFrame) -> DataFrame:
        ccs = groups.join(self.group_ccs, R.GROUP_KEYS, "left")
        return ccs.withColumn("email_groups", F.coalesce("email_groups", empty_strings()))

    @cached_property
    def draft_groups(self) -> DataFrame:
        """Rolled-up groups that have a contact, with their CC groups.

        Contacts and mail groups are looked up for the keys of the groups
        alone.  They meet the rendered rows where these lie after the rollup,
        so whole report rows are never shuffled for a lookup.
        """
        contacts = self.groups_with_contact.select(*R.GROUP_KEYS, "to_list")
        return self.with_ccs(self.rollup(self.carrier_rows).join(contacts, R.GROUP_KEYS))

    def numbered(self, groups: DataFrame) -> DataFrame:
        """``seq`` of each group in its report: last section first, then carrier name."""
        order = Window.partitionBy("report_id").orderBy(F.col("section_idx").desc(), F.col("carrier_name").asc())
        return groups.select(*R.GROUP_KEYS, F.row_number().over(order).cast("int").alias("seq"))

    @cached_property
    def draft_seq(self) -> DataFrame:
        """Numbers of the drafts; groups whose template is missing become none and are not numbered."""
        return self.numbered(self.groups_with_contact.join(self.templates.select("template_key"), "template_key", "left_semi"))

    @cached_property
    def templates(self) -> DataFrame:
        return F.broadcast(
            self.t.templates.select(
                "template_key", F.col("subject").alias("subject_template"), F.col("body").alias("body_template")
            )
        )

    @cached_property
    def signatures(self) -> DataFrame:
        senders = self.t.report_sheets.select("mailbox").distinct()
        return S.signature_inline_image(S.signature_join(senders, self.t.signature_files))

    @cached_property
    def group_signatures(self) -> DataFrame:
        """The signature of each draft group's desk, by the group's keys."""
        sig = self.signatures.select(
            "mailbox", F.col("html").alias("signature_html"), "attachment_path", "attachment_cid"
        )
        desks = self.t.report_sheets.select("report_id", "mailbox").distinct().join(sig, "mailbox")
        return self.groups_with_contact.select(*R.GROUP_KEYS).join(desks.drop("mailbox"), "report_id")

    @cached_property
    def rendered(self) -> DataFrame:
        """Draft groups with template, subject, body and send time."""
        g = self.draft_groups.join(self.templates, "template_key").join(self.group_signatures, R.GROUP_KEYS, "left")
        table = R.html_table(F.col("table_rows"))
        return g.select(
            *R.GROUP_KEYS,
            "template_key",
            "mailbox",
            "to_list",
            F.array_join("email_groups", ";").alias("cc_list"),
            F.replace(F.col("subject_template"), F.lit("{carrier_name}"), F.col("carrier_name")).alias("subject"),
            "n_rows",
            R.deferred_send_time(F.col("run_at")).alias("deferred_until"),
            F.concat(
                F.replace(F.col("body_template"), F.lit("{table}"), table),
                F.coalesce(F.col("signature_html"), F.lit("")),
            ).alias("html_body"),
            "attachment_path",
            "attachment_cid",
        )

    @cached_property
    def drafts(self) -> DataFrame:
        return self.rendered.join(self.draft_seq, R.GROUP_KEYS)

    @cached_property
    def template_misses(self) -> DataFrame:
        return self.groups_with_contact.join(self.templates, "template_key", "left_anti")

    @cached_property
    def exceptions(self) -> DataFrame:
        """Groups without a contact, and groups whose template does not exist."""
        def rows(df: DataFrame, reason: str) -> DataFrame:
            return df.select(
                F.lit("outbound").alias("job"),
                F.concat_ws("/", F.col("report_id").cast("string"), F.col("section_idx").cast("string"), "carrier_name").alias("item_key"),
                F.lit(reason).alias("reason"),
                *R.GROUP_KEYS,
            )
        return rows(self.groups_without_contact, "no_contact").unionByName(rows(self.template_misses, "no_template"))


def _outbound(spark: SparkSession, tables_dir: str) -> Outbound:
    return Outbound(spark, tables_dir)


def sheet_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: sheet count and sheet names in workbook order."""
    return R.sheet_catalog(Tables(spark, tables_dir).report_sheets)


def sheet_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four sheets of each report, with the full sheet count."""
    return R.sheet_limit(Tables(spark, tables_dir).report_sheets).select("report_id", "sheet_idx", "n_sheets")


def sheet_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section and template of each used sheet."""
    return R.sheet_routing(Tables(spark, tables_dir).report_sheets).select(
        "report_id", "sheet_idx", "section_idx", "template_key"
    )


def sheet_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the two merged overnight sheets of four-sheet reports."""
    t = Tables(spark, tables_dir)
    return R.sheet_union(t.report_sheets, t.report_rows)


def null_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report cell as display text."""
    return R.null_fill(Tables(spark, tables_dir).report_rows)


def directory_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both directories with stripped keys and values."""
    t = Tables(spark, tables_dir)
    return D.directory_normalize(t.carrier_contacts, t.dest_groups)


def directory_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One usable value per directory key; the last row wins."""
    t = Tables(spark, tables_dir)
    return D.directory_last_wins(t.carrier_contacts, t.dest_groups)


def carrier_contact_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The To address of each carrier group that has one."""
    return _outbound(spark, tables_dir).groups_with_contact.select(*R.GROUP_KEYS, "to_list")


def missing_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier groups without a usable contact, with their row counts."""
    return _outbound(spark, tables_dir).groups_without_contact.select(*R.GROUP_KEYS, "n_rows")


def outbound_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptions of the outbound job (no contact, unknown template)."""
    return _outbound(spark, tables_dir).exceptions


def dest_group_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier row of a used sheet with its destination's mail group."""
    o = _outbound(spark, tables_dir)
    return D.attach_email_groups(o.carrier_rows, o.destinations).select(
        "row_idx", "report_id", "dest_name", "email_group"
    )


def carrier_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier groups with their rows in sheet and row order."""
    o = _outbound(spark, tables_dir)
    return o.rollup(o.carrier_rows).select(*R.GROUP_KEYS, "n_rows", "row_idxs")


def distinct_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct destinations of each carrier group."""
    o = _outbound(spark, tables_dir)
    return o.rollup(o.carrier_rows).select(*R.GROUP_KEYS, "dest_names")


def cc_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CC line of each carrier group."""
    return _outbound(spark, tables_dir).all_groups.select(
        *R.GROUP_KEYS, F.array_join("email_groups", ";").alias("cc_list")
    )


def html_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The escaped HTML table of each carrier group."""
    o = _outbound(spark, tables_dir)
    return o.rollup(o.carrier_rows).select(
        *R.GROUP_KEYS,
        F.concat(R.header_cells(), F.col("cells")).alias("cells"),
        R.html_table(F.col("table_rows")).alias("html"),
    )


def template_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The template of each draft group; unknown keys become exceptions."""
    o = _outbound(spark, tables_dir)
    return o.groups_with_contact.join(o.templates, "template_key").select(
        *R.GROUP_KEYS, "template_key", "subject_template", "body_template"
    )


def render_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject and HTML body of each draft."""
    return _outbound(spark, tables_dir).rendered.select(*R.GROUP_KEYS, "subject", "html_body")


def deferred_send_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deferred delivery time of each report's drafts."""
    sheets = Tables(spark, tables_dir).report_sheets
    return sheets.groupBy("report_id").agg(R.deferred_send_time(F.any_value("run_at")).alias("deferred_until"))


def _sender_signatures(t: Tables) -> DataFrame:
    return S.signature_join(t.report_sheets.select("mailbox").distinct(), t.signature_files)


def signature_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signature file, HTML and image of each sending mailbox."""
    return _sender_signatures(Tables(spark, tables_dir))


def signature_inline_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signature HTML pointed at its inline image, per sending mailbox."""
    return S.signature_inline_image(_sender_signatures(Tables(spark, tables_dir)))


def draft_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position in its report of each carrier group with a contact."""
    o = _outbound(spark, tables_dir)
    return o.numbered(o.groups_with_contact)


def carrier_drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All status-request drafts of the outbound job."""
    return _outbound(spark, tables_dir).drafts.select(*DRAFT_COLUMNS)


def carrier_drafts_with_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drafts with the signature image attachment each one carries."""
    return _outbound(spark, tables_dir).drafts.select(
        *R.GROUP_KEYS, "template_key", "mailbox", "to_list", "cc_list", "subject", "n_rows",
        "deferred_until", "seq", "html_body", "attachment_path", "attachment_cid",
    )


def draft_load_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct load numbers each draft asks about."""
    return _outbound(spark, tables_dir).draft_groups.select(*R.GROUP_KEYS, "load_ids", "n_rows")


def draft_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address of each draft's To and CC cells, split on ';' and stripped.

    A directory cell may hold several addresses; this lists them one per row
    (``position`` is the 0-based place in the cell) so that they can be
    checked.  Entries that are empty after stripping are left out.
    """
    o = _outbound(spark, tables_dir)
    cells = F.array(
        F.struct(F.lit("to").alias("field"), F.col("to_list").alias("cell")),
        F.struct(F.lit("cc").alias("field"), F.array_join("email_groups", ";").alias("cell")),
    )
    # Only the distinct destinations of each group are needed, not its table.
    named = D.attach_contacts(o.carrier_rows, o.carriers).join(o.templates, "template_key", "left_semi")
    groups = D.attach_email_groups(named.select(*R.GROUP_KEYS, "to_list", "dest_name").distinct(), o.destinations)
    return (
        groups.groupBy(*R.GROUP_KEYS, "to_list")
        .agg(F.array_sort(F.collect_set("email_group")).alias("email_groups"))
        .select(*R.GROUP_KEYS, F.inline(cells))
        .select(*R.GROUP_KEYS, "field", F.posexplode(F.split("cell", ";")).alias("position", "raw"))
        .select(*R.GROUP_KEYS, "field", "position", strip_ws(F.col("raw")).alias("address"))
        .where(F.col("address") != "")
    )


def unrequested_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of used sheets that no status request lists, with the reason.

    ``no_carrier`` (the row names no carrier), ``no_contact`` (the carrier has
    no usable directory entry) or ``no_template`` (the section's template is
    missing).  Every row of a used sheet is either listed by a draft or here.
    Row-level joins only: no aggregation, so a large report is never gathered.
    """
    o = _outbound(spark, tables_dir)
    rows = o.section_rows.select("report_id", "section_idx", "row_idx", "load_id", "carrier_name", "template_key")
    contacts = o.carriers.select("carrier_name", F.lit(True).alias("_has_contact"))
    templates = F.broadcast(o.t.templates.select("template_key", F.lit(True).alias("_has_template")))
    flagged = rows.join(contacts, "carrier_name", "left").join(templates, "template_key", "left")
    reason = (
        F.when(F.col("carrier_name").isNull(), F.lit("no_carrier"))
        .when(F.col("_has_contact").isNull(), F.lit("no_contact"))
        .when(F.col("_has_template").isNull(), F.lit("no_template"))
    )
    return flagged.select(
        "report_id", "section_idx", "row_idx", "load_id", "carrier_name", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def draft_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report and template: drafts, rows they list, groups without contact."""
    o = _outbound(spark, tables_dir)
    flagged = o.groups.join(
        o.carriers.select("carrier_name", F.lit(True).alias("has_contact")),
        "carrier_name",
        "left",
    )
    has = F.col("has_contact").isNotNull()
    return flagged.groupBy("report_id", "template_key").agg(
        F.count_if(has).alias("drafts"),
        F.coalesce(F.sum(F.when(has, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("rows_listed"),
        F.count_if(~has).alias("missing_contacts"),
    )


COMBINED_COLUMNS = ["report_id", "section_idx", "sheet_idx", "row_idx", "load_id", "carrier_name", "dest_name", "status"]
ROWS_PER_FILE = 100_000


def write_combined_report(section_rows: DataFrame, table_path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write routed report rows (``Outbound.section_rows``), one partition per report.

    A report is one file, however many there are.  One with more than
    ``rows_per_file`` rows is spread over several files and tasks.

    Dynamic partition overwrite replaces only the partitions of the reports
    written, so rewriting a subset of reports leaves the others untouched.
    """
    rows = section_rows.select(*COMBINED_COLUMNS, "pickup_at", "delivery_due", "notes")
    files = F.ceil(F.count(F.lit(1)) / int(rows_per_file)).cast("int")
    large = section_rows.groupBy("report_id").agg(files.alias("_files")).where("_files > 1")
    part = F.pmod(F.xxhash64("row_idx"), F.coalesce("_files", F.lit(1))).alias("_part")
    (
        rows.join(F.broadcast(large), "report_id", "left")
        .repartition("report_id", part)
        .drop("_files")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        # Tasks put their files in place themselves.  Readers see them only when
        # the finished partitions are swapped in.
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy("report_id")
        .parquet(table_path)
    )


def combined_report_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the routed sections to a report-partitioned table and read it back."""
    path = new_work_dir(spark, "combined_report")
    write_combined_report(_outbound(spark, tables_dir).section_rows, path)
    return read_combined_report(spark, path)


def read_combined_report(spark: SparkSession, table_path: str) -> DataFrame:
    table = spark.read.parquet(table_path)
    return table.withColumn("report_id", F.col("report_id").cast("bigint")).select(*COMBINED_COLUMNS)
