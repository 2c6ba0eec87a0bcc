"""The inbound job: one reply-all draft per unread message in the inbound folders.

Plan shape: unread mail is filtered at the scan and matched to the inbound
folders map-side (the rules are broadcast), then deduplicated by
``message_id``.  Load numbers are exploded into pairs, joined with the
per-load contacts (built by one aggregation keyed by ``load_id``), gathered
back per message, and joined to the message rows, which keep their
``message_id`` partitioning from the deduplication.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbox.functions import text as TX
from haulbox.functions.joins import few_keys
from haulbox.operators import folders as FR
from haulbox.operators import mailbox as M
from haulbox.operators import panels as P
from haulbox.operators import replies as RP
from haulbox.session import checkpoint_root
from haulbox.sources.mail_files import mail_faults, mail_messages, scan_mail_files
from haulbox.sources.tables import Tables, distinct_messages

MESSAGE_COLUMNS = [
    "message_id", "mailbox", "folder_path", "received_at", "unread", "sender", "to_addrs", "cc_addrs",
    "subject", "body", "html_body",
]


class Inbound:
    """Plans of the inbound job over a message table and the load pages.

    Jobs that run again and again over new mail give ``page_contacts``, the
    contacts of all load pages (``panels.contacts_by_role``), so that the pages
    are not put together again for every run.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder_rules: DataFrame,
        panel_words: DataFrame,
        page_contacts: DataFrame | None = None,
    ):
        self.messages = messages
        self.folder_rules = folder_rules
        self.panel_words = panel_words
        self.page_contacts = page_contacts

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Inbound":
        t = Tables(spark, tables_dir)
        return cls(t.messages, t.folder_rules, t.panel_words)

    @cached_property
    def in_scope(self) -> DataFrame:
        return M.in_scope_unread(self.messages.select(*MESSAGE_COLUMNS), self.folder_rules, FR.INBOUND)

    @cached_property
    def pairs(self) -> DataFrame:
        """Distinct (message, load number) pairs, checkpointed once.

        Repeated exports of a message are identical, so the pairs are taken
        from the in-scope rows before deduplication and made distinct
        themselves: a narrow hash aggregate instead of a sort over subjects
        and bodies.  The checkpoint (in the shared checkpoint folder) lets
        the hot-key count and the contact join read them without running the
        text extraction twice.
        """
        rows = M.scoped_unread_rows(
            self.messages.select("message_id", "mailbox", "folder_path", "unread", "subject", "body"),
            self.folder_rules,
            FR.INBOUND,
        )
        checkpoint_root(self.messages.sparkSession)
        return RP.message_load_pairs(rows).distinct().checkpoint(eager=True)

    @cached_property
    def named_loads(self) -> DataFrame:
        """The load numbers that the messages name."""
        loads = self.pairs.select("load_id")
        few = few_keys(loads)
        return loads.distinct() if few is None else few

    @cached_property
    def named_pages(self) -> DataFrame:
        """Words of the load pages that the messages name; no other page is read further."""
        return self.panel_words.join(self.named_loads, "load_id", "left_semi")

    @cached_property
    def contacts(self) -> DataFrame:
        if self.page_contacts is not None:
            return self.page_contacts.join(self.named_loads, "load_id", "left_semi")
        return P.contacts_by_role(self.named_pages)

    @cached_property
    def known(self) -> DataFrame:
        return P.known_loads(self.named_pages)

    @cached_property
    def flagged_pairs(self) -> DataFrame:
        return RP.flag_known(self.pairs, self.known)

    @cached_property
    def pair_contacts(self) -> DataFrame:
        return RP.load_contact_join(self.pairs, self.contacts)

    @cached_property
    def blocks(self) -> DataFrame:
        return RP.pair_blocks(self.pairs, RP.load_blocks(self.contacts))

    @cached_property
    def with_bodies(self) -> DataFrame:
        return RP.attach_reply_bodies(self.in_scope, RP.reply_bodies(self.blocks))

    @cached_property
    def replies(self) -> DataFrame:
        return RP.reply_all(self.with_bodies)


def inbound_from_mail_files(spark: SparkSession, mail_dir: str, tables_dir: str) -> tuple[Inbound, DataFrame]:
    """The inbound job over exported mail files, and its exceptions (``job``, ``item_key``, ``reason``).

    All mail comes from the files below ``mail_dir``, which are only read;
    folder rules and load pages come from ``tables_dir``.
    """
    scanned = scan_mail_files(spark, mail_dir)
    t = Tables(spark, tables_dir)
    return Inbound(mail_messages(scanned), t.folder_rules, t.panel_words), mail_faults(scanned)


def _inbound(spark: SparkSession, tables_dir: str) -> Inbound:
    return Inbound.from_tables(spark, tables_dir)


def extract_load_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load numbers mentioned in each message's subject and body."""
    messages = Tables(spark, tables_dir).messages.select("message_id", "subject", "body")
    return RP.with_load_ids(distinct_messages(messages)).select("message_id", "load_ids")


def message_load_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope message and load number pairs, flagged known or unknown."""
    return _inbound(spark, tables_dir).flagged_pairs.select("message_id", "mailbox", "load_id", "known")


def load_contact_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipper and consignee contacts for every pair."""
    return _inbound(spark, tables_dir).pair_contacts.select("message_id", "load_id", *RP.CONTACT_LISTS)


def contact_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reply block of every pair."""
    return _inbound(spark, tables_dir).blocks.select("message_id", "load_id", "has_details", "block")


def reply_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text put above each in-scope message's quoted original."""
    return _inbound(spark, tables_dir).with_bodies.select("message_id", "n_loads", "n_unknown", "reply_body")


def reply_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The addressed reply-all of each in-scope message."""
    return _inbound(spark, tables_dir).replies.select(
        "message_id", "mailbox", "to_addrs", "cc_addrs", "subject", "html_body"
    )


def inbound_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reply drafts of the inbound job."""
    return _inbound(spark, tables_dir).replies.drop("received_at")


def inbound_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mailbox: in-scope messages, those naming a load, pairs, unknown pairs."""
    i = _inbound(spark, tables_dir)
    scoped = M.scoped_unread_rows(
        i.messages.select("message_id", "mailbox", "folder_path", "unread"), i.folder_rules, FR.INBOUND
    )
    per_message = scoped.select("message_id", "mailbox").distinct().groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    per_pair = i.flagged_pairs.groupBy("mailbox").agg(
        F.count_distinct("message_id").alias("n_with_loads"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(~F.col("known")).alias("n_unknown"),
    )
    return per_message.join(per_pair, "mailbox", "left").select(
        "mailbox", "n_messages",
        F.coalesce(F.col("n_with_loads"), F.lit(0)).alias("n_with_loads"),
        F.coalesce(F.col("n_pairs"), F.lit(0)).alias("n_pairs"),
        F.coalesce(F.col("n_unknown"), F.lit(0)).alias("n_unknown"),
    )


def unmatched_load_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown load numbers of in-scope mail, with how many messages name each."""
    pairs = _inbound(spark, tables_dir).flagged_pairs
    return pairs.where(~F.col("known")).groupBy("load_id").agg(F.count(F.lit(1)).alias("n_messages"))


def mark_processed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New snapshot in which every message that got a reply draft is read.

    Every unread message of an inbound folder gets a draft, so the broadcast
    folder rules tell which ones are read now.
    """
    t = Tables(spark, tables_dir)
    snapshot = distinct_messages(t.messages.select("message_id", "folder_path", "unread"))
    return M.mark_folders_read(snapshot, t.folder_rules, FR.INBOUND).select("message_id", "unread")


def mark_drafted_read(messages: DataFrame, drafted_ids: DataFrame) -> DataFrame:
    """Distinct messages with ``unread`` cleared for the drafted ones."""
    drafted = drafted_ids.select("message_id", F.lit(True).alias("_drafted")).distinct()
    snapshot = distinct_messages(messages)
    return snapshot.join(drafted, "message_id", "left").withColumn(
        "unread", F.col("unread") & F.col("_drafted").isNull()
    ).drop("_drafted")


def panel_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel text of each load page's shipper and consignee panels."""
    return P.panel_split(Tables(spark, tables_dir).panel_words)


def restrict_charset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel text limited to the recognizer's characters."""
    panels = P.panel_split(Tables(spark, tables_dir).panel_words)
    return panels.select("load_id", "role", TX.restrict_charset(F.col("panel_text")).alias("clean_text"))


def extract_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses of each panel."""
    panels = P.panel_split(Tables(spark, tables_dir).panel_words)
    return panels.select("load_id", "role", TX.extract_emails(F.col("panel_text")).alias("emails"))


def extract_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone numbers of each panel."""
    panels = P.panel_split(Tables(spark, tables_dir).panel_words)
    return panels.select("load_id", "role", TX.extract_phones(F.col("panel_text")).alias("phones"))


def contacts_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, shipper and consignee e-mails and phones."""
    return P.contacts_by_role(Tables(spark, tables_dir).panel_words)
