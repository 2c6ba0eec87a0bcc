"""Inbound replies: load numbers in unread mail, contact blocks, reply-all drafts.

The message side is exploded into one row per message and load number and
joined with the per-load contacts on ``load_id``; the blocks are gathered
back per message and the reply is addressed from the message row itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbox.functions.joins import salted_left_join
from haulbox.functions.text import ascii_lower, empty_strings, extract_load_ids, list_literal

CONTACT_LISTS = ["shipper_emails", "shipper_phones", "consignee_emails", "consignee_phones"]


def with_load_ids(messages: DataFrame, sep: str = "") -> DataFrame:
    """Attach ``load_ids``: distinct load numbers of subject and body, sorted."""
    return messages.withColumn("load_ids", extract_load_ids(F.col("subject"), F.col("body"), sep))


def message_load_pairs(in_scope: DataFrame) -> DataFrame:
    """One row per in-scope message and load number it mentions."""
    return with_load_ids(in_scope).select("message_id", "mailbox", F.explode("load_ids").alias("load_id"))


def flag_known(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``known``: whether the load system has a page for the load."""
    k = known.select("load_id", F.lit(True).alias("_known"))
    joined = salted_left_join(pairs, k, "load_id", "message_id")
    return joined.withColumn("known", F.col("_known").isNotNull()).drop("_known")


def load_contact_join(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Pairs with the four contact lists of their load; unknown loads get empty lists.

    Adds ``known``.  A load number named by very many messages (a postal
    code) is salted, so its pairs are joined by many tasks.
    """
    joined = salted_left_join(pairs, contacts.withColumn("_known", F.lit(True)), "load_id", "message_id")
    return joined.select(
        *[c for c in pairs.columns],
        F.col("_known").isNotNull().alias("known"),
        *[F.coalesce(F.col(c), empty_strings()).alias(c) for c in CONTACT_LISTS],
    )


def no_details_block(load_id) -> F.Column:
    """The one-line block of a load number with no contact details (or no page)."""
    return F.concat(F.lit("<pre> "), load_id, F.lit(": no details found <br></pre>"))


def contact_block(load_id, shipper_emails, shipper_phones, consignee_emails, consignee_phones) -> F.Column:
    """The reply text block of one load number."""
    lists = [shipper_emails, shipper_phones, consignee_emails, consignee_phones]
    has_details = sum((F.size(x) for x in lists[1:]), F.size(lists[0])) > 0
    details = F.concat(
        F.lit("<pre>Number: "), load_id,
        F.lit("\nPickup (shipper)\n- emails: "), list_literal(shipper_emails),
        F.lit("\n- phones: "), list_literal(shipper_phones),
        F.lit("\nDelivery (consignee)\n- emails: "), list_literal(consignee_emails),
        F.lit("\n- phones: "), list_literal(consignee_phones),
        F.lit("</pre>"),
    )
    return F.when(has_details, details).otherwise(no_details_block(load_id))


def has_details() -> F.Column:
    return (F.size("shipper_emails") + F.size("shipper_phones") + F.size("consignee_emails") + F.size("consignee_phones")) > 0


def load_blocks(contacts: DataFrame) -> DataFrame:
    """One block per known load, built once however many messages name the load."""
    return contacts.select(
        "load_id",
        has_details().alias("has_details"),
        contact_block(*[F.col(c) for c in ["load_id", *CONTACT_LISTS]]).alias("block"),
    )


def pair_blocks(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pairs with their load's block; a load without a page gets the one-line block.

    Adds ``known``, ``has_details`` and ``block``.  Only the finished block
    travels through the join.  A load number named by very many messages (a
    postal code) is salted, so its pairs are joined by many tasks.
    """
    joined = salted_left_join(pairs, blocks.withColumn("_known", F.lit(True)), "load_id", "message_id")
    return joined.select(
        *pairs.columns,
        F.col("_known").isNotNull().alias("known"),
        F.coalesce(F.col("has_details"), F.lit(False)).alias("has_details"),
        F.coalesce(F.col("block"), no_details_block(F.col("load_id"))).alias("block"),
    )


def reply_bodies(blocks: DataFrame) -> DataFrame:
    """Per message: its blocks in load-number order, and load counts."""
    return blocks.groupBy("message_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("load_id", "block"))), lambda b: b["block"]), ""
        ).alias("reply_body"),
        F.count(F.lit(1)).cast("int").alias("n_loads"),
        F.count_if(~F.col("known")).cast("int").alias("n_unknown"),
    )


def attach_reply_bodies(in_scope: DataFrame, bodies: DataFrame) -> DataFrame:
    """Every in-scope message with its reply body ('' and zero counts when it names no load)."""
    return in_scope.join(bodies, "message_id", "left").select(
        *in_scope.columns,
        F.coalesce(F.col("reply_body"), F.lit("")).alias("reply_body"),
        F.coalesce(F.col("n_loads"), F.lit(0)).alias("n_loads"),
        F.coalesce(F.col("n_unknown"), F.lit(0)).alias("n_unknown"),
    )


def _without_self(addrs, mailbox) -> F.Column:
    me = ascii_lower(mailbox)
    return F.array_distinct(F.filter(addrs, lambda a: ~F.equal_null(ascii_lower(a), me)))


def reply_subject(subject) -> F.Column:
    s = F.coalesce(subject, F.lit(""))
    return F.when(ascii_lower(F.substring(s, 1, 3)) == "re:", s).otherwise(F.concat(F.lit("RE: "), s))


def reply_all(messages_with_bodies: DataFrame) -> DataFrame:
    """Address a reply-all and put the reply body above the quoted original."""
    m = messages_with_bodies
    sender = F.when(F.col("sender").isNotNull(), F.array(F.col("sender"))).otherwise(empty_strings())
    return m.select(
        "message_id",
        "mailbox",
        _without_self(F.concat(sender, F.coalesce(F.col("to_addrs"), empty_strings())), F.col("mailbox")).alias("to_addrs"),
        _without_self(F.coalesce(F.col("cc_addrs"), empty_strings()), F.col("mailbox")).alias("cc_addrs"),
        reply_subject(F.col("subject")).alias("subject"),
        F.concat(F.col("reply_body"), F.coalesce(F.col("html_body"), F.lit(""))).alias("html_body"),
        "n_loads",
        "n_unknown",
        "received_at",
    )
