"""Load pages: positioned words split into shipper and consignee panels.

A load page shows the shipper, consignee and carrier panels side by side in
thirds of the page width.  A word belongs to the panel its left edge falls
in; words of the carrier third are ignored.  Panel text is the panel's words
in line order, then left to right, joined by single spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbox.functions.text import extract_emails, extract_phones

SHIPPER = "shipper"
CONSIGNEE = "consignee"


def panel_role(page_width, x) -> F.Column:
    """``shipper`` for the first third, ``consignee`` for the second, else NULL."""
    t1 = F.floor(page_width / F.lit(3))
    t2 = F.floor(page_width * F.lit(2) / F.lit(3))
    return F.when((x >= 0) & (x < t1), F.lit(SHIPPER)).when((x >= t1) & (x < t2), F.lit(CONSIGNEE))


def _text(words) -> F.Column:
    return F.array_join(F.transform(F.array_sort(words), lambda w: w["word"]), " ")


def panel_split(panel_words: DataFrame) -> DataFrame:
    """``(load_id, role, panel_text, n_words)`` for every panel with a word."""
    roled = panel_words.withColumn("role", panel_role(F.col("page_width"), F.col("x"))).where(
        F.col("role").isNotNull()
    )
    return roled.groupBy("load_id", "role").agg(
        _text(F.collect_list(F.struct("line_no", "x", "word"))).alias("panel_text"),
        F.count(F.lit(1)).alias("n_words"),
    )


def contacts_by_role(panel_words: DataFrame) -> DataFrame:
    """Per load: the shipper's and consignee's e-mails and phones.

    One aggregation keyed by ``load_id`` alone builds both panels, so the
    result stays hash-partitioned by ``load_id`` for the join with the
    message side.  Loads whose words all fall outside both panels get empty
    lists.
    """
    role = panel_role(F.col("page_width"), F.col("x"))
    word = F.struct("line_no", "x", "word")
    per_load = panel_words.groupBy("load_id").agg(
        _text(F.collect_list(F.when(role == SHIPPER, word))).alias("shipper_text"),
        _text(F.collect_list(F.when(role == CONSIGNEE, word))).alias("consignee_text"),
    )
    return per_load.select(
        "load_id",
        extract_emails(F.col("shipper_text")).alias("shipper_emails"),
        extract_phones(F.col("shipper_text")).alias("shipper_phones"),
        extract_emails(F.col("consignee_text")).alias("consignee_emails"),
        extract_phones(F.col("consignee_text")).alias("consignee_phones"),
    )


def known_loads(panel_words: DataFrame) -> DataFrame:
    """Distinct load numbers the load system has a page for."""
    return panel_words.select("load_id").distinct()
