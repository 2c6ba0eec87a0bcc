"""The inbound job on a small hand-built mailbox and load pages."""

from __future__ import annotations

import pytest

from haulbox.plans import inbound

from written_tables import TS, write_tables

# All rows below are made up for the test; addresses use reserved example domains.
BOX = "dispatch@example.com"
T0 = TS(2026, 9, 10, 8, 0, 0)


def _msg(mid, subject, body, path=("Inbox", "Tracking"), unread=True, sender="Shipper@Example.org",
         to=(BOX, "team@example.com"), cc=None, html="<p>original</p>"):
    return (mid, BOX, list(path), T0, unread, sender, list(to), None if cc is None else list(cc),
            subject, body, html, T0)


MESSAGES = [
    _msg(1, "Load 0012345", " and 77777", cc=["DISPATCH@example.COM", "x@example.com", "x@example.com"]),
    _msg(2, "re: status", "no numbers here", sender=None),
    _msg(3, "Re: Load 55555", " 0012345", to=["team@example.com", "team@example.com", "Dispatch@Example.com"]),
    _msg(4, None, None),
    _msg(5, "Load 0012345", "", unread=False),
    _msg(6, "Load 0012345", "", path=("Inbox", "Tracking", "Sub")),
    _msg(1, "Load 0012345", " and 77777", cc=["DISPATCH@example.COM", "x@example.com", "x@example.com"]),
]

W = 900  # page width: thirds start at 300 and 600


def _words(load_id, line, x, word):
    return (load_id, W, line, x, word)


PANEL_WORDS = [
    _words("0012345", 0, 0, "Shipper"),
    _words("0012345", 1, 0, "ship(at)example.com"),
    _words("0012345", 1, 150, "ship@example.com"),
    _words("0012345", 2, 0, "Tel"),
    _words("0012345", 2, 40, "202-555-0143"),
    _words("0012345", 0, 300, "Consignee"),
    _words("0012345", 1, 300, "no"),
    _words("0012345", 1, 330, "contact"),
    _words("0012345", 0, 600, "carrier@example.com"),
    _words("55555", 0, 650, "carrier-only@example.com"),
]

RULES = [(1, "inbound", "Tracking"), (2, "inbound", "Tracking"), (3, "inbound", "Gone")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("inbound"), messages=MESSAGES, folder_rules=RULES,
                        panel_words=PANEL_WORDS)


def _rows(df, key="message_id"):
    return {r[key]: r for r in df.collect()}


def test_one_draft_per_in_scope_message(spark, folder):
    replies = _rows(inbound.inbound_replies(spark, folder))
    assert set(replies) == {1, 2, 3, 4}


def test_addressing_and_subject(spark, folder):
    replies = _rows(inbound.inbound_replies(spark, folder))
    one = replies[1]
    assert one.to_addrs == ["Shipper@Example.org", "team@example.com"]
    assert one.cc_addrs == ["x@example.com"]
    assert one.subject == "RE: Load 0012345"
    assert replies[2].to_addrs == ["team@example.com"] and replies[2].subject == "re: status"
    assert replies[3].to_addrs == ["Shipper@Example.org", "team@example.com"]
    assert replies[3].subject == "Re: Load 55555"
    assert replies[4].subject == "RE: " and replies[4].html_body == "<p>original</p>"


def test_reply_body_lists_blocks_in_load_order(spark, folder):
    bodies = _rows(inbound.reply_body(spark, folder))
    one = bodies[1]
    assert (one.n_loads, one.n_unknown) == (2, 1)
    first, second = one.reply_body.split("</pre>")[:2]
    assert "Number: 0012345" in first
    assert "emails: ['ship@example.com']" in first
    assert "phones: [' 202-555-0143']" in first
    assert "emails: []" in first
    assert second.lstrip("\n").startswith("<pre> 77777: no details found <br>")
    assert bodies[2].reply_body == "" and bodies[2].n_loads == 0
    # 55555 is known, but its page only has words in the carrier third: short block.
    assert bodies[3].reply_body.startswith("<pre>Number: 0012345")
    assert "<pre> 55555: no details found <br></pre>" in bodies[3].reply_body


def test_contact_blocks(spark, folder):
    blocks = {(r.message_id, r.load_id): r for r in inbound.contact_block(spark, folder).collect()}
    assert blocks[(3, "55555")].has_details is False
    assert blocks[(3, "55555")].block == "<pre> 55555: no details found <br></pre>"
    assert blocks[(1, "0012345")].has_details is True


def test_panels_split_by_thirds(spark, folder):
    panels = {(r.load_id, r.role): r for r in inbound.panel_split(spark, folder).collect()}
    assert panels[("0012345", "shipper")].panel_text == "Shipper ship(at)example.com ship@example.com Tel 202-555-0143"
    assert panels[("0012345", "consignee")].panel_text == "Consignee no contact"
    assert ("55555", "shipper") not in panels and ("55555", "consignee") not in panels
    contacts = _rows(inbound.contacts_by_role(spark, folder), "load_id")
    assert contacts["55555"].shipper_emails == [] and contacts["55555"].consignee_phones == []


def test_unknown_numbers_and_summary(spark, folder):
    unknown = {r.load_id: r.n_messages for r in inbound.unmatched_load_numbers(spark, folder).collect()}
    assert unknown == {"77777": 1}
    summary = inbound.inbound_summary(spark, folder).first()
    assert (summary.n_messages, summary.n_with_loads, summary.n_pairs, summary.n_unknown) == (4, 2, 4, 1)


def test_drafted_mail_is_marked_read(spark, folder):
    snapshot = {r.message_id: r.unread for r in inbound.mark_processed_read(spark, folder).collect()}
    assert snapshot == {1: False, 2: False, 3: False, 4: False, 5: False, 6: True}


def test_replies_do_not_depend_on_the_split(spark, data_root, tmp_path):
    """Replies over two halves of the export (copies of a message may land in both), combined,
    equal the replies over the whole."""
    import os

    from pyspark.sql import functions as F

    from haulbox.sources.tables import read_table

    tables = os.path.join(data_root, "sf0.001")
    messages = read_table(spark, tables, "messages")
    split = str(tmp_path / "split")
    messages.withColumn("_half", F.pmod(F.monotonically_increasing_id(), F.lit(2))).write.partitionBy(
        "_half"
    ).parquet(split)
    rules = read_table(spark, tables, "folder_rules")
    words = read_table(spark, tables, "panel_words")
    halves = [spark.read.parquet(f"{split}/_half={k}") for k in (0, 1)]
    parts = [inbound.Inbound(h, rules, words).replies for h in halves]
    combined = sorted(set(map(repr, parts[0].collect())) | set(map(repr, parts[1].collect())))
    whole = sorted(map(repr, inbound.Inbound(messages, rules, words).replies.collect()))
    assert combined == whole


def test_salted_join_equals_plain_join(spark):
    """No key salted (share 1), some or all: the same rows as a plain left join."""
    from haulbox.functions.joins import salted_left_join

    big = spark.createDataFrame(
        [(i, f"k{i % 3}" if i % 7 else None) for i in range(300)] + [(1000 + i, "hot") for i in range(500)],
        "id long, key string",
    )
    small = spark.createDataFrame([("k0", "a"), ("k1", "b"), ("hot", "h"), ("unused", "u")], "key string, v string")
    plain = sorted(map(tuple, big.join(small, "key", "left").select("id", "key", "v").collect()))
    for share in (1, 3, 10_000):
        salted = salted_left_join(big, small, "key", "id", hot_share=share)
        assert sorted(map(tuple, salted.select("id", "key", "v").collect())) == plain
        assert salted.count() == big.count()
