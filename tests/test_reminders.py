"""The reminder stream on made-up requests and answers, stopped and started between exports."""

from __future__ import annotations

from haulbox.sources.tables import SCHEMAS
from haulbox.streaming.reminders import open_requests, remind_batch, start_reminder_stream

from written_tables import TS

ASKED = "report_id bigint, section_idx int, carrier_name string, load_id string, to_list string, sent_at timestamp_ntz"
H = lambda hour, minute=0: TS(2026, 9, 1, hour, minute)


def _mail(message_id, at, sender, body, exported=None):
    return (message_id, "desk@example.com", ["Inbox"], at, True, sender, [], None, None, body, None, exported or at)


def test_one_reminder_for_each_request_that_is_late(spark, tmp_path):
    to = "Ops@acme.example; b@acme.example"
    asked = [(1, 0, "Acme", load, to, H(8)) for load in ("00001", "00002", "00003")]
    asked += [(2, 0, "Acme", "00001", to, H(9)), (3, 0, "Bolt", "00009", "x@bolt.example", H(20))]
    requests = open_requests(spark.createDataFrame(asked, ASKED))
    exports = [
        [_mail(1, H(8), "ops@acme.example", "00001 sent at the same time"), _mail(2, H(9, 30), " B@ACME.example", "00002")],
        [_mail(3, H(10), "other@x.example", "00003"), _mail(4, H(12), "ops@acme.example", "00003"), _mail(5, H(12), None, "00001")],
        [_mail(6, H(11), "ops@acme.example", "00001", exported=H(12, 1)), _mail(7, H(14), "ops@acme.example", "00001")],
        [_mail(8, H(23), "x@bolt.example", "nothing")],
    ]
    state, seen = str(tmp_path / "state"), []
    for k, rows in enumerate(exports):
        spark.createDataFrame(rows, SCHEMAS["messages"]).coalesce(1).write.parquet(str(tmp_path / "mail" / str(k)))
        start_reminder_stream(spark, str(tmp_path / "mail" / "*"), requests, state, str(tmp_path / "stream")).awaitTermination()
        seen.append(sorted((r.report_id, r.open_load_ids) for r in spark.read.parquet(f"{state}/reminders").collect()))
    # The answer exported a minute late does not help the first request, but the second one.
    assert seen == [[], [], [(1, ["00001"])], [(1, ["00001"])]]
    remind_batch(spark, spark.createDataFrame(exports[2], SCHEMAS["messages"]), requests, state)
    assert spark.read.parquet(f"{state}/reminders").count() == 1
