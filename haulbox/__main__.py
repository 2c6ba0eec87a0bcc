"""Run one job from the command line.

    python -m haulbox outbound  --tables DIR --outbox DIR --out DIR
    python -m haulbox workbooks --tables DIR --outbox DIR --out DIR \\
        --reports DIR --carriers FILE --destinations FILE --runs FILE
    python -m haulbox inbound   --tables DIR --outbox DIR --out DIR
    python -m haulbox mail      --tables DIR --outbox DIR --out DIR --mail DIR
    python -m haulbox mark-read --tables DIR --out DIR --date 2026-09-15 --hour 6
    python -m haulbox purge     --tables DIR --out DIR
    python -m haulbox upkeep    --tables DIR --out DIR --date 2026-09-15 --hour 6
    python -m haulbox replies   --tables DIR --source GLOB --outbox DIR --checkpoint DIR

On a cluster, ship the package with ``--py-files`` and submit this file:
``spark-submit --py-files haulbox.zip haulbox/__main__.py outbound ...``.
The session comes from the submitting environment; on a cluster,
``spark.checkpoint.dir`` must name a shared folder.  Each job prints the
paths it wrote as JSON.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from haulbox.plans import runs, upkeep
from haulbox.session import SESSION_DEFAULTS


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("haulbox")
    spark = builder.getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="haulbox")
    jobs = ["outbound", "workbooks", "inbound", "mail", "mark-read", "purge", "upkeep", "replies"]
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--tables", required=True, help="folder of the exported tables")
    parser.add_argument("--out", help="fresh folder for snapshots, counts and exceptions")
    parser.add_argument("--outbox", help="outbox table folder")
    parser.add_argument("--date", type=dt.date.fromisoformat, help="run date (default: today)")
    parser.add_argument("--hour", type=int, default=6, help="cutoff hour, 0 to 23")
    parser.add_argument("--source", help="message exports to stream, a folder or glob")
    parser.add_argument("--checkpoint", help="stream checkpoint folder")
    parser.add_argument("--reports", help="folder of load-report workbooks")
    parser.add_argument("--carriers", help="carrier directory workbook")
    parser.add_argument("--destinations", help="destination directory workbook")
    parser.add_argument("--runs", help="CSV file of report_id, mailbox and run_at")
    parser.add_argument("--mail", help="folder of exported mail files (mbox)")
    args = parser.parse_args(argv)

    spark = _session()
    if args.job == "outbound":
        paths = runs.run_outbound(spark, args.tables, args.outbox, args.out)
    elif args.job == "workbooks":
        paths = runs.run_workbook_outbound(
            spark, args.reports, args.carriers, args.destinations, args.runs, args.tables, args.outbox, args.out
        )
    elif args.job == "inbound":
        paths = runs.run_inbound(spark, args.tables, args.outbox, args.out)
    elif args.job == "mail":
        paths = runs.run_mail_inbound(spark, args.mail, args.tables, args.outbox, args.out)
    elif args.job == "mark-read":
        paths = runs.run_mark_read(spark, args.tables, args.out, args.date, args.hour)
    elif args.job == "purge":
        paths = runs.run_purge(spark, args.tables, args.out)
    elif args.job == "upkeep":
        paths = upkeep.run_mailbox_upkeep(spark, args.tables, args.out, args.date, args.hour)
    else:
        from haulbox.sources.tables import read_table
        from haulbox.streaming.replies import start_reply_stream

        panel_words = read_table(spark, args.tables, "panel_words")
        query = start_reply_stream(
            spark, args.source, read_table(spark, args.tables, "folder_rules"), panel_words,
            args.outbox, args.checkpoint,
        )
        query.awaitTermination()
        paths = {"outbox": args.outbox, "checkpoint": args.checkpoint}
    print(json.dumps(paths))
    return paths


if __name__ == "__main__":
    main()
