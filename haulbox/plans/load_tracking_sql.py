"""SQL statements of the load tracking queries."""

from __future__ import annotations

from haulbox.plans import inbound_sql
from haulbox.plans.follow_up_sql import ASKED_CTE
from haulbox.plans.outbound_sql import DIRECTORY_CTE, ROUTING_CTE
from haulbox.plans.sql_helpers import with_ctes

NAMED_CTE = f"""
ids AS ({inbound_sql.EXTRACT_LOAD_IDS_SQL}),
named AS (
  SELECT DISTINCT message_id, received_at, mailbox, sender, i.load_id
  FROM messages JOIN (SELECT message_id, unnest(load_ids) AS load_id FROM ids) i USING (message_id)
)
"""

STATUS_WHEN_MAILED_SQL = with_ctes(
    ROUTING_CTE,
    NAMED_CTE,
    """
listed AS (
  SELECT load_id, report_id, any_value(run_at) AS run_at,
         coalesce(list_sort(list(DISTINCT status) FILTER (status IS NOT NULL)), []) AS statuses
  FROM srows GROUP BY load_id, report_id
)
""",
) + """
SELECT n.message_id, n.load_id, l.report_id, l.run_at AS reported_at, coalesce(l.statuses, []) AS statuses
FROM named n LEFT JOIN listed l ON l.load_id = n.load_id AND l.run_at <= n.received_at
QUALIFY row_number() OVER (PARTITION BY n.message_id, n.load_id ORDER BY l.run_at DESC NULLS LAST, l.report_id DESC) = 1
"""

MAIL_BURSTS_SQL = with_ctes(
    NAMED_CTE,
    """
about AS (SELECT * FROM named WHERE load_id IN (SELECT load_id FROM panel_words)),
spaced AS (
  SELECT *, coalesce(received_at > lag(received_at) OVER w + INTERVAL 24 HOUR, true) AS new
  FROM about WINDOW w AS (PARTITION BY load_id ORDER BY received_at, message_id)
),
numbered AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY load_id ORDER BY received_at, message_id) AS burst FROM spaced)
""",
) + """
SELECT load_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS n_messages,
       count(DISTINCT mailbox) AS n_mailboxes
FROM numbered GROUP BY load_id, burst HAVING count(*) >= 3
"""

DOCK_CONGESTION_SQL = with_ctes(
    ROUTING_CTE,
    """
last AS (SELECT load_id, arg_max(report_id, row(run_at, report_id)) AS report_id FROM srows GROUP BY load_id),
moving AS (
  SELECT dest_name, load_id, pickup_at, delivery_due FROM srows JOIN last USING (load_id, report_id)
  WHERE dest_name IS NOT NULL AND pickup_at < delivery_due
),
moments AS (
  SELECT dest_name, pickup_at AS moment FROM moving UNION SELECT dest_name, delivery_due FROM moving
),
counted AS (
  SELECT m.dest_name, m.moment, count(DISTINCT v.load_id) AS n
  FROM moments m LEFT JOIN moving v ON v.dest_name = m.dest_name AND v.pickup_at <= m.moment AND v.delivery_due > m.moment
  GROUP BY m.dest_name, m.moment
),
peaks AS (SELECT dest_name, max(n) AS peak_loads, arg_min(moment, row(-n, moment)) AS peak_from FROM counted GROUP BY dest_name)
""",
) + """
SELECT dest_name, peak_loads, peak_from, min(moment) AS peak_until
FROM peaks JOIN counted c USING (dest_name) WHERE c.moment > peak_from AND c.n < peak_loads GROUP BY ALL
"""

LOAD_HISTORY_SQL = with_ctes(
    ROUTING_CTE,
    DIRECTORY_CTE,
    ASKED_CTE,
    NAMED_CTE,
    """
loads AS (SELECT load_id FROM panel_words UNION SELECT load_id FROM srows),
events AS (
  SELECT DISTINCT load_id, run_at AS happened_at, 'reported' AS kind, CAST(report_id AS VARCHAR) AS ref, mailbox AS party FROM srows
  UNION ALL
  SELECT load_id, sent_at, 'requested', report_id || '/' || section_idx || '/' || carrier_name, carrier_name FROM asked
  UNION ALL
  SELECT load_id, received_at, 'mailed', CAST(message_id AS VARCHAR), sender FROM named WHERE load_id IN (SELECT load_id FROM loads)
)
""",
) + """
SELECT load_id, row_number() OVER (PARTITION BY load_id ORDER BY happened_at, kind, ref) AS seq, happened_at, kind, ref, party
FROM events
"""
