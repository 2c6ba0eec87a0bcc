"""SQL statements of the follow-up queries."""

from __future__ import annotations

from haulbox.plans import inbound_sql
from haulbox.plans.outbound_sql import DIRECTORY_CTE, GROUPS_CTE, ROUTING_CTE
from haulbox.plans.sql_helpers import ascii_lower_sql, strip_sql, with_ctes

LOAD_MAIL_CTE = f"""
named AS ({inbound_sql.EXTRACT_LOAD_IDS_SQL}),
mail AS (
  SELECT DISTINCT message_id, received_at, nullif({ascii_lower_sql(strip_sql('sender'))}, '') AS address, n.load_id
  FROM messages JOIN (SELECT message_id, unnest(load_ids) AS load_id FROM named) n USING (message_id)
)
"""

ASKED_CTE = f"""
asked AS (
  SELECT DISTINCT report_id, section_idx, carrier_name, load_id,
         date_trunc('minute', run_at + INTERVAL 3 HOUR)::TIMESTAMP AS sent_at,
         list_transform(string_split(to_list, ';'), lambda a: {ascii_lower_sql(strip_sql('a'))}) AS addresses
  FROM crows JOIN carriers USING (carrier_name) WHERE template_key IN (SELECT template_key FROM templates)
)
"""

REQUEST_FOLLOW_UP_SQL = with_ctes(ROUTING_CTE, DIRECTORY_CTE, LOAD_MAIL_CTE, ASKED_CTE) + """
SELECT report_id, section_idx, carrier_name, a.load_id, sent_at, count(message_id) AS n_later,
       min(received_at) AS first_later_at, coalesce(bool_or(list_contains(addresses, address)), false) AS answered
FROM asked a LEFT JOIN mail m ON m.load_id = a.load_id AND received_at > sent_at
GROUP BY ALL
"""

CONTACT_SUGGESTIONS_SQL = with_ctes(
    ROUTING_CTE,
    DIRECTORY_CTE,
    GROUPS_CTE,
    LOAD_MAIL_CTE,
    """
loads AS (
  SELECT DISTINCT carrier_name, load_id FROM crows JOIN nocontact_groups USING (report_id, section_idx, carrier_name)
)
""",
) + f"""
SELECT DISTINCT l.carrier_name, 'directory' AS source, to_list AS address, CAST(NULL AS BIGINT) AS n_loads
FROM loads l JOIN carriers c ON {ascii_lower_sql('c.carrier_name')} = {ascii_lower_sql(strip_sql('l.carrier_name'))}
UNION ALL
SELECT carrier_name, 'mail', address, count(DISTINCT load_id)
FROM loads JOIN mail USING (load_id) WHERE address IS NOT NULL GROUP BY carrier_name, address
"""

LOAD_STATUS_SINCE_SQL = with_ctes(
    ROUTING_CTE,
    """
listed AS (
  SELECT load_id, report_id, any_value(run_at) AS run_at,
         coalesce(list_sort(list(DISTINCT status) FILTER (status IS NOT NULL)), []) AS statuses
  FROM srows GROUP BY load_id, report_id
),
compared AS (
  SELECT *, statuses <> first_value(statuses) OVER latest_first AS differs
  FROM listed WINDOW latest_first AS (PARTITION BY load_id ORDER BY run_at DESC, report_id DESC)
),
series AS (
  SELECT *, count(*) FILTER (differs) OVER (PARTITION BY load_id ORDER BY run_at DESC, report_id DESC) AS changes
  FROM compared
)
""",
) + """
SELECT load_id, any_value(statuses) AS statuses, count(*) AS n_reports, min(run_at) AS since, max(run_at) AS last_at
FROM series WHERE changes = 0 GROUP BY load_id
"""
