"""SQL statements of the mailbox upkeep queries (mark-read and purge).

The mark-read statements use today's date and the default cutoff hour, like
the Spark jobs.
"""

from __future__ import annotations

from haulbox.plans.sql_helpers import with_ctes

CUTOFF = "(current_date + INTERVAL 6 HOUR)"

MAILBOX_CTE = f"""
dm AS (SELECT DISTINCT ON (message_id) * FROM messages),
inbound_names AS (SELECT DISTINCT rule AS folder_name FROM folder_rules WHERE job = 'inbound'),
mark_names AS (SELECT DISTINCT rule AS folder_name FROM folder_rules WHERE job = 'mark_read'),
marked AS (
  SELECT dm.*, (dm.unread AND n.folder_name IS NOT NULL AND dm.received_at < {CUTOFF}) AS changed
  FROM dm LEFT JOIN mark_names n ON dm.folder_path = ['Inbox', n.folder_name]
),
rules AS (
  SELECT rule_id, rule,
         CASE WHEN NOT contains(rule, '*') THEN 'path'
              WHEN suffix(rule, '/*') AND NOT contains(substr(rule, 1, length(rule) - 2), '*') THEN 'children'
              ELSE 'invalid' END AS kind
  FROM folder_rules WHERE job = 'purge'
),
purge_rules AS (
  SELECT rule_id, rule, kind,
         CASE kind WHEN 'path' THEN string_split(rule, '/')
                   WHEN 'children' THEN string_split(substr(rule, 1, length(rule) - 2), '/') END AS segments
  FROM rules
),
matches AS (
  SELECT dm.message_id, r.rule_id, r.kind FROM dm JOIN purge_rules r
    ON (r.kind = 'path' AND dm.folder_path = r.segments)
    OR (r.kind = 'children' AND len(dm.folder_path) = len(r.segments) + 1
        AND dm.folder_path[1:len(r.segments)] = r.segments)
),
first_match AS (SELECT message_id, min(rule_id) AS rule_id FROM matches GROUP BY message_id),
in_scope AS (
  SELECT dm.* FROM dm JOIN inbound_names n ON dm.folder_path = ['Inbox', n.folder_name] WHERE dm.unread
)
"""

MESSAGE_SCAN_SQL = "SELECT DISTINCT ON (message_id) * FROM messages"

UNREAD_FILTER_SQL = "SELECT DISTINCT message_id, mailbox, folder_path FROM messages WHERE unread"

CUTOFF_FILTER_SQL = f"SELECT DISTINCT message_id, received_at FROM messages WHERE received_at < {CUTOFF}"

FOLDER_ALLOWLIST_SQL = with_ctes(MAILBOX_CTE) + """
SELECT dm.message_id, dm.mailbox, n.folder_name FROM dm JOIN inbound_names n ON dm.folder_path = ['Inbox', n.folder_name]
"""

UNREAD_UNION_SQL = with_ctes(MAILBOX_CTE) + "SELECT message_id, mailbox, folder_path, received_at FROM in_scope"

MARK_READ_BEFORE_CUTOFF_SQL = with_ctes(MAILBOX_CTE) + """
SELECT message_id, mailbox, folder_path, unread AND NOT changed AS unread, changed FROM marked
"""

MARKED_COUNTS_SQL = with_ctes(MAILBOX_CTE) + """
, existing AS (
  SELECT DISTINCT f.mailbox, n.folder_name FROM folders f JOIN mark_names n ON f.folder_path = ['Inbox', n.folder_name]
),
counts AS (
  SELECT m.mailbox, n.folder_name, count(*) AS n_marked
  FROM marked m JOIN mark_names n ON m.folder_path = ['Inbox', n.folder_name]
  WHERE m.changed GROUP BY 1, 2
)
SELECT e.mailbox, e.folder_name, coalesce(c.n_marked, 0) AS n_marked
FROM existing e LEFT JOIN counts c USING (mailbox, folder_name)
"""

UNREAD_COUNTS_SQL = with_ctes(MAILBOX_CTE) + """
, existing AS (
  SELECT DISTINCT f.mailbox, n.folder_name FROM folders f JOIN inbound_names n ON f.folder_path = ['Inbox', n.folder_name]
),
counts AS (
  SELECT mailbox, n.folder_name, count(*) AS n_unread
  FROM in_scope JOIN inbound_names n ON in_scope.folder_path = ['Inbox', n.folder_name]
  GROUP BY 1, 2
)
SELECT e.mailbox, e.folder_name, coalesce(c.n_unread, 0) AS n_unread
FROM existing e LEFT JOIN counts c USING (mailbox, folder_name)
"""

MISSING_FOLDERS_SQL = with_ctes(MAILBOX_CTE) + """
, targets AS (
  SELECT rule_id, job, rule, ['Inbox', rule] AS target FROM folder_rules WHERE job IN ('mark_read', 'inbound')
  UNION ALL
  SELECT rule_id, 'purge' AS job, rule, segments AS target FROM purge_rules WHERE kind <> 'invalid'
),
mailboxes AS (SELECT DISTINCT mailbox FROM folders)
SELECT b.mailbox, t.rule_id, t.job, t.rule, 'missing_folder' AS reason
FROM mailboxes b, targets t
WHERE NOT EXISTS (SELECT 1 FROM folders f WHERE f.mailbox = b.mailbox AND f.folder_path = t.target)
"""

PURGE_RULE_VALIDATION_SQL = with_ctes(MAILBOX_CTE) + "SELECT rule_id, rule, kind, segments FROM purge_rules"

FOLDER_PATH_MATCH_SQL = with_ctes(MAILBOX_CTE) + "SELECT message_id, rule_id FROM matches WHERE kind = 'path'"

FOLDER_WILDCARD_MATCH_SQL = with_ctes(MAILBOX_CTE) + "SELECT message_id, rule_id FROM matches WHERE kind = 'children'"

PURGE_AUDIT_SQL = with_ctes(MAILBOX_CTE) + """
SELECT dm.message_id, dm.mailbox, dm.folder_path, f.rule_id FROM dm JOIN first_match f USING (message_id)
"""

PURGE_FOLDERS_SQL = with_ctes(MAILBOX_CTE) + """
SELECT message_id, mailbox, folder_path, unread FROM dm
WHERE message_id NOT IN (SELECT message_id FROM first_match)
"""

PURGED_COUNTS_SQL = with_ctes(MAILBOX_CTE) + """
SELECT dm.mailbox, f.rule_id, count(*) AS n_purged FROM dm JOIN first_match f USING (message_id) GROUP BY 1, 2
"""

MAILBOX_UPKEEP_SQL = with_ctes(MAILBOX_CTE) + """
SELECT message_id, mailbox, folder_path, unread AND NOT changed AS unread FROM marked
WHERE message_id NOT IN (SELECT message_id FROM first_match)
"""

EXPORT_LAG_SQL = """
SELECT mailbox, count(*) AS n_messages,
       count(*) FILTER (WHERE lag_seconds > 24 * 3600) AS n_late,
       max(lag_seconds) AS max_lag_seconds
FROM (
  SELECT mailbox, CAST(trunc((epoch_us(exported_at) - epoch_us(received_at)) / 1000000) AS BIGINT) AS lag_seconds
  FROM (SELECT DISTINCT ON (message_id) * FROM messages)
)
GROUP BY mailbox
"""
