"""SQL statements of the outbound job's queries, one per query, over views named after the tables."""

from __future__ import annotations

from haulbox.plans.sql_helpers import (
    CELL_TEXTS,
    HEADERS,
    TABLE_HEAD,
    escape_sql,
    strip_sql,
    with_ctes,
)

# Sheet routing and the rows of used sheets.
ROUTING_CTE = """
sheets AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY report_id) AS INTEGER) AS n_sheets FROM report_sheets
),
routing AS (
  SELECT report_id, sheet_idx,
         CAST(CASE WHEN n_sheets = 4 AND sheet_idx = 1 THEN 0 ELSE sheet_idx END AS INTEGER) AS section_idx,
         CASE WHEN (n_sheets = 3 AND sheet_idx = 0) OR (n_sheets = 4 AND sheet_idx <= 1)
              THEN 'overnight_update' ELSE 'hot_loads' END AS template_key,
         n_sheets, mailbox, run_at
  FROM sheets WHERE sheet_idx < 4
),
srows AS (
  SELECT r.*, g.section_idx, g.template_key, g.mailbox, g.run_at
  FROM report_rows r JOIN routing g USING (report_id, sheet_idx)
),
crows AS (SELECT * FROM srows WHERE carrier_name IS NOT NULL)
"""

# Both directories, normalized, and their last-row-wins entries.
DIRECTORY_CTE = f"""
norm AS (
  SELECT 'carrier' AS directory, row_idx, {strip_sql('carrier')} AS key,
         nullif({strip_sql('contacts')}, '') AS value
  FROM carrier_contacts
  UNION ALL
  SELECT 'dest' AS directory, row_idx, {strip_sql('dest_name')} AS key,
         nullif({strip_sql('email_group')}, '') AS value
  FROM dest_groups
),
last_rows AS (
  SELECT directory, key, arg_max_null(value, row_idx) AS value, max(row_idx) AS row_idx
  FROM norm GROUP BY directory, key
),
entries AS (SELECT * FROM last_rows WHERE value IS NOT NULL),
carriers AS (SELECT key AS carrier_name, value AS to_list FROM entries WHERE directory = 'carrier'),
dests AS (SELECT key AS dest_name, value AS email_group FROM entries WHERE directory = 'dest')
"""

GROUPS_CTE = """
groups AS (
  SELECT report_id, section_idx, carrier_name, any_value(template_key) AS template_key,
         count(*) AS n_rows
  FROM crows GROUP BY report_id, section_idx, carrier_name
),
contact_groups AS (SELECT g.*, c.to_list FROM groups g JOIN carriers c USING (carrier_name)),
nocontact_groups AS (
  SELECT g.* FROM groups g WHERE NOT EXISTS (SELECT 1 FROM carriers c WHERE c.carrier_name = g.carrier_name)
)
"""

TABLES_CTE = f"""
cell_rows AS (
  SELECT c.*, [{', '.join(escape_sql(x) for x in CELL_TEXTS)}] AS cells FROM crows c
),
group_tables AS (
  SELECT report_id, section_idx, carrier_name,
         flatten(list(cells ORDER BY sheet_idx, row_idx)) AS cells,
         string_agg('<tr>' || array_to_string(list_transform(cells, lambda c: '<td>' || c || '</td>'), '') || '</tr>', ''
                    ORDER BY sheet_idx, row_idx) AS table_rows
  FROM cell_rows GROUP BY report_id, section_idx, carrier_name
)
"""

SIGNATURE_CTE = r"""
senders AS (SELECT DISTINCT mailbox FROM report_sheets),
sigs AS (
  SELECT mailbox, min(file_path) AS signature_file, arg_min_null(content, file_path) AS signature_html
  FROM signature_files WHERE NOT contains(file_path, '/') AND suffix(file_path, '.htm')
  GROUP BY mailbox
),
images AS (
  SELECT mailbox, regexp_extract(file_path, '^([^/]*)_files/', 1) AS signature_name, min(file_path) AS image_path
  FROM signature_files WHERE regexp_matches(file_path, '^[^/]*_files/[^/]*\.(png|jpg|jpeg)$')
  GROUP BY 1, 2
),
signature AS (
  SELECT s.mailbox, g.signature_file, g.signature_html, i.image_path
  FROM senders s LEFT JOIN sigs g USING (mailbox)
  LEFT JOIN images i ON i.mailbox = g.mailbox
                    AND i.signature_name = substr(g.signature_file, 1, length(g.signature_file) - 4)
),
inline_signature AS (
  SELECT mailbox,
         CASE WHEN image_path IS NOT NULL
              THEN regexp_replace(coalesce(signature_html, ''), '(^|[^\w-])(src\s*=\s*")[^"]*"', '\1\2cid:signature_image"', 'g')
              ELSE coalesce(signature_html, '') END AS html,
         CASE WHEN image_path IS NOT NULL THEN image_path END AS attachment_path,
         CASE WHEN image_path IS NOT NULL THEN 'signature_image' END AS attachment_cid
  FROM signature
)
"""

DRAFTS_CTE = f"""
draft_rows AS (
  SELECT r.*, d.email_group FROM crows r JOIN carriers c USING (carrier_name) LEFT JOIN dests d USING (dest_name)
),
draft_groups AS (
  SELECT report_id, section_idx, carrier_name, any_value(template_key) AS template_key,
         any_value(mailbox) AS mailbox, any_value(run_at) AS run_at, count(*) AS n_rows,
         coalesce(array_to_string(list_sort(list_distinct(list(email_group))), ';'), '') AS cc_list,
         list_sort(list_distinct(list(load_id))) AS load_ids
  FROM draft_rows GROUP BY report_id, section_idx, carrier_name
),
draft_seq AS (
  SELECT report_id, section_idx, carrier_name,
         CAST(row_number() OVER (PARTITION BY report_id ORDER BY section_idx DESC, carrier_name ASC) AS INTEGER) AS seq
  FROM contact_groups
),
rendered AS (
  SELECT g.report_id, g.section_idx, g.carrier_name, g.template_key, g.mailbox, c.to_list, g.cc_list,
         replace(t.subject, '{{carrier_name}}', g.carrier_name) AS subject, g.n_rows,
         strftime(g.run_at + INTERVAL 3 HOUR, '%Y-%m-%d %H:%M') AS deferred_until, s.seq,
         replace(t.body, '{{table}}', '{TABLE_HEAD}' || gt.table_rows || '</tbody></table>')
           || coalesce(sig.html, '') AS html_body
  FROM draft_groups g
  JOIN carriers c USING (carrier_name)
  JOIN templates t USING (template_key)
  JOIN group_tables gt USING (report_id, section_idx, carrier_name)
  JOIN draft_seq s USING (report_id, section_idx, carrier_name)
  LEFT JOIN inline_signature sig USING (mailbox)
)
"""




_OUT = (ROUTING_CTE, DIRECTORY_CTE, GROUPS_CTE)

SHEET_CATALOG_SQL = """
SELECT report_id, CAST(count(*) AS INTEGER) AS n_sheets, list(sheet_name ORDER BY sheet_idx) AS sheet_names,
       any_value(file_name) AS file_name, any_value(mailbox) AS mailbox
FROM report_sheets GROUP BY report_id
"""

SHEET_LIMIT_SQL = with_ctes(ROUTING_CTE) + "SELECT report_id, sheet_idx, n_sheets FROM sheets WHERE sheet_idx < 4"

SHEET_ROUTING_SQL = with_ctes(ROUTING_CTE) + "SELECT report_id, sheet_idx, section_idx, template_key FROM routing"

SHEET_UNION_SQL = with_ctes(ROUTING_CTE) + """
SELECT report_id, CAST(0 AS INTEGER) AS section_idx, sheet_idx, row_idx, load_id, carrier_name
FROM report_rows JOIN sheets USING (report_id, sheet_idx)
WHERE n_sheets = 4 AND sheet_idx <= 1
"""

NULL_FILL_SQL = "SELECT row_idx, " + ", ".join(
    f"{c} AS {h}" for c, h in zip(CELL_TEXTS, HEADERS)
) + " FROM report_rows"

DIRECTORY_NORMALIZE_SQL = with_ctes(DIRECTORY_CTE) + "SELECT directory, row_idx, key, value FROM norm"

DIRECTORY_LAST_WINS_SQL = with_ctes(DIRECTORY_CTE) + "SELECT directory, key, value, row_idx FROM entries"

CARRIER_CONTACT_JOIN_SQL = with_ctes(*_OUT) + "SELECT report_id, section_idx, carrier_name, to_list FROM contact_groups"

MISSING_CONTACTS_SQL = with_ctes(*_OUT) + "SELECT report_id, section_idx, carrier_name, n_rows FROM nocontact_groups"

OUTBOUND_EXCEPTIONS_SQL = with_ctes(*_OUT) + """
SELECT 'outbound' AS job, CAST(report_id AS VARCHAR) || '/' || CAST(section_idx AS VARCHAR) || '/' || carrier_name AS item_key,
       'no_contact' AS reason, report_id, section_idx, carrier_name
FROM nocontact_groups
"""

DEST_GROUP_JOIN_SQL = with_ctes(*_OUT) + """
SELECT row_idx, report_id, dest_name, d.email_group FROM crows LEFT JOIN dests d USING (dest_name)
"""

CARRIER_GROUPS_SQL = with_ctes(ROUTING_CTE) + """
SELECT report_id, section_idx, carrier_name, count(*) AS n_rows, list(row_idx ORDER BY sheet_idx, row_idx) AS row_idxs
FROM crows GROUP BY report_id, section_idx, carrier_name
"""

DISTINCT_DESTINATIONS_SQL = with_ctes(ROUTING_CTE) + """
SELECT report_id, section_idx, carrier_name, list_sort(list_distinct(list(dest_name))) AS dest_names
FROM crows GROUP BY report_id, section_idx, carrier_name
"""

CC_LIST_SQL = with_ctes(*_OUT) + """
SELECT report_id, section_idx, carrier_name,
       coalesce(array_to_string(list_sort(list_distinct(list(d.email_group))), ';'), '') AS cc_list
FROM crows LEFT JOIN dests d USING (dest_name)
GROUP BY report_id, section_idx, carrier_name
"""

HTML_TABLE_SQL = with_ctes(ROUTING_CTE, TABLES_CTE) + f"""
SELECT report_id, section_idx, carrier_name, {HEADERS!r} || cells AS cells,
       '{TABLE_HEAD}' || table_rows || '</tbody></table>' AS html
FROM group_tables
"""

TEMPLATE_JOIN_SQL = with_ctes(*_OUT) + """
SELECT report_id, section_idx, carrier_name, template_key, t.subject AS subject_template, t.body AS body_template
FROM contact_groups JOIN templates t USING (template_key)
"""

_DRAFTS = (*_OUT, TABLES_CTE, SIGNATURE_CTE, DRAFTS_CTE)

RENDER_TEMPLATE_SQL = with_ctes(*_DRAFTS) + "SELECT report_id, section_idx, carrier_name, subject, html_body FROM rendered"

CARRIER_DRAFTS_SQL = with_ctes(*_DRAFTS) + """
SELECT report_id, section_idx, carrier_name, template_key, mailbox, to_list, cc_list, subject, n_rows,
       deferred_until, seq, html_body
FROM rendered
"""

DEFERRED_SEND_TIME_SQL = """
SELECT report_id, strftime(any_value(run_at) + INTERVAL 3 HOUR, '%Y-%m-%d %H:%M') AS deferred_until
FROM report_sheets GROUP BY report_id
"""

SIGNATURE_JOIN_SQL = with_ctes(SIGNATURE_CTE) + "SELECT mailbox, signature_file, signature_html, image_path FROM signature"

SIGNATURE_INLINE_IMAGE_SQL = with_ctes(SIGNATURE_CTE) + "SELECT mailbox, html, attachment_path, attachment_cid FROM inline_signature"

DRAFT_ORDER_SQL = with_ctes(*_DRAFTS) + "SELECT report_id, section_idx, carrier_name, seq FROM draft_seq"

DRAFT_LOAD_LISTS_SQL = with_ctes(*_DRAFTS) + "SELECT report_id, section_idx, carrier_name, load_ids, n_rows FROM draft_groups"

DRAFT_SUMMARY_SQL = with_ctes(*_OUT) + """
SELECT g.report_id, g.template_key,
       count(c.to_list) AS drafts,
       CAST(coalesce(sum(CASE WHEN c.to_list IS NOT NULL THEN g.n_rows END), 0) AS BIGINT) AS rows_listed,
       count(*) - count(c.to_list) AS missing_contacts
FROM groups g LEFT JOIN carriers c USING (carrier_name)
GROUP BY g.report_id, g.template_key
"""

COMBINED_REPORT_SINK_SQL = with_ctes(ROUTING_CTE) + """
SELECT report_id, section_idx, sheet_idx, row_idx, load_id, carrier_name, dest_name, status FROM srows
"""

UNREQUESTED_LOADS_SQL = with_ctes(ROUTING_CTE, DIRECTORY_CTE) + """
SELECT * FROM (
  SELECT r.report_id, r.section_idx, r.row_idx, r.load_id, r.carrier_name,
         CASE WHEN r.carrier_name IS NULL THEN 'no_carrier'
              WHEN c.to_list IS NULL THEN 'no_contact'
              WHEN t.template_key IS NULL THEN 'no_template' END AS reason
  FROM srows r
  LEFT JOIN carriers c ON c.carrier_name = r.carrier_name
  LEFT JOIN templates t ON t.template_key = r.template_key
) WHERE reason IS NOT NULL
"""

DRAFT_RECIPIENTS_SQL = with_ctes(*_DRAFTS) + f"""
, cells AS (
  SELECT report_id, section_idx, carrier_name, 'to' AS field, string_split(to_list, ';') AS parts FROM rendered
  UNION ALL
  SELECT report_id, section_idx, carrier_name, 'cc' AS field, string_split(cc_list, ';') AS parts FROM rendered
),
cell_entries AS (
  SELECT report_id, section_idx, carrier_name, field,
         CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS position, unnest(parts) AS raw
  FROM cells
)
SELECT report_id, section_idx, carrier_name, field, position, {strip_sql('raw')} AS address
FROM cell_entries WHERE {strip_sql('raw')} <> ''
"""
