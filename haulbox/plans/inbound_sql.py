"""SQL statements of the inbound job's queries."""

from __future__ import annotations

from haulbox.plans.sql_helpers import ascii_lower_sql, list_literal_sql, with_ctes
from haulbox.plans.upkeep_sql import MAILBOX_CTE

_NOT_WORD = r"[^\p{L}\p{Nd}_]"


def _load_ids(text: str) -> str:
    # Each non-word character is doubled so that the character closing one
    # match can still open the next; RE2 has no look-around.
    doubled = f"regexp_replace({text}, '({_NOT_WORD})', '\\1\\1', 'g')"
    return (
        f"list_sort(list_distinct(regexp_extract_all({doubled}, "
        f"'(?:^|{_NOT_WORD})(\\p{{Nd}}{{5,}})(?:{_NOT_WORD}|$)', 1)))"
    )


_EMAIL = r"[\w.%+-]+@[a-zA-Z\d.-]+\.[a-zA-Z]{2,}"
_PHONE = r"\b(?:\+?1[.-]?)?\s*(?:\([0-9]{3}\)|[0-9]{3})[\s.-]*[0-9]{3}[\s.-]*[0-9]{4}\b"

PANELS_CTE = """
roled AS (
  SELECT *, CASE WHEN x >= 0 AND x < page_width // 3 THEN 'shipper'
                 WHEN x >= page_width // 3 AND x < (2 * page_width) // 3 THEN 'consignee' END AS role
  FROM panel_words
),
panels AS (
  SELECT load_id, role, string_agg(word, ' ' ORDER BY line_no, x) AS panel_text, count(*) AS n_words
  FROM roled WHERE role IS NOT NULL GROUP BY load_id, role
)
"""

CONTACTS_CTE = f"""
contacts AS (
  SELECT l.load_id,
         regexp_extract_all(coalesce(s.panel_text, ''), '{_EMAIL}') AS shipper_emails,
         regexp_extract_all(coalesce(s.panel_text, ''), '{_PHONE}') AS shipper_phones,
         regexp_extract_all(coalesce(c.panel_text, ''), '{_EMAIL}') AS consignee_emails,
         regexp_extract_all(coalesce(c.panel_text, ''), '{_PHONE}') AS consignee_phones
  FROM (SELECT DISTINCT load_id FROM panel_words) l
  LEFT JOIN panels s ON s.load_id = l.load_id AND s.role = 'shipper'
  LEFT JOIN panels c ON c.load_id = l.load_id AND c.role = 'consignee'
)
"""

PAIRS_CTE = f"""
scoped_ids AS (
  SELECT message_id, mailbox, {_load_ids("coalesce(subject, '') || coalesce(body, '')")} AS load_ids FROM in_scope
),
pairs AS (SELECT message_id, mailbox, unnest(load_ids) AS load_id FROM scoped_ids),
pair_contacts AS (
  SELECT p.message_id, p.mailbox, p.load_id, c.load_id IS NOT NULL AS known,
         coalesce(c.shipper_emails, []) AS shipper_emails, coalesce(c.shipper_phones, []) AS shipper_phones,
         coalesce(c.consignee_emails, []) AS consignee_emails, coalesce(c.consignee_phones, []) AS consignee_phones
  FROM pairs p LEFT JOIN contacts c USING (load_id)
),
blocks AS (
  SELECT *,
         len(shipper_emails) + len(shipper_phones) + len(consignee_emails) + len(consignee_phones) > 0 AS has_details,
         CASE WHEN len(shipper_emails) + len(shipper_phones) + len(consignee_emails) + len(consignee_phones) > 0
              THEN '<pre>Number: ' || load_id || chr(10)
                   || 'Pickup (shipper)' || chr(10) || '- emails: ' || {list_literal_sql('shipper_emails')}
                   || chr(10) || '- phones: ' || {list_literal_sql('shipper_phones')} || chr(10)
                   || 'Delivery (consignee)' || chr(10) || '- emails: ' || {list_literal_sql('consignee_emails')}
                   || chr(10) || '- phones: ' || {list_literal_sql('consignee_phones')} || '</pre>'
              ELSE '<pre> ' || load_id || ': no details found <br></pre>' END AS block
  FROM pair_contacts
),
bodies AS (
  SELECT message_id, string_agg(block, '' ORDER BY load_id) AS reply_body, CAST(count(*) AS INTEGER) AS n_loads,
         CAST(count(*) FILTER (WHERE NOT known) AS INTEGER) AS n_unknown
  FROM blocks GROUP BY message_id
),
with_bodies AS (
  SELECT s.*, coalesce(b.reply_body, '') AS reply_body, coalesce(b.n_loads, 0) AS n_loads,
         coalesce(b.n_unknown, 0) AS n_unknown
  FROM in_scope s LEFT JOIN bodies b USING (message_id)
),
replies AS (
  SELECT message_id, mailbox,
         list_filter(t, lambda x, i: list_position(t, x) = i) AS to_addrs,
         list_filter(c, lambda x, i: list_position(c, x) = i) AS cc_addrs,
         subject, html_body, n_loads, n_unknown
  FROM (
    SELECT message_id, mailbox,
           list_filter(CASE WHEN sender IS NULL THEN [] ELSE [sender] END || coalesce(to_addrs, []),
                       lambda a: NOT ({ascii_lower_sql('a')} IS NOT DISTINCT FROM {ascii_lower_sql('mailbox')})) AS t,
           list_filter(coalesce(cc_addrs, []),
                       lambda a: NOT ({ascii_lower_sql('a')} IS NOT DISTINCT FROM {ascii_lower_sql('mailbox')})) AS c,
           CASE WHEN {ascii_lower_sql("substr(coalesce(subject, ''), 1, 3)")} = 're:' THEN coalesce(subject, '')
                ELSE 'RE: ' || coalesce(subject, '') END AS subject,
           reply_body || coalesce(html_body, '') AS html_body, n_loads, n_unknown
    FROM with_bodies
  )
)
"""

INBOUND_CTES = (MAILBOX_CTE, PANELS_CTE, CONTACTS_CTE, PAIRS_CTE)

EXTRACT_LOAD_IDS_SQL = f"""
SELECT message_id, {_load_ids("coalesce(subject, '') || coalesce(body, '')")} AS load_ids
FROM (SELECT DISTINCT ON (message_id) * FROM messages)
"""

MESSAGE_LOAD_PAIRS_SQL = with_ctes(*INBOUND_CTES) + "SELECT message_id, mailbox, load_id, known FROM pair_contacts"

LOAD_CONTACT_JOIN_SQL = with_ctes(*INBOUND_CTES) + """
SELECT message_id, load_id, shipper_emails, shipper_phones, consignee_emails, consignee_phones FROM pair_contacts
"""

CONTACT_BLOCK_SQL = with_ctes(*INBOUND_CTES) + "SELECT message_id, load_id, has_details, block FROM blocks"

REPLY_BODY_SQL = with_ctes(*INBOUND_CTES) + "SELECT message_id, n_loads, n_unknown, reply_body FROM with_bodies"

REPLY_ALL_SQL = with_ctes(*INBOUND_CTES) + "SELECT message_id, mailbox, to_addrs, cc_addrs, subject, html_body FROM replies"

INBOUND_REPLIES_SQL = with_ctes(*INBOUND_CTES) + """
SELECT message_id, mailbox, to_addrs, cc_addrs, subject, html_body, n_loads, n_unknown FROM replies
"""

INBOUND_SUMMARY_SQL = with_ctes(*INBOUND_CTES) + """
SELECT s.mailbox, count(*) AS n_messages, count(*) FILTER (WHERE len(s.load_ids) > 0) AS n_with_loads,
       coalesce(sum(len(s.load_ids)), 0) AS n_pairs,
       coalesce(sum((SELECT count(*) FROM pair_contacts p WHERE p.message_id = s.message_id AND NOT p.known)), 0) AS n_unknown
FROM scoped_ids s GROUP BY s.mailbox
"""

UNMATCHED_LOAD_NUMBERS_SQL = with_ctes(*INBOUND_CTES) + """
SELECT load_id, count(DISTINCT message_id) AS n_messages FROM pair_contacts WHERE NOT known GROUP BY load_id
"""

MARK_PROCESSED_READ_SQL = with_ctes(*INBOUND_CTES) + """
SELECT dm.message_id, dm.unread AND r.message_id IS NULL AS unread
FROM dm LEFT JOIN replies r USING (message_id)
"""

PANEL_SPLIT_SQL = with_ctes(PANELS_CTE) + "SELECT load_id, role, panel_text, n_words FROM panels"

RESTRICT_CHARSET_SQL = with_ctes(PANELS_CTE) + r"""
SELECT load_id, role, regexp_replace(panel_text, '[^A-Za-z0-9@.,_:/() \n-]', '', 'g') AS clean_text FROM panels
"""

EXTRACT_EMAILS_SQL = with_ctes(PANELS_CTE) + f"""
SELECT load_id, role, regexp_extract_all(panel_text, '{_EMAIL}') AS emails FROM panels
"""

EXTRACT_PHONES_SQL = with_ctes(PANELS_CTE) + f"""
SELECT load_id, role, regexp_extract_all(panel_text, '{_PHONE}') AS phones FROM panels
"""

CONTACTS_BY_ROLE_SQL = with_ctes(PANELS_CTE, CONTACTS_CTE) + """
SELECT load_id, shipper_emails, shipper_phones, consignee_emails, consignee_phones FROM contacts
"""
