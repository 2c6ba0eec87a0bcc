"""SQL statement of the search for mistyped load numbers: every unknown number against every load."""

from __future__ import annotations

from haulbox.plans import inbound_sql
from haulbox.plans.sql_helpers import with_ctes

# Full-width digits are the only ones beyond ASCII in the desk's mail.
MISTYPED_LOAD_NUMBERS_SQL = with_ctes(
    f"""
pairs AS ({inbound_sql.MESSAGE_LOAD_PAIRS_SQL}),
known AS (SELECT load_id FROM panel_words UNION SELECT load_id FROM report_rows),
unknown AS (
  SELECT load_id AS number, translate(load_id, '０１２３４５６７８９', '0123456789') AS n, count(DISTINCT message_id) AS n_messages
  FROM pairs WHERE load_id NOT IN (SELECT load_id FROM known) GROUP BY load_id
),
judged AS (
  SELECT number, load_id, n_messages,
         CASE WHEN n = load_id THEN 'script'
              WHEN levenshtein(n, load_id) = 1 THEN
                   CASE length(n) - length(load_id) WHEN -1 THEN 'missing' WHEN 1 THEN 'extra' ELSE 'wrong' END
              WHEN length(n) = length(load_id) AND damerau_levenshtein(n, load_id) = 1 THEN 'swapped' END AS error
  FROM unknown, known WHERE abs(length(n) - length(load_id)) <= 1
)
"""
) + "SELECT number, load_id, error, n_messages FROM judged WHERE error IS NOT NULL"
