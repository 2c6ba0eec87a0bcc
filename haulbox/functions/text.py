"""Text rules of the mailbox jobs, as Spark column expressions.

All patterns run inside the JVM through ``regexp_extract_all`` and
``regexp_replace``; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Load numbers: maximal runs of five or more Unicode decimal digits with no
# letter, digit or underscore directly before or after them.  The run is
# matched possessively: a run followed by a letter fails at once instead of
# retrying every shorter run.
LOAD_ID_PATTERN = r"(?<![\p{L}\p{Nd}_])\p{Nd}{5,}+(?![\p{L}\p{Nd}_])"

# E-mail addresses, with ASCII character classes.
EMAIL_PATTERN = r"[\w.%+-]+@[a-zA-Z\d.-]+\.[a-zA-Z]{2,}"

# North American phone numbers; (?U) makes \b and \s follow Unicode.
PHONE_PATTERN = (
    r"(?U)\b(?:\+?1[.-]?)?\s*(?:\([0-9]{3}\)|[0-9]{3})[\s.-]*[0-9]{3}[\s.-]*[0-9]{4}\b"
)

# Leading and trailing Unicode white space.
STRIP_PATTERN = r"(?U)\A\s+|\s+\z"

# Characters outside the alphabet of the page recognizer.
OFF_CHARSET_PATTERN = r"[^A-Za-z0-9@.,_:/() \n-]"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def strip_to_null(col: Column) -> Column:
    """Strip a cell as text; a value that is empty afterwards becomes NULL."""
    return F.nullif(strip_ws(col.cast("string")), F.lit(""))


def ascii_lower(col: Column) -> Column:
    """Fold ASCII upper case only, leaving other letters untouched."""
    return F.translate(col, _UPPER, _LOWER)


def extract_load_ids(subject: Column, body: Column, sep: str = "") -> Column:
    """Distinct load numbers of subject followed by body, sorted by code point."""
    text = F.concat_ws(sep, F.coalesce(subject, F.lit("")), F.coalesce(body, F.lit("")))
    return F.array_sort(F.array_distinct(F.regexp_extract_all(text, F.lit(LOAD_ID_PATTERN), 0)))


def extract_emails(text: Column) -> Column:
    """All e-mail addresses in text order, duplicates and case kept."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(EMAIL_PATTERN), 0)


def extract_phones(text: Column) -> Column:
    """All phone numbers as raw matches, duplicates kept."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PHONE_PATTERN), 0)


def restrict_charset(text: Column) -> Column:
    """Drop every character the page recognizer cannot produce."""
    return F.regexp_replace(text, OFF_CHARSET_PATTERN, "")


def html_escape(col: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` for an HTML cell (ampersand first)."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def wall_clock(col: Column, length: int = 19) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``, cut to ``length``; never moved to the session's zone."""
    return F.substring(col.cast("string"), 1, length)


def cell_text(col: Column, data_type: str) -> Column:
    """A report cell as display text: timestamps to the second, NULL as ''."""
    if data_type.startswith("timestamp"):
        text = wall_clock(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def list_literal(arr: Column) -> Column:
    """Show a string list as ``['a', 'b']``; an empty list shows as ``[]``."""
    quoted = F.transform(arr, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")
