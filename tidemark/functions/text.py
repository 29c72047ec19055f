"""Text functions for corpus and prompt jobs, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes of content ids per item type.
ID_SUFFIX = {"sql": "-sql", "ddl": "-ddl", "documentation": "-doc"}


def content_id(content: Column, suffix: str) -> Column:
    """First 32 hex digits of SHA-256 of the UTF-8 content, grouped 8-4-4-4-12, plus a suffix."""
    h = F.substring(F.sha2(content, 256), 1, 32)
    uuid = F.regexp_replace(h, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.concat(uuid, F.lit(suffix))


def json_string(text: Column) -> Column:
    """`text` as a JSON string literal, quotes included; non-ASCII is kept.

    Built by serializing a one-element array and removing the brackets.
    """
    return F.regexp_replace(F.to_json(F.array(text)), r"^\[|\]$", "")


def question_sql_json(question: Column, sql: Column) -> Column:
    """The pair as JSON text with a space after ':' and ',': {"question": Q, "sql": S}."""
    return F.concat(F.lit('{"question": '), json_string(question), F.lit(', "sql": '), json_string(sql), F.lit("}"))


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


# SQL extraction: patterns tried in order; the first with any match wins and
# its last match is returned.  Matching ignores case and '.' spans lines.
SQL_PATTERNS = [
    (r"(?is)\bCREATE\s+TABLE\b.*?\bAS\b.*?;", 0, False),
    (r"(?is)\bWITH\b .*?;", 0, False),
    (r"(?is)\bSELECT\b .*?;", 0, False),
    (r"(?is)```sql\s*\n(.*?)```", 1, True),
    (r"(?is)```(.*?)```", 1, True),
]


def trim_space(c: Column) -> Column:
    """Trim white space including newlines (Spark's `trim` only removes spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def extract_sql(response: Column) -> Column:
    picks = []
    for pattern, group, trim in SQL_PATTERNS:
        last = F.try_element_at(F.regexp_extract_all(response, F.lit(pattern), group), F.lit(-1))
        picks.append(trim_space(last) if trim else last)
    return F.coalesce(*picks, response)


def strip_list_numbers(text: Column) -> Column:
    """Remove list numbers ('1.' and following white space) at the start of every line."""
    return F.regexp_replace(text, r"(?m)^\d+\.\s*", "")


def approx_tokens(text: Column) -> Column:
    """Characters / 4, not rounded; null text counts 0."""
    return F.coalesce(F.length(text), F.lit(0)) / F.lit(4.0)
