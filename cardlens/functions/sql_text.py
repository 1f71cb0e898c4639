"""Text cleanup and a read-only guard for LLM-generated SQL.

The guard does not parse SQL. It rejects some harmless queries and accepts some invalid ones, so
accepted queries still go through :class:`cardlens.assistant.sandbox.Sandbox` before they run.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that make a response unsafe wherever they occur, in order of reporting priority.
FORBIDDEN_KEYWORDS = ("DELETE", "DROP", "UPDATE", "INSERT", "ALTER", "TRUNCATE")
REQUIRED_PREFIX = "SELECT"

# Markdown code fences: an opening one at the start of a line, a bare one at the end of a line.
_CODE_FENCE_PATTERN = r"(?md)^```sql|```$"

# Unicode whitespace (the highest code point is U+3000) and the separators U+001C to U+001F.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_FORBIDDEN_KEYWORD_PATTERN = "|".join(FORBIDDEN_KEYWORDS)


def cleaned_sql(response: Column) -> Column:
    """Strip Markdown code fences and surrounding whitespace from a response."""
    whitespace = F.lit(_WHITE_SPACE)
    return F.btrim(
        F.regexp_replace(F.btrim(response, whitespace), _CODE_FENCE_PATTERN, ""),
        whitespace,
    )


def upper_case(text: Column) -> Column:
    """Uppercase text independently of locale; a Turkish locale would map ``i`` to a dotted I."""
    return F.upper(F.replace(text, F.lit("i"), F.lit("I")))


def guard_reason(upper_sql: Column) -> Column:
    """Validate cleaned, uppercased SQL, returning ``safe`` or the first rule it violates."""
    return (
        F.when(upper_sql.isNull(), "no_response")
        .when(~upper_sql.startswith(REQUIRED_PREFIX), "not_select")
        .when(first_forbidden_keyword(upper_sql).isNotNull(), "forbidden_keyword")
        .otherwise("safe")
    )


def first_forbidden_keyword(upper_sql: Column) -> Column:
    """Return the first entry of ``FORBIDDEN_KEYWORDS`` found as a substring, or null if none."""
    return F.coalesce(
        *(F.when(upper_sql.contains(word), word) for word in FORBIDDEN_KEYWORDS)
    )


def words_with_keyword(upper_sql: Column) -> Column:
    """Return the distinct words that equal or contain a forbidden keyword."""
    words = F.regexp_extract_all(upper_sql, F.lit("[A-Z0-9_]+"), 0)
    return F.array_distinct(
        F.filter(words, lambda word: word.rlike(_FORBIDDEN_KEYWORD_PATTERN))
    )
