"""Column expressions for cleaning identifiers and building keys.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (spaces, tabs, line breaks, no-break spaces...).
# Spark's trim() removes only the space character, hence the regular expression.
_OUTER_SPACE = r"(?U)^\s+|\s+$"

# Separator and NULL stand-in of the row key.
KEY_SEPARATOR = "|"
KEY_NULL = "__null__"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space; inner white space is kept."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def clean_text(c) -> Column:
    """Trim Unicode white space and lower-case. NULL stays NULL; a blank value becomes ''."""
    return F.lower(strip_space(c))


def clean_digits(c) -> Column:
    """Keep the ASCII digits 0-9 only; NULL when none remain."""
    return F.nullif(F.regexp_replace(_col(c), r"[^0-9]", ""), F.lit(""))


def non_empty(c) -> Column:
    """TRUE when the value is neither NULL nor ''."""
    return F.coalesce(_col(c) != F.lit(""), F.lit(False))


def full_name(first, last) -> Column:
    """first + ' ' + last, NULL when either part is NULL (concat, not concat_ws)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of the columns joined by '|'.

    A NULL part hashes as '__null__'; callers pass '' for a placeholder's missing lead.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(KEY_NULL)) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def suffixes(c, min_len: int) -> Column:
    """Array of the suffixes of a text of at least ``min_len`` characters (empty when shorter).

    ``sequence`` counts down when its end is below its start, so short values are guarded.
    """
    s = _col(c)
    n = F.length(s)
    return F.when(
        n >= F.lit(min_len),
        F.transform(F.sequence(F.lit(1), n - F.lit(min_len - 1)), lambda i: F.substring(s, i, 1 << 30)),
    ).otherwise(F.array().cast("array<string>"))
