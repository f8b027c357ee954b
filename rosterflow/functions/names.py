"""Column expressions that turn scraped and roster names into matching keys.

Scraped names arrive as ``Last, First``; a key is ``FIRST LAST`` upper-cased, with one-word
parenthesised course tags and ASCII hyphens removed. Roster names only get upper-casing and hyphen
removal. All of it is built-in Spark expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: ASCII and Unicode white space, the separators
# U+001C..U+001F and NEL (U+0085).
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
# One-word course tag with the spaces around it: letters, digits or underscore in parentheses.
COURSE_TAG = r" *\([\p{L}\p{N}_]+\) *"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def fold_ws(c: Column) -> Column:
    """Trim white space and fold inner runs of it to one space."""
    return F.regexp_replace(strip_ws(c), rf"{_WS}+", " ")


def comma_count(c: Column) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(","), F.lit("")))


def name_flip(raw_name: Column) -> Column:
    """``Last, First`` to ``FIRST LAST``; NULL unless the name has exactly one comma."""
    parts = F.split(raw_name, ",", -1)
    flipped = F.concat(
        F.upper(strip_ws(F.get(parts, 1))), F.lit(" "), F.upper(strip_ws(F.get(parts, 0)))
    )
    return F.when(F.size(parts) == 2, flipped)


def strip_course_tag(flipped: Column) -> Column:
    return F.regexp_replace(flipped, COURSE_TAG, "")


def strip_hyphen(c: Column) -> Column:
    """Delete ASCII hyphens (U+002D) only."""
    return F.replace(c, F.lit("-"), F.lit(""))


def scraped_key(raw_name: Column) -> Column:
    """Key of a scraped name before aliasing: flip, strip tags, drop hyphens."""
    return strip_hyphen(strip_course_tag(name_flip(raw_name)))


def roster_key(name: Column) -> Column:
    """Key of a roster name: upper-cased with hyphens deleted, nothing else."""
    return strip_hyphen(F.upper(name))
