"""Column expressions for cell text: timestamps, numbers as written, and numeric typing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Number-like cell text: optional sign, digits with an optional fraction or a bare fraction,
# optional trailing percent sign; nothing else, no white space.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)%?\z"


def timestamp_text(ts: Column) -> Column:
    """Zone-less timestamp as 'yyyy-MM-dd HH:mm:ss', fractions dropped, in any session time zone."""
    return F.substring(ts.cast("string") if isinstance(ts, Column) else F.col(ts).cast("string"), 1, 19)


def cell_number(value: Column) -> Column:
    """The numeric value of number-like text ('45.5%' gives 0.455), else NULL."""
    pct = value.endswith("%")
    digits = F.regexp_replace(value, "%$", "")
    num = digits.try_cast("double")
    return F.when(value.rlike(NUMBER_TEXT), F.when(pct, num / 100).otherwise(num))


def plain_number_text(s: Column) -> Column:
    """Spark's double text without its exponent: '1.23456785E7' gives '12345678.5', '1.0E-5'
    gives '0.00001', '1.0E21' gives '1000000000000000000000.0'. Text without an exponent is
    returned unchanged. The digits are Spark's own shortest ones; only the point moves."""
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    mantissa = F.substring_index(body, "E", 1)
    exponent = F.substring_index(body, "E", -1).cast("int")
    whole = F.substring_index(mantissa, ".", 1)
    frac = F.substring_index(mantissa, ".", -1)
    digits = F.concat(whole, F.when(frac == "0", F.lit("")).otherwise(frac))
    point = F.length(whole) + exponent  # digits before the decimal point
    n = F.length(digits)
    spelled = (
        F.when(
            point >= n,
            F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")),
        )
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(F.substring(digits, 1, point), F.lit("."), F.substr(digits, point + 1)))
    )
    return F.when(s.contains("E"), F.concat(sign, spelled)).otherwise(s)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as cell text: integers as digits, doubles as their shortest decimal with at least
    one fractional digit and no exponent, decimals as written, text unchanged; NULL stays NULL."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_number_text(c.cast("double").cast("string"))
    return c.cast("string")


def share_text(part: Column, whole: Column) -> Column:
    """``part`` of ``whole`` (integers) as a percentage with one decimal, exact halves rounded up."""
    tenths = F.call_function("div", 2000 * part + whole, 2 * whole)
    return F.concat(F.call_function("div", tenths, F.lit(10)).cast("string"), F.lit("."),
                    (tenths % 10).cast("string"), F.lit("%"))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

CELL_TYPING_SQL = r"""
SELECT book_id, tab, row_no, col_no, value,
       CASE WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)%?')
            THEN CASE WHEN suffix(value, '%') THEN TRY_CAST(rtrim(value, '%') AS DOUBLE) / 100
                      ELSE TRY_CAST(value AS DOUBLE) END END AS number
FROM sheet_cells"""

TIMESTAMP_FORMAT_SQL = """
SELECT DISTINCT snapshot_id, fetched_at, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS text
FROM page_snapshots"""
