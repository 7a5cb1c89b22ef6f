"""Column expressions that turn crawled catalogue text into typed values.

Everything here builds a Spark ``Column`` from built-in functions, so the work
stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters Python's str.split() and str.strip() recognise:
# U+0009..U+000D, U+001C..U+0020, U+0085 and every Unicode separator (category Z).
# Java's \s misses most of them, so the class is spelled out.
WHITESPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"
WHITESPACE_RUN = WHITESPACE + "+"

# A finite decimal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A year: optional sign, digits, optional point with digits; group 1 is the integer part.
YEAR_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove Unicode white space from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def parse_number(c: str | Column, stripped: bool = False) -> Column:
    """Parse text as a finite double; anything else (NaN, '', 'n/a', '1,234') is NULL.

    With ``stripped``, ``c`` is already free of surrounding white space.
    Text matching the decimal pattern is never NaN; only a huge exponent can
    overflow to infinity, which is rejected too.
    """
    text = _col(c) if stripped else strip_whitespace(c)
    value = text.try_cast("double")
    finite = text.rlike(DECIMAL_TEXT) & (F.abs(value) < F.lit(float("inf")))
    return F.when(finite, value).cast("double")


def parse_year(c: str | Column, stripped: bool = False) -> Column:
    """Parse a year, keeping the integer part of '1994.5'; anything else is NULL."""
    text = _col(c) if stripped else strip_whitespace(c)
    return F.regexp_extract(text, YEAR_TEXT, 1).try_cast("int")


def blank_to_null(c: str | Column) -> Column:
    """Turn the empty string into NULL, leaving every other value alone."""
    return F.nullif(_col(c).cast("string"), F.lit(""))


def replace_sentinels(c: str | Column, sentinels, value: str) -> Column:
    """Replace NULL and whole-cell placeholders such as '[]' with ``value``."""
    col = _col(c)
    return F.when(col.isNull() | col.isin(list(sentinels)), F.lit(value)).otherwise(col)


# Groups with a value of this size or more take their mean in double precision.
EXACT_BELOW = 1e15


def decimal_sum(c: str | Column) -> Column:
    """Exact sum of a double column: each value becomes DECIMAL(38, 10) first.

    Double sums depend on the order rows are added, so they change with the
    number of partitions. Decimal sums do not, which keeps means, their
    rounding and any ordering on them repeatable on any cluster size. Values of
    ``EXACT_BELOW`` or more stay out; see ``sums_exactly``.
    """
    small = F.when(F.abs(_col(c)) < EXACT_BELOW, _col(c))
    return F.sum(small.try_cast("decimal(38,10)"))


def sums_exactly(c: str | Column) -> Column:
    """Whether ``decimal_sum`` holds every value of the group."""
    return F.coalesce(F.max(F.abs(_col(c))) < EXACT_BELOW, F.lit(True))


# The double nearest to total / count. The whole part is divided off first, which leaves
# the rest over twenty decimals: equal means give equal doubles, and 10 / 3 all its digits.
MEAN_SQL = """CAST(CAST({total} div {count} AS DECIMAL(15,0))
     + CAST({total} - ({total} div {count}) * CAST({count} AS DECIMAL(15,0)) AS DECIMAL(25,10))
       / CAST({count} AS DECIMAL(15,0)) AS DOUBLE)"""


def mean_of(total: str, count: str) -> Column:
    """Unrounded mean from an exact decimal sum and a row count, as a double."""
    return F.expr(MEAN_SQL.format(total=f"`{total}`", count=f"`{count}`"))


def rounded_mean(total: str, count: str, digits: int = 2, half_even: bool = False) -> Column:
    """Mean ``total / count`` rounded to ``digits`` places, from the exact quotient.

    ``total`` names an exact decimal sum and ``count`` a positive row count. The
    integer part comes from an integral division and the remainder decides the
    rounding, so 6.665 gives 6.67 half up and 6.66 half to even, however large
    the group is. Halves round away from zero in half-up mode.
    """
    scale = 10 ** digits
    scaled = F.col(total) * F.lit(scale)
    n = F.col(count).cast("decimal(20,0)")
    whole = F.expr(f"(`{total}` * {scale}) div `{count}`")
    twice_rest = F.abs(scaled - whole * n) * F.lit(2)
    away = F.when(scaled >= 0, F.lit(1)).otherwise(F.lit(-1))
    if half_even:
        bump = (F.when(twice_rest > n, away)
                .when((twice_rest == n) & (whole % 2 != 0), away)
                .otherwise(F.lit(0)))
    else:
        bump = F.when(twice_rest >= n, away).otherwise(F.lit(0))
    return ((whole + bump) / F.lit(float(scale))).cast("double")


def percent(part: str, total: str, digits: int = 1) -> Column:
    """``100 * part / total`` rounded half up, from integer arithmetic; NULL when ``total`` is 0.

    ``part`` and ``total`` name non-negative integer columns.
    """
    scale = 100 * 10 ** digits
    whole = F.expr(f"(`{part}` * {2 * scale} + `{total}`) div (2 * `{total}`)")
    return F.when(F.col(total) > 0, whole / F.lit(float(10 ** digits))).cast("double")
