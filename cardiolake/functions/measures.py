"""Shared measures: exact rounding, rates and means.

Every published rate and mean is rounded half away from zero. Rounding a
double quotient misplaces ties (201 deaths in 20,000 rows is 1.005 %, which a
binary double holds as 1.00499...), so ratios of whole numbers are rounded in
integer arithmetic: round(n / d, k) = sign(n) * ((2|n|10^k + d) div 2d) / 10^k.
Sums and counts are computed first, so every measure also works on
pre-aggregated partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardiolake.functions.text import col_of


def round_ratio(num: Column, den: Column, k: int, scale: int = 1) -> Column:
    """scale * num / den rounded half away from zero to k places; null when den is 0 or null.

    num and den must be whole numbers (counts, or sums of values held in
    integer units). The arithmetic is in 38-digit decimals, so products of
    counts (used for exact differences of rates) do not overflow.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    twice = F.abs(n) * F.lit(2 * scale * 10 ** k).cast("decimal(10,0)")
    q = F.call_function("div", twice + d, d * F.lit(2).cast("decimal(1,0)"))
    return F.when(d > 0, (F.signum(n) * q / F.lit(10 ** k)).cast("double"))


def exact_rate(num: Column | str, den: Column | str) -> Column:
    """num / den as a 19-place decimal, for ordering and ranking by an unrounded rate.

    Two different fractions with denominators up to about 3 billion never
    compare equal at this scale, unlike doubles or the default 6 places.
    """
    return col_of(num).cast("decimal(19,0)") / col_of(den).cast("decimal(19,0)")


def rows() -> Column:
    """Row count of a group (0 on an empty input)."""
    return F.count(F.lit(1))


def count_true(cond: Column) -> Column:
    """Rows where a predicate holds; 0 (not null) for an empty input."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def pct(cond: Column, k: int) -> Column:
    """100 × rows where cond holds / all rows, rounded to k places; null for no rows."""
    return round_ratio(count_true(cond), rows(), k, 100)


def scaled_sum(c: Column | str, decimals: int = 0, wide: bool = False) -> Column:
    """Sum of a column held in integer units of 10^-decimals (exact for such values).

    `wide` sums in 38-digit decimals for values whose total may pass 2^63.
    """
    x = col_of(c)
    if decimals:
        x = F.round(x * F.lit(10 ** decimals), 0)
    return F.sum(x.cast("decimal(38,0)" if wide else "long"))


def mean(c: Column | str, k: int, decimals: int = 0, wide: bool = False) -> Column:
    """Mean of the non-null values rounded to k places; values carry at most `decimals` places."""
    return round_ratio(scaled_sum(c, decimals, wide), F.count(col_of(c)) * F.lit(10 ** decimals), k)


def mean_of_sums(total: Column, count: Column, k: int, decimals: int = 0) -> Column:
    """Mean from a pre-aggregated integer-unit sum and count."""
    return round_ratio(total, count * F.lit(10 ** decimals), k)


def is_expired(outcome: Column | str = "outcome") -> Column:
    return col_of(outcome) == F.lit("Expired")


def mortality_pct(k: int = 2, outcome: Column | str = "outcome") -> Column:
    """100 × Expired rows / all rows of the group (DAMA and null outcomes included)."""
    return pct(is_expired(outcome), k)
