"""Clinical codes, bands and the additive risk score as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardiolake.functions.text import col_of, trimmed
from cardiolake.schema import AGE_GROUPS, EF_BANDS, EF_NOT_MEASURED


def decode(c: Column | str, codes: dict[str, str]) -> Column:
    """Trim and upper-case a code, then map it to its label; anything else is null."""
    u = F.upper(trimmed(c))
    out = None
    for code, label in codes.items():
        out = (F.when(u == code, F.lit(label)) if out is None
               else out.when(u == code, F.lit(label)))
    return out


def age_group(age: Column | str) -> Column:
    """Whole-year age band; 0, negative, above 200 or null give null."""
    a = col_of(age)
    out = None
    for label, lo, hi in AGE_GROUPS:
        cond = a.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def risk_score(diabetes: Column | str, hypertension: Column | str, cad: Column | str,
               ckd: Column | str, ef: Column | str, creatinine: Column | str) -> Column:
    """diabetes + hypertension + cad + ckd + (ef < 40) + (creatinine > 1.5), 0..6."""
    def term(cond: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))

    return (term(col_of(diabetes) == 1) + term(col_of(hypertension) == 1)
            + term(col_of(cad) == 1) + term(col_of(ckd) == 1)
            + term(col_of(ef) < 40) + term(col_of(creatinine) > 1.5))


def risk_category(score: Column | str) -> Column:
    """0 Low, 1-2 Moderate, 3-4 High, 5-6 Critical."""
    s = col_of(score)
    return (F.when(s == 0, "Low Risk")
            .when(s.between(1, 2), "Moderate Risk")
            .when(s.between(3, 4), "High Risk")
            .when(s.between(5, 6), "Critical Risk"))


def risk_band(score: Column | str) -> Column:
    """Re-banded score used to validate the tiers: >=5, >=3, >=1, else (null too) Low."""
    s = col_of(score)
    return (F.when(s >= 5, "Critical Risk").when(s >= 3, "High Risk")
            .when(s >= 1, "Moderate Risk").otherwise("Low Risk"))


def ef_category(ef: Column | str) -> Column:
    """Numbered ejection-fraction band label; null is 'Not Measured'."""
    e = col_of(ef)
    out = F.when(e.isNull(), F.lit(EF_NOT_MEASURED))
    for label, lo in EF_BANDS:
        out = out.when(e >= lo, F.lit(label)) if lo is not None else out.otherwise(F.lit(label))
    return out
