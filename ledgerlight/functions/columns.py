"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight import config as C

MONEY = T.DecimalType(18, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Exact money: order-independent sums in decimal(18,2)."""
    return col(c).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def upper_trim(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def normalized_direction(c: str | Column) -> Column:
    """Trimmed lower case; credit/cr/in -> inflow, debit/dr/out -> outflow; other text kept."""
    d = F.lower(F.trim(col(c)))
    return (F.when(d.isin(*C.INFLOW_WORDS), F.lit("inflow"))
            .when(d.isin(*C.OUTFLOW_WORDS), F.lit("outflow"))
            .otherwise(d))


def invoice_kind(c: str | Column) -> Column:
    """Trimmed lower invoice type with 'sale' read as 'sales'."""
    t = F.lower(F.trim(col(c)))
    return F.when(t == "sale", F.lit("sales")).otherwise(t)


def ratio_if_positive(num: Column, den: Column, default: float = 0.0) -> Column:
    """num / den when den > 0, else the default (also for null inputs)."""
    return F.when(den > 0, num / den).otherwise(F.lit(default)).cast("double")


def pct_gap(a: str | Column, b: str | Column) -> Column:
    """|a - b| / max(|a|, |b|), 0 when both are 0."""
    a, b = col(a).cast("double"), col(b).cast("double")
    top = F.greatest(F.abs(a), F.abs(b))
    return F.when(top == 0, F.lit(0.0)).otherwise(F.abs(a - b) / top)


def clamp(c: Column, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), c))


def risk_segment(pd: str | Column) -> Column:
    p = col(pd)
    return (F.when(p < C.SEGMENT_LOW, F.lit("Low Risk"))
            .when(p < C.SEGMENT_MEDIUM, F.lit("Medium Risk"))
            .otherwise(F.lit("High Risk")))


def closed_form_segment(pd: str | Column) -> Column:
    p = col(pd)
    return (F.when(p < C.CLOSED_FORM_LOW, F.lit("Low Risk"))
            .when(p < C.CLOSED_FORM_MEDIUM, F.lit("Medium Risk"))
            .otherwise(F.lit("High Risk")))


def risk_band(pd: str | Column) -> Column:
    p = col(pd)
    return (F.when(p <= C.BAND_LOW, F.lit("Low"))
            .when(p <= C.BAND_MEDIUM, F.lit("Medium"))
            .otherwise(F.lit("High")))


def segment_order(segment: str | Column) -> Column:
    """Low < Medium < High, for 'worse segment' comparisons."""
    s = col(segment)
    return (F.when(s.startswith("Low"), F.lit(0))
            .when(s.startswith("Medium"), F.lit(1))
            .when(s.startswith("High"), F.lit(2)))


def decision_guidance(segment: str | Column, pd: str | Column) -> Column:
    s, p = col(segment), col(pd)
    return (F.when(s == "Low Risk", F.lit("Continue Monitoring"))
            .when((s == "Medium Risk") & (p > C.GUIDANCE_EVIDENCE_PD), F.lit("Additional Evidence Required"))
            .when(s == "Medium Risk", F.lit("Continue Monitoring"))
            .otherwise(F.lit("Manual Review Recommended")))


def normalized_name(c: str | Column) -> Column:
    """Lower case; every non letter/digit becomes a space; spaces squeezed and trimmed."""
    spaced = F.regexp_replace(F.lower(F.coalesce(col(c), F.lit(""))), r"[^\p{L}\p{N}]", " ")
    return F.trim(F.regexp_replace(spaced, " +", " "))


def name_tokens(c: str | Column) -> Column:
    n = normalized_name(c)
    return F.when(n == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.split(n, " ")))


def token_jaccard(a: Column, b: Column) -> Column:
    """Distinct shared tokens / distinct tokens in either; 1 if both empty, 0 if one is."""
    sa, sb = F.size(a), F.size(b)
    return (F.when((sa == 0) & (sb == 0), F.lit(1.0))
            .when((sa == 0) | (sb == 0), F.lit(0.0))
            .otherwise(F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))))


def name_similarity(a: str | Column, b: str | Column) -> Column:
    return token_jaccard(name_tokens(a), name_tokens(b))


def month_number(d: str | Column) -> Column:
    """Months since year 0; a translation-invariant month index for slopes."""
    return (F.year(col(d)) * 12 + F.month(col(d))).cast("double")


def strict_iso_date(c: str | Column) -> Column:
    """Text in exactly yyyy-MM-dd form that is a real date, else null."""
    t = col(c)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def finite_or_null(c: str | Column) -> Column:
    """NaN and +/- infinity become null (strict JSON has no such numbers)."""
    x = col(c).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def stable_uniform(seed: int, *cols: str | Column) -> Column:
    """Deterministic uniform number in [0, 1) from the seed and key columns."""
    h = F.xxhash64(F.lit(seed), *[col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def sigmoid(x: str | Column) -> Column:
    return 1.0 / (1.0 + F.exp(-col(x)))


def annuity_present_value(emi: str | Column, annual_rate: str | Column, tenure_months: str | Column) -> Column:
    """Present value of ``tenure_months`` instalments at the monthly rate annual_rate / 12."""
    i = col(annual_rate) / 12.0
    return F.when(i > 0, col(emi) * (1 - F.pow(1 + i, -col(tenure_months))) / i).otherwise(
        col(emi) * col(tenure_months))


def band(value: str | Column, low_max: float, medium_max: float) -> Column:
    """Low when value <= low_max, Medium when <= medium_max, else High."""
    v = col(value)
    return F.when(v <= low_max, F.lit("Low")).when(v <= medium_max, F.lit("Medium")).otherwise(F.lit("High"))


def threshold_decision(pd: str | Column, threshold: float = 0.5) -> Column:
    """1 when the probability of default reaches the threshold, else 0."""
    return (col(pd) >= threshold).cast("int")


def days_between(a: str | Column, b: str | Column) -> Column:
    """Whole days from date a to date b."""
    return F.datediff(col(b), col(a))


def months_from_start(d: str | Column, n: int | Column) -> Column:
    """First day of d's month moved n calendar months."""
    return F.add_months(F.trunc(col(d), "MM"), n if isinstance(n, Column) else F.lit(n))


def ratio_band(x: str | Column, tolerance: float) -> Column:
    """Band of a value by its relative size, four tolerances wide (sign apart; zero has its own band 0).

    Used as an extra equi-join key so only values close in relative size meet: with |a - b| / max(|a|, |b|)
    <= tolerance, the band of b is among the ``ratio_band_neighbours`` of a.  The exact test still follows the join.
    """
    return _shifted_band(x, tolerance, 0.0)


def _shifted_band(x: str | Column, tolerance: float, tolerances: float) -> Column:
    """The band of a value whose size is moved by so many tolerances."""
    width = -4 * math.log(1.0 - tolerance)
    v = col(x).cast("double")
    magnitude = F.floor(F.log(F.abs(v)) / width + F.lit(tolerances / 4)) + F.lit(10_000_000)
    return (F.when(v == 0, F.lit(0).cast("long"))
            .when(v > 0, magnitude.cast("long")).otherwise(-magnitude.cast("long")))


def ratio_band_neighbours(x: str | Column, tolerance: float) -> Column:
    """The one or two bands that hold all values within the tolerance of a value."""
    reach = 1.0 + 1e-6
    return F.array_distinct(F.array(_shifted_band(x, tolerance, -reach), _shifted_band(x, tolerance, reach)))
