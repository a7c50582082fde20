"""Column expressions shared by the jobs.

All of these return ``Column`` objects built from Spark's own functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardspark import presets as P


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: str | Column, decimals: int | Column) -> Column:
    """Round half to even at ``decimals`` places, as NumPy does.

    Spark's ``round`` rounds half up; ``rint`` of the scaled value rounds
    half to even on the binary value, matching ``np.round``.
    """
    scale = F.pow(F.lit(10.0), decimals if isinstance(decimals, Column) else F.lit(decimals))
    return F.rint(col_(c) * scale) / scale


def nan_to_null(c: str | Column) -> Column:
    """NaN written by a device becomes a missing value."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def parse_esi(c: str | Column = "esi", levels: Iterable[str] = P.ESI_LEVELS) -> Column:
    """Triage level as int when the raw text is exactly a valid level, else null."""
    raw = col_(c)
    return F.when(raw.isin(*levels), raw.cast("int")).cast("int")


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Bound a value to [lo, hi]; a missing value stays missing."""
    x = col_(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def is_true(c: str | Column) -> Column:
    """True only for a non-null true value."""
    return F.coalesce(col_(c), F.lit(False))


def flag_int(cond: Column) -> Column:
    """1 when the condition holds, 0 when false or unknown."""
    return F.when(cond, 1).otherwise(0)


def rush_flag(hour: str | Column = "hour", hours: Iterable[int] = P.RUSH_HOURS) -> Column:
    return flag_int(col_(hour).isin(*hours))


def late_triage(esi: str | Column = "esi", wait: str | Column = "wait_min",
                esi_max: int = P.LATE_ESI_MAX, wait_min: float = P.LATE_WAIT_MIN) -> Column:
    """Missed service target; unknown ESI or wait counts as not late."""
    return is_true((col_(esi) <= esi_max) & (col_(wait) > wait_min))


def risk_band(p: str | Column, high: float = P.BAND_HIGH, mid: float = P.BAND_MID) -> Column:
    x = col_(p)
    return (F.when(x >= high, "high").when(x >= mid, "mid")
            .when(x.isNotNull(), "low"))


def triage_bucket(esi: str | Column = "esi", spo2: str | Column = "spo2",
                  arrival: str | Column = "arrival") -> Column:
    """Care lane; the first matching rule wins and nulls never match."""
    e, s, a = col_(esi), col_(spo2), col_(arrival)
    return (F.when(is_true((s < P.HYPOXIA_SPO2) | (e == 1)), "resusc")
            .when(is_true((e == 2) | (a == "ambulance")), "urgent")
            .when(is_true(e >= 4), "fast_track")
            .otherwise("standard"))


def acuity_weight(esi: str | Column = "esi", arrival: str | Column = "arrival",
                  spo2: str | Column = "spo2") -> Column:
    """Base weight per ESI plus bumps, capped at 1; null for an unknown ESI."""
    e = col_(esi)
    base = None
    for level, w in P.ACUITY_BASE.items():
        base = (F.when(e == level, F.lit(w)) if base is None else base.when(e == level, F.lit(w)))
    bump = (F.when(is_true(col_(arrival) == "ambulance"), P.AMBULANCE_BUMP).otherwise(0.0)
            + F.when(is_true(col_(spo2) < P.HYPOXIA_SPO2), P.HYPOXIA_BUMP).otherwise(0.0))
    return F.when(base.isNotNull(), F.least(base + bump, F.lit(1.0)))


def hour_of(ts: str | Column = "ts") -> Column:
    return F.hour(col_(ts)).cast("int")


def dow_of(d: str | Column) -> Column:
    """Weekday with Monday = 0."""
    return F.weekday(col_(d)).cast("int")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from ``start`` to ``end``; works on wall-clock timestamps."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed days (floor of the interval, not calendar dates)."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("int")


def elapsed_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end`` (floor)."""
    return F.floor(micros_between(start, end) / F.lit(60_000_000)).cast("long")


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (floor)."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("long")


def symptom_items(c: str | Column = "symptoms") -> Column:
    """Pipe-delimited text to a clean list: trimmed, lower case, no empty items."""
    raw = col_(c)
    parts = F.transform(F.split(raw, r"\|"), lambda x: F.lower(F.trim(x)))
    return F.when(raw.isNull(), F.lit(None).cast("array<string>")).otherwise(
        F.filter(parts, lambda x: x != ""))


def ntz_lit(value) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
