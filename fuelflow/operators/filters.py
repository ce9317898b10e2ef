"""Row rules for cycles: outlier rules for labelling and plausibility rules for training.

Each rule is a named boolean Column that is true when the row passes. A rule
whose operand is NULL or NaN is false, so such rows never pass. Rules are kept
separate so that reports can count them one by one, and combined into one
predicate for filtering, which Catalyst fuses into a single Filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelflow.functions.scalar import clean, flag_code

RATE_LIMIT = 240.0


def _all(*conds: Column) -> Column:
    return F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False))


def outlier_operands_missing() -> Column:
    """Any operand of the outlier rules is NULL or NaN."""
    cols = ["quantity", "duration_h", "tonnage", "loaded_time", "mean_trip_time"]
    return reduce(lambda a, b: a | b, [clean(c).isNull() for c in cols])


def cycle_outlier_rules() -> dict[str, Column]:
    """Two-regime outlier rules for closed cycles (q litres, h hours, t tonnes)."""
    q, h, t = clean("quantity"), clean("duration_h"), clean("tonnage")
    return {
        "rate": _all(h != 0, F.try_divide(q, h) <= RATE_LIMIT),
        "regime": _all(((q <= 1500) & (h < 11) & (t < 4000)) | ((q > 1500) & (h >= 11))),
        "quantity": _all(q > 50, q < 4542),
        "tonnage": _all(t > 300, t < 8000),
        "duration": _all(h < 60),
        "negative": _all(clean("loaded_time") >= 0, clean("mean_trip_time") >= 0),
    }


def passes_cycle_outliers() -> Column:
    return reduce(lambda a, b: a & b, cycle_outlier_rules().values())


def filter_cycle_outliers(df: DataFrame) -> DataFrame:
    """Keep the cycles that pass every outlier rule."""
    return df.where(passes_cycle_outliers())


def plausibility_rules() -> dict[str, Column]:
    """Range and cross-column rules for training rows, in reporting order."""
    q, h, t = clean("quantity"), clean("duration_h"), clean("tonnage")
    return {
        "quantity": _all(q > 0, q < 4542),
        "tonnage": _all(t > 0, t < 10000),
        "duration": _all(h < 60),
        "trip_time": _all(clean("mean_trip_time") >= 0),
        "off_time": _all(clean("off_time") < h),
        "active_time": _all(clean("active_time") < h),
        "loaded_time": _all(clean("loaded_time") >= 0, clean("loaded_time") <= 48),
        "rate": _all(h != 0, F.try_divide(q, h) <= RATE_LIMIT),
    }


def passes_plausibility() -> Column:
    return reduce(lambda a, b: a & b, plausibility_rules().values())


def filter_plausible(df: DataFrame) -> DataFrame:
    """Keep the rows that pass every plausibility rule."""
    return df.where(passes_plausibility())


def failed_rules(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    names = [F.when(~cond, F.lit(name)) for name, cond in rules.items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def filter_time_range(df: DataFrame, column: str, start: Column | None = None,
                      end: Column | None = None, strict_start: bool = False) -> DataFrame:
    """Keep rows whose ``column`` lies in the closed range [start, end] (or (start, end])."""
    cond = F.lit(True)
    c = F.col(column)
    if start is not None:
        cond = cond & ((c > start) if strict_start else (c >= start))
    if end is not None:
        cond = cond & (c <= end)
    return df.where(cond)


def filter_flag_true(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose text flag reads 'true' in any case."""
    return df.where(flag_code(column) == 1)
