"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation. Time helpers never depend on the session time zone: local
days and wall-clock times of the mine are derived from UTC instants directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelflow.schema import MINE_TZ

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a floating value is NULL or NaN."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def present(c: str | Column) -> Column:
    """True when a floating value is neither NULL nor NaN."""
    return ~is_missing(c)


def clean(c: str | Column) -> Column:
    """The value with NaN read as NULL."""
    x = col(c)
    return F.nanvl(x.cast("double"), F.lit(None).cast("double"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or either side is NULL or NaN."""
    n, d = clean(num), clean(den)
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0), F.try_divide(n, d))


def litres_per_hour(quantity: str = "quantity", hours: str = "duration_h") -> Column:
    """Litres refuelled per hour of cycle time (a negative duration gives a negative rate)."""
    return safe_ratio(quantity, hours)


def flag_code(c: str | Column) -> Column:
    """1 for the text 'true' and 0 for 'false' in any case, NULL for anything else."""
    text = F.lower(col(c).cast("string"))
    return F.when(text == "true", F.lit(1)).when(text == "false", F.lit(0)).cast("int")


def local_wall(ts: str | Column, tz: str = MINE_TZ) -> Column:
    """The wall-clock time shown in ``tz`` at an instant, carried as a UTC-rendered timestamp."""
    return F.from_utc_timestamp(col(ts), tz)


def local_date(ts: str | Column, tz: str = MINE_TZ) -> Column:
    """The local calendar day of an instant in ``tz``, independent of the session zone."""
    micros = F.unix_micros(local_wall(ts, tz))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (negative when reversed)."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def wall_to_instant(wall: str | Column, tz: str = MINE_TZ) -> Column:
    """The UTC instant at which the clock of ``tz`` shows a wall time.

    A repeated wall time (clocks going back) takes the later instant; a skipped
    one (clocks going forward) is read with the offset in force before the change.
    """
    w = col(wall)
    first = F.make_timestamp(
        F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.minute(w),
        F.date_part(F.lit("SECOND"), w), F.lit(tz),
    )
    later = first + F.expr("INTERVAL 1 HOUR")
    repeated = F.from_utc_timestamp(later, tz) == F.from_utc_timestamp(first, tz)
    return F.when(repeated, later).otherwise(first)


def wall_from_local_string(text: str) -> Column:
    """A literal local wall-clock time, 'yyyy-MM-dd HH:mm:ss'."""
    return F.to_timestamp_ntz(F.lit(text))


def local_instant(text: str, tz: str = MINE_TZ) -> Column:
    """The instant of a literal local wall-clock time 'yyyy-MM-dd HH:mm:ss' in ``tz``."""
    return wall_to_instant(wall_from_local_string(text), tz)


def slot_day_key(wall: str | Column) -> Column:
    """Storage folder of a local day: 'Y/M/D', unpadded."""
    w = col(wall)
    return F.format_string("%d/%d/%d", F.year(w), F.month(w), F.dayofmonth(w))


def slot_file_key(wall: str | Column) -> Column:
    """Storage key of a slot file: 'Y/M/D/D_M_Y_h_m', unpadded."""
    w = col(wall)
    return F.format_string(
        "%d/%d/%d/%d_%d_%d_%d_%d",
        F.year(w), F.month(w), F.dayofmonth(w),
        F.dayofmonth(w), F.month(w), F.year(w), F.hour(w), F.minute(w),
    )


def feature_grid(columns: list[str], rows: int, cols: int) -> Column:
    """Lay ``rows * cols`` columns out row-major as an array of ``rows`` arrays of ``cols`` doubles."""
    if len(columns) < rows * cols:
        raise ValueError(f"need {rows * cols} columns, got {len(columns)}")
    return F.array(*[
        F.array(*[F.col(columns[i * cols + j]).cast("double") for j in range(cols)])
        for i in range(rows)
    ])


def kl_divergence(mu: str | Column, log_var: str | Column) -> Column:
    """Per-row KL term of a Gaussian latent: -0.5 * sum(1 + log_var - mu^2 - exp(log_var))."""
    terms = F.zip_with(col(mu), col(log_var), lambda m, lv: F.lit(1.0) + lv - m * m - F.exp(lv))
    return F.lit(-0.5) * F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def bernoulli_nll(y: str | Column, p: str | Column, eps: float = 1e-7) -> Column:
    """Per-row binary cross-entropy summed over the row, with p clipped to [eps, 1 - eps]."""
    def term(a, b):
        q = F.least(F.greatest(b, F.lit(eps)), F.lit(1.0 - eps))
        return a * F.log(q) + (F.lit(1.0) - a) * F.log(F.lit(1.0) - q)
    terms = F.zip_with(col(y), col(p), term)
    return -F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
