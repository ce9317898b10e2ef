"""Interval join: points of an entity matched to the entity's intervals that contain them.

Joining on the entity alone compares every point of an entity with every
interval of it, all inside one task, which is quadratic and collapses on a hot
entity. Here each interval is exploded into the fixed-width time buckets it
touches and each point gets its single bucket, so the equi-join runs on
(entity, bucket) and the containment test is a residual predicate. A point
has one bucket, so no pair is produced twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _bucket(ts: str, width_micros: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(width_micros)).cast("long")


def interval_join(points: DataFrame, intervals: DataFrame, keys: list[str], point_ts: str,
                  start_ts: str, end_ts: str, bucket_hours: float = 6.0) -> DataFrame:
    """Inner join of points to intervals with equal ``keys`` and start <= point <= end.

    Both ends are inclusive; a point on the border of two intervals pairs with
    both. Rows with a NULL key or time pair with nothing. Column names of the
    two sides must not overlap outside ``keys``.
    """
    width = int(bucket_hours * 3_600_000_000)
    spans = (intervals
             .where(F.col(start_ts).isNotNull() & F.col(end_ts).isNotNull()
                    & (F.col(start_ts) <= F.col(end_ts)))
             .withColumn(BUCKET, F.explode(F.sequence(_bucket(start_ts, width), _bucket(end_ts, width)))))
    located = points.where(F.col(point_ts).isNotNull()).withColumn(BUCKET, _bucket(point_ts, width))
    cond = [located[k] == spans[k] for k in keys] + [
        located[BUCKET] == spans[BUCKET],
        located[point_ts] >= spans[start_ts],
        located[point_ts] <= spans[end_ts],
    ]
    joined = located.join(spans, cond, "inner")
    out_cols = [located[k] for k in keys] + \
        [located[c] for c in points.columns if c not in keys] + \
        [spans[c] for c in intervals.columns if c not in keys]
    return joined.select(*out_cols)
