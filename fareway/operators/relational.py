"""Generic relational operators: filters, lookups, aggregates, windows, sorts and unions.

They take column names and return DataFrames, so Catalyst sees one declarative plan: filters on
scan columns reach the Parquet reader, projections prune columns, and aggregates run a partial
(map-side) phase before their shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.columns import ColumnOrName, _col

# Largest lookup table that joins broadcast without further thought. Lookups above it are left
# to the planner (sort-merge join, or adaptive execution's runtime broadcast when it measures
# the side as small).
BROADCAST_ROW_LIMIT = 1_000_000


# ---------------------------------------------------------------- filters

def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def _time_lit(df: DataFrame, ts: str, value) -> Column:
    """A time literal typed like column ``ts`` (wall-clock or instant), from text or datetime."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else str(value)
    return F.lit(text).cast(df.schema[ts].dataType)


def filter_period(df: DataFrame, ts: str, start=None, end=None) -> DataFrame:
    """Half-open time range ``start <= ts < end``; a range comparison, so it is pushed to the scan.
    A bound that is None is left open."""
    if start is not None:
        df = df.where(F.col(ts) >= _time_lit(df, ts, start))
    return df if end is None else df.where(F.col(ts) < _time_lit(df, ts, end))


def _as_date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def filter_dates(df: DataFrame, ts: str, first, last, day_col: str | None = None) -> DataFrame:
    """Inclusive calendar days of ``ts``.

    Written as a half-open range on the time itself so the Parquet reader can skip row groups;
    when the table is partitioned by a day column, the same range on ``day_col`` prunes partitions.
    """
    lo = _as_date(first)
    hi = _as_date(last) + _dt.timedelta(days=1)
    out = df
    if day_col is not None:
        out = out.where(F.col(day_col).between(F.lit(lo), F.lit(_as_date(last))))
    return filter_period(out, ts, lo.isoformat(), hi.isoformat())


def valid_fares(trips: DataFrame) -> DataFrame:
    """Trips with a positive fare and distance, paid by cash or credit card."""
    return trips.where(
        (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & F.col("payment_type_description").isin("Cash", "Credit card")
    )


def recent_rows(df: DataFrame, ts: str, days_back: int, as_of) -> DataFrame:
    """Rows at or after midnight ``days_back`` days before ``as_of``; no upper bound."""
    start = (_as_date(as_of) - _dt.timedelta(days=days_back)).isoformat()
    return df.where(F.col(ts) >= _time_lit(df, ts, start))


# ---------------------------------------------------------------- joins

def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a lookup side for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Above the bound the side is returned as is and
    the planner picks a shuffle join, so a lookup that grows never overloads executors' memory.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def attach_zones(
    trips: DataFrame,
    zones: DataFrame,
    how: str = "inner",
    pickup_key: str = "pickup_locationid",
    dropoff_key: str = "dropoff_locationid",
    attrs: Sequence[str] = ("borough", "zone"),
    zone_key: str = "locationid",
) -> DataFrame:
    """Join one zone table twice, as the pickup and as the dropoff zone.

    Adds ``pickup_<attr>`` and ``dropoff_<attr>`` columns. The zone table is broadcast after a
    size check, so the large trip side is never shuffled for these joins.
    """
    small = bounded_broadcast(zones.select(zone_key, *attrs))
    out = trips
    for role, key in (("pickup", pickup_key), ("dropoff", dropoff_key)):
        side = small.select(
            F.col(zone_key).alias(f"_{role}_zone_key"),
            *[F.col(a).alias(f"{role}_{a}") for a in attrs],
        )
        out = out.join(side, out[key] == side[f"_{role}_zone_key"], how).drop(f"_{role}_zone_key")
    return out


# ---------------------------------------------------------------- aggregates

def count_rows(df: DataFrame, where: Column | None = None, name: str = "row_count") -> DataFrame:
    """One row: the number of rows, or of rows meeting ``where``."""
    agg = F.count(F.lit(1)) if where is None else F.count_if(where)
    return df.agg(agg.alias(name))


def count_distinct(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    return df.agg(F.count_distinct(col).alias(name or f"distinct_{col}"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``cols``; NULL is one value."""
    return df.select(*cols).distinct()


def count_by(df: DataFrame, keys: Sequence[ColumnOrName], name: str = "count") -> DataFrame:
    """Rows per key; NULL keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    ps: dict[str, float],
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Percentiles of ``col`` per group, one row per group.

    Exact continuous percentiles (position p*(n-1), linear interpolation) by default; with
    ``approx_accuracy`` a bounded-memory sketch whose answers are values of the group with rank
    error about 1/accuracy of the group size.
    """
    names = list(ps)
    fracs = [ps[n] for n in names]
    if approx_accuracy is None:
        arr = F.percentile(F.col(col).cast("double"), F.array(*[F.lit(p) for p in fracs]))
    else:
        arr = F.percentile_approx(F.col(col), F.array(*[F.lit(p) for p in fracs]), approx_accuracy)
    out = df.groupBy(*keys).agg(arr.alias("_ps"))
    return out.select(*keys, *[F.col("_ps")[i].alias(n) for i, n in enumerate(names)])


# ---------------------------------------------------------------- windows

def _orders(order_by: Sequence[ColumnOrName]) -> list[Column]:
    return [_col(o) for o in order_by]


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Keep the first row per key under ``order_by``.

    ``row_number() == 1`` lets the planner insert a partial group limit before the shuffle, so
    repeated keys are thinned on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*_orders(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def nth_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Keep the row ranked ``n`` (1-based) in each group; groups with fewer rows give nothing."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == n).drop("_rn")


def with_percentile(df: DataFrame, keys: Sequence[str], col: str, p: float, name: str) -> DataFrame:
    """Put the group's continuous percentile of ``col`` on every row.

    Computed as a grouped aggregate joined back on the keys (NULL-safe), which runs a partial
    aggregate instead of gathering each whole group into one window partition.
    """
    renamed = {k: f"_group_{i}" for i, k in enumerate(keys)}
    agg = df.groupBy(*[F.col(k).alias(renamed[k]) for k in keys]).agg(
        F.percentile(F.col(col).cast("double"), F.lit(p)).alias(name)
    )
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    return df.join(agg, cond, "left").drop(*renamed.values())


# ---------------------------------------------------------------- sorts, limits, unions

def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """The first ``k`` rows under ``order_by`` (planned as a per-partition top-k, then a merge)."""
    return df.orderBy(*_orders(order_by)).limit(k)


def union_tagged(frames: Sequence[tuple[DataFrame, str]], tag_col: str) -> DataFrame:
    """UNION ALL by column name, with a literal column naming each input."""
    out = None
    for frame, tag in frames:
        tagged = frame.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def conform(
    df: DataFrame,
    schema: dict[str, str],
    renames: dict[str, str] | None = None,
    constants: dict[str, object] | None = None,
) -> DataFrame:
    """Select, rename and strictly cast columns, then add literal columns.

    ``schema`` maps output names to types in output order; ``renames`` maps an output name to
    its source column when they differ; ``constants`` adds literal columns at the end.
    """
    renames = renames or {}
    cols = [F.col(renames.get(name, name)).cast(dtype).alias(name) for name, dtype in schema.items()]
    cols += [F.lit(value).alias(name) for name, value in (constants or {}).items()]
    return df.select(*cols)
