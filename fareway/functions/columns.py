"""Column expressions used across the models, loaders and message codecs.

Every function returns a native Spark ``Column`` so the work stays inside whole-stage code
generation; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text layout of trip times inside keys, fingerprints and messages.
TIME_TEXT = "yyyy-MM-dd HH:mm:ss"

# Payment type codes and their labels; any other code is labelled EMPTY.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_OTHER = "EMPTY"

# Placeholder that stands for NULL inside a surrogate key.
NULL_MARKER = "_fareway_null_"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_text(c: ColumnOrName) -> Column:
    """A timestamp as 'YYYY-MM-DD HH:MM:SS' text (session time zone for instants)."""
    return F.date_format(_col(c), TIME_TEXT)


def surrogate_key(*parts: ColumnOrName) -> Column:
    """32-character hex MD5 of the parts' text joined by '-', NULL replaced by a marker.

    Different tuples of values give different keys (up to MD5 collisions) because the separator
    cannot be confused with a missing value.
    """
    texts = [F.coalesce(_col(p).cast("string"), F.lit(NULL_MARKER)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def row_fingerprint(parts: Sequence[ColumnOrName], sep: str = "") -> Column:
    """16-byte MD5 of the parts' text concatenated with ``sep`` (none by default), NULL as ''."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts]
    return F.unhex(F.md5(F.concat_ws(sep, *texts)))


def safe_cast(c: ColumnOrName, dtype: str, default=None) -> Column:
    """Cast where a value that does not convert becomes NULL, or ``default``."""
    out = _col(c).try_cast(dtype)
    return out if default is None else F.coalesce(out, F.lit(default).cast(dtype))


def payment_label(code: ColumnOrName) -> Column:
    """Label of a payment type code; codes outside the table, and NULL, are 'EMPTY'."""
    c = _col(code).try_cast("bigint")
    expr = None
    for k, label in PAYMENT_LABELS.items():
        expr = (F.when(c == k, label) if expr is None else expr.when(c == k, label))
    return expr.otherwise(PAYMENT_OTHER)


def bucketize(c: ColumnOrName, edges: Sequence, labels: Sequence[str]) -> Column:
    """Right-closed bands: labels[i] for edges[i-1] < c <= edges[i]; beyond the last edge and
    NULL fall in the last label. ``labels`` has one more entry than ``edges``."""
    if len(labels) != len(edges) + 1:
        raise ValueError("bucketize needs one more label than edges")
    v = _col(c)
    expr = None
    for edge, label in zip(edges, labels):
        cond = v <= F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[-1])


def replace_text(c: ColumnOrName, old: str, new: str) -> Column:
    """Literal, case-sensitive substring replacement; NULL stays NULL."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def concat_label(*parts: ColumnOrName) -> Column:
    """Concatenate text parts; NULL if any part is NULL (labels such as '2020/Q1')."""
    return F.concat(*[_col(p).cast("string") for p in parts])


def calendar_parts(ts: ColumnOrName, prefix: str = "trip_") -> dict[str, Column]:
    """Year, month and quarter of a time, as a dict for ``withColumns``."""
    t = _col(ts)
    return {
        f"{prefix}year": F.year(t),
        f"{prefix}month": F.month(t),
        f"{prefix}quarter": F.quarter(t),
    }


def truncate_time(c: ColumnOrName, unit: str) -> Column:
    """'day' gives the calendar date; 'month' the first day of the month, as dates."""
    t = _col(c)
    if unit == "day":
        return F.to_date(t)
    if unit == "month":
        return F.to_date(F.date_trunc("month", t))
    return F.date_trunc(unit, t)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from start to end; negative when end is earlier, NULL if either is."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional hours from start to end (seconds divided by 3600)."""
    return elapsed_seconds(start, end).cast("double") / F.lit(3600.0)


def boundaries_crossed(start: ColumnOrName, end: ColumnOrName, unit: str = "minute") -> Column:
    """Number of unit boundaries between two times: both truncated to the unit, then subtracted.

    From 00:00:59 to 00:01:01 this is one minute, although only two seconds elapsed.
    """
    u = unit.upper()
    return F.timestamp_diff(u, F.date_trunc(unit, _col(start)), F.date_trunc(unit, _col(end)))


def parse_timestamp(c: ColumnOrName, fmt: str = TIME_TEXT) -> Column:
    """Text to an instant in the session time zone; unreadable text gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def from_epoch_millis(c: ColumnOrName) -> Column:
    """Epoch milliseconds (integer, or text such as '123.0') to an instant; unreadable is NULL.

    The value goes through decimal so that a zero fraction reads as its integer value.
    """
    millis = _col(c).cast("string").try_cast("decimal(20,3)")
    whole = F.when(millis == F.floor(millis), millis.cast("bigint"))
    return F.timestamp_millis(whole)


def percent_change(cur: ColumnOrName, prev: ColumnOrName, places: int = 2) -> Column:
    """(cur - prev) / prev * 100, rounded half away from zero; NULL when prev is NULL or zero."""
    c, p = _col(cur).cast("double"), _col(prev).cast("double")
    return F.round(F.try_divide(c - p, F.nullif(p, F.lit(0.0))) * F.lit(100.0), places)


def money(c: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Strict cast to the money type."""
    return _col(c).cast(f"decimal({precision},{scale})")


def exact_mean(c: ColumnOrName) -> Column:
    """Mean of non-NULL values as a double, from an exact sum: deterministic whatever the
    order in which partial sums arrive; NULL when there are none."""
    v = _col(c)
    return F.try_divide(F.sum(v).cast("double"), F.count(v))
