"""Data-quality checks. Each check returns the offending rows or values, so an empty result is a
pass; ``quality_report`` turns checks into failure counts with a pass, warn or error status.

Checks are lazy DataFrames. A report unions their counts into one plan and one job. Each check
keeps its own filters, which the optimizer may push below the checked model's shuffles, so the
model can be recomputed per check; for a model behind a shuffle, read the checks from a stored
copy, or compute them in one pass as the staging tests do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.operators.relational import bounded_broadcast


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with row counts. NULL in the list is ignored
    and NULL values are not reported (``NOT IN`` with a NULL would otherwise flag nothing)."""
    accepted = [v for v in values if v is not None]
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*accepted))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_references(df: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL ``col`` has no ``key`` in ``parent`` (a foreign-key test)."""
    keys = bounded_broadcast(parent.select(F.col(key).alias("_parent_key")).distinct())
    rows = df.where(F.col(col).isNotNull())
    return rows.join(keys, rows[col] == keys["_parent_key"], "left_anti")


@dataclass(frozen=True)
class Check:
    """One named test of one model column, with its severity on failure ('warn' or 'error')."""

    model: str
    test_name: str
    column_name: str
    failures: DataFrame
    severity: str = "warn"


def quality_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check: failure count and 'pass', or the check's severity when it fails."""
    parts = []
    for c in checks:
        parts.append(
            c.failures.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(c.model).alias("model"),
                F.lit(c.test_name).alias("test_name"),
                F.lit(c.column_name).alias("column_name"),
                F.col("failures"),
                F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit(c.severity)).alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class QualityError(RuntimeError):
    """Raised when a check with severity 'error' fails."""


def raise_on_error(report: DataFrame) -> DataFrame:
    """Fail the run if any check reports 'error'; returns the report otherwise.

    Reads only the failing rows' names, a result bounded by the number of checks.
    """
    bad = report.where(F.col("status") == "error").select("model", "test_name", "column_name", "failures")
    errors = bad.collect()
    if errors:
        raise QualityError("failed data tests: " + "; ".join(
            f"{r.model}.{r.test_name}({r.column_name}) failures={r.failures}" for r in errors))
    return report
