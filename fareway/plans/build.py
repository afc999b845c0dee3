"""Build the trip warehouse in dependency order, then run the data tests.

Staging models are views (inlined into their readers' plans); the zone dimension, both fact
tables and the marts are stored as Parquet tables under one folder. The facts are stored before
the marts read them, so four marts share one computation of staging and joins instead of each
recomputing it. The data tests run last; an 'error' result fails the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.quality import QualityError
from fareway.plans.facts import fhv_facts, trip_facts
from fareway.plans.marts import (
    monthly_fare_percentiles,
    monthly_zone_revenue,
    quarterly_revenue,
    route_duration_p90,
)
from fareway.plans.quality_checks import staging_test_results
from fareway.plans.staging import stage_fhv, stage_green, stage_yellow, zone_dimension
from fareway.session import use_utc, work_path
from fareway.sources.tables import materialize, read_table


def build_trip_models(spark: SparkSession, root: str, out_root: str, fail_on_error: bool = True) -> DataFrame:
    """Build every model of the trip warehouse under ``out_root`` and test the staged trips.

    Returns one row per node in build order: ``node``, ``kind`` ('view', 'table' or 'test'),
    ``status`` and ``rows`` (stored rows of a table, failures of a test, NULL for a view).
    """
    use_utc(spark)
    zones = read_table(spark, root, "zones")
    report: list[DataFrame] = []

    def view(name: str, df: DataFrame) -> DataFrame:
        out = materialize(df, name, "view")
        report.append(_node(spark, name, "view", "success", None))
        return out

    def table(name: str, df: DataFrame) -> DataFrame:
        out = materialize(df, name, "table", f"{out_root}/{name}")
        report.append(out.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("node"), F.lit("table").alias("kind"), F.lit("success").alias("status"), "rows"))
        return out

    green = view("stg_green_trips", stage_green(read_table(spark, root, "green_trips")))
    yellow = view("stg_yellow_trips", stage_yellow(read_table(spark, root, "yellow_trips")))
    fhv = view("stg_fhv_trips", stage_fhv(read_table(spark, root, "fhv_trips")))
    dim = table("dim_zones", zone_dimension(zones))
    facts = table("fact_trips", trip_facts(green, yellow, dim))
    fhv_fact = table("fact_fhv_trips", fhv_facts(fhv, dim))
    table("monthly_zone_revenue", monthly_zone_revenue(facts))
    table("quarterly_revenue", quarterly_revenue(facts))
    table("monthly_fare_percentiles", monthly_fare_percentiles(facts))
    table("fhv_route_duration_p90", route_duration_p90(fhv_fact))

    results = staging_test_results("stg_green_trips", green, zones, dropoff_severity="error").unionByName(
        staging_test_results("stg_yellow_trips", yellow, zones)
    )
    tests = results.select(
        F.concat_ws("_", "test_name", "model", "column_name").alias("node"),
        F.lit("test").alias("kind"),
        F.col("status"),
        F.col("failures").alias("rows"),
    )
    tests_path = f"{out_root}/_tests"
    tests.write.mode("overwrite").parquet(tests_path)
    stored_tests = spark.read.parquet(tests_path)
    if fail_on_error:
        errors = stored_tests.where(F.col("status") == "error").select("node").collect()
        if errors:
            raise QualityError("failed data tests: " + ", ".join(r.node for r in errors))
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out.unionByName(stored_tests)


def _node(spark: SparkSession, name: str, kind: str, status: str, rows) -> DataFrame:
    return spark.createDataFrame([(name, kind, status, rows)], "node string, kind string, status string, rows bigint")


def trip_model_build_report(spark: SparkSession, root: str) -> DataFrame:
    return build_trip_models(spark, root, work_path(spark, "warehouse"))
