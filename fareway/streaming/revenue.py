"""Live revenue of green trips per pickup day and zone, in which every trip counts once.

A producer may send a trip again at any later time, so a message is known by a hash of its whole value and
all hashes are kept. Each micro-batch stores the hashes that are new and the sums of their trips under its
own number, then states anew the totals of the days it touches. Replaying a micro-batch writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareway.operators.relational import bounded_broadcast
from fareway.schemas import ddl_schema
from fareway.session import use_utc, work_path
from fareway.sources.tables import read_table
from fareway.streaming.jobs import Workspace
from fareway.streaming.sinks import upsert_batch, with_trigger
from fareway.streaming.sources import read_topic_files
from fareway.streaming.transforms import decode_green_trips

KEYS = ["pickup_date", "pickup_locationid"]
HASHES = ddl_schema("message binary, batch_id bigint")
SUMS = ddl_schema("pickup_date date, pickup_locationid int, trips bigint, revenue decimal(28,2), batch_id bigint")
REVENUE = ddl_schema("pickup_date date, pickup_locationid int, borough string, zone string, trips bigint, revenue decimal(28,2)")


def zone_day_revenue_job(spark: SparkSession, source: str, zones: DataFrame, ws: Workspace, trigger: str | None = "available",
                         max_files: int | None = None) -> StreamingQuery:
    """Keep the table ``zone_day_revenue`` of the workspace up to date with the trip topic.

    It holds one row per pickup day (UTC) and pickup location, NULL being a value of its own. Trips without
    a known zone count too, and so do late ones. Messages that don't decode as trips are left out.
    """
    hashes, sums = ws.table("counted_messages"), ws.table("zone_day_sums")
    names = bounded_broadcast(zones.select(F.col("locationid").alias("pickup_locationid"), "borough", "zone"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # the folders exist from the first micro-batch on; only those before this one count
        known = session.read.schema(HASHES).parquet(hashes).where(F.col("batch_id") < batch_id) if batch_id else session.createDataFrame([], HASHES)
        trips = batch.where("_ok").withColumn("message", F.unhex(F.sha2("value", 256))).dropDuplicates(["message"])
        fresh = trips.join(known.select("message"), "message", "left_anti").select(
            "message", F.to_date("lpep_pickup_datetime").alias("pickup_date"), F.col("PULocationID").alias("pickup_locationid"), F.col("total_amount").cast("decimal(18,2)").alias("amount"))
        fresh.persist()
        added = fresh.groupBy(*KEYS).agg(F.count("*").alias("trips"), F.sum("amount").cast("decimal(28,2)").alias("revenue"))
        added.write.mode("overwrite").parquet(f"{sums}/batch_id={batch_id}")
        fresh.select("message").write.mode("overwrite").parquet(f"{hashes}/batch_id={batch_id}")
        fresh.unpersist()
        every = session.read.schema(SUMS).parquet(sums).where(F.col("batch_id") <= batch_id)
        days = every.where(F.col("batch_id") == batch_id).select(F.col("pickup_date").alias("day")).distinct()
        touched = every.join(days, F.col("pickup_date").eqNullSafe(F.col("day")), "left_semi")
        totals = touched.groupBy(*KEYS).agg(F.sum("trips").alias("trips"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
        upsert_batch(totals.join(names, "pickup_locationid", "left").select(*REVENUE.fieldNames()), batch_id, ws.table("zone_day_revenue"),
                     f"{ws.checkpoint('zone_day_revenue')}/staging", KEYS, "pickup_date")

    trips = decode_green_trips(read_topic_files(spark, source, max_files_per_trigger=max_files))
    return with_trigger(trips.writeStream.option("checkpointLocation", ws.checkpoint("zone_day_revenue")).foreachBatch(write), trigger).start()


def zone_day_revenue(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The live revenue table as it stands."""
    return spark.read.schema(REVENUE).parquet(ws.table("zone_day_revenue")).select(*REVENUE.fieldNames())


def stream_zone_day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per pickup day and zone after streaming the whole trip topic."""
    ws = Workspace(work_path(use_utc(spark), "zone-day-revenue"))
    zone_day_revenue_job(spark, f"{root}/trip_messages.parquet", read_table(spark, root, "zones"), ws).awaitTermination()
    return zone_day_revenue(spark, ws)
