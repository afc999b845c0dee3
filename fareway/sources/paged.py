"""Paged JSON sources: numbered pages read from the first one up to the first empty or missing
page, then flattened into records.

Two entry points share the record handling:

* ``records_from_pages`` works on pages already fetched into a table ``(page_number, body)``;
  finding where reading stops is a join and an aggregate, so it scales with the page count.
* ``fetch_pages`` fetches pages with a user function on the executors, a wave of page numbers at
  a time, until a wave contains an empty page. Each fetched wave is checkpointed to the shared
  checkpoint folder, so a lost executor never makes the API be called for a page again.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fareway.schemas import ddl_schema
from fareway.sources.tables import snake_case

PAGE_SCHEMA = "page_number long, body string"
_NO_STOP = 2**62


def _is_empty_page(body) -> F.Column:
    items = F.from_json(body, "array<string>")
    return items.isNull() | (F.size(items) == 0)


def first_unread_page(pages: DataFrame, first_page: int = 1) -> int:
    """The first page number at which reading stops: a missing page or an empty array.

    Reads one aggregated number to the driver.
    """
    present = pages.where(F.col("page_number") >= first_page).select("page_number", "body")
    numbers = present.select("page_number")
    successors = numbers.select((F.col("page_number") + 1).alias("page_number"))
    gaps = successors.join(numbers, "page_number", "left_anti")
    empties = present.where(_is_empty_page(F.col("body"))).select("page_number")
    candidates = (
        empties.unionByName(gaps)
        .select(F.col("page_number").alias("stop"), F.lit(0).alias("has_first"))
        .unionByName(
            numbers.where(F.col("page_number") == first_page).select(
                F.lit(None).cast("long").alias("stop"), F.lit(1).alias("has_first")
            )
        )
    )
    row = candidates.agg(F.min("stop").alias("stop"), F.max("has_first").alias("has_first")).first()
    if not row["has_first"]:
        return first_page
    return row["stop"] if row["stop"] is not None else _NO_STOP


def records_from_pages(pages: DataFrame, record_schema: StructType | str, first_page: int = 1) -> DataFrame:
    """Records of the pages read in order from ``first_page`` up to the first empty or missing
    page; pages after it are ignored even if present. Repeated records are kept.

    ``record_schema`` is a StructType or DDL text such as 'id long, name string'.
    """
    if isinstance(record_schema, str):
        record_schema = ddl_schema(record_schema)
    stop = first_unread_page(pages, first_page)
    read = pages.where((F.col("page_number") >= first_page) & (F.col("page_number") < stop))
    items = F.from_json(F.col("body"), ArrayType(record_schema))
    return read.select(F.explode(items).alias("_r")).select("_r.*")


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are NULL in every row (one aggregate pass decides which)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    keep = [c for c in df.columns if counts[c] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def snake_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case ('Trip_Pickup_DateTime' -> 'trip_pickup_date_time')."""
    return df.select(*[F.col(f"`{c}`").alias(snake_case(c)) for c in df.columns])


def fetch_pages(
    spark: SparkSession,
    fetch: Callable[[int], str | None],
    first_page: int = 1,
    wave: int = 16,
) -> DataFrame:
    """Fetch numbered pages with ``fetch(page_number) -> body`` (None when the page is missing),
    ``wave`` pages per round on the executors, until a round holds a missing or empty page.

    Returns the fetched pages ``(page_number, body)``; pass them to ``records_from_pages``.
    """

    def fetch_batch(batches):
        for batch in batches:
            numbers = batch["id"].tolist()
            bodies = [fetch(int(n)) for n in numbers]
            yield pd.DataFrame({"page_number": numbers, "body": bodies})

    fetched = None
    start = first_page
    while True:
        ids = spark.range(start, start + wave, numPartitions=min(wave, 8))
        got = ids.mapInPandas(fetch_batch, PAGE_SCHEMA).where(F.col("body").isNotNull())
        got = got.checkpoint(eager=True)
        fetched = got if fetched is None else fetched.unionByName(got)
        done = got.where(_is_empty_page(F.col("body"))).limit(1).count() > 0 or got.count() < wave
        if done:
            return fetched
        start += wave
