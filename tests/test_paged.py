"""Paged JSON reading: stops at the first missing or empty page and keeps repeated records."""

import json

from fareway.sources.paged import fetch_pages, first_unread_page, records_from_pages


def _page(*ids):
    return json.dumps([{"id": i, "name": f"r{i}"} for i in ids])


def test_reading_stops_at_the_first_gap(spark):
    # Made-up pages: 1 and 2 hold records, 3 is missing, 4 and 9 lie past the gap.
    pages = spark.createDataFrame(
        [(1, _page(1, 2)), (2, _page(2, 3)), (4, _page(4)), (9, _page(9))], "page_number long, body string")
    assert first_unread_page(pages) == 3
    got = sorted(r.id for r in records_from_pages(pages, "id long, name string").collect())
    assert got == [1, 2, 2, 3]


def test_reading_stops_at_an_empty_page_and_needs_the_first(spark):
    pages = spark.createDataFrame([(1, _page(1)), (2, "[]"), (3, _page(3))], "page_number long, body string")
    assert [r.id for r in records_from_pages(pages, "id long, name string").collect()] == [1]
    later = spark.createDataFrame([(2, _page(2))], "page_number long, body string")
    assert records_from_pages(later, "id long, name string").count() == 0


def test_fetching_in_waves_until_an_empty_page(spark):
    # Made-up API: 20 pages of two records each, then empty pages.
    bodies = {n: _page(2 * n, 2 * n + 1) for n in range(1, 21)}

    def fetch(n):
        return bodies.get(n, "[]")

    pages = fetch_pages(spark, fetch, wave=8)
    records = records_from_pages(pages, "id long, name string")
    assert sorted(r.id for r in records.collect()) == list(range(2, 42))
