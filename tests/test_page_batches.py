"""Tests for Python worker memory usage when parsing stored pages."""

import pyarrow as pa
from pyspark.sql import functions as F

from roomsift.operators import pages
from tests.support import values


def test_parsed_pages_in_memory_are_bounded_regardless_of_batch_size(
    spark, monkeypatch
):
    class TrackedFields(dict):
        alive = 0

        def __init__(self, kind, html, selectors):
            TrackedFields.alive += 1
            super().__init__(profile=f"{html} {TrackedFields.alive}")

        def __del__(self):
            TrackedFields.alive -= 1

    monkeypatch.setattr(pages, "read_page", TrackedFields)
    pages_df = spark.range(2000, numPartitions=1).selectExpr(
        "id", "'profile' AS kind", "string(id) AS html"
    )
    results = [
        text.split()
        for _, text in values(pages.parse_pages(pages_df, ["profile"]), "id", "profile")
    ]
    assert [int(html) for html, _ in results] == list(range(2000))
    assert max(int(live_count) for _, live_count in results) <= 256


def test_limits_arrow_batch_size_without_truncating_pages(spark):
    @F.arrow_udf("array<bigint>")
    def get_page_and_batch_sizes(html: pa.Array) -> pa.Array:
        return pa.array([[len(page.as_py()), len(html)] for page in html])

    pages_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('x', if(id = 7, 3000000, 100000)) AS html"
    )
    with pages.limit_page_batch_size(spark):
        results = [
            row[0]
            for row in pages_df.select(get_page_and_batch_sizes("html")).collect()
        ]
    assert sorted(length for length, _ in results) == [100_000] * 199 + [3_000_000]
    assert max(batch_size for _, batch_size in results) <= 11
