"""Tests for incrementally loaded tables, including retries and interrupted writes."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from roomsift.plans import catalogs
from roomsift.plans.catalogs import (
    FeedLog,
    ListingCatalog,
    PostCatalog,
    PriceHistory,
    RawPostLog,
)
from roomsift.settings import GateLimits
from roomsift.sources.files import exists
from roomsift.sources.layered import LayeredTable
from roomsift.sources.scratch import materialize, get_shared_folder, short_lived_scratch
from roomsift.sources.sinks import write_once
from roomsift.sources.tables import read_table
from tests.support import NOON, RULES, assert_same_rows, make_dataframe, offer, values
from tests.test_plans import count_shuffles_with_column


def day(offset: int):
    return NOON + timedelta(days=offset)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_write_once_is_idempotent_and_ignores_uncommitted_attempts(spark, tmp_path):
    writer = spark.range(7, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{tmp_path}/attempt-0")
    assert values(write_once(spark, str(tmp_path), lambda: spark.range(2)), "id") == [
        0,
        1,
    ]
    assert values(
        write_once(spark, str(tmp_path), lambda: pytest.fail("computed again")), "id"
    ) == [0, 1]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "attempt-0",
        "attempt-1",
    ]


def test_layer_compaction_preserves_table_contents(spark, tmp_path):
    table = LayeredTable(
        spark, str(tmp_path), "key bigint, amount bigint", add_up, fan_in=2
    )
    assert table.read().collect() == []
    for layer_no in range(7):
        table.add(
            layer_no,
            spark.range(1).selectExpr(
                f"{layer_no % 2}L AS key", f"{10**layer_no}L AS amount"
            ),
        )
    assert values(table.read(), "key", "amount") == [(0, 1_010_101), (1, 101_010)]
    assert values(table.read(before=3), "key", "amount") == [(0, 101), (1, 10)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "layer=3",
        "layer=5",
        "layer=6",
    }


def test_raw_log_handles_uncommitted_and_repeated_loads(spark, tmp_path):
    def make_posts(*run_ids):
        return make_dataframe(
            spark,
            "saved_posts",
            [{"run_id": run_id, "post_link": "a"} for run_id in run_ids],
        )

    log = RawPostLog(spark, str(tmp_path))
    assert log.append(make_posts(1, 1), key="row_id") == 2
    assert log.append(make_posts(1, 2)) == 2
    (tmp_path / "rows" / "layer=1" / "_SUCCESS").unlink()
    assert values(log.read(), "run_id") == [1, 1]
    assert log.append(make_posts(1, 2)) == 2
    assert log.append(make_posts(2, 3)) == 1
    assert log.append(make_posts(2, 3)) == 0
    assert values(log.summary(), "run_id", "posts", "links") == [
        (1, 3, 1),
        (2, 1, 1),
        (3, 1, 1),
    ]


def test_raw_log_deduplicates_posts_across_partial_and_full_loads(spark, tmp_path):
    log = RawPostLog(spark, str(tmp_path))
    posts = [{"post_link": link} for link in "abc"]
    assert [
        log.append(make_dataframe(spark, "saved_posts", posts[:count]))
        for count in (1, 3, 3, 2)
    ] == [1, 2, 0, 0]
    assert values(log.read(), "post_link") == ["a", "b", "c"]


def test_late_arriving_sightings_withdraw_superseded_posts(spark, tmp_path):
    def load(*sightings):
        fields = ("run_id", "seq", "post_link", "date_label")
        df = make_dataframe(
            spark,
            "feed_sightings",
            [dict(zip(fields, sighting)) for sighting in sightings],
        )
        log.load(df, RULES, GateLimits(post_cap=3, stale_tolerance=1))

    log = FeedLog(spark, str(tmp_path))
    initial_rows = [(1, 4, "a"), (1, 6, "b"), (1, 8, "c")]
    load(*initial_rows, (2, 1, "other run"))
    load(*initial_rows, (1, 1, "a"), (1, 2, "d"))
    all_rows = [*initial_rows, (1, 1, "a"), (1, 2, "d"), (1, 5, "e", "9วัน")]
    load(*all_rows)
    (tmp_path / "layer=2" / "_SUCCESS").unlink()
    load(*all_rows)
    load(*all_rows)
    assert values(
        log.read(), "run_id", "seq", "post_link", "logged_load", "withdrawn_load"
    ) == [
        (1, 1, "a", 2, None),
        (1, 2, "d", 2, None),
        (1, 4, "a", 1, 2),
        (1, 6, "b", 1, 3),
        (1, 8, "c", 1, 2),
        (2, 1, "other run", 1, None),
    ]


def test_feed_log_load_shuffles_content_once(spark, tmp_path, monkeypatch):
    log = FeedLog(spark, str(tmp_path))
    shuffle_counts = []
    sightings = materialize(
        make_dataframe(spark, "feed_sightings", [{"post_link": "a", "content": "text"}])
    )
    log.load(sightings, RULES)

    def record_shuffle_count(table, layer_no, changes):
        shuffle_counts.append(count_shuffles_with_column("(?:content|new)", changes))

    monkeypatch.setattr(LayeredTable, "add", record_shuffle_count)
    log.load(sightings, RULES)
    assert shuffle_counts == [1]


def test_withdrawn_and_reaccepted_posts_retain_content_after_compaction(
    spark, tmp_path
):
    log = FeedLog(spark, str(tmp_path))
    log._entries = replace(log._entries, fan_in=2)
    sightings = make_dataframe(
        spark,
        "feed_sightings",
        [{"post_link": link, "content": link * 2} for link in "abc"],
    )
    for post_cap in (3, 1, 2):
        log.load(sightings, RULES, GateLimits(post_cap=post_cap))
    assert values(log.read(), "content", "logged_load", "withdrawn_load") == [
        ("aa", 1, None),
        ("bb", 1, None),
        ("cc", 1, 2),
    ]


def test_catalog_rejects_reloading_run_with_different_rows(spark, tmp_path):
    catalog = ListingCatalog(spark, str(tmp_path))
    fetches = [{"url": "a"}, {"url": "b"}, {"run_id": 2}]
    catalog.merge(make_dataframe(spark, "listing_details", fetches[:1]))
    with pytest.raises(ValueError, match="run 1 was loaded before with other rows"):
        catalog.merge(make_dataframe(spark, "listing_details", fetches))
    assert values(catalog.read(), "url") == ["a"]


def test_post_catalog_keeps_latest_record_and_recovers_from_failed_merge(
    spark, tmp_path
):
    newer = [
        {
            "run_id": 2,
            "row_id": 5,
            "post_link": "a",
            "saved_at": day(2),
            "content": offer("no agent"),
        }
    ]
    older = [
        {"post_link": link, "author": "ann", "saved_at": day(1)}
        for link in ("a", "b", "", None)
    ]
    catalog = PostCatalog(spark, str(tmp_path))
    catalog.merge(make_dataframe(spark, "saved_posts", newer), RULES)

    failing_df = materialize(make_dataframe(spark, "saved_posts", older)).withColumn(
        "author", F.expr("if(row_id = 2, raise_error('disk lost'), author)")
    )
    with pytest.raises(SparkRuntimeException, match="disk lost"):
        catalog.merge(failing_df, RULES)
    assert values(catalog.read(), "post_link", "times_saved") == [("a", 1)]

    catalog.merge(make_dataframe(spark, "saved_posts", older), RULES)
    assert values(catalog.read(), *catalog.read().columns) == [
        ("a", day(1), day(2), 2, 5, "g", None, offer("no agent"), "renter", "owner"),
        ("b", day(1), day(1), 1, 2, "g", "ann", None, "seeker", None),
    ]


def test_inactive_listing_retains_values_and_can_be_reactivated(spark, tmp_path):
    catalog = ListingCatalog(spark, str(tmp_path))
    states = []
    for run_id, fields in [
        (1, {"title": "old"}),
        (2, {"has_detail": False}),
        (3, {"title": None}),
    ]:
        fetch = {"run_id": run_id, "fetched_at": day(run_id), **fields}
        catalog.merge(make_dataframe(spark, "listing_details", [fetch, fetch]))
        states += values(catalog.read(), "runs", "active", "title")
    assert states == [(1, True, "old"), (2, False, "old"), (3, True, None)]


def test_late_arriving_runs_split_and_merge_price_versions(spark, tmp_path):
    def make_details(run_id, *observations):
        rows = [
            {"run_id": run_id, "fetch_id": run_id * 10 + n, "url": url}
            | {"fetched_at": day(day_offset), "price_text": price}
            for n, (url, day_offset, price) in enumerate(observations)
        ]
        return make_dataframe(spark, "listing_details", rows)

    history = PriceHistory(spark, str(tmp_path))
    history.merge(
        make_details(
            1, ("a", 1, "100"), ("a", 3, "100"), ("a", 4, "ask"), ("b", 1, "7")
        )
    )
    history.merge(make_details(2, ("a", 2, "90")))
    unchanged_row = ("b", 1, 7, day(1), None, None)
    assert values(history.read(), *history.read().columns) == [
        ("a", 1, 100, day(1), day(2), None),
        ("a", 2, 90, day(2), day(3), -10),
        ("a", 3, 100, day(3), None, 10),
        unchanged_row,
    ]

    history.merge(make_details(3, ("a", 2, "100")))
    (tmp_path / "readings" / "rows" / "layer=2" / "_SUCCESS").unlink()
    assert history.read().count() == 4
    assert [history.merge(make_details(3, ("a", 2, "100"))) for _ in range(2)] == [1, 0]
    assert values(history.read(), *history.read().columns) == [
        ("a", 1, 100, day(1), None, None),
        unchanged_row,
    ]


@pytest.mark.parametrize(
    ("table", "in_one_load"),
    [
        (ListingCatalog, catalogs.update_listing_catalog),
        (PriceHistory, catalogs.update_price_history),
    ],
)
def test_out_of_order_incremental_loads_match_full_load(
    spark, crowded_spark, odd_dir, tmp_path, table, in_one_load
):
    details = read_table(spark, odd_dir, "listing_details")
    incremental = table(spark, f"{tmp_path}/piecewise")
    for run_ids in ([99, 13], [13, 11, 12, 14]):
        incremental.merge(details.filter(F.col("run_id").isin(run_ids)))
    assert_same_rows(
        incremental.read().collect(),
        in_one_load(crowded_spark, odd_dir, str(tmp_path)).collect(),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    with short_lived_scratch():
        files = materialize(existing_df).inputFiles()
    assert files and not any(exists(spark, file) for file in files)
    assert materialize(existing_df).count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
