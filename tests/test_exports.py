"""Tests for published exports, read independently of the library after overwrites and failures."""

import csv
from collections import Counter
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from roomsift.plans.backfill import run_backfill
from roomsift.plans.feed import feed_collect_and_triage, publish_exports
from roomsift.sources import files
from roomsift.sources.run_exports import ExportSpec, RunExports
from roomsift.sources.scratch import materialize
from roomsift.sources.sinks import read_output_table, write_table
from tests.support import (
    NOON,
    assert_same_rows,
    read_csv_rows,
    offer,
    values,
    write_tables,
)
from tests.test_pages import article

SCHEMA = "run_id bigint, group_id string, text string"
OUTPUTS = {
    "texts": ExportSpec("true", ["group_id", "text"], ["group_id", "text"]),
    "counts": ExportSpec("true", ["text"], counted_as="times"),
}


def read_records(directory):
    """Return all Parquet and CSV records in a directory as sorted tuples of strings."""
    rows = [
        row
        for file in directory.glob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    ]
    return sorted(
        tuple(map(str, row.values())) for row in rows + read_csv_rows(directory)
    )


def assert_published(output_dir, rows):
    counts = Counter((str(run_id), text) for run_id, _, text in rows)
    assert read_records(output_dir / "texts") == sorted(
        tuple(map(str, row)) for row in rows
    )
    assert read_records(output_dir / "counts") == sorted(
        (*key, str(count)) for key, count in counts.items()
    )


def replace(exports, keys, rows, text_expr="text"):
    keys_df = exports.spark.createDataFrame(
        keys, ", ".join(SCHEMA.split(", ")[: len(keys[0])])
    )
    df = materialize(exports.spark.createDataFrame(rows, SCHEMA))
    return exports.replace(keys_df, df.withColumn("text", F.expr(text_expr)))


def snapshot_files(directory):
    return {
        file.name: (file.stat().st_ino, file.read_bytes())
        for file in directory.iterdir()
    }


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_replace_preserves_other_runs_even_on_failure(spark, tmp_path, file_format):
    exports = RunExports(spark, str(tmp_path), SCHEMA, OUTPUTS, file_format)
    before = [(1, "g", "old"), (2, "g", "neighbour"), (11, "g", "emptied")]
    replace(exports, [(1,), (2,), (11,)], before)
    with pytest.raises(SparkRuntimeException, match="disk lost"):
        replace(
            exports,
            [(1,), (5,)],
            [(1, "g", "a"), (5, "g", "b")],
            "string(raise_error('disk lost'))",
        )
    assert_published(tmp_path, before)

    after = [(1, "h", "new"), (2, "g", "neighbour"), (31, "g", "added")]
    replace(exports, [(1,), (11,), (31,)], after[::2])
    assert_published(tmp_path, after)
    assert_same_rows(exports.read("texts").collect(), after)
    assert values(exports.runs(), "run_id") == [1, 2, 11, 31]
    assert not list(tmp_path.glob("_state/staged-*"))


def test_repeated_feed_replacements_keep_current_rows_exactly_once(
    crowded_spark, tmp_path
):
    exports = RunExports(
        crowded_spark, str(tmp_path), SCHEMA, OUTPUTS, "csv", file_rows=40
    )
    rng, rows = Random(1), []
    for sizes in ([1, 3], [0, 2, 90], [0, 0, 30], [0]):
        feeds = rng.sample(
            [(run_id, group) for run_id in range(-1, 6) for group in "gh"], 7
        )
        new_rows = [
            (*feed, rng.choice("abcdefgh"))
            for feed in feeds
            for _ in range(rng.choice(sizes))
        ]
        replace(exports, feeds + feeds[:2], new_rows)
        rows = [row for row in rows if row[:2] not in feeds] + new_rows
        assert_published(tmp_path, rows)
    assert all(
        file.read_text().startswith("run_id,group_id,text\n")
        for file in tmp_path.glob("texts/*")
    )


def test_large_run_is_split_and_replace_rewrites_only_affected_files(spark, tmp_path):
    exports = RunExports(spark, str(tmp_path), SCHEMA, OUTPUTS, "csv", file_rows=100)
    rows = [(n % 3 and n // 6, "g", str(n)) for n in range(1500)]
    replace(exports, [(run_id,) for run_id in range(250)], rows)
    before = snapshot_files(tmp_path / "texts")
    assert max(data.count(b"\n") for _, data in before.values()) < 200

    assert replace(exports, [(7,)], []) == len(OUTPUTS)
    assert len(snapshot_files(tmp_path / "texts").items() - before.items()) == 1
    assert_published(tmp_path, [row for row in rows if row[0] != 7])


def test_rewrites_only_changed_or_missing_files(spark, tmp_path):
    exports = RunExports(spark, str(tmp_path), SCHEMA, OUTPUTS, "csv", file_rows=8)
    runs = [(1,), (2,)]
    rows = [(run_id, "g", text) for run_id in (1, 2) for text in "abc"]
    replace(exports, runs, rows)
    before = snapshot_files(tmp_path / "texts")
    assert replace(exports, runs, rows[::-1]) == 0
    assert snapshot_files(tmp_path / "texts") == before

    rows += rows[:1]
    assert replace(exports, runs, rows) == len(OUTPUTS)
    next((tmp_path / "texts").glob("part-*run2*")).unlink()
    assert replace(exports, runs, rows) == len(OUTPUTS)
    assert_published(tmp_path, rows)


def test_detects_change_when_value_and_null_swap_columns(spark, tmp_path):
    exports = RunExports(spark, str(tmp_path), SCHEMA, OUTPUTS)
    for row in [(1, "g", None), (1, None, "g")]:
        replace(exports, [(1,)], [row])
    assert_same_rows(exports.read("texts").collect(), [(1, None, "g")])


def test_next_replace_completes_interrupted_commit(spark, tmp_path, monkeypatch):
    def failing_move(session, source, target):
        if "/counts/" in target:
            raise OSError("stopped")
        original_move(session, source, target)

    exports = RunExports(spark, str(tmp_path), SCHEMA, OUTPUTS, "csv")
    original_move = files.move
    unchanged_rows = [(1, "h", "kept"), (2, "g", "neighbour")]
    new_rows = [(1, "g", "new")] * 20
    replace(exports, [(1,), (2,)], [(1, "g", "old"), *unchanged_rows])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", failing_move)
        replace(exports, [(1, "g")], new_rows)
    assert ("2", "g", "neighbour") in read_records(tmp_path / "texts")
    assert ("2", "neighbour", "1") in read_records(tmp_path / "counts")
    replace(exports, [(3, "g")], [])
    assert_published(tmp_path, new_rows + unchanged_rows)


def test_replaces_files_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./data", tmp_path.as_uri()
    )
    exports = RunExports(spark, "viewfs://exports/data/out", SCHEMA, OUTPUTS, "csv")
    for text in ("old", "new"):
        replace(exports, [(1,)], [(1, "g", text)])
    assert_published(tmp_path / "out", [(1, "g", "new")])
    assert values(exports.read("texts"), "text") == ["new"]


def test_empty_published_run_can_be_backfilled(spark, tmp_path):
    exports = RunExports(spark, str(tmp_path), SCHEMA, OUTPUTS)
    rows = [(1, "g", "first"), (2, "g", "late")]
    for run_id, run_rows in [(1, rows[:1]), (2, []), (2, rows[1:])]:
        replace(exports, [(run_id,)], run_rows)
    assert_published(tmp_path, rows)


def test_rejects_rows_from_unselected_run(spark, tmp_path):
    with pytest.raises(
        SparkRuntimeException, match="run 2 has rows but was not chosen"
    ):
        replace(
            RunExports(spark, str(tmp_path), SCHEMA, OUTPUTS),
            [(1,)],
            [(2, "g", "stray")],
        )


def test_rejects_directory_with_different_format_or_unmanaged_files(spark, tmp_path):
    replace(RunExports(spark, str(tmp_path), SCHEMA, OUTPUTS, "csv"), [(1,)], [])
    with pytest.raises(ValueError, match="as csv"):
        replace(RunExports(spark, str(tmp_path), SCHEMA, OUTPUTS), [(1,)], [])
    spark.range(1).write.parquet(f"{tmp_path}/other/texts")
    with pytest.raises(ValueError, match="new folder"):
        replace(RunExports(spark, f"{tmp_path}/other", SCHEMA, OUTPUTS), [(1,)], [])


def test_csv_round_trips_special_characters_with_spark_and_stdlib(spark, tmp_path):
    rng = Random(1)
    texts = [
        "".join(rng.choices('""",\n\r\\ a\0#', k=rng.randint(1, 5)))
        for _ in range(6000)
    ]
    rows = [(str(n), *texts[n : n + 2]) for n in range(0, len(texts), 2)]
    df = spark.createDataFrame(rows, "number string, first string, last string")
    write_table(df, f"{tmp_path}/out", "csv")
    assert_same_rows(
        [tuple(row.values()) for row in read_csv_rows(tmp_path / "out")], rows
    )
    assert_same_rows(
        read_output_table(spark, f"{tmp_path}/out", df.schema, "csv").collect(), rows
    )


def test_republishes_single_group_with_different_limits(spark, tmp_path):
    # Synthetic edge cases for CSV quoting and encoding.
    texts = [
        ' หาห้อง 😀 "now",\r\nthanks\\',
        "\r",
        'a\0b\\"',
        "#x\n\n",
        "\ufeff\u2028NULL\t",
        '""',
        "\\N\r",
    ]
    sightings = [
        {"post_link": text, "content": text, "post_id": text, "run_id": 2}
        for text in texts
    ] + [
        {
            "group_id": group,
            "post_link": f"link {n}",
            "author": author,
            "content": offer("agent"),
        }
        for group in "gh"
        for n, author in enumerate(["bo", "cy", "cy", "", None])
    ]
    data_dir = write_tables(tmp_path / "in", feed_sightings=sightings)
    publish_exports(spark, data_dir, str(tmp_path))
    records = publish_exports(
        spark, data_dir, str(tmp_path), runs=[1], groups=["g"], post_cap=2
    )

    assert [row["group_id"] for row in read_csv_rows(tmp_path / "renters")] == [
        *"gghhhhh"
    ]
    with next((tmp_path / "author_counts").iterdir()).open(newline="") as file:
        assert list(csv.reader(file)) == [
            ["run_id", "author", "offers"],
            ["1", "cy", "3"],
            ["1", "bo", "2"],
        ]
    expected = list(zip(texts, texts))
    assert [
        (row["content"], row["post_id"]) for row in read_csv_rows(tmp_path / "seekers")
    ] == expected
    assert_same_rows(
        records.filter("output = 'seekers'").select("content", "post_id").collect(),
        expected,
    )


def test_reprocessing_one_group_preserves_other_groups_and_runs(spark, tmp_path):
    html = article("ann", "1", "short") + article("bo", "2", "short")
    run = {"stored_as": "html", "job": "feed", "targets": ["g", "h"]}
    feeds = [(1, "g"), (1, "h"), (2, "h"), (3, "g")]
    data_dir = write_tables(
        tmp_path / "in",
        crawl_runs=[
            run,
            run | {"run_id": 2},
            run | {"run_id": 3, "started_at": NOON + timedelta(days=30)},
        ],
        page_snapshots=[
            {"kind": "feed", "run_id": n, "group_id": group, "html": html}
            for n, group in feeds
        ],
    )

    def count_seekers_per_feed():
        counts = Counter(row[:2] for row in read_records(tmp_path / "feed" / "seekers"))
        return [counts[str(run_id), group] for run_id, group in feeds]

    run_backfill(spark, data_dir, str(tmp_path))
    run_backfill(
        spark, data_dir, str(tmp_path), groups=["g"], months=["2025-03"], post_cap=1
    )
    assert count_seekers_per_feed() == [1, 2, 2, 2]
    feed_collect_and_triage(spark, data_dir, f"{tmp_path}/feed", groups=["g"])
    assert count_seekers_per_feed() == [2, 2, 2, 2]
