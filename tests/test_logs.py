"""Tests for compaction and key index lookups in append-only logs."""

import shutil
from pathlib import Path
from random import Random
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roomsift.plans.catalogs import RawPostLog
from roomsift.plans.logs import compact_log, superseded_log_files
from roomsift.sources import key_index
from roomsift.sources.journal import Journal, find_first_missing
from roomsift.sources.layered import LayeredTable
from roomsift.sources.logs import (
    TARGET_FILE_BYTES,
    KeyedLog,
    compact,
    select_files_to_compact,
    get_snapshot,
)
from roomsift.sources.scratch import materialize
from tests.support import make_dataframe, values


def write_layers(directory: Path, layer_numbers) -> None:
    """Write single-row layers in Spark's output layout, using PyArrow for speed."""
    for number in layer_numbers:
        (layer_dir := directory / f"layer={number}").mkdir()
        pq.write_table(pa.table({"id": [number]}), layer_dir / "part-0.parquet")
        (layer_dir / "_SUCCESS").touch()


def get_input_bytes(df) -> int:
    return sum(
        Path(unquote(urlparse(file).path)).stat().st_size for file in df.inputFiles()
    )


@pytest.mark.parametrize("start", [0, 5])
def test_find_first_missing_returns_end_of_sequence(start):
    assert all(
        find_first_missing(lambda n: n < end, start) == end for end in range(start, 70)
    )


def test_compacts_thousand_layers_into_one_file_and_accepts_new_appends(
    spark, tmp_path
):
    log = LayeredTable(spark, str(tmp_path), "id bigint")
    write_layers(tmp_path, range(1000))
    assert compact_log(spark, str(tmp_path)).first()[:3] == (1000, 1, 0)
    log.add(999, spark.range(5))
    log.add(log.next_number(), spark.range(-1, 0, numPartitions=1))
    assert (
        values(log.read(), "id") == list(range(-1, 1000))
        and len(log.read().inputFiles()) == 2
    )
    assert values(log.read(before=3), "id") == [0, 1, 2]


def test_compaction_skips_large_files_and_merges_small_files_to_target_size(
    spark, tmp_path
):
    log = LayeredTable(spark, str(tmp_path), "id bigint, text string")
    target_bytes = 200_000
    dfs = [
        spark.range(*bounds, numPartitions=num_files)
        for bounds, num_files in [((0, 9000), 2), ((9000, 30_000), 70)]
    ]
    log.add(0, dfs[0].union(dfs[1]).selectExpr("id", "sha2(string(id), 256) AS text"))
    large_files = {
        name: size for name, size in get_snapshot(log)[1].items() if size > target_bytes
    }
    report = compact(log, target_bytes)
    assert (
        len(large_files) == report.files_untouched == 2
        and large_files.items() <= get_snapshot(log)[1].items()
    )
    assert (
        report.files_before == 72
        and 7 <= report.files_after <= 2 * report.bytes_after / target_bytes + 1
    )
    assert (
        compact(log, target_bytes)[:3] == (report.files_after,) * 3
        and log.compactions.count() == 1
    )
    assert values(log.read(), "id") == list(range(30_000))


def test_tiered_compaction_skips_file_until_new_data_matches_its_size(spark, tmp_path):
    log = LayeredTable(spark, str(tmp_path), "id bigint")
    ids = Random(1).sample(range(100, 1 << 62), 1000)
    write_layers(tmp_path, range(4))
    pq.write_table(pa.table({"id": ids}), tmp_path / "layer=0" / "part-0.parquet")
    assert compact(log, in_tiers=True)[:3] == (4, 2, 1)
    write_layers(tmp_path, range(4, 30))
    assert compact(log, in_tiers=True)[:3] == (28, 1, 0)
    assert values(log.read(), "id") == sorted([*range(1, 30), *ids])


def test_tiered_compaction_bounds_write_amplification():
    def simulate_compaction(in_tiers):
        rng = Random(1)
        file_sizes = {}
        bytes_rewritten = 0
        max_small_files = 0
        for batch in range(1, 100_001):
            file_sizes[f"layer {batch}"] = rng.randrange(2_000, 20_000)
            if batch % 16 == 0:
                max_small_files = max(
                    max_small_files,
                    sum(2 * size < TARGET_FILE_BYTES for size in file_sizes.values()),
                )
                file_sizes[f"merged {batch}"] = sum(
                    map(
                        file_sizes.pop,
                        select_files_to_compact(
                            file_sizes, TARGET_FILE_BYTES, in_tiers
                        ),
                    )
                )
                bytes_rewritten += file_sizes[f"merged {batch}"]
        return bytes_rewritten / sum(file_sizes.values()), max_small_files

    write_amplification, small_file_count = simulate_compaction(in_tiers=True)
    assert write_amplification < 8 and small_file_count < 28
    assert simulate_compaction(in_tiers=False)[0] > 150


def test_interrupted_compaction_preserves_rows_and_append_idempotency(
    spark, tmp_path, monkeypatch
):
    def failing_append(*_, **__):
        raise OSError("stopped")

    log = RawPostLog(spark, str(tmp_path))
    batches = [
        materialize(make_dataframe(spark, "saved_posts", [{"post_link": link}]))
        for link in "abc"
    ]
    assert [log.append(batch) for batch in batches[1:]] == [1, 1]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Journal, "append", failing_append)
        compact_log(spark, str(tmp_path))
    assert values(log.read(), "post_link") == ["b", "c"]
    compact_log(spark, str(tmp_path))
    assert [log.append(batch) for batch in batches] == [1, 0, 0]
    assert compact_log(spark, str(tmp_path)).first().files_after == 1
    assert values(log.read(), "post_link") == ["a", "b", "c"]


def test_superseded_files_are_safe_to_delete(spark, tmp_path):
    (log_dir := tmp_path / "log").mkdir()
    for layer_numbers in (range(3), range(3, 6)):
        write_layers(log_dir, layer_numbers)
        compact_log(spark, str(log_dir))
    superseded = set(
        map(Path, values(superseded_log_files(spark, str(log_dir)), "path"))
    )
    assert len(superseded) == 6
    pruned_log = LayeredTable(spark, f"{tmp_path}/rest", "id bigint")
    shutil.copytree(
        log_dir,
        pruned_log.path,
        ignore=lambda parent, names: [
            n for n in names if Path(parent, n) in superseded
        ],
    )
    pruned_log.add(2, spark.range(9))
    assert pruned_log.next_number() == 6 and values(pruned_log.read(), "id") == list(
        range(6)
    )


def test_only_logs_are_compacted(spark, tmp_path):
    assert tuple(compact_log(spark, str(tmp_path)).first()) == (0, 0, 0, 0)
    table = LayeredTable(spark, str(tmp_path), "id bigint", fan_in=2, sorted_by="id")
    for number in range(2):
        table.add(number, spark.range(1))
    with pytest.raises(ValueError, match="merges its own layers"):
        compact_log(spark, str(tmp_path))


def test_lookup_of_scattered_keys_scans_small_fraction_of_history(spark, tmp_path):
    def make_posts(start_run, end_run):
        ids = spark.range(10 * start_run, 10 * end_run, numPartitions=40)
        return ids.selectExpr(
            "xxhash64(id div 10) AS run_id", "md5(string(id)) AS post"
        )

    log = KeyedLog(spark, str(tmp_path), "run_id bigint", "run_id bigint, post string")
    log.append(make_posts(0, 200_000))
    batch = materialize(make_posts(199_000, 209_000))
    index_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("keys/*/_index/*/*.parquet")
    )
    scanned_bytes = get_input_bytes(
        log.keys.matching(batch, batch.columns, 1)
    ) - get_input_bytes(batch)
    assert (
        index_bytes
        and scanned_bytes
        and index_bytes + scanned_bytes < 0.08 * get_input_bytes(log.keys.read())
    )
    assert [log.append(batch), log.append(batch)] == [90_000, 0]


@pytest.mark.parametrize("indexed_bytes", [0, 1 << 30])
def test_unseen_preserves_duplicates_with_and_without_index(
    spark, tmp_path, monkeypatch, indexed_bytes
):
    def make_links(*links):
        return spark.createDataFrame(pa.table({"link": pa.array(links, pa.string())}))

    monkeypatch.setattr(key_index, "INDEXED_BYTES", indexed_bytes)
    history = LayeredTable(
        spark, str(tmp_path), "link string", fan_in=2, sorted_by="link"
    )
    for number, links in enumerate([("a", "a"), ("c", None), ("d",)]):
        history.add(number, make_links(*links))
    assert values(history.unseen(make_links(*"abbd"), ["link"], 2), "link") == [
        "b",
        "b",
        "d",
    ]
    assert history.matching(make_links(), ["link"], 3).collect() == []
    (tmp_path / "layer=2" / "_index" / "hashes" / "_SUCCESS").unlink(
        missing_ok=bool(indexed_bytes)
    )
    assert values(history.unseen(make_links(*"abbd"), ["link"], 3), "link") == [
        "b",
        "b",
    ]
