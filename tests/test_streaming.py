"""Tests for the streaming jobs across multiple micro-batches, including crash recovery."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from operator import itemgetter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from roomsift.operators.feed import SIGHTING_KEY
from roomsift.settings import GateLimits
from roomsift.sources.layered import LayeredTable
from roomsift.streaming import checkpoints
from roomsift.streaming.checkpoints import Checkpoint
from roomsift.streaming.delivery import DeliveryStatus
from roomsift.streaming.gate import StreamingGate
from roomsift.streaming.job import StreamJob
from roomsift.streaming.pages import PageIngest
from roomsift.streaming.sightings import (
    HourlyCounts,
    LateSightings,
    NewOwnerPosts,
    SightingIngest,
)
from tests.feed_walk import reference_accepted_sightings, generate_random_feeds
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import (
    NOON,
    RULES,
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    get_test_data_dir,
    offer,
    records,
    create_session_with_options,
    values,
)
from tests.test_plans import count_shuffles_with_column

SIGHTING_SORT_KEY = itemgetter(*SIGHTING_KEY)


def deliver(job: StreamJob, batches: list[list[dict]], incomplete_table: str) -> None:
    """Run the job on each batch in order, backdating each batch's files a month before the previous batch's.

    Simulates a crash after the second batch by deleting its checkpoint commit and the ``_SUCCESS``
    marker of its layer in ``incomplete_table``.
    """
    output_dir = Path(job.output_dir)
    inbox = output_dir / "inbox"
    inbox.mkdir()
    for batch_id, rows in enumerate(batches):
        for part in (0, 1):
            file = inbox / f"{batch_id}-{part}.parquet"
            modified_at = NOON - timedelta(days=30 * batch_id)
            pq.write_table(make_arrow_table(job.source_table, rows[part::2]), file)
            os.utime(file, (modified_at.timestamp(), modified_at.timestamp()))
        job.start(str(inbox), partitions=3).awaitTermination()
        if batch_id == 1:
            commits = output_dir / "checkpoint" / "commits"
            for marker in (
                commits / "1",
                commits / ".1.crc",
                output_dir / incomplete_table / "layer=1" / "_SUCCESS",
            ):
                marker.unlink()


def split_into_thirds(rows: list[dict]) -> list[list[dict]]:
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


@pytest.fixture(scope="module")
def arrivals():
    """Edge-case sightings sorted by arrival time. Many share a timestamp, so ties span batch boundaries."""
    return sorted(
        EdgeCaseRowGenerator(seed=4).feed_sightings(), key=itemgetter("received_at")
    )


def distinct(sightings: list[dict]) -> list[dict]:
    return list({SIGHTING_SORT_KEY(row): row for row in sightings}.values())


def test_ingest_stores_each_valid_sighting_once(spark, tmp_path):
    fresh = {"seq": 1, "post_link": "a"}
    stale = {"seq": 2, "post_link": "a", "date_label": "9วัน"}
    failed = {"seq": 3, "error": "timeout"}
    dropped = [
        {"seq": 4, "post_link": ""},
        {"seq": 5, "post_link": "b", "shared_author": "acme homes"},
    ]
    very_late = {"seq": 0, "post_link": "c", "received_at": NOON - timedelta(days=400)}
    job = SightingIngest(spark, str(tmp_path), RULES)
    deliver(
        job,
        [[fresh, fresh, *dropped], [stale, failed, fresh], [failed, stale, very_late]],
        "quarantine",
    )
    assert values(job.result(), "seq", "date", "stale") == [
        (0, "10/03/2025", False),
        (1, "10/03/2025", False),
        (2, "01/03/2025", True),
    ]
    assert values(job.quarantine.read(), "seq", "error") == [(3, "timeout")]


def test_streaming_gate_matches_reference_implementation(spark, tmp_path):
    rows = generate_random_feeds(seed=9)
    limits = GateLimits(5, 3, 3)
    rng = Random(9)
    first, second, third = split_into_thirds(sorted(rows, key=itemgetter("seq")))
    batches = [first, second + first[::3], third + second + first]
    job = StreamingGate(spark, str(tmp_path), RULES, limits)
    deliver(job, [rng.sample(batch, len(batch)) for batch in batches], "accepted_posts")
    assert values(
        job.result(), *SIGHTING_KEY, "accepted_no"
    ) == reference_accepted_sightings(rows, limits)


def test_streaming_gate_matches_reference_when_skewed_feeds_are_split(
    crowded_spark, tmp_path
):
    rows = generate_random_feeds(seed=4)
    limits = GateLimits(5, 3, 3)
    first, second, third = split_into_thirds(sorted(rows, key=itemgetter("seq")))
    job = StreamingGate(crowded_spark, str(tmp_path), RULES, limits)
    deliver(job, [first, second + first, third + second], "accepted_posts")
    assert values(
        job.result(), *SIGHTING_KEY, "accepted_no"
    ) == reference_accepted_sightings(rows, limits)


def test_streaming_gate_shuffles_content_once_per_batch(spark, tmp_path, monkeypatch):
    def spy_add(table, layer_number, df):
        if table is job.posts:
            shuffle_counts.append(count_shuffles_with_column("content", df))
        original_add(table, layer_number, df)

    job = StreamingGate(spark, str(tmp_path), RULES)
    original_add = LayeredTable.add
    shuffle_counts = []
    monkeypatch.setattr(LayeredTable, "add", spy_add)
    deliver(job, [[{"post_link": "a", "content": "text"}]], "accepted_posts")
    assert shuffle_counts == [1]
    assert values(job.result(), "content") == ["text"]


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_late_sightings_match_pairwise_comparison(request, session, tmp_path, arrivals):
    expected = []
    for row in distinct(arrivals):
        earlier_seqs = [
            other["seq"]
            for other in arrivals
            if SIGHTING_SORT_KEY(other)[:2] == SIGHTING_SORT_KEY(row)[:2]
            and other["received_at"] < row["received_at"]
        ]
        if earlier_seqs and max(earlier_seqs) > row["seq"]:
            delay = int((row["received_at"] - row["fetched_at"]).total_seconds())
            expected.append((*SIGHTING_SORT_KEY(row), max(earlier_seqs), delay))
    job = LateSightings(request.getfixturevalue(session), str(tmp_path))
    deliver(job, split_into_thirds(arrivals), "late_sightings")
    assert_same_rows(job.result().collect(), expected)


def test_hourly_counts_allow_exactly_one_hour_of_lateness(spark, tmp_path, arrivals):
    counts, too_late = Counter(), []
    for row in distinct(arrivals):
        if row["received_at"] - row["fetched_at"] > timedelta(hours=1):
            too_late.append(SIGHTING_SORT_KEY(row))
            continue
        window_key = row["group_id"], row["fetched_at"].replace(minute=0, microsecond=0)
        counts[window_key, "sightings"] += 1
        if row["error"] is not None:
            counts[window_key, "failed"] += 1
        elif {row["author"], row["shared_author"]} & {"Acme HOMES", "Best Re alty"}:
            counts[window_key, "blocked"] += 1
        elif len(row["content"] or "") > 150:
            counts[window_key, "offers"] += 1
    job = HourlyCounts(spark, str(tmp_path), RULES)
    deliver(job, split_into_thirds(arrivals), "too_late")
    expected = {
        (*window_key, *(counts[window_key, name] for name in job.COUNTS))
        for window_key, _ in counts
    }
    assert_same_rows(job.result().collect(), expected)
    assert values(job.too_late.read(), *SIGHTING_KEY) == sorted(too_late)


def test_sighting_three_days_out_of_order_is_counted_once(spark, tmp_path):
    later = NOON + timedelta(days=3)
    job = HourlyCounts(spark, str(tmp_path), RULES)
    batches = [
        [{"seq": 2, "fetched_at": later, "received_at": later}],
        [{"seq": 1}],
        [{"seq": 1}],
    ]
    deliver(job, batches, "seen")
    assert values(job.result(), "hour_start", "sightings") == [(NOON, 1), (later, 1)]


def test_emits_one_alert_per_new_owner_offer(spark, tmp_path):
    def make_row(seq, link, text="owner post", **fields):
        return {"seq": seq, "post_link": link, "content": offer(text), **fields}

    excluded = [
        make_row(1, "saved"),
        make_row(2, "a", author="acme homes"),
        make_row(3, "b", "agent"),
    ]
    batches = [
        [*excluded, make_row(5, "c"), make_row(4, "c")],
        [
            make_row(6, "a"),
            make_row(6, "a"),
            make_row(7, "c"),
            make_row(8, ""),
            make_row(9, "d", error="timeout"),
        ],
        [
            make_row(10, "a", run_id=2),
            make_row(11, "b"),
            {"seq": 12, "post_link": "e", "content": "owner post"},
        ],
    ]
    saved_df = make_dataframe(
        spark, "saved_posts", [{"post_link": "saved"}, {"post_link": None}]
    )
    job = NewOwnerPosts(spark, str(tmp_path), RULES, saved_df)
    deliver(job, batches, "alerts")
    assert values(job.result(), "post_link", "seq") == [("a", 6), ("b", 11), ("c", 4)]


def test_page_ledger_reconciles_with_stored_rows(spark, tmp_path):
    pages = records(get_test_data_dir("sf0.001"), "page_snapshots")
    pages += [
        {"fetch_id": 1, "kind": "feed", "html": ""},
        {"fetch_id": 2, "kind": "other", "html": "<p>"},
    ]
    Random(1).shuffle(pages)
    job = PageIngest(spark, str(tmp_path))
    deliver(job, split_into_thirds(pages), "ledger")
    ledger = job.result().collect()
    assert sorted(entry.fetch_id for entry in ledger) == sorted(
        page["fetch_id"] for page in pages
    )
    assert all((entry.records == 0) == (entry.problem is not None) for entry in ledger)
    problems = sorted(
        (entry.fetch_id, entry.problem) for entry in ledger if entry.problem
    )
    assert problems[:2] == [(1, "empty"), (2, "unmatched")]
    html_by_fetch_id = {page["fetch_id"]: page["html"] for page in pages}
    quarantined = values(job.tables["quarantine"].read(), "fetch_id", "problem", "html")
    assert quarantined == [
        (fetch_id, problem, html_by_fetch_id[fetch_id])
        for fetch_id, problem in problems
    ]
    for kind in set(job.tables) - {"quarantine"}:
        expected = {
            entry.fetch_id: entry.records
            for entry in ledger
            if entry.kind == kind and entry.records
        }
        assert (
            expected
            and Counter(row.fetch_id for row in job.tables[kind].read().collect())
            == expected
        )


def test_late_arriving_attempt_does_not_overwrite_newer_status(spark, tmp_path):
    def make_attempt(seq, room, success, **fields):
        return {"seq": seq, "room": room, "success": success, **fields}

    latest = make_attempt(1, "9", True, attempted_at=NOON + timedelta(days=9))
    older = make_attempt(2, "9", False)
    batches = [
        [latest, make_attempt(4, None, None)],
        [older, latest],
        [older, make_attempt(3, None, True)],
    ]
    job = DeliveryStatus(spark, str(tmp_path))
    deliver(job, batches, "post_status")
    assert job.result().collect() == [(1, 2, 1, 1, 4, NOON + timedelta(days=9))]


def test_long_running_job_scans_few_directories_and_uses_no_state_store(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for file_id in range(40):
        attempts = [{"run_id": run_id, "seq": 1} for run_id in (file_id, file_id // 2)]
        pq.write_table(
            make_arrow_table("delivery_attempts", attempts),
            inbox / f"{file_id}.parquet",
        )
        os.utime(inbox / f"{file_id}.parquet", (file_id, file_id))
    low_overhead_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.wholeStage": "false",
    }
    job = DeliveryStatus(
        create_session_with_options(spark, low_overhead_conf), str(tmp_path)
    )
    query = job.start(str(inbox), every="0 seconds", files_per_batch=1, partitions=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "attempts") == [40]
    for table in (job.seen, job.posts):
        dir_counts = [
            len({Path(file).parent for file in table.read(n).inputFiles()})
            for n in (16, 32, 40)
        ]
        assert table.next_number() == 40 and dir_counts == [1, 2, 10]
    assert not (tmp_path / "checkpoint" / "state").exists()
    assert job.spark.conf.get("spark.sql.shuffle.partitions") == "8"


def write_inbox_file(inbox: Path, file_id: int, table: str, row: dict) -> None:
    """Write a single-row Parquet file with its modification time set to ``file_id`` epoch seconds."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table, [row]), inbox / f"{file_id}.parquet")
    os.utime(inbox / f"{file_id}.parquet", (file_id, file_id))


def test_output_is_compacted_after_many_batches(spark, tmp_path):
    for file_id in range(17):
        write_inbox_file(
            tmp_path / "inbox",
            file_id,
            "feed_sightings",
            {"seq": file_id, "post_link": "a"},
        )
    job = SightingIngest(spark, str(tmp_path), RULES)
    job.run(f"{tmp_path}/inbox", files_per_batch=1, partitions=1)
    assert (
        values(job.result(), "seq") == list(range(17))
        and len(job.result().inputFiles()) == 2
    )


def test_prunes_deleted_files_from_checkpoint_and_still_ingests_backdated_file(
    spark, tmp_path, monkeypatch
):
    def ingest_pages(*fetch_ids):
        for fetch_id in fetch_ids:
            write_inbox_file(inbox, fetch_id, "page_snapshots", {"fetch_id": fetch_id})
        job.run(str(inbox), partitions=1)
        return Checkpoint.current(spark, job.output_dir)

    monkeypatch.setattr(checkpoints, "SPARE_FILES", 2)
    job = PageIngest(spark, str(tmp_path))
    inbox = tmp_path / "in box"
    month_seconds = 30 * 86_400
    initial_checkpoint = ingest_pages(*range(month_seconds, month_seconds + 12))
    assert not initial_checkpoint.is_overgrown(str(inbox))
    for fetch_id in range(month_seconds + 2, month_seconds + 12):
        (inbox / f"{fetch_id}.parquet").unlink()
    rotated_checkpoint = ingest_pages(month_seconds + 12)
    assert initial_checkpoint != rotated_checkpoint == ingest_pages(1)
    assert values(job.result(), "fetch_id") == [
        1,
        *range(month_seconds, month_seconds + 13),
    ]
    assert (
        sum(
            file.read_text().count("path")
            for file in Path(rotated_checkpoint.folder).glob("sources/0/[0-9]*")
        )
        == 4
    )


def test_long_running_job_rotates_checkpoint_automatically(
    spark, tmp_path, monkeypatch
):
    def wait_for(condition):
        deadline = time.monotonic() + 60
        while not condition():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    monkeypatch.setattr(checkpoints, "SPARE_FILES", 2)
    monkeypatch.setattr("roomsift.streaming.job.REVIEW_SECONDS", 1)
    job = DeliveryStatus(spark, str(tmp_path))
    inbox = tmp_path / "inbox"
    for file_id in range(4):
        write_inbox_file(inbox, file_id, "delivery_attempts", {"seq": file_id})
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(job.run, str(inbox), every="1 second", partitions=1)
        try:
            wait_for((tmp_path / "checkpoint" / "commits" / "0").exists)
            for file in inbox.iterdir():
                file.unlink()
            wait_for(lambda: Checkpoint.current(spark, job.output_dir).first_layer == 1)
            write_inbox_file(tmp_path / "later", 4, "delivery_attempts", {"seq": 4})
            (inbox / "4.parquet").hardlink_to(tmp_path / "later" / "4.parquet")
            wait_for(
                Path(
                    Checkpoint.current(spark, job.output_dir).folder, "commits", "0"
                ).exists
            )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(job.result(), "attempts") == [5]


def test_start_fails_when_tables_exist_without_checkpoint(spark, tmp_path):
    job = SightingIngest(spark, str(tmp_path), RULES)
    job.quarantine.add(
        0, make_dataframe(spark, "feed_sightings", [{"error": "timeout"}])
    )
    with pytest.raises(RuntimeError, match="no checkpoint"):
        job.start(f"{tmp_path}/inbox")
