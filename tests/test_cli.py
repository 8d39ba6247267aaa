"""Tests for the command-line interface."""

import pytest

from roomsift.cli import build_parser, discover_jobs, run
from roomsift.plans.catalogs import PostCatalog, RawPostLog
from roomsift.streaming.sightings import SightingIngest
from tests.support import RULES, values, write_tables


def run_cli(spark, *argv):
    run(spark, **vars(build_parser().parse_args(list(map(str, argv)))))


@pytest.fixture
def data_dir(spark, tmp_path):
    sightings = [{"post_link": link, "date_label": "๙ วัน"} for link in "abc"]
    return write_tables(
        tmp_path / "in", feed_sightings=sightings, saved_posts=[{"post_link": "a"}]
    )


def test_every_job_has_a_docstring():
    assert len(discover_jobs()) > 80 and all(
        job.__doc__ for job in discover_jobs().values()
    )


def test_job_parameters_are_parsed_as_typed_options():
    argv = [
        "gate_setting_sweep",
        "in",
        "out",
        "--day-limits",
        "2",
        "4",
        "--post-cap",
        "7",
    ]
    args = build_parser().parse_args(argv)
    assert (args.day_limits, args.stale_tolerances, args.post_cap) == (
        [2, 4],
        (1, 5, 10),
        7,
    )


def test_jobs_and_reports_write_to_output_dir(spark, data_dir, tmp_path):
    run_cli(spark, "feed_gate", data_dir, tmp_path, "--post-cap", 2)
    run_cli(spark, "triage_counts", data_dir, tmp_path)
    assert values(spark.read.parquet(f"{tmp_path}/accepted_posts"), "post_link") == [
        "a",
        "b",
    ]
    assert values(spark.read.parquet(f"{tmp_path}/triage_counts"), "seekers") == [1]


def test_spaced_days_flag_controls_relative_date_parsing(spark, data_dir, tmp_path):
    for flag, expected_date in [
        ("--no-spaced-days", "10/03/2025"),
        ("--spaced-days", "01/03/2025"),
    ]:
        run_cli(spark, "post_date_normalize", data_dir, tmp_path, flag)
        assert (
            values(spark.read.parquet(f"{tmp_path}/post_date_normalize"), "date")
            == [expected_date] * 3
        )


def test_updates_raw_log_and_post_catalog(spark, data_dir, tmp_path):
    run_cli(spark, "update_raw_log", data_dir, tmp_path)
    run_cli(spark, "update_post_catalog", data_dir, tmp_path)
    assert values(RawPostLog(spark, f"{tmp_path}/raw_posts").read(), "post_link") == [
        "a",
        "a",
        "b",
        "c",
    ]
    assert values(
        PostCatalog(spark, f"{tmp_path}/post_catalog").read(), "post_link"
    ) == ["a"]


def test_stream_processes_all_available_input(spark, data_dir, tmp_path):
    run_cli(
        spark,
        "stream",
        data_dir,
        tmp_path,
        "--name",
        "ingest",
        "--inbox",
        f"{data_dir}/feed_*",
    )
    assert values(
        SightingIngest(spark, f"{tmp_path}/ingest", RULES).result(), "seq"
    ) == [1, 2, 3]
    with pytest.raises(ValueError, match="no streaming job named"):
        run_cli(
            spark, "stream", data_dir, tmp_path, "--name", "other", "--inbox", data_dir
        )
