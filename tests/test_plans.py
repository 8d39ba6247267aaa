"""Tests for physical plan properties that affect performance at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from roomsift.operators.campaigns import plan_reposts
from roomsift.operators.feed import select_accepted_posts
from roomsift.operators.portal import visited_rooms
from roomsift.plans import (
    estimates,
    feed,
    pages,
    portal,
    publishing,
    rules,
    steps,
    triage,
)
from roomsift.plans.inputs import read_crawls
from roomsift.sources.tables import read_table
from tests.support import (
    RULES,
    get_test_data_dir,
    physical_plan,
    create_session_with_options,
)


@pytest.fixture(scope="module")
def plan_of(spark):
    session = create_session_with_options(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    )
    return lambda job: physical_plan(job(session, get_test_data_dir("sf0.001")))


@pytest.mark.parametrize(
    "job",
    [
        feed.gate_setting_sweep,
        feed.feed_funnel_counts,
        triage.offer_status_summary,
        rules.rule_term_hits,
        rules.triage_rule_accuracy,
        portal.owner_threshold_sweep,
        portal.listing_run_changes,
        portal.same_unit_listings,
        estimates.approx_heavy_authors,
        steps.room_group_cross,
    ],
)
def test_no_cross_join_forced_broadcast_or_python_stage(plan_of, job):
    assert not re.search("Cartesian|Broadcast|Python|InPandas|InArrow", plan_of(job))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (steps.post_status, 0),
        (portal.price_size_normalize, 0),
        (feed.feed_gate_outcomes, 1),
        (feed.post_date_normalize, 1),
        (portal.listing_project, 1),
        (publishing.room_images, 2),
    ],
)
def test_shuffle_count(plan_of, job, shuffles):
    assert plan_of(job).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "job",
    [feed.feed_gate_outcomes, portal.listing_run_changes, portal.same_unit_listings],
)
def test_unused_content_column_is_pruned(plan_of, job):
    assert not re.search("ReadSchema: .*content", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [pages.feed_post_extract, pages.listing_detail_extract, steps.content_fallback],
)
def test_kind_filter_is_pushed_down_and_pages_are_parsed_once(plan_of, job):
    plan = plan_of(job)
    assert plan.count("ArrowEvalPython") == 1
    assert re.search(r"PushedFilters: .*EqualTo\(kind,", plan)


def count_shuffles_with_column(column_pattern: str, df) -> int:
    with redirect_stdout(StringIO()) as explain_output:
        df.explain("formatted")
    return len(
        re.findall(
            rf"\) Exchange\nInput .*\b{column_pattern}#", explain_output.getvalue()
        )
    )


def test_feed_filter_scans_and_shuffles_once(spark):
    accepted = select_accepted_posts(
        read_table(spark, get_test_data_dir("sf0.001"), "feed_sightings"), RULES
    )
    plan = physical_plan(accepted)
    assert (
        plan.count("FileScan")
        == plan.count("Exchange")
        == count_shuffles_with_column("content", accepted)
        == 1
    )


def test_skewed_feeds_use_partial_window_limits_and_shuffle_content_once(crowded_spark):
    accepted = select_accepted_posts(
        read_table(crowded_spark, get_test_data_dir("sf0.001"), "feed_sightings"), RULES
    )
    plan = physical_plan(accepted)
    assert (
        plan.count("Window [")
        == len(re.findall("WindowGroupLimit .*Partial", plan))
        == 4
    )
    assert count_shuffles_with_column("content", accepted) == 1


def test_reposts_do_not_shuffle_html(crowded_spark):
    reposts = plan_reposts(
        read_table(crowded_spark, get_test_data_dir("sf0.001"), "campaigns"),
        read_table(crowded_spark, get_test_data_dir("sf0.001"), "page_snapshots"),
    )
    assert (
        count_shuffles_with_column("html", reposts)
        == 0
        < count_shuffles_with_column("fetch_id", reposts)
    )


def test_visited_rooms_traverses_pagination_once(plan_of):
    plan = plan_of(
        lambda spark, data_dir: visited_rooms(read_crawls(spark, data_dir), RULES)
    )
    assert plan.count("posexplode(path") == plan.count("posexplode(links") == 1


def test_pagination_joins_on_fetch_ids_instead_of_urls(plan_of):
    join_keys = re.findall(r"Join \[(.*?)\]", plan_of(portal.pagination_chain))
    assert join_keys and not any(
        "url" in keys or "run_id" in keys for keys in join_keys
    )
