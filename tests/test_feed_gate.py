"""Tests for the feed gate, which filters sightings down to accepted posts."""

import pytest

from roomsift.operators.feed import (
    SIGHTING_KEY,
    select_accepted_posts,
    classify_sightings,
)
from roomsift.operators.gate_sweep import sweep_limits
from roomsift.operators.groups import SMALL_GROUP_ROWS
from roomsift.plans.feed import feed_gate
from roomsift.settings import GateLimits
from roomsift.sources.scratch import materialize
from tests.feed_walk import (
    reference_accepted_sightings,
    generate_random_feeds,
    reference_gate_outcomes,
)
from tests.support import (
    RULES,
    assert_same_rows,
    make_dataframe,
    physical_plan,
    values,
    write_tables,
)

SINGLE_FEED_SIGHTINGS = [
    {"author": "u1", "post_link": "a"},
    {"author": "ACME Homes", "post_link": "b", "date_label": "60วัน"},
    {"author": "u2", "shared_author": "Best Realty Co", "post_link": "c"},
    {"author": "u3", "post_link": "d", "date_label": "5วัน"},
    {"author": "u3", "post_link": "d", "date_label": "5วัน"},
    {"author": "u4"},
    {"author": "u1", "post_link": "a?x=1", "date_label": "4วัน"},
    {"author": "u5", "post_link": "e", "date_label": "9วัน"},
    {"author": "u6", "post_link": "f"},
]


def test_stale_count_includes_duplicates_but_not_blocked_posts(spark):
    outcomes = classify_sightings(
        make_dataframe(spark, "feed_sightings", SINGLE_FEED_SIGHTINGS),
        RULES,
        GateLimits(stale_tolerance=3),
    )
    assert values(outcomes, "seq", "outcome", "stale_count", "duplicate_of") == [
        (1, "accepted", 0, None),
        (2, "blocked", 0, None),
        (3, "blocked", 0, None),
        (4, "accepted", 1, None),
        (5, "duplicate", 2, 4),
        (6, "no_link", 2, None),
        (7, "accepted", 2, None),
        (8, "cut_off", 3, None),
        (9, "cut_off", 3, None),
    ]


def test_rerun_with_new_settings_overwrites_output(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", feed_sightings=SINGLE_FEED_SIGHTINGS)
    output_dir = str(tmp_path / "out")
    assert values(feed_gate(spark, data_dir, output_dir, stale_tolerance=3), "seq") == [
        1,
        4,
        7,
    ]
    feed_gate(spark, data_dir, output_dir, post_cap=2)
    assert values(spark.read.parquet(f"{output_dir}/accepted_posts"), "seq") == [1, 4]


@pytest.mark.parametrize(
    "limits", [GateLimits(4, 3, 3), GateLimits(1, 5, 0), GateLimits(100, 1, 5)], ids=str
)
def test_accepted_posts_and_outcomes_match_reference(spark, limits):
    rows = generate_random_feeds(seed=limits.post_cap)
    sightings = make_dataframe(spark, "feed_sightings", rows)
    assert values(
        select_accepted_posts(sightings, RULES, limits), *SIGHTING_KEY, "accepted_no"
    ) == reference_accepted_sightings(rows, limits)
    outcomes = values(
        classify_sightings(sightings, RULES, limits), *SIGHTING_KEY, "outcome"
    )
    assert outcomes == [row[:4] for row in reference_gate_outcomes(rows, limits)]


def test_outcomes_match_reference_on_skewed_feeds(spark):
    rows, limits = generate_random_feeds(seed=2), GateLimits(4, 3, 3)
    rows += [
        rows[seq % 97] | {"run_id": 9, "group_id": "hot", "seq": seq}
        for seq in range(SMALL_GROUP_ROWS + 1)
    ]
    outcomes = classify_sightings(
        materialize(make_dataframe(spark, "feed_sightings", rows)), RULES, limits
    )
    assert "Union" in physical_plan(outcomes)
    assert_same_rows(
        outcomes.select(*SIGHTING_KEY, "outcome").collect(),
        [row[:4] for row in reference_gate_outcomes(rows, limits)],
    )


def test_sweep_matches_reference_for_each_setting(spark):
    rows = generate_random_feeds(seed=5)
    expected = []
    for days in (1, 5):
        for tolerance in (0, 3):
            outcomes = reference_gate_outcomes(rows, GateLimits(4, days, tolerance))
            accepted_count = sum(outcome == "accepted" for *_, outcome, _ in outcomes)
            capped_feeds = {row[:2] for row in outcomes if row[4] == 4}
            cut_off_feeds = {row[:2] for row in outcomes if row[3] == "cut_off"}
            expected.append(
                (days, tolerance, accepted_count, len(capped_feeds), len(cut_off_feeds))
            )
    sweep = sweep_limits(
        make_dataframe(spark, "feed_sightings", rows), RULES, [5, 1], [3, 0], post_cap=4
    )
    assert sorted(sweep.drop("owner_offers").collect()) == expected


def test_post_cap_must_be_positive():
    with pytest.raises(ValueError, match="post_cap"):
        GateLimits(post_cap=0)
