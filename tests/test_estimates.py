"""Tests that compare sketches with exact aggregates and evaluate models on held-out rows."""

import logging
import math
from collections import defaultdict
from datetime import datetime
from random import Random
from statistics import mean, median

import pytest

from roomsift.operators.sketches import find_frequent_authors
from roomsift.plans import estimates
from roomsift.plans.portal_sql import LISTING_NUMBERS_SQL
from roomsift.plans.rules_sql import listed_by
from tests.support import (
    RULES,
    connect_duckdb,
    get_test_data_dir,
    offer,
    records,
    values,
    write_tables,
)

DECEMBER = datetime(2024, 12, 1)


@pytest.fixture(params=["given", "odd", "empty"])
def data_dir(request, odd_dir, empty_dir):
    return {"given": get_test_data_dir("sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def run_reference_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_reach_is_within_five_percent(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        """SELECT if(grouping(group_id) = 1, 'all', 'group'), coalesce(group_id, ''),
                  count(DISTINCT author) FILTER (author <> 'Unknown'),
                  count(DISTINCT post_link) FILTER (post_link <> ''), max(fetched_at)
           FROM feed_sightings GROUP BY ROLLUP (group_id)""",
    )
    actual = sorted(estimates.approx_group_reach(spark, data_dir).collect())
    assert actual == [
        (
            scope,
            group_id,
            *(
                pytest.approx(count, rel=0.05, abs=2 if count else 0)
                for count in counts
            ),
            last_fetched_at,
        )
        for scope, group_id, *counts, last_fetched_at in sorted(expected)
    ]


def test_approx_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, data_dir
):
    expected = run_reference_query(
        data_dir,
        f"""SELECT date_trunc('month', fetched_at)::DATE, bedrooms, list(price_value ORDER BY price_value)
            FROM ({LISTING_NUMBERS_SQL}) JOIN listing_details USING (fetch_id)
            WHERE price_value > 0 AND bedrooms IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(estimates.approx_rent_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [
        (month, bedrooms, len(prices)) for month, bedrooms, prices in expected
    ]
    for row, (_, _, prices) in zip(actual, expected):
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            ranks = [rank for rank, price in enumerate(prices, 1) if price == estimate]
            assert (
                min(abs(rank - quantile * len(prices)) for rank in ranks)
                <= 0.01 * len(prices) + 1
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_authors(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        f"""SELECT author, sightings, {listed_by("author")} IS NOT NULL
            FROM (SELECT author, count(*) AS sightings FROM feed_sightings GROUP BY author)
            WHERE author <> 'Unknown'""",
    )
    tolerance = 0.001 * sum(count for _, count, _ in expected)
    actual = {
        row.author: row
        for row in estimates.approx_heavy_authors(spark, data_dir).collect()
    }
    assert {author for author, count, _ in expected if count >= 2 * tolerance} <= set(
        actual
    )
    assert set(actual) <= {
        author for author, count, _ in expected if count >= tolerance
    }
    for author, count, is_listed in expected:
        if author in actual:
            assert actual[author] == (
                author,
                pytest.approx(count, abs=tolerance),
                is_listed,
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(crowded_spark):
    author_expr = "CASE WHEN id % 500 = 0 THEN 'Acme Homes' WHEN id % 1100 = 1 THEN 'light' ELSE string(id) END"
    sightings_df = crowded_spark.range(300_000).selectExpr(f"{author_expr} AS author")
    assert find_frequent_authors(sightings_df, RULES).collect() == [
        ("Acme Homes", pytest.approx(600, abs=75), True)
    ]


def test_text_classifier_outperforms_length_rule(spark, caplog):
    data_dir = get_test_data_dir("sf0.01")
    posts = {
        post["row_id"]: post
        for post in records(data_dir, "saved_posts")
        if post["content"]
    }
    with caplog.at_level(logging.INFO, "roomsift"):
        predictions = estimates.seeker_offer_model(spark, data_dir).collect()
    assert sorted(row.row_id for row in predictions) == sorted(posts)

    held_out = [
        (row, posts[row.row_id]["review_label"] == "seeker")
        for row in predictions
        if row.split == "test"
    ]
    model_accuracy = mean(
        (row.predicted == "seeker") == is_seeker for row, is_seeker in held_out
    )
    rule_accuracy = mean(
        (row.rule_segment == "seeker") == is_seeker for row, is_seeker in held_out
    )
    assert model_accuracy >= 0.92 and model_accuracy > rule_accuracy
    assert (
        f"{len(held_out)} test posts: model {model_accuracy}, length rule {rule_accuracy}"
        in caplog.text
    )

    scores_by_content = defaultdict(set)
    for row in predictions:
        scores_by_content[posts[row.row_id]["content"]].add(row.renter_score)
    assert all(
        len(scores) == 1 and 0 <= min(scores) <= 1
        for scores in scores_by_content.values()
    )


def test_text_classifier_excludes_test_split_from_training(spark, tmp_path):
    training_examples = [("room wanted", "seeker"), ("condo to let", "owner")]
    posts = [
        {"content": text, "review_label": label, "saved_at": DECEMBER}
        for text, label in training_examples
    ]
    posts += [{"content": "room wanted", "review_label": "agent"}] * 20 + [
        {"content": "😀"},
        {"content": ""},
    ]
    predictions_df = estimates.seeker_offer_model(
        spark, write_tables(tmp_path, saved_posts=posts)
    )
    assert set(values(predictions_df.filter("split = 'test'"), "predicted")) == {
        "seeker"
    }
    assert values(predictions_df.filter("split = 'unlabelled'"), "renter_score") == [
        pytest.approx(0.5)
    ]


def test_text_classifier_falls_back_to_length_rule_without_both_classes(
    spark, tmp_path
):
    posts = [
        {"content": "short", "review_label": "owner", "saved_at": DECEMBER},
        {"content": offer("long")},
    ]
    predictions_df = estimates.seeker_offer_model(
        spark, write_tables(tmp_path, saved_posts=posts)
    )
    assert values(predictions_df, "row_id", "renter_score", "predicted") == [
        (1, 0.0, "seeker"),
        (2, 1.0, "renter"),
    ]


def median_test_error(predictions: list) -> float:
    return median(
        abs(row.estimated_rent / row.price_value - 1)
        for row in predictions
        if row.split == "test"
    )


def test_rent_model_error_on_held_out_listings(spark, caplog):
    with caplog.at_level(logging.INFO, "roomsift"):
        predictions = estimates.rent_estimate_model(
            spark, get_test_data_dir("sf0.1")
        ).collect()
    assert median_test_error(predictions) <= 0.15
    assert "median relative error" in caplog.text


def test_rent_model_is_robust_to_outliers_and_scores_every_listing(spark, tmp_path):
    rng = Random(3)
    listings = []
    for i in range(400):
        condo = rng.randrange(8)
        area = rng.randint(22, 90)
        floor = rng.randint(2, 35)
        rent = (
            (300 + 60 * condo) * area**0.9 * 1.01**floor * (250 if i % 25 == 0 else 1)
        )
        listings.append(
            {"url": str(i), "condo_name": f"c{condo}", "price_text": str(int(rent))}
            | {
                "properties": [str(area), str(floor)],
                **({"fetched_at": DECEMBER} if i < 300 else {}),
            }
        )
    listings.append(
        {
            "url": "strange",
            "condo_name": "unseen",
            "properties": ["9" * 12, "9" * 12, "9" * 12],
        }
    )
    predictions = estimates.rent_estimate_model(
        spark, write_tables(tmp_path, listing_details=listings)
    ).collect()
    assert len(predictions) == 401 and all(
        0 < row.estimated_rent < math.inf for row in predictions
    )
    assert median_test_error(predictions) < 0.02


def test_rent_estimates_scale_with_actual_area(spark, tmp_path):
    listings = [
        {
            "url": str(area),
            "condo_name": "c",
            "price_text": "9000",
            "properties": [str(area)],
        }
        for area in (30, 2_000, 4_000)
    ]
    listings[0]["fetched_at"] = DECEMBER
    predictions_df = estimates.rent_estimate_model(
        spark, write_tables(tmp_path, listing_details=listings)
    )
    assert values(predictions_df, "estimated_rent") == pytest.approx(
        [9_000, 600_000, 1_200_000]
    )


def test_rent_model_returns_null_without_training_data(spark, tmp_path):
    listing = {"condo_name": "c", "price_text": "9000", "properties": ["30"]}
    predictions_df = estimates.rent_estimate_model(
        spark, write_tables(tmp_path, listing_details=[listing])
    )
    assert predictions_df.collect() == [("u", "test", 9000, None)]
