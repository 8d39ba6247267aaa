"""Approximate aggregations over the full history, and model-based jobs."""

import logging
from pkgutil import resolve_name

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.functions.text import digest
from roomsift.models.offer_check import (
    ANSWER_SCHEMA,
    classify_with_language_model,
    classify_with_text_model,
    select_training_posts,
)
from roomsift.models.rent import RentModel
from roomsift.models.wording import TextClassifier
from roomsift.operators.groups import first_per_key, repartition_if_small
from roomsift.operators.joins import lookup
from roomsift.operators.listings import NUMBER_COLUMNS, with_numeric_columns
from roomsift.operators.pagination import FETCH_ORDER
from roomsift.operators.sketches import (
    group_reach,
    find_frequent_authors,
    rent_quantiles,
)
from roomsift.operators.triage import filter_offers, segment
from roomsift.sources.layered import LayeredTable
from roomsift.sources.rule_sheet import read_rules
from roomsift.sources.scratch import materialize, create_scratch_folder, store
from roomsift.sources.tables import read_table

log = logging.getLogger(__name__)


def approx_group_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and post counts, per group and across all groups."""
    return group_reach(read_table(spark, data_dir, "feed_sightings"))


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper asking rent quantiles by month and bedroom count."""
    return rent_quantiles(read_table(spark, data_dir, "listing_details"))


def approx_heavy_authors(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find the most frequent feed authors (heavy hitters) and flag those on the blocklist."""
    sightings = read_table(spark, data_dir, "feed_sightings")
    return find_frequent_authors(sightings, read_rules(spark, data_dir), share)


def seeker_offer_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: str = "2025-02-01",
) -> DataFrame:
    """Classify posts as seekers or offers with a text model trained on labelled posts saved before ``test_from``."""
    is_offer = "CASE WHEN review_label IN ('owner', 'agent', 'seeker') THEN review_label != 'seeker' END"
    split = F.when(F.isnull("is_offer"), "unlabelled").otherwise(
        _train_test_label("saved_at", test_from)
    )
    posts = (
        repartition_if_small(
            read_table(spark, data_dir, "saved_posts").filter("content != ''")
        )
        .withColumn("is_offer", F.expr(is_offer))
        .withColumns({"split": split, "rule_segment": segment()})
    )
    model = TextClassifier.fit(posts.filter("split = 'train'"), F.col("is_offer"))
    if model is None:
        log.warning("too few labelled posts to learn from; scoring by length")
        scored = posts.withColumn(
            "renter_score", F.expr("double(rule_segment = 'renter')")
        )
    else:
        scored = model.score(posts, "renter_score")
    scored = scored.withColumn(
        "predicted", F.expr("if(renter_score >= 0.5, 'renter', 'seeker')")
    )
    columns = ("row_id", "split", "rule_segment", "renter_score", "predicted")
    scores = store(scored.select(*columns, "is_offer"), output_dir, "offer_scores")
    accuracy = scores.filter("split = 'test'").selectExpr(
        "count(*)",
        "avg(int((predicted = 'renter') = is_offer))",
        "avg(int((rule_segment = 'renter') = is_offer))",
    )
    log.info("accuracy on %d test posts: model %s, length rule %s", *accuracy.first())
    return scores.select(*columns)


def rent_estimate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: str = "2025-01-20",
) -> DataFrame:
    """Estimate each room's rent with a model trained on listings first seen before ``test_from``."""
    fetches = read_table(spark, data_dir, "listing_details").filter("has_detail")
    listings = with_numeric_columns(first_per_key(fetches, ["url"], FETCH_ORDER))
    split = F.when(
        F.expr("price_value > 0"), _train_test_label("fetched_at", test_from)
    ).otherwise("unpriced")
    rooms = materialize(
        listings.filter("condo_name IS NOT NULL AND area_sqm > 0").select(
            "url", split.alias("split"), "condo_name", *NUMBER_COLUMNS
        )
    )
    model = RentModel.fit(rooms.filter("split = 'train'"))
    predictions = (
        model.estimate(rooms)
        if model
        else rooms.selectExpr("*", "double(NULL) AS estimated_rent")
    )
    estimates = store(
        predictions.select("url", "split", "price_value", "estimated_rent"),
        output_dir,
        "rent_estimates",
    )
    error_metrics = estimates.filter("split = 'test'").selectExpr(
        "count(*)",
        "percentile_approx(abs(estimated_rent - price_value) / price_value, 0.5)",
    )
    log.info("median relative error on %d test rooms: %s", *error_metrics.first())
    return estimates


def language_model_post_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Predict each offer's status (owner or broker) and LINE ID, or null where the model returns none.

    ``model`` is a "module:function" reference to a function that maps a list of prompts to responses.
    If omitted, no language model is called: a bag-of-words model trained on ``review_label`` is used
    instead, and ``in_training`` flags its training texts, which are not valid for evaluation.
    Results are cached per model, so only texts without a cached result are sent for inference.
    """
    posts = read_table(spark, data_dir, "saved_posts")
    offers = filter_offers(posts).withColumn("digest", digest("content"))
    model_name = model or "wording"
    cache_dir = f"{output_dir or create_scratch_folder(spark)}/answers/{model_name.replace(':', '.')}"
    cache = LayeredTable(spark, cache_dir, ANSWER_SCHEMA)
    texts = first_per_key(offers, ["digest"], ["row_id"]).select("digest", "content")
    uncached_texts = repartition_if_small(
        texts.join(cache.read(), "digest", "left_anti")
    )
    if model is None:
        new_predictions = classify_with_text_model(
            uncached_texts, repartition_if_small(posts)
        )
    else:
        new_predictions = classify_with_language_model(
            uncached_texts, resolve_name(model)
        )
    cache.add(cache.next_number(), new_predictions)
    training_posts = select_training_posts(posts).filter(F.lit(model is None))
    training_flags = training_posts.select(
        *alias_columns(digest=digest("content"), in_training="true")
    ).distinct()
    checks = lookup(
        offers, cache.read().join(training_flags, "digest", "left"), ["digest"], "left"
    ).select(
        "row_id",
        "post_link",
        "status",
        "line_id",
        *alias_columns(
            answered_by=F.lit(model_name), in_training="nvl(in_training, false)"
        ),
    )
    return store(checks, output_dir, "offer_checks")


def _train_test_label(timestamp_col: str, test_from: str) -> Column:
    return F.when(
        F.col(timestamp_col) < F.to_timestamp_ntz(F.lit(test_from)), "train"
    ).otherwise("test")
