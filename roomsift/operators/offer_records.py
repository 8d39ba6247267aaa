"""Extract room records from the free text of group offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import with_columns_evaluated_once
from roomsift.functions.offer_text import normalize_offer_text, extract_room_attributes
from roomsift.operators.mentions import find_mentions
from roomsift.sources.scratch import materialize


def known_condos(details: DataFrame) -> DataFrame:
    """Return each portal condo's lowercased ``name`` and its most frequent spelling, ``condo_name``."""
    trimmed_name = F.regexp_replace("condo_name", r"(?U)\A\s+|\s+\z", "").alias(
        "condo_name"
    )
    return (
        details.groupBy(trimmed_name)
        .count()
        .filter("condo_name != ''")
        .groupBy(F.lower("condo_name").alias("name"))
        .agg(F.expr("max_by(condo_name, (count, condo_name)) AS condo_name"))
    )


def with_room_attributes(ads: DataFrame, condos: DataFrame) -> DataFrame:
    """Add the condo, building, floor, size and rent extracted from each ad (``row_id``, ``content``).

    The condo is the first known name in the text. Ties on position go to the longest match.
    """
    texts = ads.selectExpr("row_id", "lower(content) AS text")
    first_mentions = (
        find_mentions(texts, materialize(condos))
        .groupBy("row_id")
        .agg(F.expr("min_by(condo_name, (found_at, -length(name))) AS condo_name"))
    )
    parsed_ads = with_columns_evaluated_once(
        ads, _text=normalize_offer_text("content")
    ).withColumns(extract_room_attributes("_text"))
    return parsed_ads.drop("_text").join(first_mentions, "row_id", "left")
