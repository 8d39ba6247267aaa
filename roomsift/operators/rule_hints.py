"""Suggest additions to the rule sheet: spelling variants of listed names, and new phrases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.functions.rules import Rules
from roomsift.functions.text import normalize_phrase
from roomsift.operators.groups import first_per_key, repartition_if_small
from roomsift.operators.joins import lookup
from roomsift.operators.mentions import find_mentions
from roomsift.operators.triage import filter_offers
from roomsift.sources.scratch import materialize

# Fuzzy matching allows one edit per LETTERS_PER_EDIT letters of the listed name, up to MAX_EDITS.
LETTERS_PER_EDIT = 4
MAX_EDITS = 2

# Phrase thresholds: maximum n-gram length, minimum reviewed offers, and minimum majority-label share.
PHRASE_WORDS = 3
MIN_REVIEWED = 10
MIN_SHARE = 0.8

_LETTER_PATTERN = r"[\p{L}\p{M}]"


def find_fuzzy_name_matches(
    occurrences: DataFrame, terms: DataFrame, rules: Rules
) -> DataFrame:
    """Find unlisted names in ``occurrences`` (name, link) within a small edit distance of one of ``terms``.

    Names are compared by their lowercased letters. A term that allows n edits is split into n + 1
    segments. Any match must contain one segment unchanged, so the Levenshtein distance is computed
    only for names that do.
    """
    names = (
        occurrences.select("name")
        .distinct()
        .filter(F.isnotnull("name") & ~rules.is_listed("name"))
    )
    texts = materialize(
        names.select(
            *alias_columns(
                row_id="name", text=_letters("name"), letters=_letters("name")
            )
        )
    )
    term_segments = (
        terms.select("term", _letters("term").alias("listed"))
        .distinct()
        .withColumn(
            "parts",
            F.expr(f"least(length(listed) div {LETTERS_PER_EDIT}, {MAX_EDITS}) + 1"),
        )
        .selectExpr(
            "*",
            "length(listed) div parts AS size",
            "explode(sequence(0, parts - 1)) AS part",
        )
        .selectExpr(
            "term", "listed", "parts", "substr(listed, part * size + 1, size) AS name"
        )
    )
    matches = (
        find_mentions(texts, term_segments)
        .selectExpr(
            "row_id AS name",
            "term",
            "bigint(levenshtein(letters, listed)) AS distance",
            "parts",
        )
        .filter("distance < parts")
    )
    best_matches = first_per_key(matches, ["name"], ["distance", "term"])
    by_match = lookup(occurrences, best_matches, ["name"]).groupBy(
        "name", "term", "distance"
    )
    return by_match.agg(F.expr("count(DISTINCT nullif(link, '')) AS links"))


def find_predictive_phrases(posts: DataFrame, rules: Rules) -> DataFrame:
    """Find phrases that predict the manual review label and would classify "not sure" offers.

    Candidates are word n-grams, but they are counted by substring match, like the rule sheet's terms.
    """
    conditions = {
        "owner_posts": "review_label = 'owner'",
        "broker_posts": "review_label = 'agent'",
        "unsure_posts": "status = 'not sure'",
    }
    texts = materialize(
        filter_offers(posts)
        .withColumns(
            {
                "text": normalize_phrase("content"),
                "status": rules.offer_status("content"),
            }
        )
        .filter(" OR ".join(conditions.values()))
        .groupBy("text")
        .agg(
            *alias_columns(
                row_id="min(row_id)",
                **{name: f"count_if({expr})" for name, expr in conditions.items()},
            )
        )
    )
    ngram_arrays = (
        F.regexp_extract_all(
            "text",
            F.lit(
                f"(?<!{_LETTER_PATTERN})(?=({_LETTER_PATTERN}++(?: {_LETTER_PATTERN}++){{{extra_words}}}))"
            ),
            1,
        )
        for extra_words in range(PHRASE_WORDS)
    )
    candidates = materialize(
        repartition_if_small(texts.filter("owner_posts + broker_posts > 0"))
        .withColumn("name", F.explode(F.array_distinct(F.concat(*ngram_arrays))))
        .groupBy("name")
        .agg(F.expr("sum(owner_posts + broker_posts) AS reviewed"))
        .filter(f"reviewed >= {MIN_REVIEWED}")
    )
    return (
        find_mentions(repartition_if_small(texts), candidates)
        .groupBy(F.col("name").alias("phrase"))
        .agg(*alias_columns(**{name: f"sum({name})" for name in conditions}))
        .selectExpr(
            "phrase",
            "if(owner_posts > broker_posts, 'owner', 'broker') AS side",
            "owner_posts",
            "broker_posts",
            "greatest(owner_posts, broker_posts) / (owner_posts + broker_posts) AS share",
            "unsure_posts",
        )
        .filter(f"share >= {MIN_SHARE} AND unsure_posts > 0")
    )


def _letters(column: str) -> Column:
    return F.regexp_replace(F.lower(column), f"[^{_LETTER_PATTERN[1:]}", "")
