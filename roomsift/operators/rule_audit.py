"""Match counts for each term in the rule sheet."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns, with_columns_evaluated_once
from roomsift.functions.rules import Rules
from roomsift.functions.text import normalize_name, normalize_phrase, term_array
from roomsift.operators.triage import IS_OFFER


def count_term_hits(
    terms: DataFrame, rules: Rules, posts: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count the rows each (kind, term) matches, and how many of them match no other term of that kind.

    Names are matched against post authors, and phrases against offers and profiles. Each table is
    scanned once, and only per-term counts are shuffled.
    """
    normalized_posts = with_columns_evaluated_once(
        posts,
        author_form=normalize_name("author"),
        sharer_form=normalize_name("shared_author"),
        wording=F.when(
            F.expr(f"post_link IS NOT NULL AND {IS_OFFER}"), normalize_phrase("content")
        ),
    )
    broker_names = [
        F.when(rules.is_broker_name(column), F.lower(column))
        for column in ("author", "shared_author")
    ]
    post_hits = _count_hits(
        normalized_posts,
        agent_name=F.array_distinct(F.array_compact(F.array(*broker_names))),
        name_fragment=_filter_matching_terms(
            rules.name_fragment, _either_name_contains
        ),
        owner_phrase=_filter_matching_terms(rules.owner_phrase, _text_contains),
        agent_phrase=_filter_matching_terms(rules.agent_phrase, _text_contains),
    )
    profile_hits = _count_hits(
        with_columns_evaluated_once(profiles, wording=normalize_phrase("profile_text")),
        profile_phrase=_filter_matching_terms(rules.profile_phrase, _text_contains),
    )
    hits = post_hits.unionByName(profile_hits)
    return (
        terms.select("kind", "term")
        .distinct()
        .join(hits, ["kind", "term"], "left")
        .fillna(0)
    )


def _text_contains(term: Column) -> Column:
    return F.contains("wording", term)


def _either_name_contains(term: Column) -> Column:
    fragment = F.replace(term, F.lit(" "))
    return F.contains("author_form", fragment) | F.contains("sharer_form", fragment)


def _filter_matching_terms(
    terms: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    return F.filter(term_array(terms), predicate)


def _count_hits(df: DataFrame, **matches: Column) -> DataFrame:
    matches_by_kind = F.create_map(
        *(column for kind in matches for column in (F.lit(kind), matches[kind]))
    )
    return (
        df.select(F.explode(matches_by_kind).alias("kind", "terms"))
        .selectExpr("kind", "explode(terms) AS term", "size(terms) = 1 AS alone")
        .groupBy("kind", "term")
        .agg(*alias_columns(hits="count(*)", sole_hits="count_if(alone)"))
    )
