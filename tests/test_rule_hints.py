"""Tests for rule sheet suggestions. All names and ads are synthetic."""

from random import Random

import duckdb

from roomsift.functions.rules import Rules
from roomsift.plans.rules import listed_name_lookalikes, phrase_candidates
from tests.support import assert_same_rows, offer, write_tables


def test_fuzzy_name_matching_on_known_examples(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        Rules(
            agent_name=("acme homes", "acme domes", "bo", "lena", "123"),
            name_fragment=("realty",),
        ),
        feed_sightings=[
            *[{"author": "Acme-Homes 🏠", "post_link": "a"}] * 2,
            {
                "author": "ACME HOMES",
                "shared_author": "Acme-Homes 🏠",
                "post_link": "b",
            },
        ],
        saved_posts=[
            {"author": n, "post_link": ""}
            for n in ("Acme Tomes", "B.O.", "Bob", "Lnea", "45")
        ],
        listing_details=[
            {"owner": name, "url": "b"}
            for name in ("Acme-Homes 🏠", "Amce Homes", "Lenna")
        ],
    )
    assert_same_rows(
        listed_name_lookalikes(spark, data_dir).collect(),
        [
            ("Acme-Homes 🏠", "acme homes", 0, 2),
            ("Acme Tomes", "acme domes", 1, 0),
            ("Amce Homes", "acme homes", 2, 1),
            ("B.O.", "bo", 0, 0),
            ("Lenna", "lena", 1, 1),
        ],
    )


def test_fuzzy_name_matching_agrees_with_brute_force_levenshtein(spark, tmp_path):
    rng = Random(5)
    names = sorted(
        {"".join(rng.choices("abc", k=rng.randint(1, 11))) for _ in range(500)}
    )
    terms, expected = names[::9], []
    select_sql = (
        "SELECT min((levenshtein(n, t), t)), n FROM unnest(?) a(n), unnest(?) b(t)"
    )
    filter_sql = "WHERE levenshtein(n, t) <= least(2, length(t) / 4) GROUP BY n"
    for (distance, term), name in (
        duckdb.connect()
        .execute(f"{select_sql} {filter_sql}", [names, terms])
        .fetchall()
    ):
        expected += [(name, term, distance, 0)] * (name not in terms)
    data_dir = write_tables(
        tmp_path,
        Rules(tuple(terms)),
        saved_posts=[{"author": author} for author in names],
    )
    assert len(expected) > 50
    assert_same_rows(listed_name_lookalikes(spark, data_dir).collect(), expected)


def test_phrase_candidates_are_whole_words_but_match_as_substrings(spark, tmp_path):
    ads = [
        *[("My-own  ห้อง", "owner")] * 8,
        *[("my own  ห้อง, agent", "agent")] * 2,
        *[("town fee; agent", "agent")] * 2,
        *[("fee 5 cheap; agent", "agent")] * 8,
        ("coffee, cheap", "seeker"),
        ("my own", None),
    ]
    posts = [
        {"post_link": "a", "content": offer(text), "review_label": label}
        for text, label in ads
    ]
    posts += [
        {"content": offer("fee"), "review_label": "owner"},
        {"post_link": "a", "content": "fee"},
    ]
    assert_same_rows(
        phrase_candidates(spark, write_tables(tmp_path, saved_posts=posts)).collect(),
        [
            ("my", "owner", 8, 2, 0.8, 9),
            ("my own", "owner", 8, 2, 0.8, 9),
            ("ห้อง", "owner", 8, 2, 0.8, 8),
            ("fee", "broker", 0, 10, 1.0, 1),
        ],
    )
