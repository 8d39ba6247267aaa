"""Tests for connected components, name matching and room attribute extraction. All names are synthetic."""

import re
import time
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from roomsift.functions.offer_text import extract_room_attributes
from roomsift.operators import components, mentions
from roomsift.operators.components import connected_components
from roomsift.operators.listings import with_numeric_columns
from roomsift.operators.mentions import find_mentions
from roomsift.operators.offer_records import known_condos, with_room_attributes
from roomsift.plans.leads import offer_room_records
from roomsift.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    evaluate,
    get_test_data_dir,
    offer,
    values,
    write_tables,
)


def test_components_of_chains_stars_and_cycles_across_partitions(crowded_spark):
    random = Random(6)
    names = [f"{random.choice('aก￮😀')}{n}" for n in random.sample(range(1_000), 260)]
    chain = names[:150]
    star = names[150:250]
    cycle = names[250:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], name) for name in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [("alone", "alone"), *((b, a) for a, b in edges[::9])]
    result = connected_components(
        crowded_spark.createDataFrame(edges), nodes_in_memory=40
    )
    expected = [
        (name, min(component))
        for component in (chain, star, cycle)
        for name in component
        if name != min(component)
    ]
    assert_same_rows(result.collect(), expected)


def test_small_skewed_graph_is_balanced_across_all_cores(spark, monkeypatch):
    original_merge = components._merge_in_tasks
    merge_inputs = []
    monkeypatch.setattr(
        components,
        "_merge_in_tasks",
        lambda *args: merge_inputs.append(args[0]) or original_merge(*args),
    )
    num_cores = spark.sparkContext.defaultParallelism
    spokes = range(1, 100 * num_cores, 2)
    edges = [*((0, node) for node in spokes), *((node, node + 1) for node in spokes)]
    result = connected_components(spark.createDataFrame(edges))
    assert_same_rows(result.collect(), [(node, 0) for node in range(1, len(edges) + 1)])
    partition_sizes = values(
        merge_inputs[0].groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        len(partition_sizes) == num_cores
        and max(partition_sizes) <= 1.5 * len(edges) / num_cores
    )


def test_mentions_match_brute_force_search(spark):
    random = Random(8)

    def generate_text(max_length):
        return "".join(random.choices("aaa😀\n", k=random.randint(0, max_length)))

    names = {generate_text(14) for _ in range(80)}
    texts = dict(enumerate([None, *(generate_text(40) for _ in range(60))]))
    result = find_mentions(
        spark.createDataFrame(list(texts.items()), "row_id long, text string"),
        spark.createDataFrame([(name,) for name in [None, *names]], "name string"),
    )
    expected = [
        (row_id, name, text.index(name) + 1)
        for row_id, text in texts.items()
        for name in names
        if name and name in (text or "")
    ]
    assert_same_rows(result.select("row_id", "name", "found_at").collect(), expected)


def test_finds_mentions_in_megabyte_text_within_time_limit(spark):
    text = "ห้อง near elm " * 70_000 + "\ufeffoak"
    start_time = time.monotonic()
    names = spark.createDataFrame(
        zip(["near elm", "elm ห้อง", "\ufeffoak", "near oak"]), "name string"
    )
    result = find_mentions(
        spark.createDataFrame([(1, text)], "row_id long, text string"), names
    )
    assert values(result, "found_at", "name") == [
        (6, "near elm"),
        (11, "elm ห้อง"),
        (980_001, "\ufeffoak"),
    ]
    assert time.monotonic() - start_time < 30


def test_short_name_does_not_explode_text_into_one_row_per_character(
    spark, monkeypatch
):
    original_text_tiles = mentions.text_tiles
    tile_dfs = []
    monkeypatch.setattr(
        mentions,
        "text_tiles",
        lambda *args: tile_dfs.append(original_text_tiles(*args)) or tile_dfs[-1],
    )
    texts = spark.createDataFrame(
        [(1, "near elm court tower " * 100 + "z")], "row_id long, text string"
    )
    names = spark.createDataFrame([("z",), ("elm court tower",)], "name string")
    assert values(find_mentions(texts, names), "name") == ["elm court tower", "z"]
    assert tile_dfs[0].count() == 2_101 // 6 + 1


def test_extracted_rent_has_no_upper_bound(spark):
    rents = {"rent 1,250,000": 1_250_000, "2500000 baht": 2_500_000, "rent 999": None}
    assert (
        evaluate(spark, extract_room_attributes("text")["price_value"], rents) == rents
    )


def test_extracts_room_records_from_offers(spark, tmp_path):
    ads = {
        "ELM COURT II, tower B, 12th floor, 2 bedrooms 1 bath 45.5 sq.m. near Oak Loft. Rent: 18,500": (
            ("Elm Court II", "B", 12, 45.5, 2, 1, 18_500)
        ),
        "ให้เช่า Oak Loft ตึก A ชั้นนี้มี 6 ห้อง ชั้น ๘ สตูดิโอ 26 ตร.ม. ค่าน้ำ 18 บาท 9000 บาท/เดือน": (
            ("Oak Loft", "A", 8, 26.0, 0, None, 9_000)
        ),
        "Deposit 40,000 baht, 20,000 baht per month. Only 8 homes on this level. Tel. 000-111-2222": (
            (None, None, None, None, None, None, 20_000)
        ),
    }
    data_dir = write_tables(
        tmp_path,
        saved_posts=[
            {"post_link": "a", "content": text}
            for text in [*map(offer, ads), "Oak Loft wanted"]
        ],
        listing_details=[
            {"condo_name": name}
            for name in (
                "Elm Court",
                "\n Elm Court II ",
                "Oak Loft",
                "Oak Loft",
                "oak loft",
                "",
                None,
            )
        ],
    )
    rooms = offer_room_records(spark, data_dir).drop("post_link", "poster")
    assert values(rooms, *rooms.columns) == [
        (row_id, *attributes) for row_id, attributes in enumerate(ads.values(), 1)
    ]


@pytest.fixture(scope="module")
def read_and_shown(spark):
    """Pair the attributes extracted from each ad's text with the portal's structured listing fields."""
    listings = read_table(spark, get_test_data_dir("sf0.01"), "listing_details").filter(
        "has_detail"
    )
    extracted = with_room_attributes(
        listings.selectExpr("fetch_id AS row_id", "content"), known_condos(listings)
    )
    listings_by_fetch_id = {
        row.fetch_id: row for row in with_numeric_columns(listings).collect()
    }
    return [(row, listings_by_fetch_id[row.row_id]) for row in extracted.collect()]


def test_extracted_condo_names_match_portal(read_and_shown):
    matches = [
        extracted.condo_name == listing.condo_name
        for extracted, listing in read_and_shown
        if listing.condo_name
    ]
    assert len(matches) > 1_000 and mean(matches) > 0.9


@pytest.mark.parametrize("fact", ["floor_no", "area_sqm", "bedrooms", "bathrooms"])
def test_extracted_attributes_match_portal_or_are_null_when_absent(
    read_and_shown, fact
):
    matches = []
    for extracted, listing in read_and_shown:
        if not re.search("sqm|ตารางเมตร", listing.content or ""):
            matches.append(extracted[fact] is None)
        elif listing[fact] is not None:
            matches.append(extracted[fact] == listing[fact])
    assert len(matches) > 1_000 and mean(matches) > 0.99


def test_extracted_rents_match_initial_listing_price(read_and_shown):
    latest_first = sorted(
        read_and_shown, key=lambda pair: pair[1].fetched_at, reverse=True
    )
    first_fetches = {
        listing.url: (extracted, listing) for extracted, listing in latest_first
    }.values()
    matches = [
        extracted.price_value == listing.price_value
        for extracted, listing in first_fetches
        if listing.price_value
    ]
    assert len(matches) > 500 and mean(matches) > 0.9
