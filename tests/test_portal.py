"""Tests for search pagination, broker filtering, and the portal job's output files."""

from random import Random

import pytest
from pyspark.sql import functions as F

from roomsift.operators.listings import ROOM_COLUMNS, screen_listings
from roomsift.operators.pagination import NEXT_TEXT, page_visits
from roomsift.plans.portal import crawl_resume_frontier, owner_listings
from tests.support import RULES, read_csv_rows, make_dataframe, values, write_tables


def pager(
    run_id: int, page_no: int, next_page_no: int | None, text: str = NEXT_TEXT
) -> dict:
    return {
        "run_id": run_id,
        "url": f"s{page_no}",
        "next_text": text,
        "next_url": next_page_no and f"s{next_page_no}",
    }


@pytest.mark.parametrize("page_cap", [51, 50, 17, 4, 1])
def test_pagination_matches_sequential_traversal(spark, page_cap):
    rng = Random(2)
    pages = [pager(1, n, n + 1) for n in range(1, 61)] + [
        pager(2, 1, 2),
        pager(2, 2, 1),
    ]
    pages += [
        pager(run_id, rng.randint(1, 9), rng.choice([None, *range(1, 11)]), text)
        for run_id in range(3, 20)
        for text in [NEXT_TEXT] * run_id + ["Next ›"]
    ]
    start_urls = ["s1", None, "s11", "s3", "s1"]
    latest_pages = {(page["run_id"], page["url"]): page for page in pages}
    expected = []
    for run_id in range(1, 21):
        for start_no, url in enumerate(start_urls, 1):
            hop = 0
            while hop < page_cap and (page := latest_pages.get((run_id, url))):
                hop = hop + 1
                url = page["next_url"] if page["next_text"] == NEXT_TEXT else None
                missing_reason = None if (run_id, url) in latest_pages else "not_stored"
                stop_reason = "page_cap" if hop == page_cap else missing_reason
                expected.append(
                    (
                        run_id,
                        start_no,
                        hop,
                        page["url"],
                        stop_reason if url else "last_page",
                    )
                )

    runs = make_dataframe(
        spark,
        "crawl_runs",
        [{"run_id": run_id, "targets": start_urls} for run_id in range(1, 21)],
    )
    visits = page_visits(runs, make_dataframe(spark, "search_pages", pages), page_cap)
    assert values(visits, "run_id", "start_no", "hop", "url", "stop_reason") == expected


def test_run_with_many_start_urls_is_distributed_across_partitions(spark):
    runs = make_dataframe(
        spark, "crawl_runs", [{"targets": [f"s{n % 2_000 + 1}" for n in range(10_000)]}]
    )
    cyclic_pages = make_dataframe(
        spark, "search_pages", [pager(1, n, n % 2_000 + 1) for n in range(1, 2_001)]
    )
    partition_sizes = values(
        page_visits(runs, cyclic_pages).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 500_000 and max(partition_sizes) <= 300_000


def test_broker_checks_apply_in_order(spark):
    cases = [
        ("owner post 1BR", "Acme Homes", "agent", "brokerage", "kept_by_title"),
        ("Owner Post 1BR", "Acme Homes", "nice", None, "rejected_name"),
        ("1BR", "Best Realty Co", "owner post", None, "rejected_fragment"),
        ("1BR", "u1", "call our agent", "brokerage", "rejected_text"),
        ("1BR", "u2", "owner post", "a brokerage", "rejected_profile"),
        ("1BR", "u3", "nice", "no agent, no brokerage", "kept"),
        (None, None, None, None, "kept"),
    ]
    details = [
        {
            "url": str(n),
            "title": title,
            "owner": owner,
            "content": text,
            "onclick": f"gotoReviewpage('{n}')",
        }
        for n, (title, owner, text, _, _) in enumerate(cases)
    ]
    profiles = [
        {"profile_id": str(n), "profile_text": case[3]}
        for n, case in enumerate(cases)
        if case[3]
    ]
    screened = screen_listings(
        make_dataframe(spark, "listing_details", details),
        make_dataframe(spark, "member_profiles", profiles),
        RULES,
    )
    assert values(screened, "url", "outcome") == [
        (str(n), case[4]) for n, case in enumerate(cases)
    ]


@pytest.fixture
def one_search(spark, tmp_path):
    """Write a two-page search where ann has one listing, bo has two, and cy has one appearing three times."""
    properties = ["28 sqm\n", "5", "1 bed", "1 bath"]
    return write_tables(
        tmp_path / "in",
        crawl_runs=[{"targets": ["s1", "s9"]}],
        search_pages=[
            pager(1, 1, 2) | {"links": ["ann1", "bo1", "cy1", "cy1"]},
            pager(1, 2, 3) | {"links": ["bo2", "cy1", None, "gone"]},
        ],
        listing_details=[
            {
                "url": url,
                "owner": url[:-1],
                "price_text": "฿9,000",
                "properties": properties,
            }
            | {"onclick": "gotoReviewpage('7')"}
            for url in ("ann1", "bo1", "bo2", "cy1")
        ],
    )


def test_portal_job_overwrites_all_three_exports(spark, one_search, tmp_path):
    out_dir = tmp_path / "out"
    assert owner_listings(spark, one_search, str(out_dir), page_cap=1).count() == 4
    assert read_csv_rows(out_dir / "suspected_agents") == []

    owner_listings(spark, one_search, str(out_dir), listing_threshold=2)
    [room] = read_csv_rows(out_dir / "owner_rooms")
    assert tuple(room) == ROOM_COLUMNS
    assert ",".join(room.values()) == "10/03/2025,,,5,28sqm,1bed,1bath,9000,,ann,,,ann1"
    rooms = read_csv_rows(out_dir / "suspected_agent_rooms")
    agents = read_csv_rows(out_dir / "suspected_agents")
    assert sorted(row["url"] for row in rooms) == ["bo1", "bo2", "cy1", "cy1", "cy1"]
    assert [(row["owner"], row["count"]) for row in agents] == [
        ("cy", "3"),
        ("bo", "2"),
    ]


def test_writes_crawl_frontier(spark, one_search, tmp_path):
    crawl_resume_frontier(spark, one_search, str(tmp_path), site="")
    assert values(spark.read.parquet(f"{tmp_path}/crawl_frontier"), "kind", "url") == [
        ("detail", "gone"),
        ("profile", "/profile/7/member_info.html"),
        ("search", "s3"),
        ("search", "s9"),
    ]
