"""Tests for jobs that read page snapshots, checked against a tree-based reference parser."""

import re
from collections import Counter
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from roomsift.functions.rules import RULE_KINDS, Rules
from roomsift.operators.pages import feed_articles, parse_pages
from roomsift.plans import from_pages, pages, steps
from roomsift.plans.backfill import run_backfill
from roomsift.plans.catalogs import RawPostLog
from roomsift.plans.exports import feed_exports, portal_exports
from roomsift.plans.feed import feed_collect_and_triage
from roomsift.plans.feed_sql import ACCEPTED_POSTS_SQL
from roomsift.plans.portal import owner_discovery_from_pages
from roomsift.plans.portal_sql import OWNER_LISTINGS_SQL
from roomsift.plans.publishing import repost_plan
from roomsift.plans.triage_sql import build_labels_sql
from roomsift.sources.rule_sheet import read_rules
from tests import page_tree
from tests.support import (
    NOON,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_csv_rows,
    get_test_data_dir,
    offer,
    physical_plan,
    records,
    create_session_with_options,
    values,
    write_tables,
)


def article(author: str, post_id: str, text: str, inside: str = "") -> str:
    return (
        f'<div role=article><div data-ad-rendering-role="profile_name"><a role=link href="/groups/g">{author}'
        f'</a></div><a role=link href="/posts/{post_id}"></a>'
        f"<div data-ad-preview=message>{text}</div>{inside}</div>"
    )


def dialog(text: str, *image_urls: str) -> str:
    images = "".join(f'<img src="{url}">' for url in image_urls)
    return f'<img src="http://outside"><div role=dialog><div data-ad-preview=message>{text}</div>{images}'


# Synthetic pages, several of them intentionally malformed.
EDGE_CASE_PAGES = [
    *(
        {"kind": kind, "html": html}
        for kind in [*page_tree.KINDS, "other"]
        for html in (None, "", "<p>503")
    ),
    {
        "kind": "feed",
        "html": article("ann", "1", "a<br>b<p>c", inside=article("", "2", "nested")),
    },
    {"kind": "feed", "page_seq": 0, "html": "<DIV ROLE='article'>cut off"},
    {"kind": "feed", "group_id": None, "html": article("ann", "3", "no group")},
    {
        "kind": "permalink",
        "html": dialog(" ", "http://a?x=1&amp;y", "http://emoji", "http://a?x=1&amp;y"),
    },
    {
        "kind": "search",
        "html": '<div class="col-md-3 col-sm-4 col-xs-6 padding_topic margin_top_topic">',
    },
    {
        "kind": "detail",
        "html": '<div class="main-detail-content x col-sm-12 detail-content"><label> &amp; ',
    },
    {"kind": "detail", "html": '<div class="box-star-detail" onclick="x"></div>'},
    {
        "kind": "profile",
        "url": "/profile/x/profile/007/",
        "html": '<div class="text-body-info-profile">',
    },
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write the sample page snapshots and crawl runs, plus the edge-case pages."""
    sample_dir = get_test_data_dir("sf0.01")
    return write_tables(
        tmp_path_factory.mktemp("pages"),
        read_rules(spark, sample_dir, RULE_KINDS),
        crawl_runs=records(sample_dir, "crawl_runs"),
        page_snapshots=EDGE_CASE_PAGES + records(sample_dir, "page_snapshots"),
    )


@pytest.fixture(scope="module")
def read_slowly(data_dir):
    """Return snapshot rows with the reference parser's fields, by kind. Feeds have one row per article."""
    rows_by_kind = {kind: [] for kind in page_tree.KINDS}
    article_counts = Counter()
    for page in sorted(
        records(data_dir, "page_snapshots"), key=itemgetter("page_seq", "fetch_id")
    ):
        kind, feed_key = page["kind"], (page["run_id"], page["group_id"])
        if kind == "feed" and page["group_id"] is not None:
            for fields in page_tree.extract_articles(page["html"]):
                article_counts[feed_key] += 1
                rows_by_kind[kind].append(
                    {**page, **fields, "seq": article_counts[feed_key]}
                )
        elif kind in page_tree.KINDS[1:]:
            id_match = re.search("/profile/([0-9]+)/", page["url"])
            fields = getattr(page_tree, kind)(page["html"])
            rows_by_kind[kind].append(
                {**page, **fields, "profile_id": id_match and id_match[1]}
            )
    return rows_by_kind


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (pages.feed_post_extract, "feed"),
        (pages.permalink_extract, "permalink"),
        (pages.search_page_extract, "search"),
        (pages.listing_detail_extract, "detail"),
        (pages.profile_extract, "profile"),
    ],
)
def test_extraction_matches_reference_parser(spark, data_dir, read_slowly, job, kind):
    result = job(spark, data_dir)
    assert_same_rows(
        result.collect(), map(itemgetter(*result.columns), read_slowly[kind])
    )


def test_article_numbering_is_unchanged_when_skewed_feeds_are_split(
    crowded_spark, data_dir, read_slowly
):
    result = pages.feed_post_extract(crowded_spark, data_dir)
    assert_same_rows(
        result.collect(), map(itemgetter(*result.columns), read_slowly["feed"])
    )


def test_parses_page_with_truncated_utf8_character(spark):
    html = '<div class="text-body-info-profile">ห้อง'.encode()[:-1]
    pages_df = spark.range(1).select(
        F.lit("profile").alias("kind"), F.lit(html).cast("string").alias("html")
    )
    assert values(parse_pages(pages_df), "profile") == ["ห้อ\N{REPLACEMENT CHARACTER}"]


def test_extraction_health(spark, data_dir, read_slowly):
    is_valid = {
        "feed": lambda row: True,
        "permalink": lambda row: row["error"] is None,
        "search": lambda row: any(link is not None for link in row["links"]),
        "detail": itemgetter("has_detail"),
        "profile": lambda row: row["profile_text"] is not None,
    }
    valid = {
        row["fetch_id"]
        for kind, rows in read_slowly.items()
        for row in filter(is_valid[kind], rows)
    }
    total = Counter()
    empty = Counter()
    failed = Counter()
    for page in records(data_dir, "page_snapshots"):
        key = page["kind"], page["fetched_at"].date()
        total[key] += 1
        empty[key] += not page["html"]
        failed[key] += page["fetch_id"] not in valid
    expected = [
        (*key, n, empty[key], failed[key] - empty[key], failed[key] / n)
        for key, n in total.items()
    ]
    assert_same_rows(pages.page_extraction_health(spark, data_dir).collect(), expected)


def test_steps_report_content_source_and_filtered_images(spark, tmp_path):
    data_dir = write_tables(tmp_path, page_snapshots=EDGE_CASE_PAGES)
    assert values(
        steps.content_fallback(spark, data_dir), "author", "content", "content_source"
    ) == [
        ("", "nested", "preview"),
        ("Unknown", "", None),
        ("ann", "a\nbc", "preview"),
    ]
    assert values(
        steps.image_url_filter(spark, data_dir), "image_no", "src", "is_photo"
    ) == [
        (1, "http://a?x=1&y", True),
        (2, "http://emoji", False),
        (3, "http://a?x=1&y", True),
    ]


def test_feed_job_filters_and_triages_articles(spark, data_dir, read_slowly):
    assert_matches_sql(
        feed_collect_and_triage(spark, data_dir),
        f"SELECT * EXCLUDE (accepted_no), {build_labels_sql()} FROM ({ACCEPTED_POSTS_SQL})",
        data_dir,
        feed_sightings=make_arrow_table("feed_sightings", read_slowly["feed"]),
    )


def test_feed_job_logs_each_run_once_and_overwrites_only_its_exports(spark, tmp_path):
    def make_feed_page(run_id, *articles):
        return {"kind": "feed", "run_id": run_id, "html": "".join(articles)}

    first = make_feed_page(
        1, article("ann", "1", "short"), article("bo", "2", offer("agent"))
    )
    second = make_feed_page(
        2, article("cy", "1", "short"), article("bo", "3", offer("agent"))
    )
    third = make_feed_page(
        3, article("di", "4", offer("agent")), article("di", "5", "over the cap")
    )
    out_dir = str(tmp_path / "out")
    feed_collect_and_triage(
        spark, write_tables(tmp_path / "a", page_snapshots=[first, second]), out_dir
    )
    updated_rules = Rules(agent_name=("cy",), owner_phrase=("agent",))
    updated_dir = write_tables(
        tmp_path / "b", updated_rules, page_snapshots=[second, third]
    )
    feed_collect_and_triage(spark, updated_dir, out_dir, post_cap=1)

    logged_posts = RawPostLog(spark, f"{out_dir}/raw_posts").read()
    assert values(logged_posts, "run_id", "author") == [
        (1, "ann"),
        (1, "bo"),
        (2, "bo"),
        (2, "cy"),
        (3, "di"),
    ]
    exports = feed_exports(spark, out_dir)
    assert values(exports.read("seekers"), "run_id", "author") == [(1, "ann")]
    renters = exports.read("renters")
    assert values(renters, "run_id", "status") == [
        (1, "agent"),
        (2, "owner"),
        (3, "owner"),
    ]
    assert values(exports.read("agent_authors"), "run_id", "author", "count") == [
        (1, "bo", 1)
    ]


def test_feed_job_writes_csv_files_per_run(spark, tmp_path):
    html = "".join(
        article(author, n, offer("agent"))
        for n, author in enumerate(["bo", "cy", "cy", "ann"])
    )
    snapshots = [{"kind": "feed", "run_id": run_id, "html": html} for run_id in (1, 2)]
    data_dir = write_tables(tmp_path / "in", page_snapshots=snapshots)
    feed_collect_and_triage(spark, data_dir, str(tmp_path), file_format="csv", runs=[2])
    counts = [tuple(row.values()) for row in read_csv_rows(tmp_path / "agent_authors")]
    assert counts == [("2", "cy", "2"), ("2", "ann", "1"), ("2", "bo", "1")]


def test_page_filters_are_pushed_down_and_partial_run_can_be_completed(
    spark, tmp_path, monkeypatch
):
    def spy_feed_articles(df):
        scan_plans.append(physical_plan(df))
        return feed_articles(df)

    scan_plans, out_dir = [], str(tmp_path)
    snapshots = [
        {
            "kind": "feed",
            "run_id": run_id,
            "group_id": group,
            "html": article("ann", "1", "short"),
        }
        for run_id in (1, 2)
        for group in "gh"
    ]
    data_dir = write_tables(tmp_path / "in", page_snapshots=snapshots)
    monkeypatch.setattr(from_pages, "feed_articles", spy_feed_articles)
    session = create_session_with_options(
        spark, {"spark.sql.maxMetadataStringLength": "999"}
    )
    result = feed_collect_and_triage(session, data_dir, out_dir, runs=[1], groups=["h"])
    assert values(result, "run_id", "group_id") == [(1, "h")]
    assert re.search(
        r"PushedFilters: .*EqualTo\(run_id,1\).*EqualTo\(group_id,h\)", scan_plans[0]
    )

    feed_collect_and_triage(spark, data_dir, out_dir, runs=[1])
    assert values(
        RawPostLog(spark, f"{out_dir}/raw_posts").read(), "run_id", "group_id"
    ) == [(1, "g"), (1, "h")]


def test_backfill_summarizes_exports_per_run(spark, tmp_path):
    card = '<div class="col-md-3 col-sm-4 col-xs-6 padding_topic margin_top_topic">'
    search_html = "".join(
        f'{card}<a class="image-ratio-4-3" href="{url}"></a></div>' for url in "abbbb"
    )
    detail_html = '<div class="detail-content col-sm-12 main-detail-content"><label>'
    posts = [
        article("", "1", "short"),
        article("bo", "2", offer("agent")),
        article("bo", "3", offer("nice")),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        crawl_runs=[
            {
                "run_id": 1,
                "stored_as": "html",
                "job": "feed",
                "targets": ["g", None, "g"],
            },
            {
                "run_id": 2,
                "stored_as": "html",
                "job": "feed",
                "started_at": NOON + timedelta(days=40),
            },
            {"run_id": 3, "stored_as": "html", "targets": ["s"]},
            {"run_id": 4, "job": "feed", "targets": ["g"]},
        ],
        page_snapshots=[
            *(
                {"kind": "feed", "run_id": run_id, "html": "".join(posts)}
                for run_id in (1, 2, 4)
            ),
            {"kind": "feed", "group_id": "no target", "html": posts[0]},
            {"kind": "search", "run_id": 3, "url": "s", "html": search_html},
            *(
                {
                    "kind": "detail",
                    "run_id": 3,
                    "url": url,
                    "html": f"{detail_html}by {url}",
                }
                for url in "ab"
            ),
        ],
    )
    assert_same_rows(
        run_backfill(spark, data_dir, str(tmp_path)).collect(),
        [
            (1, "seekers", "feed", 1, 0, 1),
            (1, "renters", "feed", 2, 1, 2),
            (1, "author_counts", "feed", 1, 1, 0),
            *(
                (2, output, "feed", 0, 0, 0)
                for output in ("seekers", "renters", "author_counts")
            ),
            (3, "owner_rooms", "portal", 1, 1, 1),
            (3, "suspected_rooms", "portal", 4, 1, 1),
            (3, "suspected_counts", "portal", 1, 1, 0),
        ],
    )
    assert RawPostLog(spark, f"{tmp_path}/feed/raw_posts").read().count() == 3


def test_feed_job_preserves_output_schemas_when_no_posts_are_accepted(
    spark, empty_dir, tmp_path
):
    result = feed_collect_and_triage(spark, empty_dir, str(tmp_path))
    assert result.collect() == [] and "status" in result.columns
    assert RawPostLog(spark, f"{tmp_path}/raw_posts").read().collect() == []
    for name in ("seekers", "renters", "agent_authors"):
        export = spark.read.parquet(f"{tmp_path}/{name}")
        assert export.collect() == [] and "author" in export.columns


def test_portal_job_discovers_owners_and_reports_unreadable_pages(
    spark, data_dir, read_slowly, tmp_path
):
    all_runs = records(data_dir, "crawl_runs")
    runs = [
        run | {"stored_as": "fields"} for run in all_runs if run["stored_as"] == "html"
    ]
    assert_matches_sql(
        owner_discovery_from_pages(spark, data_dir, str(tmp_path)),
        OWNER_LISTINGS_SQL,
        data_dir,
        crawl_runs=make_arrow_table("crawl_runs", runs),
        search_pages=make_arrow_table("search_pages", read_slowly["search"]),
        listing_details=make_arrow_table("listing_details", read_slowly["detail"]),
        member_profiles=make_arrow_table("member_profiles", read_slowly["profile"]),
    )
    unreadable = (
        portal_exports(spark, str(tmp_path))
        .read("unreadable_pages")
        .filter("kind = 'detail'")
    )
    crawled_details = [
        row
        for row in read_slowly["detail"]
        if row["run_id"] in {run["run_id"] for run in runs}
    ]
    missing_detail_ids = [
        row["fetch_id"] for row in crawled_details if not row["has_detail"]
    ]
    assert values(unreadable, "fetch_id") == sorted(missing_detail_ids)

    exported = {
        name: read_csv_rows(tmp_path / name)
        for name in portal_exports(spark, str(tmp_path)).outputs
    }
    counts = [int(row["count"]) for row in exported["suspected_agents"]]
    assert len(set(counts)) > 1 and counts == sorted(counts, reverse=True)
    rerun_id = int(exported["suspected_agents"][0]["run_id"])
    owner_discovery_from_pages(spark, data_dir, str(tmp_path), runs=[rerun_id])
    assert {name: read_csv_rows(tmp_path / name) for name in exported} == exported


def test_reposts_use_latest_fetch_even_if_unparseable(spark, tmp_path):
    later = NOON + timedelta(hours=1)
    snapshots = [
        {
            "url": "good",
            "html": dialog("new", "http://1"),
            "fetched_at": later,
            "run_id": 2,
        },
        {"url": "good", "html": dialog("old")},
        {"url": "broken", "html": dialog("was good")},
        {"url": "broken", "html": None},
        {"url": "elsewhere", "html": dialog("other kind"), "kind": "feed"},
    ]
    data_dir = write_tables(
        tmp_path / "in",
        page_snapshots=[{"kind": "permalink", **page} for page in snapshots],
        campaigns=[
            {
                "campaign_id": 1,
                "source_url": "good",
                "group_ids": ["a", None, "a"],
                "footer": "unused",
            },
            {"campaign_id": 2, "source_url": "broken", "group_ids": ["b"]},
            {"campaign_id": 3, "source_url": "elsewhere", "group_ids": ["c"]},
            {"campaign_id": 4, "source_url": None, "group_ids": ["d"]},
            {"campaign_id": 5, "source_url": "good", "group_ids": None},
        ],
    )
    repost_plan(spark, data_dir, str(tmp_path), site="s")
    plan = spark.read.parquet(f"{tmp_path}/repost_plan")
    assert values(plan, *plan.columns) == [
        (1, 1, "s/groups/a", "good", "new", ["http://1"], None),
        (1, 2, "s/groups/a", "good", "new", ["http://1"], None),
        (2, 1, "s/groups/b", "broken", None, None, "no_dialog"),
        (3, 1, "s/groups/c", "elsewhere", None, None, "not_stored"),
    ]
