"""Parse stored web pages into structured rows.

``parse_pages`` is the only step that runs outside the JVM. It parses each page once and drops the
HTML to keep it out of downstream shuffles. The other functions transform its output, one per page kind.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from roomsift.functions import markup, page_fields
from roomsift.functions.columns import alias_columns
from roomsift.functions.page_fields import PAGE_PARSERS, SiteSelectors, read_page
from roomsift.functions.text import first_non_empty
from roomsift.functions.urls import is_photo_url, extract_profile_id_from_url
from roomsift.operators.feed import FEED_KEY
from roomsift.operators.groups import SkewAwareWindow, running_sum
from roomsift.session import changed_settings
from roomsift.sources.scratch import materialize

# Pickle the parser modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(page_fields)

PAGE_KINDS = tuple(PAGE_PARSERS)
FETCH_COLUMNS = ("fetch_id", "run_id", "url", "fetched_at")
ARTICLE_COLUMNS = (
    "date_label",
    "author",
    "shared_author",
    "content",
    "post_link",
    "post_id",
)

# Maximum Arrow batch size sent to a Python worker under ``limit_page_batch_size``. Spark's default is 64 MB.
BATCH_BYTES = 1 << 20

# Maximum number of parsed pages a worker holds as Python objects at once, regardless of Arrow batch size.
PAGES_PER_BATCH = 128


def limit_page_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size for queries started inside a ``with`` block.

    A page that exceeds the limit is still sent whole. When using this from multiple threads, wrap
    them all in one more outer block.
    """
    return changed_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def parse_pages(
    pages: DataFrame,
    kinds: Sequence[str] = PAGE_KINDS,
    layout: SiteSelectors = SiteSelectors(),
    keep_html: bool = False,
) -> DataFrame:
    """Parse the pages, replacing ``html`` with an ``empty`` flag and one column for each of ``kinds``.

    Each page populates the column for its own kind. An unparseable page leaves it null instead of
    failing the job. Also supports streaming DataFrames.
    """
    parsed_schema = StructType.fromDDL(
        ", ".join(f"{kind} {PAGE_PARSERS[kind].data_type}" for kind in kinds)
    )
    arrow_type = to_arrow_type(parsed_schema)

    @F.arrow_udf(parsed_schema)
    def parse(kind: pa.Array, html: pa.Array) -> pa.Array:
        records = (
            read_page(page_kind.as_py(), page_html.as_py(), layout)
            for page_kind, page_html in zip(kind, html)
        )
        chunks = iter(lambda: list(islice(records, PAGES_PER_BATCH)), [])
        return pa.chunked_array(
            [pa.array(chunk, arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in every filter on its result.
    parsed_struct = parse.asNondeterministic()("kind", F.make_valid_utf8("html"))
    parsed_pages = pages.withColumn("_parsed", parsed_struct).selectExpr(
        "* EXCEPT (_parsed)", "nvl(html, '') = '' AS empty", "_parsed.*"
    )
    return parsed_pages if keep_html else parsed_pages.drop("html")


def page_articles(parsed_pages: DataFrame) -> DataFrame:
    """Explode group feed pages into one row per article, with its 1-based position in ``place``.

    A missing author defaults to "Unknown". ``content`` is the first non-empty value of ``message``,
    ``preview`` and ``story``.
    """
    defaults = {
        "author": F.expr("nvl(author, 'Unknown')"),
        "content": first_non_empty("message", "preview", "story"),
    }
    return (
        parsed_pages.where("kind = 'feed' AND group_id IS NOT NULL")
        .selectExpr("* EXCEPT (feed)", "posexplode(feed) AS (_index, _article)")
        .selectExpr(
            "* EXCEPT (_index, _article)", "bigint(_index) + 1 AS place", "_article.*"
        )
        .withColumns(defaults)
    )


def feed_articles(
    pages: DataFrame, layout: SiteSelectors = SiteSelectors()
) -> DataFrame:
    """Parse stored feed pages into article sightings, with a per-feed sequence number in ``seq``."""
    feed_pages = pages.where("kind = 'feed' AND group_id IS NOT NULL")
    parsed_pages = parse_pages(feed_pages, ["feed"], layout).where("size(feed) > 0")
    feed_window = SkewAwareWindow.measure(feed_pages, FEED_KEY)
    if feed_window.split:
        # Range partitioning samples its input first, so materialize to avoid parsing every page twice.
        parsed_pages = materialize(parsed_pages)
    with_counts = feed_window.scan(
        parsed_pages,
        ["page_seq", "fetch_id"],
        articles_so_far=running_sum(F.size("feed")),
    )
    with_offsets = with_counts.withColumn(
        "earlier", F.expr("articles_so_far - size(feed)")
    )
    return page_articles(with_offsets).selectExpr(
        *FEED_KEY, "earlier + place AS seq", "fetch_id", "fetched_at", *ARTICLE_COLUMNS
    )


def permalink_posts(parsed_pages: DataFrame) -> DataFrame:
    """Return the text and photos of each permalink page, or the error "no_dialog"."""
    text = first_non_empty("permalink.message", "permalink.preview", "permalink.story")
    return parsed_pages.where("kind = 'permalink'").select(
        *FETCH_COLUMNS,
        *alias_columns(
            content=F.when(F.isnotnull("permalink"), text),
            images=F.filter("permalink.sources", is_photo_url),
            error="if(permalink IS NULL, 'no_dialog', NULL)",
        ),
    )


def search_results(parsed_pages: DataFrame) -> DataFrame:
    """Return the listing links and the last pagination link of each search page."""
    return parsed_pages.where("kind = 'search'").selectExpr(
        *FETCH_COLUMNS,
        "nvl(search.links, array()) AS links",
        "search.next_text",
        "search.next_url",
    )


def listing_fields(parsed_pages: DataFrame) -> DataFrame:
    """Return the fields of each listing page. They are all null if the page contains no listing."""
    return parsed_pages.where("kind = 'detail'").selectExpr(
        *FETCH_COLUMNS, "detail IS NOT NULL AS has_detail", "detail.*"
    )


def profile_texts(parsed_pages: DataFrame) -> DataFrame:
    """Return the id and text of each profile page."""
    return parsed_pages.where("kind = 'profile'").select(
        *FETCH_COLUMNS,
        *alias_columns(
            profile_id=extract_profile_id_from_url("url"), profile_text="profile"
        ),
    )


_HAS_CONTENT_BY_KIND = {
    "feed": "group_id IS NOT NULL AND size(feed) > 0",
    "permalink": "permalink IS NOT NULL",
    "search": "size(array_compact(search.links)) > 0",
    "detail": "detail IS NOT NULL",
    "profile": "profile IS NOT NULL",
}


def page_problem(kinds: Sequence[str] = PAGE_KINDS) -> Column:
    """Return a page's extraction failure reason, "empty" or "unmatched", or null on success."""
    has_content_sql = " OR ".join(f"({_HAS_CONTENT_BY_KIND[kind]})" for kind in kinds)
    return F.expr(
        f"CASE WHEN empty THEN 'empty' WHEN {has_content_sql} THEN NULL ELSE 'unmatched' END"
    )


def extraction_health(parsed_pages: DataFrame) -> DataFrame:
    """Compute the extraction failure rate per page kind and day."""
    return (
        parsed_pages.withColumn("problem", page_problem())
        .groupBy("kind", F.to_date("fetched_at").alias("fetch_day"))
        .agg(
            *alias_columns(
                pages="count(*)",
                empty_pages="count_if(problem = 'empty')",
                unmatched_pages="count_if(problem = 'unmatched')",
                failure_rate="count(problem) / count(*)",
            )
        )
    )
