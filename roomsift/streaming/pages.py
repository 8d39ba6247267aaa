"""Streaming job that extracts records from page snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.functions.page_fields import SiteSelectors
from roomsift.operators.feed import FEED_KEY
from roomsift.operators.pages import (
    ARTICLE_COLUMNS,
    FETCH_COLUMNS,
    listing_fields,
    page_articles,
    page_problem,
    parse_pages,
    permalink_posts,
    profile_texts,
    search_results,
)
from roomsift.sources.sinks import run_concurrently
from roomsift.streaming.job import StreamJob

_FETCH_FIELDS = "fetch_id bigint, run_id bigint, url string, fetched_at timestamp_ntz"

PAGE_SCHEMAS = {
    "feed": """
        run_id bigint, group_id string, page_seq bigint, place bigint, fetch_id bigint,
        fetched_at timestamp_ntz, date_label string, author string, shared_author string,
        content string, post_link string, post_id string""",
    "permalink": f"{_FETCH_FIELDS}, content string, images array<string>, error string",
    "search": f"{_FETCH_FIELDS}, links array<string>, next_text string, next_url string",
    "detail": f"""
        {_FETCH_FIELDS}, has_detail boolean, title string, owner string, content string,
        condo_name string, price_text string, properties array<string>, onclick string""",
    "profile": f"{_FETCH_FIELDS}, profile_id string, profile_text string",
    "quarantine": f"{_FETCH_FIELDS}, kind string, problem string, html string",
}
LEDGER_SCHEMA = (
    "fetch_id bigint, run_id bigint, kind string, records bigint, problem string"
)


class PageIngest(StreamJob):
    """Parses each incoming page once and appends its records to the table for its kind in ``tables``.

    Pages that yield no records go to the "quarantine" table with their HTML and the failure reason.
    The ledger has one row per page and is written last, so every page it lists is already stored.
    """

    source_table = "page_snapshots"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        layout: SiteSelectors = SiteSelectors(),
    ) -> None:
        super().__init__(spark, output_dir)
        self.layout = layout
        self.tables = {
            name: self.table(name, schema) for name, schema in PAGE_SCHEMAS.items()
        }
        self.ledger = self.table("ledger", LEDGER_SCHEMA)

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return (
            parse_pages(arrivals, layout=self.layout, keep_html=True)
            .withColumn("problem", page_problem())
            .withColumn("html", F.expr("if(problem IS NULL, NULL, html)"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter("problem IS NULL")
        invalid_df = batch_df.filter("problem IS NOT NULL")
        outputs = {
            "feed": page_articles(valid_df).select(
                *FEED_KEY,
                "page_seq",
                "place",
                "fetch_id",
                "fetched_at",
                *ARTICLE_COLUMNS,
            ),
            "permalink": permalink_posts(valid_df),
            "search": search_results(valid_df),
            "detail": listing_fields(valid_df),
            "profile": profile_texts(valid_df),
            "quarantine": invalid_df.select(*FETCH_COLUMNS, "kind", "problem", "html"),
        }
        run_concurrently(
            self.spark,
            *(
                partial(self.tables[name].add, batch_id, df)
                for name, df in outputs.items()
            ),
        )
        count_expr = "CASE WHEN problem IS NOT NULL THEN 0L WHEN kind = 'feed' THEN size(feed) ELSE 1 END"
        self.ledger.add(
            batch_id,
            batch_df.selectExpr(
                "fetch_id", "run_id", "kind", f"{count_expr} AS records", "problem"
            ),
        )

    def result(self) -> DataFrame:
        return self.ledger.read()
