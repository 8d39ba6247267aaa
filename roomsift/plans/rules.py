"""Jobs that load the rule sheet and audit its entries."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.functions.rules import FEED_OVERRIDES, RULE_KINDS, SINGLE_OVERRIDE
from roomsift.operators.rule_audit import count_term_hits
from roomsift.operators.rule_hints import (
    find_fuzzy_name_matches,
    find_predictive_phrases,
)
from roomsift.operators.triage import confusion_matrix, override_changes
from roomsift.sources.rule_sheet import (
    read_rule_sheet,
    read_rules,
    require_stored_lists,
    unpivot_rule_sheet,
)
from roomsift.sources.tables import read_table

log = logging.getLogger(__name__)


def rule_sheet_load(
    spark: SparkSession,
    data_dir: str,
    *,
    rule_csv: str | None = None,
    rule_titles: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the sheet's five rule lists into lowercased terms, with a cell count per term."""
    cells = unpivot_rule_sheet(read_rule_sheet(spark, data_dir, rule_csv, rule_titles))
    terms = cells.groupBy("kind", "term").agg(F.expr("count(*) AS cells"))
    term_counts = dict(terms.groupBy("kind").count().collect())
    require_stored_lists(
        spark,
        data_dir,
        [kind for kind in RULE_KINDS if kind not in term_counts],
        rule_csv,
    )
    for kind in RULE_KINDS:
        log.info("%s: %d terms", kind, term_counts.get(kind, 0))
    return terms


def rule_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per term to identify unused, redundant and overly broad entries."""
    return count_term_hits(
        unpivot_rule_sheet(read_rule_sheet(spark, data_dir)),
        read_rules(spark, data_dir, RULE_KINDS),
        read_table(spark, data_dir, "saved_posts"),
        read_table(spark, data_dir, "member_profiles"),
    )


def listed_name_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match group and portal poster names to find broker name variants the blocklist misses."""
    author_exprs = (
        "explode(array(author, shared_author)) AS name",
        "post_link AS link",
    )
    name_occurrences = (
        read_table(spark, data_dir, "feed_sightings")
        .selectExpr(*author_exprs)
        .union(read_table(spark, data_dir, "saved_posts").selectExpr(*author_exprs))
        .union(read_table(spark, data_dir, "listing_details").select("owner", "url"))
    )
    terms = unpivot_rule_sheet(read_rule_sheet(spark, data_dir), ["agent_name"])
    return find_fuzzy_name_matches(name_occurrences, terms, read_rules(spark, data_dir))


def phrase_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest owner and broker phrases from reviewed offers, with the unclassified offers each would label."""
    return find_predictive_phrases(
        read_table(spark, data_dir, "saved_posts"), read_rules(spark, data_dir)
    )


def override_list_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    before: Sequence[str] = FEED_OVERRIDES,
    after: Sequence[str] = SINGLE_OVERRIDE,
) -> DataFrame:
    """Return saved offers whose status differs between the ``before`` and ``after`` override lists."""
    posts = read_table(spark, data_dir, "saved_posts")
    return override_changes(posts, read_rules(spark, data_dir), before, after).select(
        "row_id", "author", "post_link", "status_before", "status_after"
    )


def triage_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the length and phrase rules against manual review labels, with recall and precision."""
    return confusion_matrix(
        read_table(spark, data_dir, "saved_posts"), read_rules(spark, data_dir)
    )
