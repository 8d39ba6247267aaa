"""Check every job expressible in SQL against a DuckDB reference query over the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roomsift.plans import (
    feed,
    feed_sql,
    leads,
    leads_sql,
    portal,
    portal_sql,
    publishing,
    publishing_sql,
    rules,
    rules_sql,
    steps,
    steps_sql,
    triage,
    triage_sql,
)
from tests.support import assert_matches_sql, get_test_data_dir

REFERENCE_SQL_BY_JOB = {
    feed.feed_gate: feed_sql.ACCEPTED_POSTS_SQL,
    feed.feed_gate_outcomes: feed_sql.GATE_OUTCOMES_SQL,
    feed.feed_funnel_counts: feed_sql.FEED_FUNNEL_SQL,
    feed.gate_setting_sweep: feed_sql.GATE_SETTING_SWEEP_SQL,
    feed.post_date_normalize: feed_sql.POST_DATES_SQL,
    feed.author_sharer_blocklist: feed_sql.BLOCK_REASONS_SQL,
    triage.post_triage: triage_sql.POST_TRIAGE_SQL,
    triage.posts_csv_scan: triage_sql.CSV_RECORDS_SQL,
    triage.csv_post_triage: triage_sql.CSV_POST_TRIAGE_SQL,
    triage.triage_counts: triage_sql.TRIAGE_COUNTS_SQL,
    triage.offer_status_summary: triage_sql.OFFER_STATUS_SUMMARY_SQL,
    triage.agent_author_counts: triage_sql.BROKER_AUTHOR_COUNTS_SQL,
    triage.group_daily_demand: triage_sql.GROUP_DAILY_DEMAND_SQL,
    triage.cross_group_reposts: triage_sql.CROSS_GROUP_REPOSTS_SQL,
    rules.rule_sheet_load: rules_sql.RULE_TERMS_SQL,
    rules.rule_term_hits: rules_sql.RULE_TERM_HITS_SQL,
    rules.override_list_impact: rules_sql.OVERRIDE_LIST_IMPACT_SQL,
    rules.triage_rule_accuracy: rules_sql.TRIAGE_RULE_ACCURACY_SQL,
    portal.owner_listings: portal_sql.OWNER_LISTINGS_SQL,
    portal.pagination_chain: portal_sql.PAGINATION_CHAIN_SQL,
    portal.listing_detail_join: portal_sql.LISTING_VISITS_SQL,
    portal.listing_agent_cascade: portal_sql.LISTING_OUTCOMES_SQL,
    portal.listing_project: portal_sql.ROOM_RECORDS_SQL,
    portal.price_size_normalize: portal_sql.LISTING_NUMBERS_SQL,
    portal.same_unit_listings: portal_sql.SAME_UNIT_LISTINGS_SQL,
    portal.owner_counts: portal_sql.OWNER_COUNTS_SQL,
    portal.owner_threshold_sweep: portal_sql.OWNER_THRESHOLD_SWEEP_SQL,
    portal.listing_funnel_counts: portal_sql.LISTING_FUNNEL_SQL,
    portal.listing_run_changes: portal_sql.LISTING_RUN_CHANGES_SQL,
    portal.crawl_resume_frontier: portal_sql.CRAWL_FRONTIER_SQL,
    publishing.room_images: publishing_sql.ROOM_IMAGES_SQL,
    publishing.room_message_zip: publishing_sql.ROOM_MESSAGE_PAIRS_SQL,
    publishing.existing_media: publishing_sql.EXISTING_MEDIA_SQL,
    publishing.publication_plan: publishing_sql.PUBLICATION_PLAN_SQL,
    publishing.publication_resume: publishing_sql.REMAINING_POSTS_SQL,
    publishing.delivery_outcomes: publishing_sql.DELIVERY_OUTCOMES_SQL,
    publishing.run_durations: publishing_sql.RUN_DURATIONS_SQL,
    publishing.group_delivery_health: publishing_sql.GROUP_DELIVERY_HEALTH_SQL,
    leads.contact_extract: leads_sql.AD_CONTACTS_SQL,
    leads.contact_rings: leads_sql.CONTACT_RINGS_SQL,
    leads.blocklist_candidates: leads_sql.BLOCKLIST_CANDIDATES_SQL,
    leads.owner_leads: leads_sql.OWNER_LEADS_SQL,
    leads.seeker_listing_match: leads_sql.SEEKER_MATCHES_SQL,
    steps.drop_missing_links: steps_sql.LINKED_POSTS_SQL,
    steps.length_split: steps_sql.POST_LENGTHS_SQL,
    steps.seeker_union: steps_sql.SEEKER_POSTS_SQL,
    steps.post_status: steps_sql.OFFER_STATUSES_SQL,
    steps.null_audit: steps_sql.NULL_COUNTS_SQL,
    steps.segment_counts: steps_sql.SEGMENT_COUNTS_SQL,
    steps.ranked_preview: steps_sql.TOP_BROKER_AUTHORS_SQL,
    steps.result_export: steps_sql.CSV_EXPORT_SQL,
    steps.name_blocklist: steps_sql.UNLISTED_BY_NAME_SQL,
    steps.fragment_blocklist: steps_sql.UNLISTED_BY_FRAGMENT_SQL,
    steps.stale_flag: steps_sql.SIGHTING_AGES_SQL,
    steps.stale_cutoff: steps_sql.STALE_CUTOFFS_SQL,
    steps.first_seen_dedup: steps_sql.FIRST_SIGHTING_PER_LINK_SQL,
    steps.group_cap: steps_sql.CAPPED_POSTS_SQL,
    steps.batch_union: steps_sql.ALL_POSTS_SQL,
    steps.funnel_counts: steps_sql.GROUP_OUTCOMES_SQL,
    steps.title_owner_override: steps_sql.OWNER_TITLES_SQL,
    steps.agent_text_flags: steps_sql.BROKER_TEXTS_SQL,
    steps.profile_join: steps_sql.LISTING_PROFILES_SQL,
    steps.owner_frequency_split: steps_sql.CLASSIFIED_LISTINGS_SQL,
    steps.price_normalize: steps_sql.PARSED_PRICES_SQL,
    steps.text_normalize: steps_sql.NORMALIZED_TEXTS_SQL,
    steps.entity_urls: steps_sql.ENTITY_URLS_SQL,
    steps.media_scan: publishing_sql.ROOM_FILES_SQL,
    steps.sorted_ordinal: steps_sql.PAIRING_NUMBERS_SQL,
    steps.message_compose: steps_sql.MESSAGE_BODIES_SQL,
    steps.room_group_cross: steps_sql.POSTING_ORDER_SQL,
}

# Jobs that use a different execution path for skewed keys.
SKEW_SENSITIVE_JOBS = (
    feed.feed_gate_outcomes,
    portal.owner_counts,
    portal.listing_run_changes,
    publishing.publication_resume,
    publishing.group_delivery_health,
)
# Jobs that write files, iterate, or return rows even for empty input.
EMPTY_INPUT_JOBS = (
    feed.feed_gate,
    feed.gate_setting_sweep,
    triage.post_triage,
    triage.csv_post_triage,
    triage.offer_status_summary,
    rules.rule_term_hits,
    rules.triage_rule_accuracy,
    portal.owner_listings,
    portal.owner_threshold_sweep,
    publishing.publication_plan,
    leads.contact_rings,
    leads.seeker_listing_match,
    steps.segment_counts,
)
CASES = [
    *((job, tables) for job in REFERENCE_SQL_BY_JOB for tables in ("given", "odd")),
    *((job, "crowded") for job in SKEW_SENSITIVE_JOBS),
    *((job, "empty") for job in EMPTY_INPUT_JOBS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, crowded_spark, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since Spark is mostly idle on tables this small."""
    scenarios = {
        "given": (spark, get_test_data_dir("sf0.01")),
        "odd": (spark, odd_dir),
        "crowded": (crowded_spark, odd_dir),
        "empty": (spark, empty_dir),
    }

    def run_comparison(job, tables):
        session, data_dir = scenarios[tables]
        assert_matches_sql(job(session, data_dir), REFERENCE_SQL_BY_JOB[job], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
