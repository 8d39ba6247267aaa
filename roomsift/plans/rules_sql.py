"""DuckDB SQL for the rule sheet's terms, predicates and audits."""

FEED_OVERRIDES = (
    "welcome agent",
    "agent welcome",
    "welcome co agent",
    "welcome, agent",
)
SINGLE_OVERRIDE = ("co agent welcome",)

RULE_TERMS_SQL = """
SELECT kind, lower(cell) AS term, count(*) AS cells
FROM (UNPIVOT rule_sheet ON agent_name, name_fragment, owner_phrase, agent_phrase, profile_phrase
      INTO NAME kind VALUE cell)
WHERE replace(cell, ' ', '') <> ''
GROUP BY ALL
"""


def any_term(kind: str, condition: str) -> str:
    """Build a predicate that is true if any ``term`` of the given kind satisfies the condition."""
    return f"EXISTS (FROM ({RULE_TERMS_SQL}) listed WHERE listed.kind = '{kind}' AND {condition})"


def is_name(name: str) -> str:
    """Build a predicate that is true if the lowercased name equals ``term``."""
    return f"lower({name}) = term"


def has_fragment(name: str) -> str:
    """Build a predicate that is true if the lowercased name contains ``term``, ignoring spaces."""
    return f"contains(replace(lower({name}), ' ', ''), replace(term, ' ', ''))"


def has_phrase(text: str, phrase: str = "term") -> str:
    """Build a predicate that is true if the normalized text contains the phrase."""
    return f"contains(lower(replace({text}, '-', ' ')), {phrase})"


def listed_by(name: str) -> str:
    """Build an expression for a name's blocklist match type: 'name', 'fragment' or null."""
    return f"""CASE WHEN {any_term("agent_name", is_name(name))} THEN 'name'
                    WHEN {any_term("name_fragment", has_fragment(name))} THEN 'fragment' END"""


def status(
    text: str,
    overrides: tuple[str, ...] = FEED_OVERRIDES,
    agent_kind: str = "agent_phrase",
) -> str:
    """Build an expression that classifies text by override, owner and agent phrases, in that order."""
    has_override = " OR ".join(has_phrase(text, f"'{phrase}'") for phrase in overrides)
    return f"""CASE WHEN {has_override} THEN 'agent'
                    WHEN {any_term("owner_phrase", has_phrase(text))} THEN 'owner'
                    WHEN {any_term(agent_kind, has_phrase(text))} THEN 'agent'
                    ELSE 'not sure' END"""


BLOCKED = f"(coalesce({listed_by('shared_author')}, {listed_by('author')}) IS NOT NULL)"

SAVED_OFFERS_SQL = (
    "SELECT * FROM saved_posts WHERE post_link IS NOT NULL AND length(content) > 150"
)

RULE_TERM_HITS_SQL = f"""
WITH terms AS ({RULE_TERMS_SQL}),
matches AS (
    SELECT kind, term, row_id AS record FROM terms JOIN saved_posts
      ON kind = 'agent_name' AND ({is_name("author")} OR {is_name("shared_author")})
    UNION ALL
    SELECT kind, term, row_id FROM terms JOIN saved_posts
      ON kind = 'name_fragment' AND ({has_fragment("author")} OR {has_fragment("shared_author")})
    UNION ALL
    SELECT kind, term, row_id FROM terms JOIN ({SAVED_OFFERS_SQL})
      ON kind IN ('owner_phrase', 'agent_phrase') AND {has_phrase("content")}
    UNION ALL
    SELECT kind, term, fetch_id FROM terms JOIN member_profiles
      ON kind = 'profile_phrase' AND {has_phrase("profile_text")}
),
shared AS (SELECT *, count(*) OVER (PARTITION BY kind, record) AS matching_terms FROM matches)
SELECT kind, term, count(record) AS hits, count(*) FILTER (matching_terms = 1) AS sole_hits
FROM terms LEFT JOIN shared USING (kind, term)
GROUP BY ALL
"""

OVERRIDE_LIST_IMPACT_SQL = f"""
FROM (SELECT row_id, author, post_link,
             {status("content")} AS status_before,
             {status("content", SINGLE_OVERRIDE)} AS status_after
      FROM ({SAVED_OFFERS_SQL}))
WHERE status_before <> status_after
"""

TRIAGE_RULE_ACCURACY_SQL = f"""
WITH labelled AS (
    SELECT row_id, review_label,
           CASE WHEN length(content) > 150 THEN {status("content")} ELSE 'seeker' END AS rule_label
    FROM saved_posts WHERE post_link IS NOT NULL
),
pairs AS (
    SELECT review_label, unnest(['seeker', 'owner', 'agent', 'not sure']) AS rule_label
    FROM (SELECT unnest(['owner', 'agent', 'seeker']) AS review_label)
),
counts AS (
    SELECT review_label, rule_label, count(row_id) AS posts
    FROM pairs LEFT JOIN labelled USING (review_label, rule_label)
    GROUP BY ALL
)
SELECT *,
       posts / nullif(sum(posts) OVER (PARTITION BY review_label), 0) AS share_of_review,
       posts / nullif(sum(posts) OVER (PARTITION BY rule_label), 0) AS share_of_rule
FROM counts
"""
