"""Text normalization and matching against lists of literal terms."""

import re
from collections.abc import Collection, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"

# Maximum number of terms to search for individually in long text. Above this, a single regex is faster.
MAX_FLAT_TERMS = 40

# Number of leading characters that the trie regex branches on.
_TRIE_DEPTH = 4


def normalize_phrase(text: Column | str) -> Column:
    """Lowercase and replace hyphens with spaces, so "Co-Agent" becomes "co agent"."""
    return F.lower(F.replace(text, F.lit("-"), F.lit(" ")))


def normalize_name(name: Column | str) -> Column:
    """Lowercase and remove spaces, so "Real Ty" becomes "realty"."""
    return F.replace(F.lower(name), F.lit(" "))


def property_form(text: Column | str) -> Column:
    """Remove the newlines and spaces that pad a listing's property fields."""
    return F.translate(text, "\n ", "")


def normalize_digits(text: Column | str) -> Column:
    """Convert Thai digits to ASCII."""
    return F.translate(text, THAI_DIGITS, "0123456789")


def digest(text: Column | str) -> Column:
    """Return a binary SHA-256 hash to use as a compact key for long text. Collision risk is negligible."""
    return F.unhex(F.sha2(text, 256))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def first_non_empty(*candidates: Column | str) -> Column:
    """Return the first candidate that is neither null nor empty, defaulting to the empty string."""
    return F.coalesce(*map(empty_to_null, candidates), F.lit(""))


def contains_any(text: Column | str, terms: Collection[str]) -> Column:
    """Check whether the text contains any of the terms. Never returns null; empty terms are ignored.

    The terms are combined into one regex, so the check stays within codegen for any list size.
    A lookahead on the first character skips most positions cheaply, and terms with a common prefix
    share a branch.
    """
    terms = sorted(filter(None, terms))
    if not terms:
        return F.lit(False)
    first_chars = "".join(sorted({re.escape(term[0]) for term in terms}))
    pattern = f"(?=[{first_chars}]){_build_trie_pattern(terms, _TRIE_DEPTH)}"
    return F.coalesce(F.rlike(text, F.lit(pattern)), F.lit(False))


def _build_trie_pattern(terms: Sequence[str], depth: int) -> str:
    """Build a trie regex that matches wherever any term starts. ``terms`` must be sorted."""
    if not terms[0] or len(terms) == 1:
        return re.escape(terms[0])
    if not depth:
        return f"(?:{'|'.join(map(re.escape, terms))})"
    branches = (
        re.escape(first_char)
        + _build_trie_pattern([term[1:] for term in group], depth - 1)
        for first_char, group in groupby(terms, lambda term: term[0])
    )
    return f"(?:{'|'.join(branches)})"


def first_matching_tier(
    text: Column, tiers: Sequence[tuple[str, Collection[str]]]
) -> Column:
    """Return the label of the first (label, terms) tier with a term in the text, or null.

    The text is bound to a lambda variable so that it is evaluated once rather than once per term.
    """

    def has_term(bound_text: Column, terms: Collection[str]) -> Column:
        if len(terms) > MAX_FLAT_TERMS:
            return contains_any(bound_text, terms)
        return F.exists(term_array(terms), lambda term: F.contains(bound_text, term))

    def get_label(bound_text: Column) -> Column:
        return F.coalesce(
            *(F.when(has_term(bound_text, terms), label) for label, terms in tiers)
        )

    return F.get(F.transform(F.array(text), get_label), 0)


def term_array(terms: Collection[str]) -> Column:
    """Build an array literal from the non-empty terms."""
    return F.expr(f"CAST(array({_to_sql_literals(terms)}) AS array<string>)")


def lowercase_is_any(column: str, terms: Collection[str]) -> Column:
    """Check whether the named column, lowercased, equals any non-empty term. Never returns null."""
    if not any(terms):
        return F.lit(False)
    return F.expr(f"coalesce(lower(`{column}`) IN ({_to_sql_literals(terms)}), false)")


def to_sql_literal(text: str) -> str:
    """Quote text as a SQL literal. Dollar signs are also escaped to prevent Spark's ``${name}`` substitution."""
    escapes = {ord(character): f"\\u{ord(character):04x}" for character in "\\'$"}
    return f"'{text.translate(escapes)}'"


def _to_sql_literals(terms: Collection[str]) -> str:
    """Join non-empty terms as SQL literals, avoiding the per-term Py4J calls of ``lit`` and ``isin``."""
    return ", ".join(to_sql_literal(term) for term in terms if term)
