"""Column expressions that classify brokers and owners using manually maintained term lists."""

from collections.abc import Collection
from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomsift.functions.text import (
    contains_any,
    first_matching_tier,
    lowercase_is_any,
    normalize_name,
    normalize_phrase,
)

# Phrases inviting other brokers. They indicate a broker even if the text claims to be from the owner.
FEED_OVERRIDES = (
    "welcome agent",
    "agent welcome",
    "welcome co agent",
    "welcome, agent",
)
SINGLE_OVERRIDE = ("co agent welcome",)


@dataclass(frozen=True)
class Rules:
    """Classification rules, with one tuple of lowercased terms per list in the rule sheet."""

    agent_name: tuple[str, ...] = ()
    name_fragment: tuple[str, ...] = ()
    owner_phrase: tuple[str, ...] = ()
    agent_phrase: tuple[str, ...] = ()
    profile_phrase: tuple[str, ...] = ()

    def is_broker_name(self, column: str) -> Column:
        """Check whether the name equals a known broker name, ignoring case but not spaces."""
        return lowercase_is_any(column, self.agent_name)

    def has_broker_fragment(self, column: str) -> Column:
        """Check whether the name contains a blocklisted substring, ignoring case and spaces."""
        fragments = {term.replace(" ", "") for term in self.name_fragment}
        return contains_any(normalize_name(column), fragments)

    def is_listed(self, column: str) -> Column:
        """Check whether the name is blocklisted by exact or substring match. False for null."""
        return self.is_broker_name(column) | self.has_broker_fragment(column)

    def listed_by(self, column: str) -> Column:
        """Return the blocklist rule that matched the name: "name", "fragment" or null."""
        return F.when(self.is_broker_name(column), "name").when(
            self.has_broker_fragment(column), "fragment"
        )

    def blocks_post(self) -> Column:
        """Check whether a post's ``shared_author`` or ``author`` is blocklisted."""
        return self.is_listed("shared_author") | self.is_listed("author")

    def offer_status(
        self, text: Column | str, overrides: Collection[str] = FEED_OVERRIDES
    ) -> Column:
        """Classify as "agent", "owner" or "not sure". Precedence: overrides, owner phrases, broker phrases."""
        return self._status(text, overrides, self.agent_phrase)

    def is_owner_title(self, title: Column | str) -> Column:
        """Check whether a listing's title contains an owner phrase (case-sensitive, no normalization)."""
        return contains_any(title, self.owner_phrase)

    def is_broker_text(self, text: Column | str) -> Column:
        """Check whether a listing's text is classified as a broker's."""
        return self._status(text, SINGLE_OVERRIDE, self.agent_phrase) == "agent"

    def is_broker_profile(self, text: Column | str) -> Column:
        """Check whether a member's profile is classified as a broker's."""
        return self._status(text, SINGLE_OVERRIDE, self.profile_phrase) == "agent"

    def _status(
        self,
        text: Column | str,
        overrides: Collection[str],
        broker_phrases: Collection[str],
    ) -> Column:
        tiers = [
            ("agent", [phrase.lower() for phrase in overrides]),
            ("owner", self.owner_phrase),
            ("agent", broker_phrases),
        ]
        return F.coalesce(
            first_matching_tier(normalize_phrase(text), tiers), F.lit("not sure")
        )


RULE_KINDS = tuple(field.name for field in fields(Rules))
