"""Default job limits and thresholds."""

from dataclasses import dataclass

# Maximum text length, in code points, for a post to be classified as a seeker post.
SEEKER_MAX_LENGTH = 150

# Per-feed limits: maximum accepted posts, staleness threshold in days, and stale sighting count at cutoff.
POST_CAP = 100
DAYS_LIMIT = 5
STALE_TOLERANCE = 5

# Maximum pages read per portal search, and the listing count that flags a poster as a suspected broker.
PAGE_CAP = 50
LISTING_THRESHOLD = 4

# How late a sighting can arrive and still be counted.
ALLOWED_LATENESS = "1 hour"


@dataclass(frozen=True)
class GateLimits:
    """Stop conditions for a group's feed.

    Processing stops after ``post_cap`` accepted posts, or at the ``stale_tolerance``-th sighting that is
    older than ``days_limit`` days.
    """

    post_cap: int = POST_CAP
    days_limit: int = DAYS_LIMIT
    stale_tolerance: int = STALE_TOLERANCE

    def __post_init__(self) -> None:
        if self.post_cap < 1:
            raise ValueError(f"post_cap must be at least 1, not {self.post_cap}")

    @property
    def ending_stale(self) -> int:
        """The stale sighting count at which a feed is cut off. A tolerance of 0 is treated as 1."""
        return max(self.stale_tolerance, 1)
