"""URL helpers for groups, profiles and photos."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomsift.functions.text import empty_to_null

SOCIAL_SITE = "https://social.example"
PORTAL_SITE = "https://portal.example"


def group_url(group_id: Column | str, base_url: str = SOCIAL_SITE) -> Column:
    """Build a group's URL."""
    return F.concat(F.lit(f"{base_url}/groups/"), group_id)


def profile_url(profile_id: Column | str, base_url: str = PORTAL_SITE) -> Column:
    """Build a member's profile URL, or return null if the id is null."""
    return F.concat(
        F.lit(f"{base_url}/profile/"), profile_id, F.lit("/member_info.html")
    )


def extract_profile_id_from_onclick(onclick: Column | str) -> Column:
    """Extract the poster's profile id from a listing page's ``onclick`` handler, or null if absent."""
    return empty_to_null(F.regexp_extract(onclick, r"gotoReviewpage\('([0-9]+)'\)", 1))


def extract_profile_id_from_url(url: Column | str) -> Column:
    """Extract the profile id from a profile URL, or null if absent."""
    return empty_to_null(F.regexp_extract(url, "/profile/([0-9]+)/", 1))


def is_photo_url(url: Column) -> Column:
    """Check whether an image URL is a post's photo rather than a data URI, emoji or avatar."""
    return url.startswith("http") & ~url.contains("emoji") & ~url.contains("profile")
