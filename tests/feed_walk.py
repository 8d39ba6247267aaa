"""Random feed generator and a pure-Python reference gate for validating the Spark implementations."""

from itertools import groupby
from operator import itemgetter
from random import Random

from roomsift.settings import GateLimits


def generate_random_feeds(seed: int, num_feeds: int = 60) -> list[dict]:
    """Generate short, shuffled feeds with brokers, errors, repeated links, stale posts and duplicate rows."""
    rng = Random(seed)
    rows = [
        {
            "run_id": feed_index % 3,
            "group_id": f"g{feed_index // 3}",
            "seq": seq,
            "date_label": f"{rng.choice([0, 0, 0, 0, 2, 4, 9])}วัน",
            "author": rng.choice(["ann"] * 8 + ["Acme Homes"]),
            "post_link": rng.choice([None, "", *"abcdefghij"]),
            "error": rng.choice([None] * 12 + ["timeout"]),
        }
        for feed_index in range(num_feeds)
        for seq in rng.sample(range(40), rng.randint(1, 20))
    ]
    rows += rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    return rows


def reference_gate_outcomes(sightings: list[dict], limits: GateLimits) -> list[tuple]:
    """Return (run_id, group_id, seq, outcome, running accepted count) for each distinct sighting."""
    sighting_key = itemgetter("run_id", "group_id", "seq")
    distinct_rows = sorted(
        {sighting_key(row): row for row in sightings}.values(), key=sighting_key
    )
    outcomes = []
    for _, feed_rows in groupby(distinct_rows, itemgetter("run_id", "group_id")):
        accepted_links = set()
        stale_count = 0
        stop_reason = None
        for row in feed_rows:
            skip_reason = (
                "failed"
                if row["error"]
                else "blocked" if row["author"] == "Acme Homes" else None
            )
            if (
                not (stop_reason or skip_reason)
                and int(row["date_label"][0]) >= limits.days_limit
            ):
                stale_count += 1
                stop_reason = (
                    "cut_off" if stale_count >= limits.stale_tolerance else None
                )
            link = row["post_link"]
            drop_reason = (
                "no_link"
                if not link
                else "duplicate" if link in accepted_links else None
            )
            outcome = stop_reason or skip_reason or drop_reason or "accepted"
            if outcome == "accepted":
                accepted_links.add(link)
                stop_reason = (
                    "over_cap" if len(accepted_links) == limits.post_cap else None
                )
            outcomes.append((*sighting_key(row), outcome, len(accepted_links)))
    return outcomes


def reference_accepted_sightings(
    sightings: list[dict], limits: GateLimits
) -> list[tuple]:
    """Return (run_id, group_id, seq, accepted_no) for each accepted sighting, sorted by sighting key."""
    return [
        (*row[:3], row[4])
        for row in reference_gate_outcomes(sightings, limits)
        if row[3] == "accepted"
    ]
