"""Corpus-level token budget analysis over the materialized output of ``count_prefix_tokens``.

No text is read or re-tokenized. Tasks pre-aggregate their rows, so only totals are shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsift.llm.prefix_counts import max_prefix_length, prefix_token_count
from roomsift.sources.scratch import materialize

# Number of candidate limits evaluated per pass over the token count histogram.
LIMITS_PER_BATCH = 32


def truncation_losses(prefix_counts: DataFrame, limits: Iterable[int]) -> DataFrame:
    """Report the effect of truncating every text, with one row per distinct ``token_limit`` in ``limits``.

    Computes ``texts_cut``, ``tokens_kept``, ``tokens_lost`` and ``chars_lost`` in a single pass.
    Null and empty texts contribute nothing, duplicate rows each count, and empty input gives zeros.
    """
    limits = sorted(set(limits))
    if not limits or limits[0] < 0:
        raise ValueError(f"there must be some limits, and no negative one: {limits}")
    reports = []
    for limit in limits:
        prefix_length = max_prefix_length(limit)
        metrics = {
            "texts_cut": (prefix_token_count() > limit).cast("long"),
            "tokens_kept": prefix_token_count(prefix_length),
            "tokens_lost": prefix_token_count() - prefix_token_count(prefix_length),
            "chars_lost": F.size("prefix_tokens") - 1 - prefix_length,
        }
        sums = (
            F.zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items()
        )
        reports.append(F.struct(F.lit(limit).cast("long").alias("token_limit"), *sums))
    return prefix_counts.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )


def find_max_token_limit(prefix_counts: DataFrame, total: int) -> int:
    """Find the largest per-text limit that guarantees the corpus has at most ``total`` tokens.

    Texts within the limit count in full, and longer ones count as the limit. If no truncation is
    needed, returns the token count of the longest text, which is 0 for a corpus without tokens.
    """
    if total < 0:
        raise ValueError(f"total must not be negative, as {total} is")
    histogram = materialize(
        prefix_counts.groupBy(prefix_token_count().alias("tokens")).count()
    )
    low = 0
    high = histogram.selectExpr("nvl(max(tokens), 0)").first()[0]
    while low < high:
        step = -(-(high - low) // LIMITS_PER_BATCH)
        candidates = range(low + step, high + 1, step)
        token_totals = histogram.selectExpr(
            *(f"sum(least(tokens, {limit}) * count)" for limit in candidates)
        ).first()
        low += step * sum(num_tokens <= total for num_tokens in token_totals)
        high = min(high, low + step - 1)
    return low
