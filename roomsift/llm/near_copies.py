"""Near-duplicate detection with SimHash (Charikar, 2002) and deletion variants (Zhang et al., "HmSearch", 2013).

To find fingerprints within Hamming distance d, each is split into d // 2 + 1 segments, half as many
as exact segment matching would need. A near-duplicate pair then has a segment that differs in at
most one bit, so the pair shares a variant of that segment with one wildcard bit. An equi-join on
the variants generates candidate pairs, which are verified on all 64 bits.

Exact duplicates are first collapsed to one fingerprint. Many near-duplicates can still share a
segment value, creating a hot bucket in which the join would be quadratic. Fingerprints in hot
buckets are instead linked via their midpoint bit patterns, which is equally exact and scales linearly.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsift.llm.arrays import concat_ranges
from roomsift.llm.documents import KEY, key_columns, select_keyed_rows
from roomsift.llm.tasks import apply_text_udf
from roomsift.llm.words import LOWER_CASE, Words
from roomsift.operators.components import connected_components
from roomsift.operators.groups import first_per_key
from roomsift.operators.joins import lookup
from roomsift.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# A bucket is hot if more than this many distinct fingerprints share its segment value.
MAX_BUCKET_SIZE = 32

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(text: Column | str = "text", shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes, including repeats.

    Text is split on ASCII whitespace with A-Z lowercased, and each shingle's words are joined by one
    space. A text with fewer than ``shingle_size`` words is one shingle. Null or blank text hashes to 0.
    """

    def hash_batch(texts: pa.Array) -> dict:
        words = Words.split(texts, LOWER_CASE)
        sizes = np.clip(words.counts, 1, shingle_size)
        counts = words.counts - sizes + 1
        starts = concat_ranges(words.bounds[:-1], counts)
        row_ids = np.repeat(np.arange(len(texts)), counts)
        spans = map(
            slice,
            words.edges[starts].tolist(),
            (words.edges[starts + sizes[row_ids]] - 1).tolist(),
        )
        shingles = map(words.data.tobytes().__getitem__, spans)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
        )
        bit_counts = [
            np.bincount(row_ids * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        return {"bits": bits.view("<i8").ravel()}

    return apply_text_udf(hash_batch, "bits bigint", text)["bits"]


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its cluster.

    Clusters are connected components, with edges between fingerprints at most ``max_distance`` bits
    apart. Null and empty texts all have fingerprint 0 and form one cluster. A cluster with no ids
    has a null ``component_id``.
    """
    fingerprints_df, clusters_df = _cluster_fingerprints(
        documents, shingle_size, max_distance
    )
    members_df = lookup(fingerprints_df, clusters_df, ["fingerprint"])
    return members_df.selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per ``cluster_near_duplicates`` cluster: the one with the minimum id.

    Ties between rows with the same id and text are broken by the JSON of their other columns. Only
    tied rows are compared this way; the rest just go through an anti-join on the keys to drop.
    """
    fingerprints_df, clusters_df = _cluster_fingerprints(
        documents, shingle_size, max_distance
    )
    members_df = lookup(
        fingerprints_df.groupBy(*KEY, "fingerprint").count(),
        clusters_df,
        ["fingerprint"],
    )
    is_canonical = F.expr(" AND ".join(f"{name} = first.{name}" for name in KEY)).alias(
        "stays"
    )
    duplicate_keys_df = materialize(
        members_df.select(*KEY, "count", is_canonical).filter("count > 1 OR NOT stays")
    )
    unique_df = select_keyed_rows(documents).join(
        duplicate_keys_df, list(KEY), "left_anti"
    )
    tied_df = select_keyed_rows(documents).join(
        materialize(duplicate_keys_df.filter("stays")), list(KEY), "left_semi"
    )
    deduplicated_df = first_per_key(
        tied_df, KEY, [F.to_json(F.col("row").dropFields("text"))]
    )
    return unique_df.union(deduplicated_df).select("row.*")


def _cluster_fingerprints(
    documents: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and a mapping from fingerprint to its cluster's ``root`` and ``first`` row."""
    fingerprint = simhash("text", shingle_size).alias("fingerprint")
    fingerprints_df = materialize(
        documents.select(*key_columns(), F.col("doc_id").cast("long"), fingerprint)
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(F.struct(*KEY, "doc_id")).alias("first")
    )
    edges_df = find_near_duplicate_pairs(
        distinct_df.select("fingerprint"), max_distance
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    clusters_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    canonical_df = clusters_df.groupBy("root").agg(F.min("first").alias("first"))
    return fingerprints_df, lookup(clusters_df.drop("first"), canonical_df, ["root"])


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find pairs (a, b) within Hamming distance ``max_distance``. Input fingerprints must be distinct.

    Every such pair is returned, except that two fingerprints in hot buckets may be linked only transitively.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(f"max_distance must be from 0 to 4, not {max_distance}")
    boundaries = np.linspace(0, 64, max_distance // 2 + 2).astype(int)
    ranges_sql = ", ".join(
        f"struct({low}, {high})" for low, high in zip(boundaries, boundaries[1:])
    )
    segments_df = fingerprints_df.selectExpr(
        "fingerprint", f"inline(array({ranges_sql})) AS (low, high)"
    ).withColumn(
        "value",
        F.expr(
            "fingerprint & shiftleft(shiftrightunsigned(-1L, 64 - high + low), low)"
        ),
    )
    hot_buckets_df = (
        segments_df.groupBy("low", "value")
        .agg((F.count("*") > max_bucket_size).alias("crowded"))
        .filter("crowded")
    )
    segments_df = materialize(
        lookup(segments_df, hot_buckets_df, ["low", "value"], "left").fillna(
            False, ["crowded"]
        )
    )
    hot_fingerprints_df = segments_df.filter("crowded").select("fingerprint").distinct()
    return _find_pairs_by_variant(segments_df, max_distance).unionByName(
        _find_pairs_by_midpoint(hot_fingerprints_df, max_distance)
    )


def _find_pairs_by_variant(segments_df: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs by self-joining on deletion variants, excluding hot buckets from the left side.

    At most two segment values share a variant, so each right row matches at most twice the bucket size limit.
    """
    variants_df = segments_df.withColumn(
        "wildcard", F.expr("explode(sequence(low, high - 1))")
    ).withColumn("variant", F.expr("value & ~shiftleft(1L, wildcard)"))
    left_df = variants_df.filter("NOT crowded").selectExpr(
        "wildcard", "variant", "fingerprint AS a", "low"
    )
    right_df = variants_df.selectExpr(
        "wildcard", "variant", "fingerprint AS b", "crowded"
    )
    # Equal segments match on every variant, so emit the pair only for the first one.
    dedup_condition = (
        "(crowded OR a < b) AND (getbit(a ^ b, wildcard) = 1 OR wildcard = low)"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast all variants.
    candidates_df = left_df.join(
        right_df.hint("merge"), ["variant", "wildcard"]
    ).filter(dedup_condition)
    return candidates_df.filter(f"bit_count(a ^ b) <= {max_distance}").select("a", "b")


def _find_pairs_by_midpoint(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints that share a midpoint pattern to that pattern's minimum fingerprint.

    The two search radii sum to ``max_distance``, so every resulting pair is within that distance.
    """

    def explode_patterns(radius: int) -> DataFrame:
        bit_sets = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(64), count)
        )
        masks = [sum(1 << bit for bit in bits) for bits in bit_sets]
        masks_sql = ", ".join(
            f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
        )
        exploded_df = fingerprints_df.withColumn(
            "flip", F.expr(f"explode(array({masks_sql}))")
        )
        return exploded_df.selectExpr(
            "fingerprint AS a", "fingerprint ^ flip AS pattern"
        )

    min_per_pattern_df = (
        explode_patterns(max_distance // 2)
        .groupBy("pattern")
        .agg(F.min("a").alias("b"))
    )
    # Force a sort-merge join: a fingerprint has up to 2,081 patterns, which Spark's broadcast estimate ignores.
    pairs_df = explode_patterns(max_distance - max_distance // 2).join(
        min_per_pattern_df.hint("merge"), "pattern"
    )
    return pairs_df.filter("a != b").select("a", "b")
