"""Map misspelt words to their canonical form using search schemes (Kucherov et al., 2016).

Two words are neighbours if their edit distance is 1: one inserted, deleted or substituted code
point. One half of the longer word then matches exactly, so words are sharded by their halves. Each
shard builds an FM-index, matches that half exactly, and searches the other allowing one edit.

When a shard is oversized, as when many words share a prefix, the span that may contain the edit is
halved again and its words are repartitioned by the characters outside that span. No task sees the
whole vocabulary, and neighbour pairs are pre-aggregated per word within each shard.
"""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.llm.fm_index import WordIndex
from roomsift.operators.joins import lookup
from roomsift.sources.scratch import materialize

# Word characters: ASCII letters and the upper quarter of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"

MIN_LENGTH = 7
MIN_COUNT = 2

# Minimum ratio of a canonical form's frequency to that of its variant.
FORM_RATIO = 10

# Target letters per shard. A shard may hold twice as many, and needs about 150 bytes per letter.
LETTERS_PER_SHARD = 1 << 20

_NEIGHBOUR_FIELDS = "word string, n bigint, n_near bigint, best string, best_n bigint"


def extract_words(
    documents: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``.

    Only A-Z is lowercased. Null and empty texts yield no rows, and input rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    # lower() is faster, but would also change non-ASCII letters, so use it only for ASCII words.
    word = F.when(F.length("run") == F.octet_length("run"), F.lower("run"))
    word = word.otherwise(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    )
    return documents.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    form_ratio: int = FORM_RATIO,
    letters_per_shard: int = LETTERS_PER_SHARD,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's count and ``n_near`` its number of neighbours among those words. ``form`` is the
    most frequent neighbour, with ties broken lexicographically, if its count ``form_n`` is at least
    ``form_ratio`` times ``n``; otherwise both are null. ``root`` is the end of the chain of forms, or
    the word itself. Words may be in any script. Null and empty words and other columns are ignored.
    """
    if form_ratio < 2:
        raise ValueError(f"form_ratio must be at least 2, not {form_ratio}")
    counts = words.groupBy(F.make_valid_utf8("word").alias("word")).agg(
        F.count("*").alias("n")
    )
    vocabulary = materialize(
        counts.filter(f"if(n >= {min_count}, length(word), 0) >= {max(min_length, 1)}")
    )
    num_letters, max_count = vocabulary.selectExpr(
        "nvl(sum(length(word)), 0)", "nvl(max(n), 0)"
    ).first()

    neighbours = _shard_vocabulary(
        vocabulary, num_letters, letters_per_shard
    ).mapInArrow(_search_shard, _NEIGHBOUR_FIELDS)
    aggregates = alias_columns(
        n_near="nvl(sum(n_near), 0)",
        it=f"min(struct(-best_n AS rank, best)) FILTER (WHERE best_n >= {form_ratio} * n)",
    )
    by_word = (
        neighbours.unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(*aggregates)
    )
    forms = materialize(
        by_word.selectExpr(
            "word", "it.best AS form", "n", "n_near", "-it.rank AS form_n"
        )
    )

    # Resolve roots by pointer jumping: each self-join doubles the depth covered.
    # Counts grow geometrically along a chain of forms, which bounds its length.
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    depth = 1
    while max(min_count, 1) * form_ratio ** (depth + 2) <= max_count:
        ancestors = lookup(roots, roots.toDF("root", "further"), ["root"], "left")
        roots = materialize(ancestors.selectExpr("word", "nvl(further, root) AS root"))
        depth = 2 * depth
    return lookup(forms, roots.toDF("form", "root"), ["form"], "left").selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def _shard_vocabulary(
    vocabulary: DataFrame, num_letters: int, letters_per_shard: int
) -> DataFrame:
    """Shard each word as both the longer and the shorter of a pair, once per candidate edit span.

    ``size`` is the length of the longer word, and the span is the range ``[low, high)`` within it.
    """
    with_sizes = vocabulary.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS size"
    )
    pending = with_sizes.selectExpr("*", "0 AS low", "size AS high")
    num_letters = 2 * num_letters
    halves_sql = "array((low, int((low + high) div 2) AS high), (int((low + high) div 2) AS low, high))"
    shard_key = F.expr("xxhash64(left(word, low), right(word, size - high))")
    assigned = []
    num_shards = 0
    parallelism = vocabulary.sparkSession.sparkContext.defaultParallelism
    while True:
        num_new_shards = max(-(-2 * num_letters // letters_per_shard), parallelism)
        sharded = pending.selectExpr(
            "word", "n", "size", f"inline({halves_sql})"
        ).filter("low < high")
        sharded = sharded.withColumn(
            "shard", num_shards + F.pmod(shard_key, num_new_shards).cast("int")
        )
        stats = sharded.groupBy("shard").agg(
            *alias_columns(letters="sum(length(word))", widest="max(high - low)")
        )
        oversized = stats.filter(
            f"letters > {2 * letters_per_shard} AND widest > 1"
        ).collect()
        is_oversized = sharded.shard.isin([row.shard for row in oversized])
        assigned.append(sharded.filter(~is_oversized))
        num_shards += num_new_shards
        if not oversized:
            return (
                reduce(DataFrame.unionByName, assigned)
                .repartitionById(num_shards, "shard")
                .drop("shard")
            )
        pending = materialize(sharded.filter(is_oversized))
        num_letters = sum(row.letters for row in oversized)


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``_NEIGHBOUR_FIELDS`` for the words that have neighbours in this shard."""
    if not (shard_batches := list(batches)):
        return
    # Sort so that the best candidate always has the lowest index.
    rows = pa.concat_batches(shard_batches).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    encoded = rows["word"].dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    counts = rows["n"].take(word_ids.searchsorted(np.arange(len(words))))
    is_longer = pc.equal(pc.utf8_length(rows["word"]), rows["size"]).to_numpy(
        zero_copy_only=False
    )
    spans = (rows[bound].to_numpy()[is_longer] for bound in ("low", "high"))

    num_neighbours = np.zeros(len(words), np.int64)
    best_ids = np.full(len(words), len(words))
    for pair in WordIndex(words).near(word_ids[is_longer].astype(np.int64), *spans):
        for word, neighbour in (pair, pair[::-1]):
            np.add.at(num_neighbours, word, 1)
            np.minimum.at(best_ids, word, neighbour)
    ids = np.flatnonzero(num_neighbours)
    columns = [
        words.take(ids),
        counts.take(ids),
        num_neighbours[ids],
        words.take(best_ids[ids]),
        counts.take(best_ids[ids]),
    ]
    yield pa.record_batch(columns, ["word", "n", "n_near", "best", "best_n"])
