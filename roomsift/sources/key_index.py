"""A file-pruning index for key lookups in large tables, regardless of key count or distribution.

Each large folder has an index of distinct (key hash, file) pairs, sorted by hash. An entry takes about
seven bytes, no matter how many rows share the key. A load is joined to the indexes and then reads only
the matching files, so new keys require no data file reads. Keys are never collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.operators.joins import semi_join
from roomsift.sources.files import exists, listing
from roomsift.sources.sinks import MARK_SUCCESS
from roomsift.sources.tables import read_files

# Folders smaller than this are not indexed, because a full scan is faster than an index lookup.
INDEXED_BYTES = 4 << 20

# Hashes are grouped into 2 ** _BUCKET_BITS buckets.
_BUCKET_BITS = 6

_INDEX_DIR = "_index/hashes"


def build_index(
    spark: SparkSession, root: str, folder: str, schema: str, key: str
) -> None:
    """Index a folder under ``root`` by the ``key`` column if needed. Unindexed folders are fully scanned.

    Entries left by an interrupted attempt are kept, since they are harmless duplicates.
    """
    path = f"{root}/{folder}"
    if (
        not _is_indexed(spark, path)
        and sum(listing(spark, path).values()) >= INDEXED_BYTES
    ):
        file = F.concat(F.lit(f"{folder}/"), "_metadata.file_name").alias("file")
        entries = read_files(spark, schema, [path]).select(
            F.xxhash64(key).alias("hash"), file
        )
        # Parquet v2 uses delta encoding, which stores the sorted hashes compactly.
        writer = (
            entries.distinct()
            .orderBy("hash")
            .write.option("parquet.writer.version", "v2")
        )
        writer.options(**MARK_SUCCESS).parquet(f"{path}/{_INDEX_DIR}", mode="append")


def find_paths_for_keys(
    rows: DataFrame, key: str, root: str, folders: Sequence[str]
) -> list[str]:
    """Return the files in ``folders`` that share a ``key`` value with ``rows``, plus any unindexed folders.

    Paths are relative to ``root``. The index scan is limited to the min/max range of the lookup hashes
    in each bucket, so a small batch reads only a few pages of each index.
    """
    spark = rows.sparkSession
    indexed = [folder for folder in folders if _is_indexed(spark, f"{root}/{folder}")]
    paths = [folder for folder in folders if folder not in indexed]
    key_hashes = rows.select(F.xxhash64(key).alias("hash"))
    buckets = key_hashes.groupBy(F.shiftright("hash", 64 - _BUCKET_BITS)).agg(
        F.min("hash"), F.max("hash")
    )
    if indexed and (
        predicates := [
            f"hash >= {low}L AND hash <= {high}L" for _, low, high in buckets.collect()
        ]
    ):
        entries = read_files(
            spark,
            "hash bigint, file string",
            [f"{root}/{folder}/{_INDEX_DIR}" for folder in indexed],
        )
        matches = semi_join(
            entries.filter(" OR ".join(predicates)), key_hashes, ["hash"]
        )
        paths += [file for (file,) in matches.select("file").distinct().collect()]
    return paths


def _is_indexed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{_INDEX_DIR}/_SUCCESS")
