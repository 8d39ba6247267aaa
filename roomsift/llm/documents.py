"""Read corpus tables and build document keys that handle null or duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.llm.tasks import whole_text

# Composite key that defines the document sort order.
KEY = ("ordinal", "version")

MAX_DOC_ID = (1 << 63) - 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one Parquet table from a corpus directory.

    The tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels``
    (doc_id, toxic) and ``conversations`` (conv_id, turn, role, text).
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def key_columns() -> list[Column]:
    """Return the ``KEY`` columns: the id (nulls last) and a checksum that distinguishes texts sharing an id."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("ordinal"),
        F.xxhash64(F.isnull("doc_id"), F.coalesce("text", F.lit("")))
        .bitwiseAND(F.when(F.isnull("doc_id"), MAX_DOC_ID).otherwise(0xFFFFFFFF))
        .alias("version"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``KEY`` columns, ``doc_id`` and ``text``."""
    return documents.select(
        *key_columns(), F.col("doc_id").cast("long"), whole_text().alias("text")
    )


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the ``KEY`` columns, nesting the original columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*key_columns(), F.struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids match no fold."""
    return F.expr(f"crc32(binary(string(doc_id))) % {num_folds} <=> {fold}")


def sample_by_id_hash(df: DataFrame, limit: int) -> DataFrame:
    """Sample about ``2 * limit`` rows (or all, if fewer) by a hash of their id, which is added as ``draw``.

    Taking the ``limit`` smallest ``draw`` values then gives a bounded sample without collecting all rows.
    """
    scale = 1 << 52
    fraction = min(2 * limit / max(df.count(), 1), 1)
    return df.withColumn("draw", F.pmod(F.xxhash64("doc_id"), scale)).filter(
        F.col("draw") < fraction * scale
    )


def replace_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column, updating ``n_chars`` (if present) for rows whose text changed."""
    nested_df = documents.select(F.struct("*").alias("row"), text.alias("text"))
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
        )
    row = F.when(F.col("text") != F.col("row.text"), updated_row).otherwise(
        F.col("row")
    )
    return nested_df.select(F.inline(F.array(row)))
