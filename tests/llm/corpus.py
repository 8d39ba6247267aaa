"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_test_data_dir, records

Document = tuple[int | None, str | None]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row found ordinal version fingerprint spans score task _key_hash _rank".split()
)

SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo ra su",
    "bb": "ström ber gä lich ung sch zel ver öt",
}


def prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng = Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def odd_documents() -> list[Document]:
    """Return edge cases: nulls, blanks, long texts and words, duplicate texts, rows and IDs, extreme IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "One"),
        (5, "Two\u00a0words  ÉTÉ \U0001f600\x00 ห้องว่าง"),
        (6, prose(1, 120_000)),
        (7, "x" * 70_000 + " " + "7" * 5_000),
        (8, "again " * 3_000),
        (9, prose(2, 60)),
        (9, prose(2, 60)),
        (10, prose(2, 60).replace(" ", " \n") + "\n"),
        (11, prose(3, 50)),
        (11, prose(4, 50)),
        (None, prose(3, 50)),
        (None, prose(5, 40)),
        (None, None),
        (-5, prose(6, 45) + " " + prose(4, 50)),
        (2**63 - 2, prose(6, 45).upper()),
    ]


def given_documents() -> list[Document]:
    """Load the shared test corpus."""
    return [
        (row["doc_id"], row["text"])
        for row in records(get_test_data_dir("sf0.01"), "documents")
    ]


def make_corpus(
    spark: SparkSession, documents: Iterable[Document], **extra_columns: Sequence
) -> DataFrame:
    """Build a three-partition document DataFrame with ``lang``, ``n_chars`` and ``CONFLICTING_COLUMNS``."""
    documents = list(documents)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
            "text": pa.array([text for _, text in documents], pa.string()),
            "lang": pa.nulls(len(documents), pa.string()),
            "n_chars": pa.array(
                [text and len(text) or None for _, text in documents], pa.int64()
            ),
            **{
                name: pa.array([name] * len(documents), pa.string())
                for name in CONFLICTING_COLUMNS
            },
            **extra_columns,
        }
    )
    return spark.createDataFrame(table).repartition(3)
