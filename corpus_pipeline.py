"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve the input columns, including extra ones, and empty input produces empty
output. Rows with a null id or language get no special handling. No stage truncates text,
regardless of its length.
"""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roomsift.llm.contamination import drop_contaminated
from roomsift.llm.documents import read_corpus_table
from roomsift.llm.job_chain import JobChain
from roomsift.llm.language import filter_known_languages, fit_prototypes
from roomsift.llm.near_copies import drop_near_duplicates
from roomsift.llm.packing import pack_documents, explode_pieces
from roomsift.llm.secret_scan import redact_secrets
from roomsift.operators.groups import repartition_if_small
from roomsift.session import build_session
from roomsift.sources.journal import Journal
from roomsift.sources.scratch import short_lived_scratch
from roomsift.sources.sinks import write_once

log = logging.getLogger("roomsift.llm.pipeline")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of any length whose text is null, has no letters, or matches no language in ``lang``."""
    return filter_known_languages(docs, fit_prototypes(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id per near-duplicate group.

    Null and empty texts form one group. Each text gets one fingerprint, regardless of its length.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def scan_for_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    Null or empty text yields only the EOS token. Long texts span as many sequences as needed.
    """
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", scan_for_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, persisting the latest result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    chain = JobChain(spark)
    for _, stage in STAGES:
        docs = chain.store(stage(spark, repartition_if_small(docs), sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like ``run``, but checkpoint each stage to ``<output_dir>/<stage name>`` and log its row count.

    An interrupted run resumes from the first stage without a complete checkpoint. Raises
    ``ValueError`` if the input files have changed since the first run.
    """
    input_journal = Journal(spark, f"{output_dir}/_inputs")
    checksum = _input_checksum(spark, sf_dir)
    if not input_journal.count():
        input_journal.append(mark=checksum)
    if input_journal.last()["mark"] != checksum:
        raise ValueError(
            f"{output_dir} was made from other input files; use a new output folder"
        )
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with short_lived_scratch():
            docs = write_once(
                spark,
                f"{output_dir}/{name}",
                partial(stage, spark, repartition_if_small(docs), sf_dir),
            )
        log.info("%s: %d rows", name, docs.count())
    return docs


def _input_checksum(spark: SparkSession, sf_dir: str) -> int:
    """Compute a checksum of the input files' paths, sizes and modification times."""
    table_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "benchmark")]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus for training, or go on with a preparation that was stopped."""
    parser = argparse.ArgumentParser(prog="corpus_pipeline", description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder for the result of every stage")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    run_with_checkpoints(
        build_session("corpus pipeline"), args.data_dir, args.output_dir
    )


if __name__ == "__main__":
    main()
