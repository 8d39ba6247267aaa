"""Reports that each run one operator with default settings on all documents in a data directory.

Texts and lists are reported as digests so that two runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.llm import ngram_model
from roomsift.llm.contamination import compute_benchmark_overlap
from roomsift.llm.documents import in_fold, read_corpus_table
from roomsift.llm.language import fit_prototypes
from roomsift.llm.near_copies import cluster_near_duplicates
from roomsift.llm.packing import pack_documents, explode_pieces
from roomsift.llm.personal_data import train_detector
from roomsift.llm.planted_examples import generate_synthetic_examples
from roomsift.llm.prefix_counts import (
    count_prefix_tokens,
    max_prefix_length,
    prefix_token_count,
)
from roomsift.llm.repeats import remove_duplicate_spans
from roomsift.llm.secret_scan import PATTERNS, find_secret_spans
from roomsift.llm.toxicity import train_toxicity_model, compute_toxic_fraction
from roomsift.operators.groups import repartition_if_small

TOXICITY_THRESHOLD = 0.3
TOKEN_LIMIT = 4096


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count removed by span deduplication and a digest of the remaining text."""
    deduplicated_df = remove_duplicate_spans(_read_documents(spark, data_dir))
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word and item counts, and a contamination flag."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    overlap_df = compute_benchmark_overlap(
        _read_documents(spark, data_dir), benchmark_df
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus. The rest is ``held_out``."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    prediction = fit_prototypes(documents.filter(~held_out)).identify()
    predictions_df = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each document piece's position in the training sequences and a checksum of its token ids."""
    return explode_pieces(
        pack_documents(read_corpus_table(spark, data_dir), tokenizer_path)
    ).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, training on 90% of the corpus. The rest is ``held_out``."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(10, 0)
    model = ngram_model.train(documents.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    count_cols = ("n_tokens", "n_known", train_tokens)
    score_cols = ("base_score", "score", "perplexity")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), *count_cols, *score_cols
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the minimum id in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document. Counts and digest cover plaintext secrets only; ``spans`` lists all."""
    spans_df = _read_documents(spark, data_dir).select(
        "doc_id", find_secret_spans().alias("spans")
    )
    return _build_span_report(
        spans_df,
        F.filter("spans", lambda span: F.size(span.encodings) == 0),
        list(PATTERNS),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document. Counts and digest cover ``certain`` spans only; ``spans`` lists all."""
    documents = _read_documents(spark, data_dir)
    spans_df = documents.select(
        "doc_id",
        train_detector(generate_synthetic_examples(documents)).spans().alias("spans"),
    )
    return _build_span_report(
        spans_df,
        F.filter("spans", lambda span: span.certain),
        ["email", "ip", "card", "phone"],
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 75% of the corpus. The rest is ``held_out``.

    Non-toxic labels are only used to estimate the fraction of toxic documents.
    """
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    train_df = documents.filter(~held_out)
    model = train_toxicity_model(
        train_df,
        labels_df.filter("toxic = 1"),
        compute_toxic_fraction(train_df, labels_df),
    )
    scores_df = documents.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scores_df.withColumn(
        "predicted", (scores_df.score >= TOXICITY_THRESHOLD).cast("int")
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, an over-limit flag, and the prefix length that fits."""
    return count_prefix_tokens(_read_documents(spark, data_dir), model_path).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        prefix_token_count().alias("n_tokens"),
        (prefix_token_count() > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(TOKEN_LIMIT).alias("fitting_chars"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir))


def _build_span_report(
    spans_df: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    span_list_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return spans_df.withColumn("base", base_spans).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({span_list_sql.format('base')}, 256) AS base_sha256",
        f"{span_list_sql.format('spans')} AS spans",
    )
