"""Integration tests for the pipeline stages and report digests."""

import base64
import logging
from hashlib import sha256

import pytest

import corpus_pipeline
from roomsift.llm import queries
from roomsift.sources.scratch import materialize
from tests.llm.corpus import make_corpus, odd_documents, prose
from tests.llm.test_packing import ids_in, reference_token_ids
from tests.support import values

BENCHMARK_ITEM = prose(50, 20)

# The credential and the contact details are synthetic test data.
ENCODED_SECRET = base64.b64encode(b"token=made-up-1").decode()
DOCUMENTS = [
    (1, prose(1, 2000)),
    (2, prose(1, 2000) + " ka"),
    (3, "12345 !!!"),
    (4, None),
    (5, f"{prose(2, 100)} {BENCHMARK_ITEM}"),
    (6, f"{prose(3, 50)} {ENCODED_SECRET}"),
    (
        7,
        f"10.0.0.1 jo@post.example secret={'ab' * 12} {ENCODED_SECRET} tel 212-555-0142 {prose(4, 50)}",
    ),
]
REPORTS = [
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.document_languages,
    queries.language_model_scores,
    queries.near_copy_components,
    queries.secret_findings,
    queries.personal_data_findings,
    queries.toxicity_scores,
]


def write_data_folder(spark, output_dir, documents):
    docs_df = make_corpus(spark, documents)
    docs_df.fillna("aa", ["lang"]).write.parquet(f"{output_dir}/documents.parquet")
    docs_df.selectExpr("doc_id", "int(nullif(doc_id % 3, 2)) AS toxic").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(9, BENCHMARK_ITEM), (10, BENCHMARK_ITEM)][: len(documents)],
        "item_id long, text string",
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_data_folder(spark, tmp_path_factory.mktemp("corpus"), DOCUMENTS)


def test_each_stage_keeps_schema_and_expected_documents(spark, data_dir):
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [[1, 2, 5, 6, 7], [1, 5, 6, 7], [1, 6, 7], [1, 6, 7]]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert (
            docs_df.dtypes == input_df.dtypes
            and values(docs_df, "doc_id") == expected_ids
        )


def test_packed_sequences_contain_redacted_text(spark, data_dir):
    pieces_df = corpus_pipeline.run(spark, data_dir)
    assert values(pieces_df.filter("start = 0"), "doc_id") == [1, 6, 7]
    ids = b"".join(
        ids for _, ids in values(pieces_df.filter("doc_id = 6"), "start", "ids")
    )
    assert ids_in(ids) == [*reference_token_ids([f"{prose(3, 50)} [REDACTED]"])[0], 1]


def test_failed_run_resumes_from_last_checkpoint(
    spark, data_dir, tmp_path, monkeypatch, caplog
):
    def fail_stage(*_):
        raise RuntimeError("stopped")

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.main([data_dir, str(tmp_path)])

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    with caplog.at_level(logging.INFO, "roomsift"):
        pieces_df = corpus_pipeline.run_with_checkpoints(spark, data_dir, str(tmp_path))
    assert values(pieces_df.filter("start = 0"), "doc_id") == [1, 6, 7]
    assert "benchmark_decontamination: 3 rows" in caplog.text
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run_with_checkpoints(
            spark, write_data_folder(spark, tmp_path / "other", []), str(tmp_path)
        )


@pytest.mark.parametrize("documents", [odd_documents, list])
def test_pipeline_and_reports_handle_edge_case_and_empty_input(
    spark, tmp_path, documents
):
    input_dir = write_data_folder(spark, tmp_path, documents())
    assert bool(corpus_pipeline.run(spark, input_dir).count()) == bool(documents())
    assert queries.packed_pieces(spark, input_dir).filter("start = 0").count() == len(
        documents()
    )
    for report in REPORTS:
        rows = report(spark, input_dir).collect()
        assert len(rows) == len(documents()), report
        assert all(
            None not in tuple(row) for row in rows if row.doc_id is not None
        ), report


def test_report_columns(spark, data_dir):
    def get_row(report, doc_id):
        return report(spark, data_dir).filter(f"doc_id = {doc_id}").first()[1:]

    assert get_row(queries.repeated_passages, 2) == (2001, 2000, digest("ka"))
    assert get_row(queries.benchmark_contamination, 5) == (
        120,
        20,
        2,
        digest("10,9"),
        True,
    )
    assert get_row(queries.near_copy_components, 4) == ("0" * 16, 4)
    plaintext_spans = "assign:25:56,hex:32:56"
    assert get_row(queries.secret_findings, 7) == (
        1,
        0,
        1,
        digest(plaintext_spans),
        f"{plaintext_spans},assign:57:77",
    )
    rule_spans = "email:9:24,ip:0:8"
    assert get_row(queries.personal_data_findings, 7) == (
        1,
        1,
        0,
        0,
        digest(rule_spans),
        f"{rule_spans},phone:82:94",
    )
