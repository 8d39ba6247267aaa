"""Tests for rule sheet loading, CSV parsing, and triage job exports and reports."""

import csv
import io
import logging
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roomsift.functions.rules import RULE_KINDS, Rules
from roomsift.plans.rules import override_list_impact, rule_sheet_load
from roomsift.plans.triage import csv_post_triage, post_triage, posts_csv_scan
from roomsift.sources.rule_sheet import (
    MAX_BYTES_SETTING,
    collect_rules,
    read_rule_sheet_csv,
    read_rules,
)
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    offer,
    create_session_with_options,
    values,
    write_tables,
)

HEADER = ",date,author,shared_author,content,post_link,post_id\n"


def test_loads_rule_sheet_from_csv_and_logs_term_counts(spark, tmp_path, caplog):
    (tmp_path / "rule_sheet.csv").write_text(
        ",".join(RULE_KINDS)
        + '\n"Co., ""Ltd"" ",  ,เจ้าของ,,NA\n"CO., ""LTD"" ",,,,\n',
        encoding="utf-8",
    )
    with caplog.at_level(logging.INFO, "roomsift"):
        terms_df = rule_sheet_load(spark, str(tmp_path))
    assert values(terms_df, "kind", "term", "cells") == [
        ("agent_name", 'co., "ltd" ', 2),
        ("owner_phrase", "เจ้าของ", 1),
        ("profile_phrase", "na", 1),
    ]
    assert (
        "agent_name: 1 terms" in caplog.text and "name_fragment: 0 terms" in caplog.text
    )


def test_maps_custom_column_headers(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("Broker name\nAcme\n")
    sheet_df = read_rule_sheet_csv(
        spark, f"{tmp_path}/sheet.csv", {"Broker name": "agent_name"}
    )
    assert collect_rules(sheet_df, ["agent_name"]) == Rules(agent_name=("acme",))
    with pytest.raises(ValueError, match="lacks these lists: name_fragment"):
        collect_rules(sheet_df)


def test_missing_rule_column_raises_only_when_required(spark, tmp_path):
    columns = {
        kind: pa.array([None], pa.string())
        for kind in RULE_KINDS
        if kind != "profile_phrase"
    }
    pq.write_table(pa.table(columns), tmp_path / "rule_sheet.parquet")
    assert read_rules(spark, str(tmp_path)) == Rules()
    with pytest.raises(ValueError, match="profile_phrase"):
        read_rules(spark, str(tmp_path), RULE_KINDS)


def test_oversized_sheet_is_rejected_not_truncated(spark):
    sheet_df = (
        create_session_with_options(spark, {MAX_BYTES_SETTING: "9"})
        .range(10)
        .selectExpr("string(id) AS agent_name")
    )
    with pytest.raises(ValueError, match=MAX_BYTES_SETTING):
        collect_rules(sheet_df, ["agent_name"])


def test_handles_long_terms_large_lists_and_duplicate_cells(spark, tmp_path):
    long_term = "x" * 5_000
    phrases = tuple(f"unit {n}." for n in range(1_000))
    rules = Rules(
        name_fragment=(long_term,),
        owner_phrase=(long_term, *["mine"] * 60_000),
        agent_phrase=phrases,
    )
    texts = (long_term, long_term[1:], "UNIT 731.", "unit 1000.", "mine, unit 7.")
    posts = [{"post_link": "", "content": offer(text)} for text in texts]
    data_dir = write_tables(tmp_path, rules, saved_posts=posts)
    assert values(
        rule_sheet_load(spark, data_dir).filter("term = 'mine'"), "cells"
    ) == [60_000]
    statuses = [
        status for _, status in values(post_triage(spark, data_dir), "row_id", "status")
    ]
    assert statuses == ["owner", "not sure", "agent", "not sure", "owner"]


def test_triage_accepts_custom_rule_and_override_files(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("Own,Names,Bits,Brokers\nmine,,,fee\n")
    (tmp_path / "overrides.txt").write_bytes("\ufeffBrokers OK\r\n\r\n".encode())
    texts = ("mine, brokers ok", "mine, agent welcome", "fee")
    labelled_df = post_triage(
        spark,
        write_tables(
            tmp_path / "in",
            saved_posts=[{"post_link": "", "content": offer(t)} for t in texts],
        ),
        overrides_file=f"{tmp_path}/overrides.txt",
        rule_csv=f"{tmp_path}/sheet.csv",
        rule_titles=["Names", "Bits", "Own", "Brokers"],
    )
    assert values(labelled_df, "row_id", "status") == [
        (1, "agent"),
        (2, "owner"),
        (3, "agent"),
    ]


@pytest.mark.parametrize("from_folder", [False, True])
def test_csv_parsing_matches_standard_library(spark, tmp_path, from_folder):
    generator = EdgeCaseRowGenerator(seed=3)
    texts = [
        "",
        HEADER,
        HEADER + '0,,"",\t, a\t,"x\r\ny",z\r\n\n1,,,,"' + "long\n" * 40_000 + '",,',
    ]
    texts += [
        HEADER + "," * 30_000 + '\n2,,"a\0b",,,,"p\r"\n',
        *(generator.csv_text() for _ in range(12)),
    ]
    csv.field_size_limit(1 << 20)
    expected = []
    for file_number, text in enumerate(texts, 1):
        for fields in list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]:
            if len(fields) == 7 and re.fullmatch("[0-9]{1,18}", fields[0]):
                expected.append(
                    (
                        file_number,
                        int(fields[0]),
                        True,
                        *(field or None for field in fields[1:]),
                    )
                )
            else:
                expected.append((file_number, None, False, *[None] * 6))
    # Deliberately malformed file: its unclosed quote must not affect the other files.
    texts.append(HEADER + '0,,,,"never closed\n1,,,,,,\n')

    data_dir = write_tables(
        tmp_path / "in", post_csv_files=[{"csv_text": text} for text in texts]
    )
    (tmp_path / "csv").mkdir()
    for file_number, text in enumerate(texts, 1):
        (tmp_path / "csv" / f"{file_number}.csv").write_bytes(text.encode())
    parsed_df = posts_csv_scan(
        spark,
        data_dir,
        str(tmp_path),
        csv_dir=f"{tmp_path}/csv" if from_folder else None,
    )
    paths_by_id = dict(
        values(spark.read.parquet(f"{tmp_path}/csv_records"), "file_id", "file")
    )
    actual = [
        (int(Path(paths_by_id[file_id] or str(file_id)).stem), *fields)
        for file_id, *fields in parsed_df.collect()
    ]
    assert [dtype for _, dtype in parsed_df.dtypes] == [
        "bigint",
        "bigint",
        "boolean",
        *["string"] * 6,
    ]
    assert_same_rows([row for row in actual if row[0] < len(texts)], expected)


def test_csv_triage_preserves_content_and_quarantines_invalid_records(
    spark, tmp_path, caplog
):
    seeker_text = ' หาห้อง 😀 "now",\r\nthanks\r\\ '
    offer_text = offer('  agent\n"ok"\t') + " "
    posts = [
        ("zed", offer_text, "1"),
        ("zed", offer_text, "1"),
        ("ann", offer_text, "2"),
        ("bo", seeker_text, "3"),
        ("cy", offer_text, ""),
    ]
    (tmp_path / "csv").mkdir()
    with open(
        tmp_path / "csv" / "monday.csv", "w", newline="", encoding="utf-8"
    ) as file:
        file.write(HEADER + "x,not,a,post\n")
        for index, (author, text, link) in enumerate(posts):
            csv.writer(file).writerow([index, "", author, "", text, link, ""])
    output_dir = tmp_path / "out"
    with caplog.at_level(logging.INFO, "roomsift"):
        csv_post_triage(
            spark,
            write_tables(tmp_path / "in"),
            str(output_dir),
            csv_dir=f"{tmp_path}/csv",
        )

    assert [row["content"] for row in read_csv_rows(output_dir / "seekers")] == [
        seeker_text
    ]
    assert [
        (row["content"], row["status"]) for row in read_csv_rows(output_dir / "renters")
    ] == [(offer_text, "agent")] * 3
    authors = read_csv_rows(output_dir / "agent_authors")
    assert authors == [{"author": "zed", "count": "2"}, {"author": "ann", "count": "1"}]
    [(_, file, record)] = spark.read.parquet(f"{output_dir}/invalid_records").collect()
    assert file.endswith("monday.csv") and record == "x,not,a,post"
    assert (
        "5 read, 1 without a link, 4 remaining" in caplog.text
        and "1 seekers, 3 renters" in caplog.text
    )


def test_triage_with_empty_input_overwrites_exports_and_preserves_schema(
    spark, empty_dir, tmp_path
):
    posts = [
        {"post_link": ""},
        {"post_link": "a", "author": "ann", "content": offer("agent")},
    ]
    output_dir = str(tmp_path / "out")
    assert (
        post_triage(
            spark, write_tables(tmp_path / "in", saved_posts=posts), output_dir
        ).count()
        == 2
    )
    post_triage(spark, empty_dir, output_dir)
    exports = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name in ("seekers", "renters", "agent_authors")
    ]
    assert [export.count() for export in exports] == [0, 0, 0]
    assert [export.columns[-1] for export in exports] == ["post_id", "status", "count"]


def test_override_lists_are_configurable(spark, tmp_path):
    texts = ("owner post, Brokers OK", "brokers ok agent")
    posts = [{"post_link": "a", "content": offer(text)} for text in texts]
    data_dir = write_tables(tmp_path, saved_posts=posts)
    changed_df = override_list_impact(spark, data_dir, before=[], after=["BROKERS ok"])
    assert values(changed_df, "row_id", "status_before", "status_after") == [
        (1, "owner", "agent")
    ]
    assert override_list_impact(
        spark, data_dir, before=["brokers ok"], after=["brokers ok"]
    ).isEmpty()
