"""Readers for CSV exports of posts: an unnamed index followed by the six post columns.

Files in a folder and files stored in a table share one parser. It uses regular expressions because
Spark's CSV parser aborts the job on a record with too many fields and drops some characters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns, with_columns_evaluated_once
from roomsift.operators.groups import repartition_if_small
from roomsift.sources.csv_splits import RECORD_BYTES, SPLIT_BYTES, split_records
from roomsift.sources.tables import POST_COLUMNS

RECORD_COLUMNS = ("row_index", *POST_COLUMNS)

_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNQUOTE_SQL_TEMPLATE = (
    """if({0} LIKE '"%"', replace(substr({0}, 2, length({0}) - 2), '""', '"'), {0})"""
)


def read_post_csv_folder(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    record_bytes: int = RECORD_BYTES,
) -> DataFrame:
    """Read the records of all CSV files in a folder. ``file`` is the file path and ``file_id`` is its hash.

    Each task reads ``split_bytes`` of a file, so no file has to fit in memory.
    """
    return _records(split_records(spark, folder, split_bytes, record_bytes))


def parse_post_csv_texts(files_df: DataFrame) -> DataFrame:
    """Parse whole CSV files stored as (file_id, csv_text) rows. ``file`` is null in the result."""
    return _records(
        files_df.selectExpr(
            "file_id", "string(NULL) AS file", "true AS has_header", "csv_text"
        )
    )


def _records(texts_df: DataFrame) -> DataFrame:
    """Return one row per record: ``file_id``, ``row_index``, ``valid``, the post columns, ``file`` and ``record``.

    A record is valid if it has exactly seven fields and a numeric index. Invalid records have null
    fields and keep their raw text in ``record`` for quarantine. Work is partitioned by record rather
    than by file, so one large file does not cause a straggler task.
    """
    lines = F.posexplode(
        F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 0)
    ).alias("line", "record")
    records_df = texts_df.select("file_id", "file", "has_header", lines).filter(
        "line > 0 OR NOT has_header"
    )
    fields = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    values = {
        name: F.expr(_UNQUOTE_SQL_TEMPLATE.format(f"get(fields, {i})"))
        for i, name in enumerate(RECORD_COLUMNS)
    }
    is_valid = (F.size("fields") == len(RECORD_COLUMNS)) & F.rlike(
        "row_index", F.lit(r"\A[0-9]{1,18}\z")
    )
    return (
        with_columns_evaluated_once(repartition_if_small(records_df), fields=fields)
        .withColumns(values)
        .withColumn("valid", is_valid)
        .select(
            "file_id",
            F.expr("if(valid, try_cast(row_index AS bigint), NULL) AS row_index"),
            "valid",
            *alias_columns(
                **{
                    column: f"if(valid, nullif({column}, ''), NULL)"
                    for column in POST_COLUMNS
                }
            ),
            "file",
            F.expr("if(valid, NULL, record) AS record"),
        )
    )
