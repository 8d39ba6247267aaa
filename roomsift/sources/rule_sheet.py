"""Readers for the rule sheet: five manually maintained lists, one per column. Cells in a row are unrelated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from roomsift.functions.rules import FEED_OVERRIDES, RULE_KINDS, Rules
from roomsift.sources.files import exists
from roomsift.sources.sinks import CSV_DIALECT
from roomsift.sources.tables import read_table

# The distinct terms are embedded in every query plan. This setting limits their total size in bytes.
MAX_BYTES_SETTING = "spark.roomsift.maxRuleBytes"
DEFAULT_MAX_BYTES = 16 << 20

POST_RULE_KINDS = tuple(kind for kind in RULE_KINDS if kind != "profile_phrase")


def read_rule_sheet_csv(
    spark: SparkSession, path: str, header_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV rule sheet with all columns as strings. ``header_mapping`` maps custom headers to list names."""
    sheet_df = spark.read.csv(path, header=True, multiLine=True, **CSV_DIALECT)
    return sheet_df.toDF(
        *((header_mapping or {}).get(header, header) for header in sheet_df.columns)
    )


def read_rule_sheet(
    spark: SparkSession,
    data_dir: str,
    rule_csv: str | None = None,
    rule_titles: Sequence[str] = (),
) -> DataFrame:
    """The file ``rule_csv``, or else the folder's ``rule_sheet.csv``, or else its table ``rule_sheet``.

    ``rule_titles`` are a CSV file's own titles for the lists, in the order of ``RULE_KINDS``.
    """
    if path := _resolve_csv_path(spark, data_dir, rule_csv):
        return read_rule_sheet_csv(spark, path, dict(zip(rule_titles, RULE_KINDS)))
    return read_table(spark, data_dir, "rule_sheet")


def unpivot_rule_sheet(
    sheet_df: DataFrame, kinds: Sequence[str] = RULE_KINDS
) -> DataFrame:
    """Return one (kind, term) row per non-blank cell. Terms are lowercased but not trimmed.

    Cells containing only spaces are dropped, because as name fragments they would block everyone.
    """
    _require_lists(sheet_df, kinds)
    stack_args = ", ".join(f"'{kind}', lower({kind})" for kind in kinds)
    return sheet_df.selectExpr(
        f"stack({len(kinds)}, {stack_args}) AS (kind, term)"
    ).filter("trim(term) != ''")


def collect_rules(sheet_df: DataFrame, kinds: Sequence[str] = RULE_KINDS) -> Rules:
    """Collect the sheet's lists into ``Rules``. A sheet over ``MAX_BYTES_SETTING`` is rejected, never truncated."""
    term_rows = _collect_terms(unpivot_rule_sheet(sheet_df, kinds))
    return Rules(
        **{
            kind: tuple(row.term for row in term_rows if row.kind == kind)
            for kind in kinds
        }
    )


def read_rules(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str] = POST_RULE_KINDS,
    rule_csv: str | None = None,
    rule_titles: Sequence[str] = (),
) -> Rules:
    """Load the rules via ``read_rule_sheet``. Every list in ``kinds`` must be present, but may be empty."""
    rules = collect_rules(
        read_rule_sheet(spark, data_dir, rule_csv, rule_titles), kinds
    )
    require_stored_lists(
        spark, data_dir, [kind for kind in kinds if not getattr(rules, kind)], rule_csv
    )
    return rules


def require_stored_lists(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str],
    rule_csv: str | None = None,
) -> None:
    """Check that the Parquet file has these lists, since missing ones look empty under the declared schema."""
    if kinds and not _resolve_csv_path(spark, data_dir, rule_csv):
        _require_lists(spark.read.parquet(f"{data_dir}/rule_sheet.parquet"), kinds)


def read_overrides(spark: SparkSession, path: str | None) -> tuple[str, ...]:
    """Read one override phrase per non-blank line of a text file, or return the defaults if ``path`` is None."""
    if path is None:
        return FEED_OVERRIDES
    lines_df = spark.read.text(path).selectExpr(
        r"lower(ltrim('\ufeff', value)) AS term"
    )
    return tuple(
        row.term for row in _collect_terms(lines_df.filter("trim(term) != ''"))
    )


def _collect_terms(terms_df: DataFrame) -> list[Row]:
    distinct_df = terms_df.coalesce(1).distinct()
    limit = int(
        terms_df.sparkSession.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES))
    )
    size_sql = "nvl(sum(octet_length(term)), 0)"
    [(size, rows)] = distinct_df.selectExpr(
        size_sql, f"if({size_sql} > {limit}, NULL, collect_list(struct(*)))"
    ).collect()
    if size > limit:
        raise ValueError(
            f"the distinct terms have {size} bytes; raise {MAX_BYTES_SETTING} from {limit}"
        )
    return sorted(rows)


def _resolve_csv_path(
    spark: SparkSession, data_dir: str, rule_csv: str | None
) -> str | None:
    default_path = f"{data_dir}/rule_sheet.csv"
    return rule_csv or (default_path if exists(spark, default_path) else None)


def _require_lists(sheet_df: DataFrame, kinds: Sequence[str]) -> None:
    missing = [kind for kind in kinds if kind not in sheet_df.columns]
    if missing:
        raise ValueError(f"the rule sheet lacks these lists: {', '.join(missing)}")
