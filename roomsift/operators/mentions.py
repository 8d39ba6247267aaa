"""Multi-pattern substring matching of a large list of names against texts.

The list grows with the data, so it is neither collected to the driver nor searched name by name.
Instead, texts are split into non-overlapping character n-grams (tiles). Any occurrence of a name of
at least ``2 * width - 1`` characters contains a complete n-gram starting within its first ``width``
characters. One equi-join on the n-grams therefore finds all candidate matches, and a second one
verifies them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import with_columns_evaluated_once
from roomsift.operators.joins import lookup

# Each name uses the widest n-gram it is guaranteed to contain. Texts are split only at the widths in use.
NGRAM_WIDTHS = (6, 4, 2, 1)

# N-grams up to this width are too numerous to explode into rows. They are prefiltered to those
# whose hash bucket (hash modulo ``_MARKS``) matches that of some name's n-gram.
SHORT_NGRAM_WIDTH = 2
_MARKS = 1 << 16

_BYTE_ORDER_MARK = "X'0000FEFF'"


def find_mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Join ``texts`` (unique ``row_id``, ``text``) to the rows of ``names`` whose ``name`` they contain.

    The result has all columns of both inputs except ``text``, plus the position of the first match
    in ``found_at``. Both DataFrames are read more than once, so pass materialized tables.
    """
    width_cases = " ".join(
        f"WHEN length(name) >= {2 * width - 1} THEN {width}" for width in NGRAM_WIDTHS
    )
    name_widths = names.filter("name != ''").selectExpr(
        "name", f"CASE {width_cases} END AS width"
    )
    name_offsets = name_widths.selectExpr(
        "*", "explode(sequence(0, width - 1)) AS lead"
    )
    name_ngrams = name_offsets.withColumn(
        "tile", F.expr("xxhash64(substr(name, lead + 1, width))")
    )
    short_ngram_buckets = F.expr(
        f"collect_set(pmod(tile, {_MARKS})) FILTER (WHERE width <= {SHORT_NGRAM_WIDTH})"
    )
    buckets_by_width = dict(
        name_ngrams.groupBy("width").agg(short_ngram_buckets).collect()
    ) or {NGRAM_WIDTHS[0]: []}
    # Deduplicate (offset, length) pairs per n-gram, so one shared by many names does not fan out the join.
    ngram_index = name_ngrams.groupBy("tile").agg(
        F.expr("collect_set(struct(lead, length(name) AS length)) AS shapes")
    )
    spans = (
        lookup(text_tiles(texts, buckets_by_width), ngram_index, ["tile"])
        .selectExpr("row_id", "tile_start", "inline(shapes)")
        .filter("tile_start > lead")
        .groupBy("row_id")
        .agg(
            F.expr("collect_list(struct(tile_start - lead AS start, length)) AS spans")
        )
    )
    # UTF-32 is fixed-width, so a span can be sliced by byte offset without scanning the text. The bytes
    # are bound to a lambda argument because a binary column would be copied on every access.
    substring_sql = "struct(substr(wide, 4 * span.start - 3, 4 * span.length) AS piece, span.start AS found_at)"
    substring_array_sql = f"transform(array(encode(text, 'UTF-32')), wide -> transform(spans, span -> {substring_sql}))[0]"
    first_occurrences_sql = (
        "filter(pieces, (it, n) -> NOT (it.piece <=> get(pieces, n - 1).piece))"
    )
    candidates = (
        with_columns_evaluated_once(
            texts.join(spans, "row_id"),
            pieces=F.sort_array(F.expr(substring_array_sql)),
        )
        .selectExpr(
            "* EXCEPT (text, spans, pieces)", f"inline({first_occurrences_sql})"
        )
        .selectExpr(
            "* EXCEPT (piece)", f"decode({_BYTE_ORDER_MARK} || piece, 'UTF-32') AS name"
        )
    )
    return lookup(candidates, names, ["name"])


def text_tiles(texts: DataFrame, marks: Mapping[int, Sequence[int]]) -> DataFrame:
    """Return the hash and start position of each text's non-overlapping n-grams.

    ``marks`` maps each n-gram width to the hash buckets to keep. An empty sequence keeps all n-grams.
    """

    def build_ngrams(width: int) -> Column:
        chunks_sql = f"regexp_extract_all(text, '(?s).{{{width}}}', 0)"
        ngrams_sql = f"transform({chunks_sql}, (cut, n) -> struct(n * {width} + 1 AS tile_start, xxhash64(cut) AS tile))"
        if buckets_sql := ", ".join(map(str, marks[width])):
            ngrams_sql = f"filter({ngrams_sql}, it -> pmod(it.tile, {_MARKS}) IN ({buckets_sql}))"
        return F.expr(ngrams_sql)

    return texts.select("row_id", F.inline(F.concat(*map(build_ngrams, marks))))
