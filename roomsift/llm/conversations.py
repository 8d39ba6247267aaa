"""Detect faults in chat logs and repair their role order with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
Roles are identified by their first letter. Spark sorts the turns and detects faults, so the search
in ``edit_lattice`` receives one symbol per turn and no text.

Long conversations are split into parts. Each part is searched independently for every pair of entry
and exit states, and only the resulting costs are collected in one task, which selects the boundary
states. This produces the same edits as a single search over the whole conversation.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from roomsift.functions.columns import alias_columns
from roomsift.llm.edit_lattice import (
    END,
    START,
    UNUSABLE_SYMBOL,
    EditCosts,
    EditLattice,
    join_routes,
    routes,
)
from roomsift.llm.tasks import batch_by_size, whole_text
from roomsift.operators.groups import SkewAwareWindow, max_preceding, running_row_number
from roomsift.sources.scratch import materialize

# Maximum number of turns stored in one row and searched together.
TURNS_PER_PART = 512

FAULTS = ("blank", "duplicate", "truncated")

_STEP_TYPE = "struct<edit: string, place: int, role: string>"
_REPAIR_TYPE = f"struct<cost: bigint, audit: string, steps: array<{_STEP_TYPE}>>"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``. The other functions consume the result.

    Returns one row per conversation ``part``, with its fault counts, the ``cost`` and ``audit`` of its
    edits, and the ``repaired`` turns. Cost ties go to the lexicographically smallest audit string.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as
    empty, and rows with a null id form one conversation. Other columns are ignored, and empty input
    gives empty output. Only a row's first matching fault is counted: blank (only ASCII whitespace),
    duplicate (same role and text as an earlier row, including exact duplicate rows), or truncated
    (does not end in ".", "!" or "?"). Blank and duplicate rows are always deleted.
    """
    if part_turns < 1:
        raise ValueError(f"part_turns must be at least 1, not {part_turns}")
    # Wrap the id in a struct to make it a null-safe join key.
    rows = turns.select(
        *alias_columns(
            conv="struct(conv_id)",
            turn="bigint(turn)",
            role=whole_text("role"),
            text=whole_text(),
        )
    )
    parts = materialize(
        SkewAwareWindow.measure(rows, ["conv"]).apart(
            rows, partial(_split_into_parts, part_turns=part_turns)
        )
    )
    single_part_df = parts.where("parts = 1").withColumn("ends", F.lit(START + END))
    multi_part_df = parts.where("parts > 1")
    parts_with_states = single_part_df.unionByName(
        multi_part_df.join(
            materialize(_select_boundary_states(multi_part_df, costs)), ["conv", "part"]
        )
    )

    def repair_part(symbols: str, boundary_states: str) -> tuple:
        lattice = EditLattice(symbols, *boundary_states, costs)
        cost, audit = lattice.cheapest()
        return cost, audit, list(lattice.replay(audit))

    return parts_with_states.withColumn(
        "repair", _apply_memoized_udf(repair_part, _REPAIR_TYPE, "signs", "ends")
    ).selectExpr(
        "conv.conv_id",
        "* EXCEPT (conv, signs, ends, given, repair)",
        "repair.cost",
        "repair.audit",
        """transform(repair.steps, step -> struct(
               get(given, step.place).turn AS turn,
               nvl(step.role, get(given, step.place).role) AS role,
               nvl(get(given, step.place).text, '') AS text,
               step.edit AS edit)) AS repaired""",
    )


def get_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return one row per repaired turn, with its ``edit`` and the ordering columns ``part`` and ``place``.

    ``turn`` is the original turn number, or null for an inserted turn.
    """
    turns = repairs.selectExpr("conv_id", "part", "posexplode(repaired) AS (place, it)")
    return turns.select("conv_id", "part", "place", "it.*")


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Aggregate turn number ``gaps``, ``FAULTS``, ``illegal`` role transitions, cost and audit per conversation."""
    gap_count_sql = "try_subtract(max(last_turn) - (sum(numbers) - 1), min(first_turn))"
    aggregations = alias_columns(
        gaps=f"if(sum(numbers) = 0, 0, {gap_count_sql})",
        **{metric: f"sum({metric})" for metric in (*FAULTS, "illegal", "cost")},
        audit="array_join(sort_array(collect_list(struct(part, audit))).audit, '')",
    )
    return repairs.groupBy("conv_id").agg(*aggregations)


def hash_transcripts(repairs: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each repaired conversation, serialized as "role:text" lines.

    Hashing is sequential, so all parts of a long conversation are streamed through one task.
    """
    lines_sql = "array_join(transform(repaired, it -> it.role || ':' || it.text), '\n') AS lines"
    transcripts = repairs.selectExpr("conv_id", "part", "parts", lines_sql)
    single_part_df = transcripts.where("parts = 1").selectExpr(
        "conv_id", "sha2(lines, 256) AS sha256"
    )
    schema = to_arrow_schema(single_part_df.schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            digest = hashlib.sha256()
            for i, text in enumerate(filter(None, map(itemgetter("lines"), parts))):
                digest.update((f"\n{text}" if i else text).encode())
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batch_by_size(compute_digests(batches), lambda _: 1, 4096):
            yield pa.RecordBatch.from_pylist(records, schema)

    multi_part_df = (
        transcripts.where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.unionByName(
        multi_part_df.mapInArrow(hash_partition, single_part_df.schema)
    )


def _split_into_parts(
    rows: DataFrame, conversations: SkewAwareWindow, part_turns: int
) -> DataFrame:
    """Return one row per part, with its turns (``given``), their symbols (``signs``) and summary counts."""
    numbered_df = conversations.scan(
        rows,
        ["turn", "role", "text"],
        place=running_row_number(),
        before=max_preceding(F.struct("turn", "role")),
    )
    counted_df = conversations.overall(numbered_df, turns=F.count("*"))
    classified_df = (
        conversations.by("role", "text")
        .overall(counted_df, first_place=F.min("place"))
        .withColumn("ending", F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1)))
        .selectExpr(
            "*",
            """CASE WHEN ending = '' THEN 'blank'
                    WHEN place > first_place THEN 'duplicate'
                    WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault""",
            "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS initial",
        )
    )
    symbol_sql = f"if(fault IS NULL, initial, if(fault = 'truncated', upper(initial), '{UNUSABLE_SYMBOL}'))"
    group_keys = alias_columns(
        part=f"(place - 1) div {part_turns}", parts=f"(turns - 1) div {part_turns} + 1"
    )
    aggregations = alias_columns(
        given=f"sort_array(collect_list(struct(place, {symbol_sql} AS sign, turn, role, text)))",
        first_turn="min(turn)",
        last_turn="max(turn)",
        numbers="count_if(NOT (turn <=> before.turn))",
        **{fault: f"count_if(fault = '{fault}')" for fault in FAULTS},
        illegal="count_if(left(before.role, 1) || initial NOT IN ('su', 'ua', 'au'))",
    )
    return (
        classified_df.groupBy("conv", *group_keys)
        .agg(*aggregations)
        .withColumn("signs", F.array_join("given.sign", ""))
    )


def _select_boundary_states(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each part's entry and exit states on the optimal path, as the two-character column ``ends``."""

    @F.arrow_udf("array<string>")
    def select_states(conversations: pa.Array) -> pa.Array:
        route_tuples = (
            [[tuple(route.values()) for route in part] for part in conv.as_py()]
            for conv in conversations
        )
        return pa.array(map(join_routes, route_tuples), pa.list_(pa.string()))

    find_routes = partial(routes, costs=costs)
    route_type = "array<struct<ends: string, cost: bigint>>"
    routes_col = _apply_memoized_udf(
        find_routes, route_type, "signs", F.expr("part = 0"), F.expr("part = parts - 1")
    )
    part_routes = parts.select("conv", "part", routes_col.alias("routes"))
    conv_routes = part_routes.groupBy("conv").agg(
        *alias_columns(routes="sort_array(collect_list((part, routes))).routes")
    )
    return conv_routes.select(
        "conv", F.posexplode(select_states("routes")).alias("part", "ends")
    )


def _apply_memoized_udf(
    func: Callable, result_type: str, *args: Column | str
) -> Column:
    """Apply ``func`` to each row, memoizing per batch because most conversations share the same structure."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(func), *(column.to_pylist() for column in columns)), arrow_type
        )

    return apply(*args)
