"""Test conversation repair against an exhaustive search of edit sequences. All chat turns are synthetic."""

import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import pytest

from roomsift.llm.conversations import (
    FAULTS,
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
    hash_transcripts,
)
from roomsift.llm.edit_lattice import EditCosts, EditLattice, join_routes, routes
from tests.support import assert_same_rows, values

TURN_FIELDS = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\v\f\r"


def enumerate_repairs(symbols, costs, roles="", inserts=2):
    """Yield (cost, edit script) for each repair to a valid role order with at most ``inserts`` insertions."""
    if not re.fullmatch("s?(ua)*u?", roles):
        return
    if not symbols and re.fullmatch("(s?(ua)+)?", roles):
        yield 0, ""
    options = [("I", costs.insert, role) for role in "ua" if inserts]
    if symbols:
        options.append(("D", costs.delete, ""))
    if symbols and symbols[0] != "x":
        penalty = costs.truncated * symbols[0].isupper()
        options += [
            ("K", penalty, symbols[0].lower()),
            *(("R", costs.rerole + penalty, role) for role in "ua"),
        ]
    for edit, edit_cost, role in options:
        suffix_repairs = enumerate_repairs(
            symbols[edit != "I" :], costs, roles + role, inserts - (edit == "I")
        )
        yield from (
            (edit_cost + cost, edit + script) for cost, script in suffix_repairs
        )


def reference_repair(rows):
    """Recursively repair one conversation's (turn, role, text) rows and return its report and lines."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    messages = [row[2:] for row in rows]
    turn_numbers = {row[1] for row in rows} - {None}
    fault_checks = {
        "blank": lambda n: not messages[n][1].strip(WHITESPACE),
        "duplicate": lambda n: messages[n] in messages[:n],
        "truncated": lambda n: messages[n][1].rstrip(WHITESPACE)[-1] not in ".!?",
    }
    faults = [
        next((fault for fault in FAULTS if fault_checks[fault](n)), None)
        for n in range(len(rows))
    ]

    @cache
    def search(n, roles, inserts):
        if not re.fullmatch("s?(ua)*u?", roles):
            return 10**9, "", ()
        candidates = (
            [(0, "", ())]
            if n == len(rows) and re.fullmatch("(s?(ua)+)?", roles)
            else [(10**9, "", ())]
        )
        options = [("I", 5, role, "") for role in ("user", "assistant") if inserts]
        if n < len(rows):
            cost, script, lines = search(n + 1, roles, 2)
            candidates.append((cost + 2, "D" + script, lines))
        if n < len(rows) and faults[n] in (None, "truncated"):
            penalty = 5 * bool(faults[n])
            options.append(("K", penalty, *messages[n]))
            options += [
                ("R", 1 + penalty, role, messages[n][1])
                for role in ("user", "assistant")
            ]
        for edit, edit_cost, role, text in options:
            next_roles = (roles + (role[:1] or "?")).replace("uaua", "ua")
            cost, script, lines = (
                search(n, next_roles, inserts - 1)
                if edit == "I"
                else search(n + 1, next_roles, 2)
            )
            candidates.append(
                (cost + edit_cost, edit + script, (f"{role}:{text}", *lines))
            )
        return min(candidates)

    cost, script, lines = search(0, "", 2)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(messages)
    )
    return (gaps, *map(faults.count, FAULTS), invalid_transitions, cost, script), list(
        lines
    )


def reference_repairs(rows):
    turns_by_id = defaultdict(list)
    for conv_id, *row in rows:
        turns_by_id[conv_id].append(row)
    return {conv_id: reference_repair(turns) for conv_id, turns in turns_by_id.items()}


def odd_turns():
    """Generate turns with nulls, ties, duplicates and a very long text. A third are in one conversation."""
    rng = Random(2)
    roles = [None, "", "tool", "System", "agent", "system", *["user", "assistant"] * 5]
    rows = [(7, 0, "user", "long " * 100_000 + "?"), (7, 1, "assistant", "ได้ค่ะ ")]
    for i in range(450):
        conv_id = rng.choice([None, *range(60)]) if i % 3 else -1
        text = rng.choice(
            [None, "", WHITESPACE, "Same.", f"Cut {i}", *[f"Said {i}!\r\n"] * 9]
        )
        turn = rng.choice([None, *range(-1, 120 if conv_id == -1 else 8)])
        rows += [(conv_id, turn, rng.choice(roles), text)] * rng.choice([1] * 9 + [2])
    return rows


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(2, 3, 1, 1)]
)
def test_search_minimizes_cost_and_breaks_ties_lexicographically(costs):
    for symbols in (
        "".join(symbols)
        for length in range(4)
        for symbols in product("suaoUAx", repeat=length)
    ):
        assert EditLattice(symbols, costs=costs).cheapest() == min(
            enumerate_repairs(symbols, costs, inserts=3)
        ), symbols


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(1, 1, 1, 0)])
def test_partitioned_search_matches_full_search(costs):
    rng = Random(1)
    for size in [1, 2, 3, 7] * 25:
        symbols = "".join(rng.choices("suuuaaaoSUAx", k=rng.randrange(1, 30)))
        parts = [
            symbols[start : start + size] for start in range(0, len(symbols), size)
        ]
        boundaries = join_routes(
            [
                routes(part, n == 1, n == len(parts), costs)
                for n, part in enumerate(parts, 1)
            ]
        )
        part_costs, scripts = zip(
            *(
                EditLattice(part, *states, costs).cheapest()
                for part, states in zip(parts, boundaries)
            )
        )
        assert (sum(part_costs), "".join(scripts)) == EditLattice(
            symbols, costs=costs
        ).cheapest()


@pytest.mark.parametrize(
    ("session", "turns", "part_turns"),
    [("spark", odd_turns, 512), ("crowded_spark", odd_turns, 4), ("spark", list, 512)],
)
def test_reports_turns_and_digests_match_reference(request, session, turns, part_turns):
    turns_df = request.getfixturevalue(session).createDataFrame(turns(), TURN_FIELDS)
    conflicting_df = turns_df.selectExpr(
        "*", *(f"1 AS {name}" for name in ("conv", "place", "part", "fault", "audit"))
    )
    repairs = repair_conversations(conflicting_df, part_turns=part_turns)
    expected = reference_repairs(turns())
    assert_same_rows(
        build_repair_report(repairs).collect(),
        [(conv_id, *report) for conv_id, (report, _) in expected.items()],
    )
    digests = [
        (conv_id, sha256("\n".join(lines).encode()).hexdigest())
        for conv_id, (_, lines) in expected.items()
    ]
    assert_same_rows(hash_transcripts(repairs).collect(), digests)
    actual_lines = defaultdict(list)
    for row in sorted(
        get_repaired_turns(repairs).collect(), key=lambda row: (row.part, row.place)
    ):
        actual_lines[row.conv_id].append(f"{row.role}:{row.text}")
    assert actual_lines == {
        conv_id: lines for conv_id, (_, lines) in expected.items() if lines
    }


def test_inserts_missing_assistant_turn_when_cheapest(spark):
    rows = [(1, 0, "user", "One?"), (1, 2, "user", "Two?"), (1, 3, "bot", "Yes.")]
    repaired_df = get_repaired_turns(
        repair_conversations(
            spark.createDataFrame(rows, TURN_FIELDS), EditCosts(delete=9)
        )
    )
    assert values(repaired_df, "place", "turn", "role", "text", "edit") == [
        (0, 0, "user", "One?", "K"),
        (1, None, "assistant", "", "I"),
        (2, 2, "user", "Two?", "K"),
        (3, 3, "assistant", "Yes.", "R"),
    ]


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
