"""Minimum-cost edits that repair a conversation's role order, using bidirectional Dijkstra.

Each turn is encoded as one symbol: "s", "u" or "a" for its role and "o" for any other role
(uppercase if its text is truncated), or ``UNUSABLE_SYMBOL``. A lattice node holds the number of
turns consumed and a state, the initial of the last assigned role. Its edges keep, relabel or delete
the next turn, or insert one before it. A path's edit script is the string of its edits' initials.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from heapq import heappop, heappush
from itertools import product
from math import inf

UNUSABLE_SYMBOL = "x"
TURN_SYMBOLS = f"suaoSUAO{UNUSABLE_SYMBOL}"

# The initial state, and a sentinel that stands for any valid final state.
START, END = "^", "$"
STATES, FINAL_STATES = f"{START}sua", f"{START}a"

# Valid next roles for each state. An edit can only assign the first one listed.
NEXT_ROLES = {START: "us", "s": "u", "u": "a", "a": "u"}
PREDECESSORS = {
    role: [state for state in STATES if NEXT_ROLES[state][0] == role] for role in STATES
}
ROLE_NAMES = {"u": "user", "a": "assistant"}

# States reachable from each state. No path returns to the start or system state after leaving it.
REACHABLE = {START: STATES, "s": "sua", "u": "ua", "a": "ua"}

Node = tuple[int, str]
Edge = tuple[Node, str, int]


def _allowed_edits(symbol: str, state: str) -> Iterator[tuple[str, str]]:
    yield state, "D"
    if symbol != UNUSABLE_SYMBOL:
        yield NEXT_ROLES[state][0], "R"
    if symbol.lower() in NEXT_ROLES[state]:
        yield symbol.lower(), "K"


# Map (turn symbol, state) to the (next or previous state, edit) pair for each allowed edit.
FORWARD_TRANSITIONS = {
    (symbol, state): list(_allowed_edits(symbol, state))
    for symbol, state in product(TURN_SYMBOLS, STATES)
}
BACKWARD_TRANSITIONS = {
    (symbol, next_state): [
        (state, edit)
        for state in STATES
        for target, edit in FORWARD_TRANSITIONS[symbol, state]
        if target == next_state
    ]
    for symbol, next_state in FORWARD_TRANSITIONS
}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a truncated turn. Keeping is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)[:3]) < 1 or self.truncated < 0:
            raise ValueError(
                f"edits must cost something, and truncation no less than nothing: {self}"
            )

    def of(self, edit: str, symbol: str) -> int:
        """Return the cost of keeping, relabeling or deleting a turn."""
        return (
            self.delete
            if edit == "D"
            else self.rerole * (edit == "R") + self.truncated * symbol.isupper()
        )


@dataclass(frozen=True)
class EditLattice:
    """The edit graph for a sequence of turns, from state ``entry`` to ``exit``, which may be ``END``."""

    signs: str
    entry: str = START
    exit: str = END
    costs: EditCosts = EditCosts()

    def cheapest(self) -> tuple[int, str] | None:
        """Return the minimum cost and its lexicographically smallest edit script, or None if no path exists.

        Each direction settles nodes by cost and then by turns consumed, so a node's script is final
        before it propagates along a zero-cost edge. The search continues while a meeting point could
        still tie the best cost, since the smallest script may pass through any of them.
        """
        end_nodes = [
            (len(self.signs), state)
            for state in (FINAL_STATES if self.exit == END else self.exit)
        ]
        forward, backward = labels = [
            dict.fromkeys(nodes, (0, "")) for nodes in ([(0, self.entry)], end_nodes)
        ]
        heaps = [sorted((0, 0, node) for node in side) for side in labels]
        best_cost = 0 if (0, self.entry) in backward else inf
        while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best_cost:
            is_backward = heaps[1][0] < heaps[0][0]
            active = labels[is_backward]
            opposite = labels[not is_backward]
            heap = heaps[is_backward]
            queued_cost, turns, node = heappop(heap)
            cost, script = active[node]
            if cost < queued_cost:
                continue
            for neighbor, edit, edge_cost in (
                self._into(node) if is_backward else self._out_of(node)
            ):
                label = cost + edge_cost, (
                    edit + script if is_backward else script + edit
                )
                old_label = active.get(neighbor, (inf, ""))
                active[neighbor] = min(label, old_label)
                if label[0] < old_label[0]:
                    heappush(heap, (label[0], turns + (edit != "I"), neighbor))
                if neighbor in opposite:
                    best_cost = min(best_cost, label[0] + opposite[neighbor][0])
        candidates = (
            (forward[node], backward[node]) for node in forward.keys() & backward.keys()
        )
        return min(
            (
                (prefix[0] + suffix[0], prefix[1] + suffix[1])
                for prefix, suffix in candidates
            ),
            default=None,
        )

    def replay(self, script: str) -> Iterator[tuple[str, int | None, str | None]]:
        """Apply an edit script, yielding (edit, input index, new role) for each output turn."""
        node = 0, self.entry
        for edit in script:
            index, node = node[0], next(
                target
                for target, edge_edit, _ in self._out_of(node)
                if edge_edit == edit
            )
            if edit != "D":
                yield edit, None if edit == "I" else index, (
                    None if edit == "K" else ROLE_NAMES[node[1]]
                )

    def _out_of(self, node: Node) -> Iterator[Edge]:
        index, state = node
        # An insertion between two conversation chunks belongs to the second chunk.
        if index < len(self.signs) or self.exit == END:
            yield (index, NEXT_ROLES[state][0]), "I", self.costs.insert
        if index < len(self.signs):
            for next_state, edit in FORWARD_TRANSITIONS[
                symbol := self.signs[index], state
            ]:
                yield (index + 1, next_state), edit, self.costs.of(edit, symbol)

    def _into(self, node: Node) -> Iterator[Edge]:
        index, state = node
        if index < len(self.signs) or self.exit == END:
            for prev_state in PREDECESSORS[state]:
                yield (index, prev_state), "I", self.costs.insert
        if index:
            for prev_state, edit in BACKWARD_TRANSITIONS[
                symbol := self.signs[index - 1], state
            ]:
                yield (index - 1, prev_state), edit, self.costs.of(edit, symbol)


def routes(
    signs: str, is_first: bool, is_last: bool, costs: EditCosts
) -> list[tuple[str, int]]:
    """Return a chunk's feasible entry/exit state pairs and their minimum costs, sorted by edit script."""
    entries = START if is_first else STATES
    pairs = (
        entry + exit
        for entry in entries
        for exit in (END if is_last else REACHABLE[entry])
    )
    paths = {
        endpoints: EditLattice(signs, *endpoints, costs).cheapest()
        for endpoints in pairs
    }
    sorted_paths = sorted(
        (path[1], endpoints, path[0]) for endpoints, path in paths.items() if path
    )
    return [(endpoints, cost) for _, endpoints, cost in sorted_paths]


def join_routes(parts: Sequence[Sequence[tuple[str, int]]]) -> list[str]:
    """Return each chunk's entry/exit states on the globally optimal path, given every chunk's ``routes``."""
    suffix_costs = [{END: 0}]
    for part in reversed(parts):
        suffix_costs.append({})
        for (entry, exit), cost in part:
            suffix_costs[-1][entry] = min(
                suffix_costs[-1].get(entry, inf), cost + suffix_costs[-2].get(exit, inf)
            )
    selected, state = [], START
    for part in parts:
        min_cost = suffix_costs.pop()[state]
        candidates = (
            endpoints
            for endpoints, cost in part
            if cost + suffix_costs[-1].get(endpoints[1], inf) == min_cost
        )
        selected.append(
            next(endpoints for endpoints in candidates if endpoints[0] == state)
        )
        state = selected[-1][1]
    return selected
