"""Find minimum-cost edits that make a conversation's roles match `(s?(ua)+)?`, in linear space (Hirschberg 1975).

A path runs through a four-state machine and takes one `Transition` per *step*. A step is either a single row or a
segment of rows reduced to its best transition per state pair, so the same recursion works within and across segments.

Each row is encoded as one character: its role's initial (`s`, `u` or `a`) or `x` for any other role, uppercased if the
row is truncated. `DOOMED` marks a row that must be deleted, and `END` terminates a conversation.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DOOMED, END = "-", "$"


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a row is free; `truncated` is added for each truncated row that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Transition(NamedTuple):
    """A weighted state transition.

    `label` is a row's audit string or a segment's rank. It orders transitions from the same source by audit string.
    """

    source: int
    target: int
    cost: int
    label: str | int


Step = Sequence[Transition]


def _forward_pass(
    steps: Sequence[Step], start_state: int
) -> dict[int, tuple[int, int]]:
    """Map each reachable state to its minimum cost and the rank, among states, of its smallest audit at that cost.

    Each row's audit string is zero or more `I`s plus one other letter, so audits of the same rows are prefix-free and
    their lexicographic order does not depend on later rows.
    """
    reachable = {start_state: (0, 0)}
    for transitions in steps:
        best = {}
        for source, target, cost, label in transitions:
            if source in reachable:
                candidate = (reachable[source][0] + cost, reachable[source][1], label)
                best[target] = min(best.get(target, candidate), candidate)
        ranked_states = sorted(best, key=lambda state: best[state][1:])
        reachable = {
            state: (best[state][0], rank) for rank, state in enumerate(ranked_states)
        }
    return reachable


def _backward_pass(steps: Sequence[Step], end_state: int) -> dict[int, int]:
    """Map each state that can reach `end_state` to the minimum cost of reaching it."""
    costs = {end_state: 0}
    for transitions in reversed(steps):
        next_costs, costs = costs, {}
        for source, target, cost, _ in transitions:
            if target in next_costs:
                candidate = cost + next_costs[target]
                costs[source] = min(costs.get(source, candidate), candidate)
    return costs


def find_min_cost_path(
    steps: Sequence[Step], start_state: int, end_state: int
) -> Iterator[Transition]:
    """Yield one transition per step along the minimum-cost path, breaking ties by smallest audit string."""
    if len(steps) == 1:
        yield next(
            edge
            for edge in steps[0]
            if (edge.source, edge.target) == (start_state, end_state)
        )
        return
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    prefix = _forward_pass(left, start_state)
    suffix = _backward_pass(right, end_state)
    *_, mid_state = min(
        (cost + suffix[state], rank, state)
        for state, (cost, rank) in prefix.items()
        if state in suffix
    )
    yield from find_min_cost_path(left, start_state, mid_state)
    yield from find_min_cost_path(right, mid_state, end_state)


def _next_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state that follows its turn."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


class TurnEditPlanner:
    """Plans minimum-cost turn edits for the given `EditCosts`."""

    def __init__(self, costs: EditCosts):
        if min(costs) < 0 or costs.insert < 1:
            raise ValueError(
                f"no cost may be negative, and inserting cannot be free; got {costs}"
            )
        self.costs = costs
        self.steps = {code: self._row_step(code) for code in "suaxSUAX" + DOOMED + END}

    def _edits(self, code: str, state: int) -> Iterator[tuple[int, int, str]]:
        """Yield the target state, cost and audit letter of each valid edit for a row."""
        if code == END:
            if state in (START, AFTER_ASSISTANT):
                yield AFTER_ASSISTANT, 0, ""
            return
        yield state, self.costs.delete, "D"
        if code == DOOMED:
            return
        (role, target), penalty = (
            _next_turn(state),
            self.costs.truncated * code.isupper(),
        )
        yield (
            (target, penalty, "K")
            if code.lower() == role[0]
            else (target, penalty + self.costs.rerole, "R")
        )
        if code.lower() == "s" and state == START:
            yield AFTER_SYSTEM, penalty, "K"

    def _row_step(self, code: str) -> Step:
        """Build a row's transitions, including up to two insertions before it.

        A third insertion would only return to the state reached by the first.
        """
        best = {}
        for source in STATES:
            state = source
            for n_inserted in range(3):
                for target, cost, op in self._edits(code, state):
                    edge = Transition(
                        source,
                        target,
                        n_inserted * self.costs.insert + cost,
                        "I" * n_inserted + op,
                    )
                    best[source, target] = min(best.get((source, target), edge), edge)
                _, state = _next_turn(state)
        return list(best.values())

    def reduced(self, codes: str) -> Step:
        """Reduce a segment of rows to a single step."""
        steps = [self.steps[code] for code in codes]
        return [
            Transition(source, target, *best)
            for source in STATES
            for target, best in _forward_pass(steps, source).items()
        ]

    def crossings(self, segments: Sequence[Step]) -> list[tuple[int, int]]:
        """Return the best path's entry and exit states for each `reduced` segment, with `END` appended to the last."""
        *path, _ = find_min_cost_path(
            [*segments, self.steps[END]], START, AFTER_ASSISTANT
        )
        return [
            *((edge.source, edge.target) for edge in path[:-1]),
            (path[-1].source, AFTER_ASSISTANT),
        ]

    def script(
        self, codes: str, start_state: int, end_state: int
    ) -> tuple[int, str, list[tuple[int, str, str]]]:
        """Return a segment's cost, its audit string, and the row index, edit and expected role of each output turn."""
        path = list(
            find_min_cost_path(
                [self.steps[code] for code in codes], start_state, end_state
            )
        )
        turns = []
        for row_index, (state, _, _, ops) in enumerate(path):
            for op in ops.removesuffix("D"):
                role, state = _next_turn(state)
                turns.append((row_index - (codes[row_index] == END), op, role))
        return (
            sum(edge.cost for edge in path),
            "".join(edge.label for edge in path),
            turns,
        )
