"""Pure Python reference for conversation repair: a uniform-cost search over edit scripts, ties broken alphabetically."""

import heapq
import re
from hashlib import sha256
from itertools import pairwise

from strandloom.llm.turn_edits import EditCosts


def find_defects(rows):
    for index, (role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in rows[:index]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def role_initials(rows):
    return "".join(role[:1] or " " for role, _ in rows)


def find_min_cost_repair(rows, costs):
    """Return the cost, edit script and repaired rows of the cheapest repair of the `(role, text)` rows."""
    defects = list(find_defects(rows))
    queue = [(0, "", (), 0)]
    visited = set()
    while True:
        cost, edit_script, repaired, n_consumed = heapq.heappop(queue)
        initials = role_initials(repaired)
        if n_consumed == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edit_script, repaired
        if (n_consumed, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((n_consumed, initials))
        edits = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if n_consumed < len(rows):
            edits.append((costs.delete, "D", []))
            if defects[n_consumed] in (None, "truncated"):
                penalty = costs.truncated * (defects[n_consumed] == "truncated")
                edits.append((penalty, "K", [rows[n_consumed]]))
                edits += [
                    (penalty + costs.rerole, "R", [(role, rows[n_consumed][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, opcode, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + opcode,
                    (*repaired, *added),
                    n_consumed + (opcode != "I"),
                ),
            )


def sort_turns(turns):
    """Sort `(turn, role, text)` tuples, nulls first, and return their `(role, text)` pairs."""
    keyed = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in turns
    )
    return [row[2:] for row in keyed]


def expected_summary(turns):
    rows = sort_turns(turns)
    turn_numbers = {turn for turn, *_ in turns} - {None}
    defects, (cost, edit_script, repaired) = list(
        find_defects(rows)
    ), find_min_cost_repair(rows, EditCosts())
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(role_initials(rows))),
        cost,
        edit_script,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
