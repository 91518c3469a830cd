"""Pure-Python reference implementation for repairing a single conversation. All test turns are synthetic."""

import hashlib
import heapq
import re
from itertools import pairwise

from branchwork.llm.edit_lattice import EditCosts

_VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")
_VALID_CONVERSATION_PATTERN = re.compile("(s?(ua)+)?")


def sort_turns(turns):
    """Sort (turn, role, text) tuples, handling nulls the same way as the operator."""
    filled = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in turns
    ]

    def sort_key(row):
        turn, role, text = row
        return (
            turn is not None,
            turn or 0,
            role.encode(),
            text[:64].encode(),
            hashlib.sha256(text.encode()).digest(),
        )

    return sorted(filled, key=sort_key)


def find_first_violations(turns):
    seen, violations = set(), []
    for _, role, text in turns:
        non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        truncation = (
            "truncated"
            if non_space_chars and non_space_chars[-1] not in ".!?"
            else None
        )
        violations.append(
            "blank"
            if not non_space_chars
            else "duplicate" if (role, text) in seen else truncation
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(turns, violations, costs):
    """Search edit scripts by cost, breaking ties by audit string, until one produces a valid conversation."""
    heap, best_audits = [(0, "", 0, ())], {}
    while True:
        cost, audit, pos, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or " " for role, _ in repaired)
        if (
            not _VALID_PREFIX_PATTERN.fullmatch(initials)
            or best_audits.setdefault((pos, initials[-1:]), audit) != audit
        ):
            continue
        if pos == len(turns) and _VALID_CONVERSATION_PATTERN.fullmatch(initials):
            return cost, audit, list(repaired)
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(turns):
            (_, original_role, text), penalty = turns[pos], costs.truncated * (
                violations[pos] == "truncated"
            )
            edits.append((costs.delete, "D", 1, []))
            if violations[pos] not in ("blank", "duplicate"):
                edits.append((penalty, "K", 1, [(original_role, text)]))
                edits += [
                    (penalty + costs.rerole, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, opcode, consumed, emitted in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + opcode,
                    pos + consumed,
                    (*repaired, *emitted),
                ),
            )


def repair(turns, costs=EditCosts()):
    """Return the report metrics and the repaired (role, text) pairs."""
    turns = sort_turns(turns)
    violations = find_first_violations(turns)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_repair(turns, violations, costs)
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    violation_counts = (
        violations.count(name) for name in ("blank", "duplicate", "truncated")
    )
    return (gaps, *violation_counts, illegal_transitions, cost, audit, digest), repaired
