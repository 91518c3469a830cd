"""Viterbi search over a small automaton for the minimum-cost edits that make a conversation's turns alternate.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. Each turn is encoded
as one symbol: the initial of its role (``s``, ``u``, ``a``, or ``o`` for any other role), uppercased if its text is
truncated, or ``x`` if the turn must be deleted.

A *cost vector* holds the minimum remaining cost from each state. Adding a constant does not change the optimal path, so
vectors are normalised to a minimum of 0. Only a few distinct vectors exist, and each is assigned an integer ID.
"""

from collections.abc import Iterator
from dataclasses import dataclass

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
SYMBOLS = "suaoSUAOx"

# ID of the cost vector at the end of a conversation.
END = 0

# For each state, the next state keyed by the initial of the next role.
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)

CostVector = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, but a truncated turn adds the ``truncated`` penalty unless deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost at least 1, and a truncated turn at least 0."
            )


@dataclass(frozen=True)
class Path:
    """An edit sequence: the edit initials (``audit``), the state ``after`` each edit as a digit, and the total ``cost``."""

    audit: str
    after: str
    cost: int


class Lattice:
    """Precomputed Viterbi transitions for the given edit costs."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self.vectors: list[CostVector] = [(0, 2 * costs.insert, costs.insert, 0)]
        self._earlier: list[dict[str, int]] = []
        self._moves: list[dict[str, list[Path]]] = []
        vector_to_id = {self.vectors[END]: END}
        for next_vector in self.vectors:
            self._earlier.append({})
            self._moves.append({})
            for symbol in SYMBOLS:
                best_paths = [
                    min(
                        self._ways(state, symbol),
                        key=lambda path: _path_sort_key(path, next_vector),
                    )
                    for state in STATES
                ]
                totals = [_path_sort_key(path, next_vector)[0] for path in best_paths]
                vector = tuple(total - min(totals) for total in totals)
                if vector not in vector_to_id:
                    vector_to_id[vector] = len(self.vectors)
                    self.vectors.append(vector)
                self._earlier[-1][symbol], self._moves[-1][symbol] = (
                    vector_to_id[vector],
                    best_paths,
                )

    def backward(self, symbols: str, vector_id: int) -> list[int]:
        """Return the cost vector ID before each turn, followed by ``vector_id``, which applies after the last turn."""
        vector_ids = [vector_id]
        for symbol in reversed(symbols):
            vector_ids.append(vector_id := self._earlier[vector_id][symbol])
        return vector_ids[::-1]

    def trace(self, symbols: str, state: int, vector_id: int, is_last: bool) -> Path:
        """Return the minimum-cost edit path from ``state``, given the ID of the cost vector after the last turn.

        Ties go to the lexicographically smallest audit. Each turn's edits end with that turn's own letter, and the
        letters determine the next state, so ties can be broken greedily, one turn at a time.
        """
        steps = []
        for symbol, next_vector_id in zip(
            symbols, self.backward(symbols, vector_id)[1:]
        ):
            steps.append(step := self._moves[next_vector_id][symbol][state])
            state = int(step.after[-1])
        while is_last and state not in (START, AFTER_ASSISTANT):
            state = _state_after_expected_role(state)
            steps.append(Path("I", str(state), self._costs.insert))
        return _concat_paths(*steps)

    def _ways(self, state: int, symbol: str) -> Iterator[Path]:
        """Yield candidate paths for one turn after up to two insertions. A third would reach the same state as the first."""
        costs, insertions = self._costs, Path("", "", 0)
        penalty = costs.truncated if symbol.isupper() else 0
        for _ in range(3):
            yield _concat_paths(insertions, Path("D", str(state), costs.delete))
            if symbol.lower() in _TRANSITIONS[state]:
                yield _concat_paths(
                    insertions,
                    Path("K", str(_TRANSITIONS[state][symbol.lower()]), penalty),
                )
            state = _state_after_expected_role(state)
            if symbol != "x":
                yield _concat_paths(
                    insertions, Path("R", str(state), costs.rerole + penalty)
                )
            insertions = _concat_paths(insertions, Path("I", str(state), costs.insert))


def _state_after_expected_role(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _path_sort_key(path: Path, next_vector: CostVector) -> tuple[int, str]:
    return path.cost + next_vector[int(path.after[-1])], path.audit


def _concat_paths(*paths: Path) -> Path:
    audit = "".join([path.audit for path in paths])
    states = "".join([path.after for path in paths])
    return Path(audit, states, sum([path.cost for path in paths]))
