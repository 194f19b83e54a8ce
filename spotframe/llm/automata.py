"""Probabilistic automata inferred from example strings by merging prefix-tree states."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterable
from dataclasses import dataclass
from math import log, sqrt

#: Log probability of a step that no example took.
UNSEEN = -14.0


@dataclass
class Automaton:
    """Per state: log probability and target of each character, and log probability of ending."""

    steps: list[dict[str, tuple[float, int]]]
    ends: list[float]

    def log_likelihood(self, text: str) -> float:
        """Log probability of the whole text; after an unseen step it goes on from the start state."""
        total, state = 0.0, 0
        for char in text:
            step, state = self.steps[state].get(char, (UNSEEN, 0))
            total += step
        return total + self.ends[state]


class _Tree:
    """Counts of a prefix tree whose states are being merged."""

    def __init__(self, examples: Iterable[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[Counter[str]] = [Counter()]
        self.ended = [0]
        for example in examples:
            state = 0
            for char in example:
                self.taken[state][char] += 1
                if char not in self.next[state]:
                    self.next[state][char] = len(self.next)
                    self.next.append({})
                    self.taken.append(Counter())
                    self.ended.append(0)
                state = self.next[state][char]
            self.ended[state] += 1

    def visits(self, state: int) -> int:
        return self.ended[state] + self.taken[state].total()

    def alike(self, a: int, b: int, slack: float) -> bool:
        """Whether all frequencies below both states agree within Hoeffding's bound."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits(a), self.visits(b)
            bound = slack * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            if any(abs(self.taken[a][c] / n - self.taken[b][c] / m) > bound for c in self.taken[a] | self.taken[b]):
                return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def fold(self, into: int, state: int) -> None:
        """Add the counts of ``state`` and all below it to ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.ended[into] += self.ended[state]
            self.taken[into] += self.taken[state]
            for char, target in self.next[state].items():
                if char in self.next[into]:
                    pairs.append((self.next[into][char], target))
                else:
                    self.next[into][char] = target


def infer_automaton(examples: Iterable[str], confidence: float = 0.05) -> Automaton:
    """Merge the states of the examples' prefix tree that are statistically compatible.

    States are visited from the root on.  Each is folded into the latest kept
    state with compatible frequencies, or kept itself.
    """
    tree = _Tree(examples)
    slack = sqrt(0.5 * log(2 / confidence))
    kept, waiting = [0], deque((0, char) for char in sorted(tree.next[0]))
    while waiting:
        parent, char = waiting.popleft()
        state = tree.next[parent][char]
        if state in kept:
            continue
        match = next((old for old in reversed(kept) if tree.alike(old, state, slack)), None)
        if match is None:
            kept.append(state)
            waiting.extend((state, c) for c in sorted(tree.next[state]))
        else:
            tree.next[parent][char] = match
            tree.fold(match, state)
            waiting.extend((old, c) for old in kept for c in sorted(tree.next[old]) if tree.next[old][c] not in kept)
            waiting = deque(dict.fromkeys(waiting))
    place = {state: i for i, state in enumerate(kept)}
    steps, ends = [], []
    for state in kept:
        visits = tree.visits(state) + 1
        steps.append({c: (log(n / visits), place[tree.next[state][c]]) for c, n in tree.taken[state].items()})
        ends.append(log((tree.ended[state] + 0.01) / visits))
    return Automaton(steps, ends)
