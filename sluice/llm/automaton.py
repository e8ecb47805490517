"""Probabilistic automata inferred from example strings by merging prefix-tree states."""

from __future__ import annotations

import math
from collections.abc import Iterable

END = ""
UNSEEN = math.log(1e-5)  # for a symbol or an end that never followed in the examples

# The kinds of character a format is made of; any other character stands for itself.
CLASSES = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"),
                         **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"), **dict.fromkeys("ABCDEF", "A"),
                         **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G")})


class State:
    """How often examples went on from here with each symbol, END included, and where they went."""

    __slots__ = ("counts", "next")

    def __init__(self):
        self.counts: dict[str, int] = {}
        self.next: dict[str, State] = {}

    def visits(self) -> int:
        return sum(self.counts.values())


def prefix_tree(examples: Iterable[str]) -> State:
    root = State()
    for example in examples:
        state = root
        for symbol in example.translate(CLASSES):
            state.counts[symbol] = state.counts.get(symbol, 0) + 1
            state = state.next.setdefault(symbol, State())
        state.counts[END] = state.counts.get(END, 0) + 1
    return root


def compatible(kept: State, other: State, risk: float) -> bool:
    """Whether the futures of two states differ by no more than chance, by Hoeffding's bound."""
    width = math.sqrt(0.5 * math.log(2 / risk))
    waiting = [(kept, other)]
    while waiting:
        a, b = waiting.pop()
        seen, more = a.visits(), b.visits()
        allowed = width * (1 / math.sqrt(seen) + 1 / math.sqrt(more))
        if any(abs(a.counts.get(s, 0) / seen - b.counts.get(s, 0) / more) > allowed
               for s in a.counts.keys() | b.counts.keys()):
            return False
        waiting += [(a.next[s], b.next[s]) for s in b.next if s in a.next]
    return True


def absorb(kept: State, tree: State) -> None:
    """Add the counts of a subtree to the automaton that starts at ``kept``."""
    waiting = [(kept, tree)]
    while waiting:
        a, b = waiting.pop()
        for symbol, count in b.counts.items():
            a.counts[symbol] = a.counts.get(symbol, 0) + count
        for symbol, child in b.next.items():
            if symbol in a.next:
                waiting.append((a.next[symbol], child))
            else:
                a.next[symbol] = child


class Automaton:
    """The inferred automaton, as log probabilities per state."""

    def __init__(self, examples: Iterable[str], risk: float = 0.5):
        kept = [prefix_tree(sorted(examples))]
        known = {id(kept[0])}
        while fringe := next(((s, symbol, child) for s in kept for symbol, child in s.next.items()
                              if id(child) not in known), None):
            parent, symbol, child = fringe
            match = next((state for state in kept if compatible(state, child, risk)), None)
            if match is None:
                kept.append(child)
                known.add(id(child))
            else:
                parent.next[symbol] = match
                absorb(match, child)
        number = {id(state): i for i, state in enumerate(kept)}
        self.states = [{symbol: (math.log(count / state.visits()), number[id(state.next[symbol])] if symbol else 0)
                        for symbol, count in state.counts.items()} for state in kept]

    def log_probability(self, text: str) -> float:
        """How likely the automaton writes this text's format; unseen steps cost UNSEEN and stay in place."""
        state, total = 0, 0.0
        for symbol in [*text.translate(CLASSES), END]:
            step, state = self.states[state].get(symbol, (UNSEEN, state))
            total += step
        return total
