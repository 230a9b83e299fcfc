"""Probabilistic automata inferred from example strings by state merging."""

from __future__ import annotations

import math

END = ""
UNSEEN = 1e-4  # share of every state's probability kept for symbols it has not seen


class Automaton:
    """A deterministic automaton with a count on every transition and on stopping.

    Learning starts from the prefix tree of the examples. In breadth-first order each new
    state is merged into the first accepted one whose frequencies of stopping and of every next
    symbol, here and in all states below, agree within the Hoeffding bound at ``alpha``; a
    state that fits none is accepted itself.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        for text in examples:
            state = 0
            for symbol in text:
                self.count[state][symbol] = self.count[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                state = self.next[state][symbol]
            self.count[state][END] = self.count[state].get(END, 0) + 1
        self.slack = math.sqrt(0.5 * math.log(2 / alpha))
        accepted, waiting = [0], [(0, s) for s in sorted(self.next[0])]
        while waiting:
            parent, symbol = waiting.pop(0)
            state = self.next[parent][symbol]
            if state in accepted:
                continue
            into = next((a for a in accepted if self._alike(a, state)), None)
            if into is None:
                accepted.append(state)
                waiting += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[parent][symbol] = into
                waiting += self._fold(into, state, set(accepted))
        self.total = [sum(c.values()) for c in self.count]

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if not n or not m:
                continue
            bound = self.slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if bound < 1 and any(abs(self.count[a].get(s, 0) / n - self.count[b].get(s, 0) / m) > bound
                                 for s in self.count[a].keys() | self.count[b].keys()):
                return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[b] if s in self.next[a]]
        return True

    def _fold(self, into: int, state: int, accepted: set[int]) -> list[tuple[int, str]]:
        """Add a tree state's counts and branches to another; returns branches newly below accepted ones."""
        pairs, new = [(into, state)], []
        while pairs:
            a, b = pairs.pop()
            for symbol, n in self.count[b].items():
                self.count[a][symbol] = self.count[a].get(symbol, 0) + n
            for symbol, child in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child
                    if a in accepted:
                        new.append((a, symbol))
        return new

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the probability of ``text``, stopping included."""
        state, total = 0, 0.0
        for symbol in [*text, END]:
            seen = self.count[state].get(symbol, 0) if state is not None else 0
            total += math.log((1 - UNSEEN) * seen / self.total[state] + UNSEEN / 256 if seen else UNSEEN / 256)
            state = self.next[state].get(symbol, state) if state is not None else None
        return total
