"""Pairs of words one edit apart, from a minimised acceptor composed with a one-edit transducer and itself."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence


class Acceptor:
    """States that accept sets of words; equal sets share one state, and state 0 accepts only the empty word.

    The composed machine reads two words at once. While both follow the same
    letters it is in a pair of states without an edit; after the edit only
    equal letters lead on. Since equal ends of words are one state, what a
    pair of states accepts is found once and used for all beginnings.
    """

    def __init__(self):
        self._edges: list[dict[str, int]] = [{}]
        self._numbers: dict[tuple, int] = {(): 0}
        self._both: dict[tuple[int, int], list[str]] = {}
        self._replaced: dict[int, list[tuple[str, str]]] = {}
        self._removed: dict[tuple[int, int], list[tuple[str, str]]] = {}

    def state(self, words: Sequence[str]) -> int:
        """The state for distinct ``words`` of one length, sorted; there is at least one."""
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * len(words[0]) + 1000))
        return self._state(words, 0, len(words), 0)

    def _state(self, words: Sequence[str], first: int, last: int, depth: int) -> int:
        if depth == len(words[first]):
            return 0
        edges = {}
        while first < last:
            letter, end = words[first][depth], first + 1
            while end < last and words[end][depth] == letter:
                end += 1
            edges[letter] = self._state(words, first, end, depth + 1)
            first = end
        signature = tuple(edges.items())
        if signature not in self._numbers:
            self._numbers[signature] = len(self._edges)
            self._edges.append(edges)
        return self._numbers[signature]

    def both(self, one: int, other: int) -> list[str]:
        """Words that both states accept."""
        if not one or not other:
            return [""] if one == other else []
        pair = (one, other) if one <= other else (other, one)
        if pair not in self._both:
            there = self._edges[other]
            self._both[pair] = [letter + word for letter, next_one in self._edges[one].items() if letter in there
                                for word in self.both(next_one, there[letter])]
        return self._both[pair]

    def replaced(self, state: int) -> list[tuple[str, str]]:
        """Pairs of accepted words that differ in one letter, each once."""
        if state not in self._replaced:
            edges = list(self._edges[state].items())
            found = [(letter + a, letter + b) for letter, to in edges for a, b in self.replaced(to)]
            for i, (letter, to) in enumerate(edges):
                found += [(letter + word, other + word) for other, next_to in edges[:i] for word in self.both(to, next_to)]
            self._replaced[state] = found
        return self._replaced[state]

    def removed(self, long: int, short: int) -> list[tuple[str, str]]:
        """Pairs of a word of ``long`` and one of ``short`` that lacks one of its letters, each once.

        Of equal letters in a row the last one counts as removed, so the two
        words differ in the letter that follows what they share.
        """
        if (long, short) not in self._removed:
            there, found = self._edges[short], []
            for letter, to in self._edges[long].items():
                if letter in there:
                    found += [(letter + a, letter + b) for a, b in self.removed(to, there[letter])]
                found += [(letter + word, word) for word in self.both(to, short) if not word.startswith(letter)]
            self._removed[long, short] = found
        return self._removed[long, short]


def near_pairs(long: Sequence[str], short: Sequence[str]) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart: two words of ``long``, or one of ``long`` and one of ``short``.

    All words of ``long`` have one length, those of ``short`` one letter
    less; both are sorted and without repeats.
    """
    acceptor = Acceptor()
    if long:
        whole = acceptor.state(long)
        yield from acceptor.replaced(whole)
        if short:
            yield from acceptor.removed(whole, acceptor.state(short))
