"""A suffix automaton over several word sequences, and matching statistics against it."""

from __future__ import annotations

from collections.abc import Sequence


class SuffixAutomaton:
    """Accepts every run of words of the sequences added to it."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, moves: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state reached from ``before`` by ``word``, holding exactly one word more."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        own = self._state(dict(self.next[state]), self.link[state], self.length[before] + 1)
        self.link[state] = own
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = own
            before = self.link[before]
        return own

    def add(self, words: Sequence[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            state = self._state({}, 0, self.length[last] + 1)
            before = last
            while before >= 0 and word not in self.next[before]:
                self.next[before][word] = state
                before = self.link[before]
            if before >= 0:
                self.link[state] = self._split(before, word)
            last = state

    def matches(self, words: Sequence[bytes]) -> list[int]:
        """For each position, how many words ending there were added side by side."""
        state = length = 0
        out = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            out.append(length)
        return out
