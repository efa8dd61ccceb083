"""Suffix automaton over word sequences, for matching statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Recognises every run of words of its passages; built in linear time.

    ``owner`` of a state is the document whose passage ends there.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[int]]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.owner = [-1], [0], [0]
        for owner, words in passages:
            last = 0
            for word in words:
                last = self._extend(last, word, owner)

    def _state(self, length: int, link: int, step: dict[int, int], owner: int) -> int:
        self.next.append(step)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(owner)
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state for the words up to ``before`` plus ``word``, apart from longer ones."""
        there = self.next[before][word]
        if self.length[there] == self.length[before] + 1:
            return there
        part = self._state(self.length[before] + 1, self.link[there], dict(self.next[there]), self.owner[there])
        self.link[there] = part
        while before >= 0 and self.next[before].get(word) == there:
            self.next[before][word] = part
            before = self.link[before]
        return part

    def _extend(self, last: int, word: int, owner: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {}, owner)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: Sequence[int], least: int) -> list[tuple[int, int]]:
        """Positions at which a match of ``least`` words ends, with the owner of those words.

        ``length`` is the matching statistic: the longest run ending here that a passage holds.
        """
        state, length, found = 0, 0, []
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length >= least:
                while self.length[self.link[state]] >= least:
                    state = self.link[state]
                    length = self.length[state]
                found.append((at, self.owner[state]))
        return found
