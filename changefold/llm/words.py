"""Remembering what was worked out for a word."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any


class Remembered(dict):
    """Results of ``work`` by word.  The words in use stay: when ``most`` are
    reached, those not asked for since the last time are forgotten."""

    def __init__(self, work: Callable[[Any], Any], most: int = 400_000):
        super().__init__()
        self.work, self.most, self.older = work, most, {}

    def __missing__(self, word: Any) -> Any:
        found = self.older.get(word)
        if found is None:
            found = self.work(word)
        self._make_room()
        self[word] = found
        return found

    def _make_room(self) -> None:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()

    def learn(self, words: Iterable[Any], work_on_all: Callable[[list], Iterable[Any]]) -> None:
        """Work out many words at once, where that costs less than one by one."""
        new = [w for w in words if w not in self and w not in self.older]
        self._make_room()
        self.update(zip(new, work_on_all(new)))
