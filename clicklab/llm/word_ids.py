"""Token ids of words, with every distinct word encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class WordIds:
    """Looks up the ids of words and encodes those it has not met. ``encode`` maps a list
    of words to one list of ids each. It holds up to ``most`` words, then starts anew."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], most: int = 500_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, number of ids up to each word and the last)."""
        new = list(set(words).difference(self.place))
        if new and len(self.place) + len(new) > self.most and self.place:
            self._clear()
            new = list(set(words))
        if new:
            found = self.encode(new)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) for x in found]))
            self.ids = np.concatenate([self.ids, *found]).astype(np.uint32)
        at = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        counts = self.ends[at + 1] - self.ends[at]
        upto = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[np.arange(upto[-1]) + np.repeat(self.ends[at] - upto[:-1], counts)], upto
