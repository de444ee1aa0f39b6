"""A bounded cache from words to their encoded ids, kept by each Python worker."""

from __future__ import annotations

from collections.abc import Callable, Hashable


class WordCache(dict):
    """Looks up a word's ids, as bytes, and encodes it when it isn't known.

    Words recur so often that a task encodes each once and then joins stored ids. When
    the cache is full its entries become the old generation, and those used again are
    taken over; the older ones go.
    """

    def __init__(self, encode: Callable[[Hashable], bytes], size: int = 400_000):
        super().__init__()
        self.encode, self.size, self.old = encode, size, {}

    def __missing__(self, word: Hashable) -> bytes:
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        found = self.old.get(word)
        self[word] = found = self.encode(word) if found is None else found
        return found
