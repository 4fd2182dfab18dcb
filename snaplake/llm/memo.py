"""A bounded memoization cache for the tokenizers."""

from collections.abc import Callable, Sequence

MAX_CACHE_ENTRIES = 690_000
MAX_KEY_LENGTH = 40


class MemoCache(dict):
    """A dict that memoizes a function, computing values on a cache miss.

    When full, it evicts the newest entries, since frequent words tend to be seen early. Long keys
    are never cached: they rarely recur and would make memory usage unbounded.
    """

    def __init__(self, func: Callable, limit: int = MAX_CACHE_ENTRIES) -> None:
        super().__init__()
        self._compute, self._limit = func, limit

    def __missing__(self, key: Sequence):
        value = self._compute(key)
        if len(key) <= MAX_KEY_LENGTH:
            if len(self) >= self._limit:
                for _ in range(self._limit // 4):
                    self.popitem()
            self[key] = value
        return value
