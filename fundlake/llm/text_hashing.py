"""Vectorised tokenising and hashing of UTF-8 texts inside a Spark task.

Texts are joined into one byte buffer and every step runs on whole arrays, so
the cost is a few passes over the bytes instead of a Python loop per word.
Token hashes come from prefix sums of a polynomial modulo 2**64, which give
the hash of any byte range in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)
# Bytes handled at once: arrays of eight bytes per text byte stay near 50 MB.
CHUNK_BYTES = 1 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into runs of at most ``limit`` bytes (a longer text stands alone).

    Yields the position of a run's first text and the run as UTF-8; null is
    an empty text.
    """
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if run and size + len(data) > limit:
            yield first, run
            first, run, size = i, [], 0
        run.append(data)
        size += len(data)
    if run:
        yield first, run


def _powers(base: int, n: int) -> np.ndarray:
    """base**i for i < n, modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class ByteRanges:
    """Tokens of a run of texts.

    ``classes`` maps each byte to 0 (separator) or a class number; a token is
    a longest run of bytes of one class. ``start``, ``end`` and ``doc`` hold
    each token's byte range and the index of its text.
    """

    def __init__(self, texts: list[bytes], classes: np.ndarray, lower: bool = True):
        self.n_docs = len(texts)
        # A leading and a trailing line break keep tokens inside their text.
        self.raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
        self.bytes = LOWER[self.raw] if lower else self.raw
        kind = classes[self.raw]
        edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        starts, ends = edges[:-1], edges[1:]
        token = kind[starts] > 0
        self.start, self.end = starts[token], ends[token]
        self.kind = kind[self.start]
        first_byte = np.cumsum([1] + [len(t) + 1 for t in texts[:-1]])
        self.doc = np.searchsorted(first_byte, self.start, side="right") - 1
        self._prefix: np.ndarray | None = None

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A mixed 64-bit hash of each byte range."""
        if self._prefix is None:
            n = len(self.bytes)
            terms = _BYTE_VALUES[self.bytes] * _powers(BASE, n)
            self._shift = _powers(INVERSE, n)
            self._prefix = np.concatenate(([np.uint64(0)], np.cumsum(terms, dtype=np.uint64)))
        return mix((self._prefix[end] - self._prefix[start]) * self._shift[start])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each token satisfy ``mask``."""
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return total[self.end] - total[self.start]


def word_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` lower-cased words of each text.

    Returns the text index and the hash of every distinct shingle, sorted by
    both. A text with fewer words has its whole word sequence as its only
    shingle; one without words has none.
    """
    words = ByteRanges(texts, (~SPACES).astype(np.uint8))
    n = len(words.doc)
    if n == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    word = words.hashes(words.start, words.end)
    acc, whole = mix(word), np.ones(n, dtype=bool)
    for step in range(1, width):
        left = max(n - step, 0)
        inside = np.zeros(n, dtype=bool)
        inside[:left] = words.doc[n - left :] == words.doc[:left]
        following = np.zeros(n, dtype=np.uint64)
        following[:left] = word[n - left :]
        acc = np.where(inside, mix(acc * np.uint64(31) + following), acc)
        whole = inside
    first = np.concatenate(([True], words.doc[1:] != words.doc[:-1]))
    # A text's first word starts its only shingle when no full one fits.
    take = whole | first
    doc, acc = words.doc[take], acc[take]
    order = np.lexsort((acc, doc))
    doc, acc = doc[order], acc[order]
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (acc[1:] != acc[:-1])))
    return doc[new], acc[new]
