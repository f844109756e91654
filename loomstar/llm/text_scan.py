"""Vectorised scanning of many texts at once: words, lines and their hashes.

Texts are joined into one byte buffer, and words and lines are found with numpy
instead of a Python loop over characters. Words are runs of bytes other than the
six ASCII white-space characters, so multi-byte characters are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

TEXT_ROWS, SHORT_ROWS = 500, 10_000  # rows that Spark hands to Python at a time: whole texts, and short rows
BLOCK_BYTES = 500_000  # texts scanned together; one longer text forms its own block
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def hand_over(rows: DataFrame, at_a_time: int = TEXT_ROWS) -> DataFrame:
    """``rows``, after setting how many of them Python gets at a time: ten thousand long texts may not fit a worker.

    This is a setting of the session, so it also holds for what runs later, until it is set again.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", at_a_time)
    return rows


def as_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; NULL counts as empty."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def blocks(texts: Sequence[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as bytes in blocks of about ``limit`` bytes, with the position of the first."""
    first, held, size = 0, [], 0
    for position, text in enumerate(texts):
        data = as_bytes(text)
        if held and size + len(data) > limit:
            yield first, held
            first, held, size = position, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    out = values.astype(np.uint64)
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2**64."""
    out = np.full(size, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Scan:
    """The words of a block of texts.

    ``data`` holds the texts, each followed by a newline; text ``i`` takes the bytes
    from ``bounds[i]`` to ``bounds[i + 1] - 1``. ``starts`` and ``ends`` are the words'
    byte positions, and the words of text ``i`` are those from ``words[i]`` to ``words[i + 1]``.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
        space = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        change = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
        self.space, self.starts, self.ends = space, change[0::2], change[1::2]
        self.words = np.searchsorted(self.starts, self.bounds)
        self._sums: np.ndarray | None = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes; equal spans have equal hashes."""
        if self._sums is None:
            terms = self.data.astype(np.uint64)
            terms += np.uint64(1)
            terms *= _powers(_BASE, len(terms))
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        return mix((self._sums[ends] - self._sums[starts]) * _powers(_INVERSE, len(self.data) + 1)[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every newline-separated line; each text has at least one."""
        ends = np.flatnonzero(self.data == 10)
        return np.concatenate([[0], ends[:-1] + 1]), ends


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words of one text, given the words' hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : k + count]
    return mix(out)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting, which is faster here than hashing them."""
    out = np.sort(values)
    return out[np.concatenate([[True], out[1:] != out[:-1]])] if len(out) else out


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, where each first occurs, and the place of every value among them."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(values)]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], order[new], place


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of one text; a text of fewer words has one, its whole sequence."""
    return sorted_distinct(windows(words, min(size, len(words)))) if len(words) else np.zeros(0, np.uint64)
