"""Packing token streams into fixed windows, in order, with cuts chosen by dynamic programming.

Documents of a partition follow each other as one stream. Windows may be cut after a
document, after a sentence or, within long sentences, after a word. The cheapest cuts
minimise padding plus a penalty for every text that a cut interrupts. The cost of
ending a window at a point depends on the best earlier point at most one window back,
which a monotone queue yields in constant time.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomstar.llm.text_scan import Scan, blocks, distinct

WINDOW = 2048
END_OF_DOCUMENT = 1  # the id that closes every document
SENTENCE_CUT, WORD_CUT, INNER_CUT = 4, 12, 24  # penalties, in tokens of padding
LONG_SENTENCE = 32  # tokens after which a cut after a word is allowed
KNOWN_WORDS = 400_000  # encoded words that a task remembers


WORD_END = b"\xff"  # never part of UTF-8 text


def _letters_encoding(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    """The merges of a byte-level vocabulary whose word-final tokens end in ``</w>``.

    In such a vocabulary every byte is written as one character: printable Latin-1 bytes
    as themselves, the others as the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    as_byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ranks = {WORD_END: len(vocabulary) + 1000}
    for token, rank in vocabulary.items():
        stem = token.removesuffix("</w>")
        if all(c in as_byte for c in stem) and not token.startswith("<|"):
            ranks[bytes(as_byte[c] for c in stem) + (WORD_END if stem != token else b"")] = rank
    return tiktoken.Encoding("letters", pat_str=r"[^ ]+", mergeable_ranks=ranks, special_tokens={})


class WordTokens:
    """Token ids of words, each distinct word being encoded once.

    The vocabulary drops white space and never merges across it, nor from an ASCII
    letter to punctuation other than an apostrophe, so such pieces encode on their own.
    Words of letters alone, nearly all of them, are merged by tiktoken, which is several
    times as fast: the end of a word becomes one more byte, first to merge with the last.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = _letters_encoding(self.tokenizer.get_vocab(with_added_tokens=False))._encode_single_piece
        self._forget()

    def _encode(self, word: str) -> list[int]:
        plain = word if word.isascii() else unicodedata.normalize("NFC", word).lower()
        if plain.isalpha() and "\u03a3" not in word:  # the capital sigma lowers by its place in the word
            return self.merge(plain.encode() + WORD_END)
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, scan: Scan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the block in order, the number of ids per piece and the pieces' start bytes."""
        data, letter = scan.data, (scan.data >= 97) & (scan.data <= 122)
        mark = ((data >= 33) & (data <= 47) & (data != 39)) | ((data >= 58) & (data <= 64))
        mark |= ((data >= 91) & (data <= 96)) | ((data >= 123) & (data <= 126))
        inner = np.concatenate([[False], letter[:-1] & mark[1:]])
        first, last = inner.copy(), inner.copy()
        first[scan.starts], last[scan.ends] = True, True
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        words, at, each = distinct(scan.hashes(starts, ends))
        place = self._places(words, data, starts[at], ends[at])
        count = self.count[place][each]
        stop = np.cumsum(count)
        take = np.arange(stop[-1] if len(stop) else 0) + np.repeat(self.first[place][each] - (stop - count), count)
        return self.ids[take], count, starts

    def _places(self, words: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of each distinct word are kept; unknown words are encoded first."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.known, words)
        new = np.ones(len(words), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != words[inside]
        if new.any():
            texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[new], ends[new])]
            found = [self._encode(text) for text in texts]
            count = np.array([len(x) for x in found])
            first = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
            hashes = np.concatenate([self.known, words[new]])
            order = np.argsort(hashes)
            self.known = hashes[order]
            self.first = np.concatenate([self.first, first])[order]
            self.count = np.concatenate([self.count, count])[order]
        return np.searchsorted(self.known, words)


def cut_points(counts: np.ndarray, sentence_end: np.ndarray, document_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a window may end, and their penalties, given the pieces of a stream."""
    stops = np.cumsum(counts)
    penalty = np.where(document_end, 0, np.where(sentence_end, SENTENCE_CUT, WORD_CUT))
    good = document_end | sentence_end
    last_good = np.maximum.accumulate(np.where(good, stops, 0))
    since = stops - np.concatenate([[0], last_good[:-1]]) if len(stops) else stops
    step = since // LONG_SENTENCE
    crossed = np.concatenate([[0], step[:-1]]) if len(stops) else step
    chosen = good | (step > np.where(np.concatenate([[True], good[:-1]]) if len(stops) else good, 0, crossed))
    points, penalty = stops[chosen], penalty[chosen]
    gaps = np.diff(np.concatenate([[0], points]))
    wide = np.flatnonzero(gaps > WINDOW // 4)
    extra = [np.arange(points[k] - gaps[k] + WINDOW // 4, points[k], WINDOW // 4) for k in wide]
    if extra:
        inner = np.concatenate(extra)
        points, penalty = np.concatenate([points, inner]), np.concatenate([penalty, np.full(len(inner), INNER_CUT)])
        order = np.argsort(points, kind="stable")
        points, penalty = points[order], penalty[order]
    return points, penalty


def best_cuts(points: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """The window ends that minimise padding plus penalties; ``points`` rise and the last one is an end.

    No two neighbouring points, nor 0 and the first one, may lie more than a window apart.
    """
    queue: deque[tuple[int, int, int]] = deque([(0, 0, -1)])  # cost so far + position, position, index
    back = []
    for k, (point, penalty) in enumerate(zip(points.tolist(), penalties.tolist())):
        while queue[0][1] < point - window:
            queue.popleft()
        base, _, index = queue[0]
        back.append(index)
        value = base + window + penalty
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, point, k))
    ends, k = [], len(back) - 1
    while k >= 0:
        ends.append(int(points[k]))
        k = back[k]
    return ends[::-1]


def packed_documents(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Pack the whole texts, each followed by an end token, into windows of at most 2048 tokens.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens`` (of its document), ``sequence_id`` and ``offset`` (its place in the
    window, without gaps). A NULL or empty text is its end token alone; repeated rows
    are packed once each.

    Every partition is packed on its own, in the order of its rows, and nothing is
    shuffled. The last window of a block of texts is left open for the next block, so
    only one window per partition may stay short. ``vocabulary_path`` must be readable
    on every executor.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTokens(vocabulary_path)
        packer = Packer(TaskContext.get().partitionId() << 36)
        for frame in frames:
            for first, texts in blocks(frame["text"].tolist()):
                yield packer.add(words, frame["doc_id"].to_numpy()[first : first + len(texts)], texts)
        yield packer.close()

    docs = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))  # pandas rounds long with NULLs
    schema = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.mapInPandas(run, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


class Packer:
    """The open end of one partition's stream."""

    def __init__(self, first_sequence: int):
        self.sequence = first_sequence
        self.ids = np.zeros(0, np.uint32)
        self.doc_ids: list = []
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)  # the documents, from the open end
        self.points, self.penalties = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, words: WordTokens, doc_ids: np.ndarray, texts: list[bytes]) -> pd.DataFrame:
        scan = Scan([t.lower() for t in texts])
        ids, counts, starts = words.encode(scan)
        last = np.searchsorted(starts, scan.bounds[1:])  # pieces before each document's end
        tokens = np.concatenate([[0], np.cumsum(counts)])
        ids = np.insert(ids, tokens[last], np.uint32(END_OF_DOCUMENT))
        following = np.append(starts, len(scan.data))[1:]
        before = scan.data[np.maximum(following - 2, 0)]
        stop = np.isin(before, np.frombuffer(b".!?\n", np.uint8))  # the byte before the next piece's white space
        document_end = np.insert(np.zeros(len(counts), bool), last, True)
        points, penalties = cut_points(np.insert(counts, last, 1), np.insert(stop, last, False), document_end)
        sizes = np.diff(np.concatenate([[0], tokens[last]])) + 1
        shift = len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        self.doc_ids += doc_ids.tolist()
        self.starts = np.concatenate([self.starts, shift + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.points = np.concatenate([self.points, shift + points])
        self.penalties = np.concatenate([self.penalties, penalties])
        return self._cut(best_cuts(self.points, self.penalties)[:-1])

    def close(self) -> pd.DataFrame:
        return self._cut([len(self.ids)] if len(self.ids) else [])

    def _cut(self, ends: list[int]) -> pd.DataFrame:
        """The pieces of the windows that end at ``ends``; what follows them stays open."""
        rows, done, doc = [], 0, 0
        for end in ends:
            at = done
            while at < end:
                while self.starts[doc] + self.sizes[doc] <= at:
                    doc += 1
                stop = min(end, int(self.starts[doc] + self.sizes[doc]))
                crc = zlib.crc32(self.ids[at:stop].astype("<u4").tobytes())
                start = at - int(self.starts[doc])
                size = int(self.sizes[doc])
                rows.append((self.doc_ids[doc], start, stop - at, crc, size, self.sequence, at - done))
                at = stop
            self.sequence += 1
            done = end
        gone = int(np.searchsorted(self.starts + self.sizes, done, side="right"))
        self.ids, self.doc_ids = self.ids[done:], self.doc_ids[gone:]
        self.starts, self.sizes = self.starts[gone:] - done, self.sizes[gone:]
        later = self.points > done
        self.points, self.penalties = self.points[later] - done, self.penalties[later]
        columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pd.DataFrame(rows, columns=columns)
