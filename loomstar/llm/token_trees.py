"""Byte-level BPE encoding and decoding as a reduction over a tree of text parts.

The encoding of a text's part is a monoid element: an open left edge, the settled
tokens between, and an open right edge. Between a visible character and the white
space after it every split pattern of this kind ends a match, whatever stands around,
so tokens beyond such a point can never change. Joining two neighbours encodes the
window from the last such point of the left part to the first one of the right part;
while a part has none, the window keeps growing.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import PandasUDFType

# How texts are split before merging: English contractions, then runs of letters,
# numbers and other characters, each with one leading space, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ITERATOR = PandasUDFType.SCALAR_ITER
LEAF = 4096  # characters encoded at once

_SETTLED = re.compile(r"(?<=[!-~])[ \n]")  # white space after a visible ASCII character


def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@dataclass
class Part:
    """The encoding of part of a text; without a settled point all of it is in ``left``."""

    left: str
    ids: list[int] | None = None
    right: str = ""


def leaf(encoding: tiktoken.Encoding, text: str) -> Part:
    first = _SETTLED.search(text)
    if not first:
        return Part(text)
    start = end = first.start()
    tail = max(text.rfind(" "), text.rfind("\n"))
    while tail > start and not _SETTLED.match(text, tail):
        tail = max(text.rfind(" ", 0, tail), text.rfind("\n", 0, tail))
    end = max(start, tail)
    return Part(text[:start], encoding.encode_ordinary(text[start:end]), text[end:])


def join(encoding: tiktoken.Encoding, a: Part, b: Part) -> Part:
    if a.ids is None and b.ids is None:
        grown = a.left + b.left
        found = _SETTLED.search(grown, max(0, len(a.left) - 1))
        return Part(grown) if not found else Part(grown[: found.start()], [], grown[found.start() :])
    if a.ids is None:
        return Part(a.left + b.left, b.ids, b.right)
    if b.ids is None:
        return Part(a.left, a.ids, a.right + b.left)
    a.ids += encoding.encode_ordinary(a.right + b.left)
    a.ids += b.ids
    return Part(a.left, a.ids, b.right)


def encode(encoding: tiktoken.Encoding, text: str, leaf_size: int = LEAF) -> list[int]:
    """Token ids of a text, equal to encoding it in one piece."""

    def reduce(start: int, end: int) -> Part:
        if end - start <= leaf_size:
            return leaf(encoding, text[start:end])
        middle = (start + end) // 2
        return join(encoding, reduce(start, middle), reduce(middle, end))

    whole = reduce(0, len(text))
    if whole.ids is None:
        return encoding.encode_ordinary(whole.left)
    return encoding.encode_ordinary(whole.left) + whole.ids + encoding.encode_ordinary(whole.right)


def decode(encoding: tiktoken.Encoding, ids: list[int], leaf_size: int = LEAF) -> bytes:
    """The bytes of the tokens: those of the first half, then those of the second."""
    if len(ids) <= leaf_size:
        return encoding.decode_bytes(ids)
    middle = len(ids) // 2
    return decode(encoding, ids[:middle], leaf_size) + decode(encoding, ids[middle:], leaf_size)


def round_trip_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text, decode it again and return digests of both.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by spaces) and ``decoded_sha256`` (of the decoded bytes). A NULL text counts
    as empty. Ids and texts stay on the executors, and no row depends on another.
    ``ranks_path`` must be readable on every executor.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_path)
        decimals = [str(i) for i in range(encoding.n_vocab)]
        for texts in batches:
            rows = []
            for text in texts:
                ids = encode(encoding, text or "")
                digest = hashlib.sha256(" ".join([decimals[i] for i in ids]).encode()).hexdigest()
                rows.append((len(ids), digest, hashlib.sha256(decode(encoding, ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    trip = F.pandas_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string", ITERATOR)
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), trip(F.col("text").cast("string")).alias("x"))
    return found.select("doc_id", "x.*")


def encoded_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the token ids (``ids``) of every whole text; a NULL text has none."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks_path)
        for texts in batches:
            yield pd.Series([encode(encoding, text or "") for text in texts])

    ids = F.pandas_udf(run, "array<int>", ITERATOR)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), ids(F.col("text").cast("string")).alias("ids"))
