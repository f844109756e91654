"""Near-duplicate documents by a multi-index Hamming join of minhash signatures.

Every document gets a signature of two bytes per hash function. Two documents whose
shingle sets have similarity s agree in each pair of bytes with probability of at least s,
so almost all pairs worth linking differ in at most ``max_errors`` of them. Signatures are
cut into chunks, and the allowed errors are shared out among the chunks: by the
pigeonhole principle any pair within ``max_errors`` agrees in some chunk up to that
chunk's own allowance. An allowance of one is enumerated by leaving out each hash
function of the chunk in turn. Such a key holds 48 bits or more, so unrelated documents
hardly ever share one, however many there are. Those that do are compared by signature, and
the resulting groups are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.llm.grouping import complete_runs, connected_components, in_tiles, spanning_links, stored
from loomstar.llm.text_scan import SHORT_ROWS, Scan, blocks, hand_over, mix, shingles

HASHES = 64  # hash functions
CHUNK = 4  # hash functions in a chunk
MISS = 1e-4  # accepted chance that a pair exactly at the similarity exceeds the allowed errors
TILE_DOCUMENTS = 4096  # signatures compared in one task
TILE_SHINGLES = 2_000_000  # shingles confirmed in one task

_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS = (mix(np.arange(1001, 1001 + HASHES, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


@dataclass(frozen=True)
class Matching:
    """What counts as a near duplicate: shingles of ``words`` words, and a similarity in percent."""

    words: int = 5
    percent: int = 80

    @property
    def max_errors(self) -> int:
        """Hash functions that may differ: exceeded with a chance of at most MISS at the similarity itself."""
        p, beyond, errors = 1 - self.percent / 100, 1.0, -1
        while beyond > MISS:
            errors += 1
            beyond -= comb(HASHES, errors) * p**errors * (1 - p) ** (HASHES - errors)
        return errors


def signature(found: np.ndarray) -> bytes:
    """A digest of the smallest hashed shingle per hash function: all first bytes, then all second ones."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    values = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 16_384):
        hashed = (values[at : at + 16_384, None] ^ _SEEDS) * _FACTORS
        low = np.minimum(low, hashed.min(axis=0))
    digests = mix(low) >> np.uint64(48)
    return np.concatenate([digests >> np.uint64(8), digests & np.uint64(255)]).astype(np.uint8).tobytes()


def chunk_keys(signatures: np.ndarray, max_errors: int) -> np.ndarray:
    """Keys (rows: documents) of which any two signatures within ``max_errors`` share at least one.

    Chunk i tolerates e_i errors with sum(e_i + 1) > max_errors. Chunks that tolerate
    one error have a key for every left-out byte, the others one key for the whole chunk.
    """
    chunks = HASHES // CHUNK
    spare = max_errors + 1 - chunks
    if not 0 <= spare <= chunks:
        raise ValueError(f"{max_errors} errors cannot be shared out among {chunks} chunks with at most one each")
    keys = []
    for i in range(chunks):
        part = mix(signatures[:, i * CHUNK : (i + 1) * CHUNK].astype(np.uint64) + np.uint64(1))
        for gone in range(CHUNK) if i < spare else [None]:
            key = np.full(len(part), 1 + i * (CHUNK + 1) + (0 if gone is None else gone + 1), np.uint64)
            for k in range(CHUNK):
                key = mix(key + (part[:, k] if k != gone else np.uint64(0)))
            keys.append(key.astype(np.int64))
    return np.stack(keys, axis=1)


def _signed(matching: Matching):
    def run(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for _, texts in blocks(batch.tolist()):
            scan = Scan([t.lower() for t in texts])
            words = scan.word_hashes()
            for i in range(len(texts)):
                found = shingles(words[scan.words[i] : scan.words[i + 1]], matching.words)
                digest = np.array([found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)])
                rows.append((len(found), digest.tobytes(), signature(found) if len(found) else b""))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature"])

    return F.pandas_udf(run, "n_shingles long, set_key binary, signature binary")


def _keyed(max_errors: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 4096):
                part = frame.iloc[at : at + 4096]
                both = np.frombuffer(b"".join(part["signature"]), np.uint8).reshape(-1, 2, HASHES)
                keys = chunk_keys(both[:, 0].astype(np.uint16) << 8 | both[:, 1], max_errors)
                each = np.repeat(np.arange(len(part)), keys.shape[1])
                yield pd.DataFrame(
                    {
                        "key": keys.ravel(),
                        "doc_id": part["doc_id"].to_numpy()[each],
                        "signature": np.array([x[:HASHES] for x in part["signature"]], object)[each],
                    }
                )

    return run


TILE = ["tile_a", "tile_b"]


def _near_signatures(max_errors: int):
    """Links among the documents of each tile whose signatures differ in at most ``max_errors`` (first) bytes."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, bounds in complete_runs(frames, ["key", *TILE]):
            ids, links = frame["doc_id"].to_numpy(), []
            for k in np.flatnonzero(np.diff(bounds) > 1):
                run_ = slice(bounds[k], bounds[k + 1])
                marks = np.frombuffer(b"".join(frame["signature"].iloc[run_]), np.uint8).reshape(-1, HASHES)
                crossing = frame["tile_a"].iloc[bounds[k]] != frame["tile_b"].iloc[bounds[k]]
                found = spanning_links(
                    len(marks),
                    frame["part"].to_numpy()[run_] if crossing else None,
                    lambda i, others, marks=marks: (marks[others] != marks[i]).sum(axis=1) <= max_errors,
                )
                links += [(ids[run_][a], ids[run_][b]) for a, b in found]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _near_sets(matching: Matching):
    """Links among the documents of each tile whose full shingle sets reach the similarity."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, bounds in complete_runs(frames, ["group_id", *TILE]):
            ids, links = frame["doc_id"].to_numpy(), []
            for k in np.flatnonzero(np.diff(bounds) > 1):
                run_ = slice(bounds[k], bounds[k + 1])
                sets = []
                for _, texts in blocks(frame["text"].iloc[run_].tolist()):
                    scan = Scan([t.lower() for t in texts])
                    words = scan.word_hashes()
                    sets += [
                        shingles(words[scan.words[i] : scan.words[i + 1]], matching.words) for i in range(len(texts))
                    ]
                crossing = frame["tile_a"].iloc[bounds[k]] != frame["tile_b"].iloc[bounds[k]]
                sides = frame["part"].to_numpy()[run_] if crossing else None
                found = spanning_links(len(sets), sides, _similar(sets, matching.percent))
                links += [(ids[run_][a], ids[run_][b]) for a, b in found]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _similar(sets: list[np.ndarray], percent: int):
    sizes = np.array([len(s) for s in sets])

    def near(item: int, others: np.ndarray) -> np.ndarray:
        """100 * |intersection| >= percent * |union|, exactly."""
        own, out = sets[item], np.zeros(len(others), bool)
        small, large = np.minimum(sizes[others], len(own)), np.maximum(sizes[others], len(own))
        for k in np.flatnonzero(100 * small >= percent * large):
            other = sets[others[k]]
            at = np.searchsorted(own, other)
            at[at == len(own)] = 0
            common = int((own[at] == other).sum())
            out[k] = 100 * common >= percent * (len(own) + len(other) - common)
        return out

    return near


def near_duplicates(documents: DataFrame, matching: Matching = Matching()) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) that chains of near duplicates connect.

    Returns per row ``doc_id``, ``n_shingles`` (size of its set of lower-cased word
    shingles), ``component_id`` (the smallest ``doc_id`` reachable, itself included)
    and ``kept`` (it is that smallest id). Texts that are NULL or hold no word have an
    empty set and link with nothing; a text of fewer words than a shingle has one
    shingle, all of it. Rows that repeat a ``doc_id`` are separate rows with one
    component. Rows without a ``doc_id`` stand alone and are kept.

    Equal sets are first folded into one representative each, so a large group of
    copies costs one row; groups too large for one task are compared in tiles.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = hand_over(docs).select("doc_id", _signed(matching)("text").alias("x")).select("doc_id", "x.*")
    signed = stored(signed, "signatures")

    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key", "signature")
    classes = stored(classes.agg(F.min("doc_id").alias("doc_id")), "distinct_sets")
    keyed = hand_over(classes, SHORT_ROWS).select("doc_id", "signature").mapInPandas(
        _keyed(matching.max_errors), "key long, doc_id long, signature binary"
    )
    tiles = in_tiles(keyed.withColumn("one", F.lit(1)), ["key"], "doc_id", "one", TILE_DOCUMENTS).drop("one")
    close = tiles.repartition("key", *TILE).sortWithinPartitions("key", *TILE)
    close = close.mapInPandas(_near_signatures(matching.max_errors), "a long, b long")
    candidates = connected_components(close).withColumnRenamed("component_id", "group_id")

    weighed = candidates.withColumnRenamed("id", "doc_id").join(signed.select("doc_id", "n_shingles"), "doc_id")
    weighed = weighed.groupBy("doc_id", "group_id").agg(F.max("n_shingles").alias("n_shingles"))
    sized = in_tiles(weighed, ["group_id"], "doc_id", "n_shingles", TILE_SHINGLES).drop("n_shingles")
    texts = docs.join(sized, "doc_id").repartition("group_id", *TILE).sortWithinPartitions("group_id", *TILE)
    links = hand_over(texts).mapInPandas(_near_sets(matching), "a long, b long")
    components = connected_components(links).withColumnRenamed("id", "class_id")

    members = classes.select("set_key", F.col("doc_id").alias("class_id")).join(components, "class_id", "left")
    members = members.select("set_key", F.coalesce("component_id", "class_id").alias("component_id"))
    found = signed.drop("signature").join(members, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    found = found.select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
