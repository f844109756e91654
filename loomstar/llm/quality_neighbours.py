"""Quality scores by voting of the nearest labelled documents in a latent semantic space.

A document has two kinds of terms. Its wording is its words, and short runs of characters
where a script may have no spaces, hashed and weighted by TF-IDF. Its style is all runs
of three characters by their kind, and repeated words and lines. The weighted term
vectors of the labelled documents are reduced by singular value decomposition, each
kind on its own, so that neither drowns the other. How much either counts is chosen by
how well the labelled documents then judge each other. The reduced
vectors, whose number is bounded, go to every task, which compares each document with
all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from loomstar.llm.labelled import learnt, scored
from loomstar.llm.text_scan import Scan, blocks, distinct

MOST_GOOD, MOST_BAD = 2000, 1000  # labelled documents that vote
LATENT = 24  # dimensions kept of the style
WORDING = 48  # dimensions kept of the wording
STYLES = (0.5, 0.35, 0.65, 0.8)  # weights to choose from for the style; the rest is the wording's
JUDGES = 400  # labelled documents that choose the weight
BUCKETS = 1 << 16  # for hashed words
RUN = 6  # bytes: two Chinese characters or three Cyrillic letters
NEIGHBOURS = 25
THRESHOLD = 0.3

# Kinds of bytes: other white space and controls, letters, digits, newline, space, and marks by use.
_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n", " ", ".,;:'\"()-", "!?", "|", "#*$%&<>"]
KINDS = len(_GROUPS) + 2
_KIND = np.zeros(256, np.int64)
for _k, _group in enumerate(_GROUPS):
    _KIND[np.frombuffer(_group.encode(), np.uint8)] = _k + 1
_KIND[128:] = KINDS - 1
REPEATS = 3
TERMS = KINDS**3 + REPEATS


def term_shares(texts: list[bytes]) -> np.ndarray:
    """Per text the share of each run of three kinds of characters, and of repeated words and lines."""
    scan = Scan(texts)
    kinds = _KIND[scan.data]
    newline = _KIND[10]
    after = np.append(kinds[1:], [newline, newline])
    after[scan.bounds[1:] - 1] = newline  # what follows the end of a text does not count
    runs = (kinds * KINDS + after[:-1]) * KINDS + after[1:]
    words, (begin, end) = scan.word_hashes(), scan.lines()
    lines, line_bounds = scan.hashes(begin, end), np.searchsorted(begin, scan.bounds)
    out = np.zeros((len(texts), TERMS), np.float32)
    for i in range(len(texts)):
        a, b = scan.bounds[i], scan.bounds[i + 1] - 1
        own = words[scan.words[i] : scan.words[i + 1]]
        if not len(own):
            continue
        out[i, : KINDS**3] = np.bincount(runs[a:b], minlength=KINDS**3) / (b - a)
        own_lines = lines[line_bounds[i] : line_bounds[i + 1]]
        out[i, -3] = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0
        out[i, -2] = (own[2:] == own[:-2]).mean() if len(own) > 2 else 0
        out[i, -1] = 1 - len(distinct(own_lines)[0]) / len(own_lines)
    return np.sqrt(out)


def word_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of every text's words and runs: text (in order), bucket, and root of the count."""
    scan = Scan([t.lower() for t in texts])
    data, wide = scan.data, scan.data >= 128
    inside = wide | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    change = np.flatnonzero(np.diff(np.concatenate([[False], inside]).astype(np.int8)))
    before = np.concatenate([[0], np.cumsum(wide)])
    runs = np.flatnonzero(data[: max(len(data) - RUN, 0)] >= 0xC0)
    runs = runs[before[runs + RUN] - before[runs] == RUN]
    begin, end = np.concatenate([change[0::2], runs]), np.concatenate([change[1::2], runs + RUN])
    buckets = (scan.hashes(begin, end) % np.uint64(BUCKETS)).astype(np.int64)
    keys = np.sort((np.searchsorted(scan.bounds, begin, side="right") - 1) * BUCKETS + buckets)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    found, counts = keys[first], np.diff(np.append(first, len(keys)))
    return (found // BUCKETS).astype(np.int32), (found % BUCKETS).astype(np.int32), np.sqrt(counts).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Wording:
    """The latent space of the hashed words: their rarity, its axes (one a row), and where its centre lies."""

    rarity: np.ndarray
    axes: np.ndarray
    centre: np.ndarray

    def weighted(self, counts: tuple[np.ndarray, np.ndarray, np.ndarray], size: int) -> np.ndarray:
        owner, bucket, count = counts
        weight = count * self.rarity[bucket].astype(np.float32)
        return weight / np.maximum(np.sqrt(np.bincount(owner, weight**2, size)), 1e-12).astype(np.float32)[owner]

    def place(self, counts: tuple[np.ndarray, np.ndarray, np.ndarray], size: int) -> np.ndarray:
        return _unit(_products(counts[0], counts[1], self.weighted(counts, size), self.axes, size) - self.centre)


def _products(owner: np.ndarray, term: np.ndarray, weight: np.ndarray, axes: np.ndarray, size: int) -> np.ndarray:
    """The sparse matrix with ``weight`` at (``owner``, ``term``), of ``size`` rows, times every axis."""
    out = np.empty((size, len(axes)), np.float32)
    for k, axis in enumerate(axes):
        out[:, k] = np.bincount(owner, weight * axis[term], size)
    return out


def fit_wording(counts: tuple[np.ndarray, np.ndarray, np.ndarray], size: int) -> Wording:
    """The main axes of ``size`` texts by subspace iteration, which never builds the whole matrix."""
    owner, bucket, _ = counts
    texts = np.bincount(bucket, minlength=BUCKETS)
    rarity = np.where(texts > 1, np.log1p(size / np.maximum(texts, 1)), 0)  # one text's own words link it to no other
    space = Wording(rarity, np.random.default_rng(7).normal(size=(min(WORDING, size), BUCKETS)).astype(np.float32), np.zeros(0))
    weight = space.weighted(counts, size)
    mean = np.bincount(bucket, weight, BUCKETS) / size
    for _ in range(6):
        placed = np.linalg.qr(_products(owner, bucket, weight, space.axes, size) - space.axes @ mean)[0]
        space.axes = None  # as large as what comes next
        back = _products(bucket, owner, weight, placed.T, BUCKETS)
        back -= np.outer(mean.astype(np.float32), placed.sum(axis=0, dtype=np.float32))
        space.axes = np.linalg.qr(back)[0].T
        del back
    space.centre, space.axes = space.axes @ mean, space.axes.astype(np.float32)
    return space


@dataclass
class Neighbours:
    """The labelled documents in the latent space, with what is needed to place others there."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    empty: float
    wording: Wording | None = None
    style: float = STYLES[0]

    def place(self, shares: np.ndarray, counts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """Style and wording side by side, so that a cosine is the mean of both, weighted by ``style``."""
        style = _unit(shares @ self.axes - self.centre @ self.axes)
        wording = self.wording.place(counts, len(shares))
        return np.hstack([np.sqrt(self.style) * style, np.sqrt(1 - self.style) * wording]).astype(np.float32)

    def vote(self, near: np.ndarray) -> np.ndarray:
        """Share of good quality per row, from its cosines with all labelled documents."""
        count = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        weight = (np.take_along_axis(near, best, axis=1) + 1.0) ** 4 * self.weights[best]
        return (weight * self.labels[best]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)

    def choose_style(self) -> None:
        """Take the weight of the style with which some labelled documents are judged best by all others."""
        judged = np.arange(0, len(self.labels), max(1, len(self.labels) // JUDGES))
        style, wording = np.split(self.vectors / np.sqrt([0.5]), [LATENT], axis=1)  # placed with equal weights
        near = [part[judged] @ part.T for part in (style, wording)]

        def error(weight: float) -> float:
            both = weight * near[0] + (1 - weight) * near[1]
            both[np.arange(len(judged)), judged] = -1.0
            return float((self.weights[judged] * np.abs(self.vote(both) - self.labels[judged])).mean())

        self.style = min(STYLES, key=error)
        self.vectors = np.hstack([np.sqrt(self.style) * style, np.sqrt(1 - self.style) * wording]).astype(np.float32)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Share of good quality among the nearest labelled documents, weighted by similarity."""
        out = []
        for _, part in blocks(texts):
            shares = term_shares(part)
            found = np.full(len(part), self.empty)
            known = np.flatnonzero(shares.any(axis=1))
            placed = self.place(shares, word_counts(part)) if len(self.labels) else None
            for at in range(0, len(known) if len(self.labels) else 0, 512):
                rows = known[at : at + 512]
                found[rows] = self.vote(placed[rows] @ self.vectors.T)
            out.append(found)
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def fit(texts: Sequence[str], labels: np.ndarray, prior: float | None = None) -> Neighbours:
    """Place labelled texts; ``prior`` is the share of good ones at large, if the sample's differs."""
    labels = np.asarray(labels, float)
    rows, counts = [], []
    for at, part in blocks(texts):
        rows.append(term_shares(part))
        owner, bucket, count = word_counts(part)
        counts.append((owner + np.int32(at), bucket, count))
    shares = np.concatenate(rows) if rows else np.zeros((0, TERMS), np.float32)
    del rows
    known = shares.any(axis=1)
    shares, labels = shares[known], labels[known]
    if not len(labels):
        nothing = np.zeros((0, LATENT), np.float32)
        return Neighbours(np.zeros(TERMS), np.zeros((TERMS, LATENT)), nothing, labels, labels, 0.0)
    owner, bucket, count = (np.concatenate(x) for x in zip(*counts))
    kept = known[owner]
    words = ((np.cumsum(known) - 1).astype(np.int32)[owner[kept]], bucket[kept], count[kept])
    del counts, owner, bucket, count, kept
    documents = (shares > 0).sum(axis=0)
    rarity = np.where(documents > 0, np.log1p(len(shares) / np.maximum(documents, 1)), 0)
    centre = shares.mean(axis=0)
    weighted = (shares - centre) * rarity.astype(np.float32)
    values, vectors = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    del weighted
    axes = (rarity[:, None] * vectors[:, ::-1][:, :LATENT]).astype(np.float32)
    del vectors
    share = labels.mean()
    prior = share if prior is None else prior
    weights = np.where(labels > 0, prior / max(share, 1e-9), (1 - prior) / max(1 - share, 1e-9))
    model = Neighbours(centre, axes, np.zeros(0), labels, weights, 0.0, fit_wording(words, len(shares)))
    model.vectors = model.place(shares, words)
    model.choose_style()
    return model


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``documents`` as ``labels.quality`` marks good quality.

    Returns per row ``doc_id``, ``held_out`` (the document never teaches), ``score``
    (0 to 1, higher: likelier good) and ``predicted`` (1 from 0.3 on). Texts that are
    NULL or hold no word score 0; so does every text when there are no labels. At
    most MOST_GOOD good and MOST_BAD bad documents vote.
    """
    return scored(documents, learnt(documents, labels, "quality", {1: MOST_GOOD, 0: MOST_BAD}, fit).model.scores, THRESHOLD)
