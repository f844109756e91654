"""Toxicity scores from bags of subword embeddings.

Every character n-gram of a word has a vector. A passage is the average of its
n-grams' vectors, and a linear softmax over that average tells toxic from clean, so a
misspelt insult still shares most of its n-grams with the known one. Vectors and
softmax are learnt together. A text is as toxic as its worst passage: in training,
too, each text is represented by the passage that currently scores highest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from loomstar.llm.labelled import learnt, scored
from loomstar.llm.text_scan import Scan, blocks, sorted_distinct

GRAMS = (3, 4, 5)
BUCKETS = 1 << 18
FEWEST = 2  # documents an n-gram must occur in to have a vector; DECAY restrains the rare ones
WIDTH = 8  # dimensions of an n-gram's vector
PASSAGE = 12  # words
DECAY = 1e-5  # pulls unused vectors to zero
MOST_TOXIC, MOST_CLEAN = 1000, 1200  # documents learnt from
ROUNDS, STEPS = 6, 30  # choices of each text's worst passage, and gradient steps after each


@dataclass
class SubwordModel:
    """For every bucket of n-grams, how far its vector moves the softmax towards toxic, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of being toxic; a text without words has that of an empty average."""
        out = []
        for _, part in blocks(texts):
            scan = Scan([t.lower() for t in part])
            total, count = np.zeros(len(scan.data) + 1), np.zeros(len(scan.data) + 1)
            for at, buckets in subwords(scan):
                total[at] += self.weights[buckets]
                count[at] += 1
            first, owner = passages(scan)
            means = np.full(len(part), 0.0)
            if len(first):
                each = np.add.reduceat(total, first) / np.maximum(np.add.reduceat(count, first), 1)
                worst = np.full(len(part), -np.inf)
                np.maximum.at(worst, owner, each)
                means = np.where(np.isfinite(worst), worst, 0.0)
            out.append(1 / (1 + np.exp(-np.clip(means + self.bias, -40, 40))))
        return np.concatenate(out) if out else np.zeros(0)


def subwords(scan: Scan) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per n-gram length, where n-grams begin and their buckets; white space may only border them."""
    data = np.where(scan.space, np.uint8(32), scan.data).astype(np.uint32)
    spaces = np.concatenate([[0], np.cumsum(scan.space)])
    hashed = data[: len(data)].copy()
    for size in range(2, max(GRAMS) + 1):
        hashed = hashed[: len(data) - size + 1] * np.uint32(0x01000193) + data[size - 1 :]
        if size in GRAMS and len(hashed):
            inner = spaces[size - 1 : size - 1 + len(hashed)] - spaces[1 : 1 + len(hashed)]
            at = np.flatnonzero(inner == 0)
            mixed = (hashed[at] ^ (hashed[at] >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * size)
            yield at, (mixed >> np.uint32(14)).astype(np.int64)


def passages(scan: Scan) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every passage of PASSAGE words, and the text it belongs to."""
    sizes = np.diff(scan.words)
    owner = np.repeat(np.arange(len(sizes)), -(-sizes // PASSAGE))
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    return np.maximum(scan.starts[scan.words[owner] + place * PASSAGE] - 1, 0), owner


def picked(grams: list[np.ndarray], sizes: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """The n-grams of the ``wanted`` passages (in order), which are numbered across all blocks of texts."""
    out, first = [], 0
    for block, size in zip(grams, sizes):
        chosen = np.zeros(len(size), bool)
        chosen[wanted[(wanted >= first) & (wanted < first + len(size))] - first] = True
        out.append(block[np.repeat(chosen, size)])
        first += len(size)
    return np.concatenate(out)


def fit(texts: Sequence[str], labels: np.ndarray) -> SubwordModel:
    """Learn from texts labelled 1 (toxic) or 0; with only one kind of label, every score is its share."""
    labels = np.asarray(labels, float)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.0
        return SubwordModel(np.zeros(BUCKETS, np.float32), float(np.log(max(share, 1e-6) / max(1 - share, 1e-6))))
    grams, sizes, owners = [], [], []
    spread = np.zeros((2, BUCKETS), np.float32)  # documents of either label that hold an n-gram
    for at, part in blocks(texts):
        scan = Scan([t.lower() for t in part])
        first, owner = passages(scan)
        if not len(first):
            continue
        found = list(subwords(scan))
        place = np.concatenate([np.searchsorted(first, x, side="right") - 1 for x, _ in found])
        buckets = np.concatenate([b for _, b in found]).astype(np.uint32)[place >= 0]
        place = place[place >= 0]
        order = np.argsort(place, kind="stable")
        size = np.bincount(place, minlength=len(first))
        grams.append(buckets[order])
        sizes.append(size)
        owners.append(owner + at)
        cuts = np.cumsum(np.bincount(owner, size, len(part)).astype(np.int64))[:-1]
        for k, own in enumerate(np.split(grams[-1], cuts)):
            spread[int(labels[at + k]), sorted_distinct(own)] += 1
    passage_sizes, sizes, owner = sizes, np.concatenate(sizes), np.concatenate(owners)
    known = np.flatnonzero(np.bincount(owner, minlength=len(labels)))
    target, leads = labels[known], np.searchsorted(owner, known)
    frequent = np.flatnonzero(spread.sum(axis=0) >= FEWEST)
    number = np.full(BUCKETS, len(frequent))
    number[frequent] = np.arange(len(frequent))

    rng = np.random.default_rng(7)
    vectors, head, bias = rng.normal(0, 0.01, (len(frequent) + 1, WIDTH)), rng.normal(0, 1, WIDTH), np.array([-2.0])
    vectors[-1] = 0  # all rare n-grams
    parameters = [vectors, head, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    # The first choice of passages goes by how much more often n-grams occur in toxic texts.
    rates = (spread + 0.5) / (np.array([[np.sum(target == 0)], [np.sum(target == 1)]]) + 1)
    weights = np.where(number < len(frequent), np.log(rates[1] / rates[0]), 0).astype(np.float32)
    step = 0
    for _ in range(ROUNDS):
        sums = [np.add.reduceat(np.append(weights[g], 0), np.cumsum(n) - n) for g, n in zip(grams, passage_sizes)]
        means = np.where(sizes > 0, np.concatenate(sums), 0) / np.maximum(sizes, 1)
        best = np.maximum.reduceat(means, leads)
        worst = np.flatnonzero(means >= np.repeat(best, np.diff(np.append(leads, len(owner)))))
        worst = worst[np.searchsorted(owner[worst], known)]
        size = sizes[worst]
        text = np.repeat(np.arange(len(worst)), size)
        bag, share = number[picked(grams, passage_sizes, worst)], 1 / np.maximum(size, 1)
        for _ in range(STEPS):
            step += 1
            logits = np.bincount(text, (vectors @ head)[bag], len(worst)) * share + bias
            error = (1 / (1 + np.exp(-np.clip(logits, -40, 40))) - target) / len(worst)
            pull = np.bincount(bag, (error * share)[text], len(vectors))
            pull[-1] = 0
            slopes = [np.outer(pull, head) + DECAY * vectors, pull @ vectors, np.array([error.sum()])]
            for p, g, (mean, square) in zip(parameters, slopes, moments):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                p -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights = np.append(vectors[:-1] @ head, 0)[number].astype(np.float32)
    return SubwordModel(weights, float(bias[0]))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``documents`` as ``labels.toxic`` marks toxicity.

    Returns per row ``doc_id``, ``held_out`` (the document never teaches), ``score``
    (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.5 on). NULL texts count
    as empty. The model is learnt from at most MOST_TOXIC toxic and MOST_CLEAN clean
    documents; without labels of both kinds all texts score the share of toxic labels.
    """
    model = learnt(documents, labels, "toxic", {1: MOST_TOXIC, 0: MOST_CLEAN}, fit).model
    return scored(documents, model.scores, 0.5)
