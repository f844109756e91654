"""Quality rules: counts over whole texts, and lines labelled as content or boilerplate.

A linear-chain conditional random field labels the lines of a text. Each line has a
score from what it looks like, and equal labels of neighbouring lines are worth a
coupling. With two labels the most likely sequence (Viterbi) needs one number per
line: how far content leads boilerplate there, of which at most the coupling carries
over to the next line. The share of a text's words that lie in content lines decides
whether it is kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.llm.labelled import learnt
from loomstar.llm.text_scan import Scan, blocks, distinct, hand_over, mix, windows

SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated three-word windows
LEAST_CONTENT = 0.5
MOST_GOOD, MOST_BAD = 1000, 600  # labelled documents that teach the line labels
ROUNDS = 150
MOST_OTHER = 0.4  # share of a labelled text's words that may lie in lines of the other kind


@dataclass
class TextLines:
    """What the rules and the labels need to know about a block of texts."""

    counts: pd.DataFrame
    features: np.ndarray  # per line
    bounds: np.ndarray  # the lines of text i are those from bounds[i] to bounds[i + 1]
    words: np.ndarray  # per line


def read_lines(texts: list[bytes]) -> TextLines:
    scan = Scan(texts)
    data, words = scan.data, scan.word_hashes()
    text_of_word = np.repeat(np.arange(len(texts)), np.diff(scan.words))
    begin, end = scan.lines()
    bounds = np.searchsorted(begin, scan.bounds)
    text_of_line = np.repeat(np.arange(len(texts)), np.diff(bounds))
    first_word = np.searchsorted(scan.starts, np.append(begin, len(data)))
    line_words = np.diff(first_word)

    def per_text(at: np.ndarray) -> np.ndarray:
        return np.bincount(at, minlength=len(texts))

    def seen(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which values occurred before in the same text, and which occur more than once."""
        _, first, place = distinct(mix(values + text.astype(np.uint64)) if len(values) else values)
        again = np.ones(len(values), bool)
        again[first] = False
        return again, np.bincount(place, minlength=1)[place] > 1 if len(values) else again

    repeated_line, _ = seen(scan.hashes(begin, end), text_of_line)
    repeated_line &= line_words > 0
    triples = windows(words, 3)
    inside = text_of_word[2:] == text_of_word[:-2] if len(words) > 2 else np.zeros(0, bool)
    _, common = seen(triples[inside], text_of_word[2:][inside] if len(words) > 2 else np.zeros(0, np.int64))
    repeated_word = np.zeros(len(words), bool)
    for shift in range(3):
        repeated_word[np.flatnonzero(inside)[common] + shift] = True

    marks = {
        "symbol": np.isin(data, np.frombuffer(SYMBOLS, np.uint8)),
        "upper": (data >= 65) & (data <= 90),
        "digit": (data >= 48) & (data <= 57),
        "shout": data == 33,
        "word": ~scan.space & ((data & 0xC0) != 0x80),
    }
    totals = {name: np.add.reduceat(mark.astype(np.int64), begin) for name, mark in marks.items()}
    counts = pd.DataFrame(
        {
            "n_words": per_text(text_of_word),
            "word_chars": np.bincount(text_of_line, totals["word"], len(texts)).astype(np.int64),
            "n_symbols": np.bincount(text_of_line, totals["symbol"], len(texts)).astype(np.int64),
            "n_dup_lines": per_text(text_of_line[repeated_line]),
            "n_repeat_words": per_text(text_of_word[repeated_word]),
        }
    )
    size, several = np.maximum(totals["word"], 1), np.maximum(line_words, 1)
    repeats = np.diff(np.concatenate([[0], np.cumsum(repeated_word)])[first_word])
    features = np.stack(
        [
            np.ones(len(begin)),
            line_words > 0,
            np.minimum(line_words, 30) / 30,
            np.minimum(8 * totals["symbol"] / size, 1),
            np.minimum(2 * totals["upper"] / size, 1),
            np.minimum(4 * totals["digit"] / size, 1),
            np.minimum(8 * totals["shout"] / size, 1),
            repeats / several,
            repeated_line,
        ],
        axis=1,
    ).astype(float)
    return TextLines(counts, features, bounds, line_words)


def _along(bounds: np.ndarray, step: Callable[[np.ndarray, np.ndarray | None], None], back: bool = False) -> None:
    """Call ``step(lines, lines before them)`` for the first, second, ... line of all texts at once."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    ranked = sizes[order]
    start = bounds[1:][order] - 1 if back else bounds[:-1][order]
    way, active = -1 if back else 1, int((ranked > 0).sum())
    for t in range(int(ranked[0]) if len(ranked) else 0):
        while ranked[active - 1] <= t:
            active -= 1
        at = start[:active] + way * t
        step(at, at - way if t else None)


@dataclass
class LineLabels:
    """The field's parameters: a weight per feature, and what equal neighbours are worth."""

    weights: np.ndarray
    coupling: float

    def content(self, lines: TextLines) -> np.ndarray:
        """For every line, whether the most likely labelling calls it content."""
        lead, c = lines.features @ self.weights, self.coupling
        out = np.zeros(len(lead), bool)

        def forward(at: np.ndarray, before: np.ndarray | None) -> None:
            if before is not None:
                lead[at] += np.clip(lead[before], -c, c)

        def backward(at: np.ndarray, after: np.ndarray | None) -> None:
            out[at] = lead[at] > (0 if after is None else np.where(out[after], -c, c))

        _along(lines.bounds, forward)
        _along(lines.bounds, backward, back=True)
        return out


def fit(texts: list[str], labels: np.ndarray) -> LineLabels:
    """Learn what tells content lines from boilerplate, given labels of whole texts.

    A text's label says what most of it is, not what every line is. So the lines first
    all take the label of their text. Those that then look like the other kind change
    over, the clearest first and up to MOST_OTHER of the text, and the rest is learnt again.
    Without labels of both kinds every line is content.
    """
    if len(set(np.asarray(labels).tolist())) < 2:
        return LineLabels(np.eye(1, 9)[0], 1.0)
    parts = [read_lines(part) for _, part in blocks(texts)]
    features, words = np.concatenate([p.features for p in parts]), np.concatenate([p.words for p in parts])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.bounds) for p in parts]))])
    truth = np.repeat(np.asarray(labels, float), np.diff(bounds))
    first = learn(features, bounds, truth)
    return learn(features, bounds, changed_over(features @ first.weights, truth, words, bounds))


def changed_over(lead: np.ndarray, truth: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The lines' labels after those have changed whose ``lead`` of content speaks against them."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    against = np.where(truth > 0, -lead, lead)
    order = np.lexsort((-against, text))
    before = np.concatenate([[0], np.cumsum(words[order])])
    used = before[1:] - before[bounds[:-1]][text]  # words up to this line, the clearest lines first
    limit = MOST_OTHER * np.bincount(text, words, len(bounds) - 1)[text]
    out = truth.copy()
    other = order[(against[order] > 0) & (used <= limit)]
    out[other] = 1 - out[other]
    return out


def learn(features: np.ndarray, bounds: np.ndarray, truth: np.ndarray) -> LineLabels:
    """Maximise the likelihood of the lines' labels ``truth``."""
    joined = np.ones(len(truth), bool)
    joined[bounds[1:] - 1] = False
    pairs = np.flatnonzero(joined)
    same = float((truth[pairs] == truth[pairs + 1]).sum())
    weights, coupling = np.zeros(features.shape[1]), 0.5
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, ROUNDS + 1):
        own = features @ weights
        ahead, behind = own.copy(), own.copy()

        def passed(x: np.ndarray, c: float = coupling) -> np.ndarray:
            return np.logaddexp(x + c, 0) - np.logaddexp(x, c)

        def collect(lead: np.ndarray) -> Callable[[np.ndarray, np.ndarray | None], None]:
            def run(at: np.ndarray, before: np.ndarray | None) -> None:
                if before is not None:
                    lead[at] += passed(lead[before])

            return run

        _along(bounds, collect(ahead))
        _along(bounds, collect(behind), back=True)
        chance = 1 / (1 + np.exp(-np.clip(ahead + behind - own, -40, 40)))
        a, b = ahead[pairs], behind[pairs + 1]
        equal, other = coupling + np.logaddexp(a + b, 0), np.logaddexp(a, b)
        slope = np.append(features.T @ (truth - chance), same - (1 / (1 + np.exp(other - equal))).sum()) / (len(bounds) - 1)
        slope -= 0.01 * np.append(weights, 10 * coupling)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, coupling = weights + move[:-1], max(0.0, coupling + move[-1])
    return LineLabels(weights, float(coupling))


def quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every whole text of ``documents`` by simple counts and by its share of content.

    Returns per row ``doc_id``; ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one) and
    ``n_repeat_words`` (words in three-word windows that occur more than once);
    ``base_failed`` (under FEWEST_WORDS words or over MOST_REPEATED percent of them
    repeated); ``content_share`` (words in lines labelled content) and ``kept`` (not
    failed, and at least LEAST_CONTENT of it content). A NULL or empty text has no words
    and fails. Line labels are learnt from a bounded number of documents whose quality
    is labelled.
    """
    model = learnt(documents, labels, "quality", {1: MOST_GOOD, 0: MOST_BAD}, fit).model

    def run(batch: pd.Series) -> pd.DataFrame:
        parts = []
        for _, texts in blocks(batch.tolist()):
            lines = read_lines(texts)
            text = np.repeat(np.arange(len(texts)), np.diff(lines.bounds))
            content = np.bincount(text, lines.words * model.content(lines), len(texts))
            parts.append(lines.counts.assign(content_share=content / np.maximum(lines.counts["n_words"], 1)))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=[*names, "content_share"])

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judge = F.pandas_udf(run, ", ".join(f"{name} long" for name in names) + ", content_share double")
    judged = judge(F.col("text").cast("string")).alias("x")
    found = hand_over(documents).select(F.col("doc_id").cast("long").alias("doc_id"), judged).select("doc_id", "x.*")
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED
    out = found.withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS) | repeated)
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= LEAST_CONTENT))
