"""Encoding, token totals and packing against direct tokenization. All texts are made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from loomstar.llm import packing, token_lengths, token_trees

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/word_bpe_49k.json"
ODD = [None, "", " ", "\n\n", "don't  stop!", "é漢字 \x1c x", "<|endoftext|>", "x" * 30_000, "a b, c. " * 5000, "  \t " * 900]
SCHEMA = "doc_id long, text string, n_tokens string"


def _rows(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x")], SCHEMA)


def test_a_tree_of_any_leaf_size_encodes_as_in_one_piece():
    encoding, rng = token_trees.load_encoding(RANKS), random.Random(1)
    parts = ["a", "B", "'", "re", "'ll", " ", "  ", "\n", "\t", "é", "1", "23", "!", "\x1c", "漢"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        for leaf in (1, 2, 5):
            ids = token_trees.encode(encoding, text, leaf)
            assert ids == encoding.encode_ordinary(text)
            assert token_trees.decode(encoding, ids, leaf) == text.encode()


def test_digests_are_those_of_the_whole_text(spark):
    encoding = token_trees.load_encoding(RANKS)
    for row in token_trees.round_trip_digests(_rows(spark), RANKS).where("doc_id is not null").collect():
        text = ODD[row.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_context_totals_answer_every_limit(spark, monkeypatch):
    monkeypatch.setattr(token_lengths, "SPAN", 4)
    lengths = Counter({0: 2, 3: 1, 4: 5, 9: 2, 30: 1})
    rows = token_lengths.context_totals(spark.createDataFrame(list(lengths.items()), "n_tokens long, n_documents long"))
    rows = sorted(rows.collect(), key=lambda r: r.limit_to)
    each = sorted(lengths.elements())
    for limit in range(31):
        (row,) = [r for r in rows if r.limit_from <= limit <= r.limit_to]
        assert row.tokens_below + limit * row.documents_from == sum(min(n, limit) for n in each)
    for row in rows:
        assert row.share_up_to == pytest.approx(sum(n <= row.limit_to for n in each) / len(each))
        assert row.tokens_at_limit == sum(min(n, row.limit_to) for n in each)


def test_the_histogram_counts_every_text(spark):
    histogram = token_lengths.length_histogram(_rows(spark), RANKS)
    assert histogram.agg({"n_documents": "sum"}).first()[0] == len(ODD) + 1
    assert token_lengths.context_totals(histogram.limit(0)).count() == 0


def test_packed_pieces_hold_every_token_once(spark):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choice(["lorem", "ipsum,", "dolor.", "sit"]) for _ in range(rng.randint(1, 900))) for _ in range(80)]
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT] for t in texts]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(2)
    rows = packing.packed_documents(docs, WORDS).collect()
    at, filled = Counter(), Counter()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        part = ids[row.doc_id][row.start : row.start + row.length]
        assert row.start == at[row.doc_id] and len(part) == row.length and row.doc_tokens == len(ids[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        at[row.doc_id] += row.length
    assert at == {i: len(x) for i, x in enumerate(ids)}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= packing.WINDOW
    assert sum(packing.WINDOW - n for n in sorted(filled.values())[2:]) < 0.05 * sum(filled.values())


def test_cuts_cost_no_more_than_any_other_choice():
    rng = random.Random(6)
    for _ in range(200):
        points = np.cumsum([rng.randint(1, 5) for _ in range(9)])
        penalties = np.array([rng.choice([0, 1, 4]) for _ in points])

        def cost(ends):
            starts = [0, *ends[:-1]]
            if any(b - a > 8 for a, b in zip(starts, ends)):
                return float("inf")
            return sum(8 - (b - a) + penalties[list(points).index(b)] for a, b in zip(starts, ends))

        choices = [[int(p) for k, p in enumerate(points[:-1]) if mask >> k & 1] + [int(points[-1])] for mask in range(256)]
        assert cost(packing.best_cuts(points, penalties, 8)) == min(map(cost, choices))
