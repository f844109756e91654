"""The similarity joins against comparing all pairs. All texts and vectors are made up for the tests."""

import random
import re

import numpy as np
import pytest

from loomstar.llm import near_duplicates as nd
from loomstar.llm import similar_embeddings as se
from loomstar.llm.grouping import connected_components, spanning_links


def _components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def _shingles(text, size):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def _texts():
    rng = random.Random(3)
    words = [f"word{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(120)]
    texts = [None, "", "  \n ", "one", "One", "two words", "é É"]
    for _ in range(40):  # near copies of one text, some of them just beyond the similarity
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 5 + [" ".join(rng.choice(words) for _ in range(60)) for _ in range(30)]
    texts.append(" ".join(rng.choice(words) for _ in range(60_000)))
    return texts


@pytest.mark.parametrize("tile", [nd.TILE_DOCUMENTS, 7])
def test_near_duplicates_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(nd, "TILE_DOCUMENTS", tile)
    monkeypatch.setattr(nd, "TILE_SHINGLES", tile * 120)
    texts = _texts()
    rows = [(i, t, "x", None) for i, t in enumerate(texts, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, signature string, component_id long")
    got = {r.doc_id: r for r in nd.near_duplicates(docs, nd.Matching(3, 85)).collect()}
    sets = {i: _shingles(t, 3) for i, t in enumerate(texts, 5)}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    want = _components(sets, links)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets
    }


def test_near_duplicates_of_an_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_within_the_allowed_errors_share_a_key():
    rng = np.random.default_rng(1)
    for errors in (nd.Matching(3, 85).max_errors, nd.Matching(5, 80).max_errors):
        one = rng.integers(0, 1 << 16, (200, nd.HASHES), dtype=np.uint16)
        two = one.copy()
        for row in two:
            row[rng.choice(nd.HASHES, errors, replace=False)] ^= 255
        assert (nd.chunk_keys(one, errors) == nd.chunk_keys(two, errors)).any(axis=1).all()


@pytest.mark.parametrize("tile", [se.TILE_VECTORS, 6])
def test_similar_embeddings_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(se, "TILE_VECTORS", tile)
    rng = np.random.default_rng(5)
    centre = rng.normal(size=16)
    vectors = [centre + rng.normal(size=16) * s for s in np.linspace(0.02, 0.3, 40)] + list(rng.normal(size=(30, 16)))
    vectors += [vectors[0], vectors[0] * 2, np.zeros(16), vectors[0][:8]]
    rows = [(i, [float(x) for x in v], i % 2 if i < 70 else 0) for i, v in enumerate(vectors)]
    rows += [(90, None, 0), (91, [float("nan")] * 16, 0), (92, [None] * 16, 0), (93, rows[0][1], None), (94, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in se.similar_embeddings(df).collect()}
    usable = {
        i: (label, np.array(v, np.float32).astype(float))
        for i, v, label in rows
        if v and label is not None and None not in v and np.isfinite(v).all() and any(v)
    }

    def near(a, b):
        (la, va), (lb, vb) = usable[a], usable[b]
        return la == lb and len(va) == len(vb) and va @ vb >= 0.98 * np.linalg.norm(va) * np.linalg.norm(vb)

    links = [(a, b) for a in usable for b in usable if a < b and near(a, b)]
    want = _components([r[0] for r in rows], links)
    assert got == {i: (sum(i in x for x in links), want[i], want[i] == i) for i in want}


def test_components_of_a_long_chain(spark):
    order = list(range(1, 60))
    random.Random(2).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101), (7, 7)], "a long, b long")
    got = {r.id: r.component_id for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in order}, 100: 100, 101: 100}


def test_spanning_links_compare_only_different_sides():
    side = np.array([0, 0, 1, 1])
    links = spanning_links(4, side, lambda i, others: np.ones(len(others), bool))
    assert all(side[a] != side[b] for a, b in links) and len(links) == 3


@pytest.mark.parametrize("sides", [1, 2])
def test_near_sets_hold_every_close_pair_once_and_few_others(sides):
    rng = np.random.default_rng(8)
    points = np.concatenate([rng.normal(size=(1500, 4)), np.repeat(rng.normal(size=(1, 4)), 40, axis=0)])
    side = rng.integers(0, 2, len(points)) if sides == 2 else None
    found, compared = [], 0
    for a, b in se.near_sets(points, side, 0.2):
        pairs = np.stack(np.meshgrid(a, a if b is None else b), axis=-1).reshape(-1, 2)
        pairs = np.sort(pairs[pairs[:, 0] < pairs[:, 1]] if b is None else pairs, axis=1)
        compared += len(pairs)
        found.append(pairs[((points[pairs[:, 0]] - points[pairs[:, 1]]) ** 2).sum(axis=1) <= 0.04])
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    close = np.argwhere(np.triu(apart <= 0.04, 1) & (True if side is None else side[:, None] != side[None]))
    assert sorted(map(tuple, np.concatenate(found))) == sorted(map(tuple, close))
    assert compared < 0.25 * len(points) ** 2 / 2
