"""Sharding against trying every capacity. All texts are made up for the tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loomstar.llm import sharding


def _shards_needed(sizes, capacity):
    used, filled = 1, 0
    for size in sizes:
        if size > capacity:
            return len(sizes) + 1
        if filled + size > capacity:
            used, filled = used + 1, 0
        filled += size
    return used


@pytest.mark.parametrize("first_bits", [2, 12])
def test_the_largest_shard_is_as_small_as_runs_of_groups_allow(spark, monkeypatch, first_bits):
    monkeypatch.setattr(sharding, "FIRST_BITS", first_bits)
    rng = random.Random(first_bits)
    sizes = [rng.choice([20, 50, 400, 3000]) + rng.randrange(90) for _ in range(900)]
    places = sorted(rng.randrange(1 << 63) for _ in sizes)
    groups = spark.createDataFrame(list(zip(places, sizes)), "place long, size long")
    plan = sharding.plan_shards(groups, 7)
    capacity = max(sum(sizes) // 7, max(sizes))
    while _shards_needed(sizes, capacity) > 7:
        capacity += 1
    assert plan.capacity == capacity and not plan.alone
    filled = defaultdict(int)
    for row in groups.select("size", plan.shard(F.col("place")).alias("shard")).collect():
        filled[row.shard] += row.size
    assert sorted(filled) == list(range(7)) and max(filled.values()) <= capacity
    assert min(filled.values()) > sum(sizes) / 7 - 3 * max(sizes)


def test_odd_documents_are_dealt_with_their_copies(spark):
    rng = random.Random(5)
    texts = [None, "", "é" * 70_000] + ["copied text"] * 150 + ["".join(rng.choices("abc ", k=rng.randrange(40, 90))) for _ in range(500)]
    rows = [(None if i % 50 == 3 else i, t, "clash", 9) for i, t in enumerate(texts)] + [(7, "copied text", "clash", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, size int")
    got = sharding.in_shards(docs, 8, F.coalesce("text", F.lit("")).alias("text")).collect()
    assert len(got) == len(rows)
    by_text, slots, filled = defaultdict(set), defaultdict(list), defaultdict(int)
    for row in got:
        by_text[row.text].add(row.shard)
        slots[row.shard].append(row.slot)
        filled[row.shard] += row.size
        assert row.size == len(row.text.encode()) + 16
    assert all(len(shards) == 1 for shards in by_text.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    (alone,) = by_text["é" * 70_000]
    others = [size for shard, size in filled.items() if shard != alone]
    assert len(others) == 7 and slots[alone] == [0] and max(others) < 1.5 * min(others)


def test_few_and_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.in_shards(empty, 40).collect() == []
    few = sharding.in_shards(spark.createDataFrame([(i, f"text {i}") for i in range(5)], "doc_id long, text string"), 40)
    assert len({row.shard for row in few.collect()}) == 5


def test_written_shards_hold_whole_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i % 60}", "en") for i in range(300)], "doc_id long, text string, lang string")
    sharding.write_shards(docs, 4, f"{tmp_path}/shards")
    found = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(tuple, found.select("doc_id", "text", "lang").collect())) == sorted(map(tuple, docs.collect()))
    assert found.select("text", "shard").distinct().count() == 60
