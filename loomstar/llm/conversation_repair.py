"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A conversation should be an optional system turn followed by pairs of a user and an
assistant turn, or empty. Its turns are parsed by an LR automaton for that grammar,
but on all stacks at once: each turn may be kept, given another role or deleted, and an
empty turn may be inserted before it. Stacks with the same top are merged, the cheapest
edits (then the first in the alphabet) surviving. That loses nothing: stacks with the same
top accept the same continuations here, as the grammar has no nesting.

Only roles, faults and hashes of the texts take part in the parse. The texts themselves
meet the chosen edits afterwards, in order, one turn at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstar.session import stored

WHITE = " \t\n\v\f\r"
INSERT, DELETE, REROLE, CUT_OFF = 3, 4, 3, 3  # costs; the last is added if a turn that was cut off stays
CATCH_UP = 2 * INSERT + DELETE  # no stack this much dearer than another can still win

# LR automaton of: conversation = nothing | pairs | s pairs; pairs = u a | pairs u a
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7}
REDUCE = {5: 2, 7: 3}  # states that complete pairs, and how many symbols those take up
AFTER_PAIRS = {0: 3, 1: 4}
ACCEPT = {0, 3, 4}


class Top(NamedTuple):
    """A stack and its edits: cost above the cheapest one's, and rank in the alphabet among all."""

    stack: tuple[int, ...]
    cost: int
    rank: int
    edits: str = ""  # since the last turn
    source: int = 0  # which of the previous tops it continues


START = (Top((0,), 0, 0),)


def _push(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after a turn of this role, or None where the grammar has no place for it."""
    state = SHIFT.get((stack[-1], role))
    if state is None:
        return None
    stack += (state,)
    while stack[-1] in REDUCE:
        stack = stack[: -REDUCE[stack[-1]]]
        stack += (AFTER_PAIRS[stack[-1]],)
    return stack


def _merged(tops: list[Top]) -> list[Top]:
    """The best of each set of tops whose stacks end in the same state."""
    best: dict[int, Top] = {}
    for top in sorted(tops, key=lambda t: (t.cost, t.rank, t.edits)):
        best.setdefault(top.stack[-1], top)
    return list(best.values())


def _with_inserts(tops: tuple[Top, ...]) -> list[Top]:
    """The tops and what inserted turns make of them."""
    found = [top._replace(edits="", source=i) for i, top in enumerate(tops)]
    while True:
        more = [
            top._replace(stack=stack, cost=top.cost + INSERT, edits=top.edits + "I")
            for top in found
            for role in "ua"
            if (stack := _push(top.stack, role))
        ]
        merged = _merged(found + more)
        if set(merged) == set(found):
            return found
        found = merged


@lru_cache(maxsize=None)  # costs and ranks are relative, so few different steps exist
def _step(tops: tuple[Top, ...], role: str, unusable: bool, cut_off: bool) -> tuple[int, tuple[Top, ...]]:
    """The tops after one more turn, and by how much the cheapest of them became dearer."""
    found = []
    for top in _with_inserts(tops):
        found.append(top._replace(cost=top.cost + DELETE, edits=top.edits + "D"))
        if unusable:
            continue
        for new_role, edit, cost in ((role, "K", 0), ("u", "R", REROLE), ("a", "R", REROLE)):
            stack = _push(top.stack, new_role)
            if stack:
                found.append(top._replace(stack=stack, cost=top.cost + cost + CUT_OFF * cut_off, edits=top.edits + edit))
    found = _merged(found)
    least = min(top.cost for top in found)
    found = [top for top in found if top.cost - least <= CATCH_UP]
    ranks = {key: i for i, key in enumerate(sorted({(top.rank, top.edits) for top in found}))}
    return least, tuple(top._replace(cost=top.cost - least, rank=ranks[top.rank, top.edits]) for top in found)


class Parse:
    """The stacks of one conversation, with a reference per turn to how they came about."""

    def __init__(self):
        self.tops, self.cost, self.trace = START, 0, []

    def add(self, role: str, unusable: bool, cut_off: bool) -> None:
        dearer, self.tops = _step(self.tops, role, unusable, cut_off)
        self.cost += dearer
        self.trace.append(self.tops)

    def result(self) -> tuple[int, str]:
        """Cost and edits (K, R, D or I each) of the best repair."""
        complete = [top for top in _with_inserts(self.tops) if top.stack[-1] in ACCEPT]
        best = min(complete, key=lambda t: (t.cost, t.rank, t.edits))
        edits, at = [best.edits], best.source
        for tops in reversed(self.trace):
            edits.append(tops[at].edits)
            at = tops[at].source
        return self.cost + best.cost, "".join(reversed(edits))


def _clean(turns: DataFrame) -> DataFrame:
    """Text keys for NULL-safe comparison in Python, and what orders the turns of a conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select(
        F.col("conv_id").cast("string").alias("conv"), "turn", role.alias("role"), text.alias("text")
    ).withColumns({"start": F.left("text", F.lit(64)), "digest": F.unhex(F.md5("text"))})


ORDER = ["turn", "role", "start", "digest"]
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _parsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its sorted turns, which may come in several frames."""
    conv, parse, out = None, None, []

    def finish() -> None:
        if parse is not None:
            cost, edits = parse.result()
            gaps = numbers[1] - numbers[0] + 1 - distinct if numbers else 0
            out.append((conv, min(gaps, (1 << 63) - 1), *faults, illegal, cost, edits))

    for frame in frames:
        columns = (frame[c] for c in ("conv", "turn", "initial", "fault"))
        for key, turn, initial, fault in zip(*columns):
            if parse is None or key != conv:
                finish()
                conv, parse, faults, illegal, before = key, Parse(), [0, 0, 0], 0, None
                numbers, distinct, last = None, 0, None
            if turn is not None and turn != last:
                numbers, distinct, last = (numbers[0] if numbers else int(turn), int(turn)), distinct + 1, turn
            if fault:
                faults[fault - 1] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            parse.add(initial if initial in ("s", "u", "a") else "", fault in (1, 2), fault == 3)
        yield pd.DataFrame(out, columns=["conv", *COUNTS, "edits"])
        out = []
    finish()
    yield pd.DataFrame(out, columns=["conv", *COUNTS, "edits"])


def repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``gaps`` (missing turn numbers), the number of ``blank``, ``duplicate``
    and ``truncated`` turns (the first of these that fits counts), ``illegal`` (neighbours whose
    roles may not follow each other), ``cost`` and ``edits``, a letter per edit: K keeps a
    turn, R gives it the role user or assistant, D deletes it and I inserts an empty one.

    Turns stand in order of ``turn`` (NULL first), then of role and text (by its first 64
    characters and a hash). A NULL role or text counts as one space. Rows without a
    ``conv_id`` are one conversation. A conversation's turns pass through one task in order,
    which keeps a reference for each, but no text.
    """
    rows = _clean(turns)
    rest = F.rtrim("text", F.lit(WHITE))
    first = Window.partitionBy("conv", "role", "digest").orderBy("turn")
    rows = rows.select("conv", *ORDER, (rest == "").alias("blank"), (~F.right(rest, F.lit(1)).isin(".", "!", "?")).alias("open_end"))
    rows = rows.withColumn("again", F.row_number().over(first) > 1)
    fault = F.when(F.col("blank"), 1).when(F.col("again"), 2).when(F.col("open_end"), 3).otherwise(0)
    ready = rows.withColumn("fault", fault).repartition("conv").sortWithinPartitions("conv", *ORDER)
    ready = ready.select("conv", F.col("turn").cast("string").alias("turn"), F.left("role", F.lit(1)).alias("initial"), "fault")
    schema = "conv string, " + ", ".join(f"{c} long" for c in COUNTS) + ", edits string"
    found = ready.mapInPandas(_parsed, schema)
    return found.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *COUNTS, "edits")


def _applied(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns after their edits; each conversation begins with a row that holds its edits as text."""
    for frame in frames:
        out = []
        for conv, is_turn, turn, role, text in zip(*(frame[c] for c in ("conv", "is_turn", "turn", "role", "text"))):
            if not is_turn:
                edits, at, place = text, 0, 0
                shifted = (len(edits) - edits.count("D")) % 2  # an odd number of turns begins with a system turn
            else:
                edit, at = edits[at], at + 1
                if edit == "R":
                    role = ("user", "assistant")[(place + shifted) % 2]
                if edit != "D":
                    out.append((conv, place, turn, role, text, edit))
                    place += 1
            while at < len(edits) and edits[at] == "I":
                out.append((conv, place, None, ("user", "assistant")[(place + shifted) % 2], "", "I"))
                at, place = at + 1, place + 1
        yield pd.DataFrame(out, columns=["conv", "place", "turn", "role", "text", "edit"])


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns after the edits that ``repairs`` found for them.

    Returns ``conv_id``, ``place`` (from 0), ``turn`` (NULL for an inserted one), ``role``, ``text`` and
    ``edit``. The turns of a conversation follow each other in order. None is held back,
    so a conversation of any length needs no more memory than its edits.
    """
    edits = found.select(F.col("conv_id").cast("string").alias("conv"), F.col("edits").alias("text"), F.lit(False).alias("is_turn"))
    rows = _clean(turns).withColumn("is_turn", F.lit(True)).unionByName(edits, allowMissingColumns=True)
    ready = rows.repartition("conv").sortWithinPartitions("conv", "is_turn", *ORDER)
    ready = ready.select("conv", "is_turn", F.col("turn").cast("string").alias("turn"), "role", "text")
    done = ready.mapInPandas(_applied, "conv string, place long, turn string, role string, text string, edit string")
    kinds = {c: turns.schema[c].dataType for c in ("conv_id", "turn")}
    return done.select(
        F.col("conv").cast(kinds["conv_id"]).alias("conv_id"), "place", F.col("turn").cast(kinds["turn"]).alias("turn"), "role", "text", "edit"
    )


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, digest = None, None
    for frame in frames:
        out = []
        for key, place, role, text in zip(*(frame[c] for c in ("conv", "place", "role", "text"))):
            if place == 0:
                if digest:
                    out.append((conv, digest.hexdigest()))
                conv, digest = key, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        yield pd.DataFrame(out, columns=["conv", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv", "repaired_sha256"])


def turn_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines, from turns in the order ``repaired_turns`` leaves."""
    rows = repaired.select(F.col("conv_id").cast("string").alias("conv"), "place", "role", "text")
    kind = repaired.schema["conv_id"].dataType
    return rows.mapInPandas(_digests, "conv string, repaired_sha256 string").select(F.col("conv").cast(kind).alias("conv_id"), "repaired_sha256")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each ``conv_id`` of ``conversations``: the counts, cost and edits (``audit``) of its repair, and a digest.

    ``repaired_sha256`` covers the repaired ``role:text`` lines. Conversations without turns have
    zeros, no edits and the digest of an empty text.
    """
    found = stored(repairs(turns), "conversation_repairs")
    digests = turn_digests(repaired_turns(turns, found))
    wanted = conversations.select(F.col("conv_id").alias("wanted")).distinct()

    def same(df: DataFrame) -> Column:
        return F.col("wanted").eqNullSafe(df["conv_id"])

    joined = wanted.join(found, same(found), "left").drop("conv_id").join(digests, same(digests), "left")
    return joined.select(
        F.col("wanted").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS],
        F.coalesce("edits", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
