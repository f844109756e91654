"""Classifiers, line rules, pseudonyms and licences. All texts, insults and numbers are made up for the tests."""

import random
import zlib
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomstar.llm import labelled, licences, line_quality, pseudonyms, quality_neighbours, toxicity
from loomstar.llm.labelled import held_out, labelled_sample

WORDS = ["river", "stone", "garden", "window", "letter", "bridge", "summer", "paper", "market", "silver"]


def _prose(rng, extra=()):
    words = [rng.choice(WORDS) for _ in range(rng.randint(60, 200))]
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return ".\n".join(" ".join(words[i : i + 12]).capitalize() for i in range(0, len(words), 12)) + "."


def _labelled(spark, kinds, label):
    """Documents of two kinds with labels, and rows with NULLs and a clashing column."""
    rng = random.Random(8)
    texts = [(i, kinds[i % 2](rng), i % 2) for i in range(500)]
    odd = [(1000, None, None), (1001, "", 1), (1002, "word " * 30_000, 0), (None, "text", None)]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in texts + odd], "doc_id long, text string, score double")
    return docs, spark.createDataFrame([(i, y) for i, _, y in texts + odd], f"doc_id long, {label} int")


@pytest.mark.parametrize(
    "judge, label, kinds",
    [
        (toxicity.toxicity_scores, "toxic", (_prose, lambda rng: _prose(rng, ["dumbhead", "rotface"]))),
        (quality_neighbours.quality_scores, "quality", (lambda rng: _prose(rng).replace(" ", "## "), _prose)),
    ],
)
def test_held_out_documents_are_told_apart(spark, judge, label, kinds):
    docs, labels = _labelled(spark, kinds, label)
    rows = judge(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id < 500]
    assert len(tested) > 50
    assert np.mean([r.predicted == r.doc_id % 2 for r in tested]) > 0.95
    assert judge(docs, labels.limit(0)).count() == docs.count()
    assert judge(docs.limit(0), labels).count() == 0


def test_a_misspelt_insult_is_still_toxic():
    rng = random.Random(9)
    texts = [_prose(rng, ["dumbhead"] * (i % 2)) for i in range(400)]
    model = toxicity.fit(texts, np.arange(400) % 2)
    clean, known, misspelt = model.scores([_prose(rng), _prose(rng, ["dumbhead"]), _prose(rng, ["dumbheadd"])])
    assert clean < 0.5 < min(known, misspelt)


def test_an_insult_of_three_labelled_texts_is_toxic():
    rng = random.Random(9)
    texts = [_prose(rng, ["fishbrain" if i in (1, 3, 5) else "dumbhead"] * (i % 2)) for i in range(400)]
    clean, rare = toxicity.fit(texts, np.arange(400) % 2).scores([_prose(rng), _prose(rng, ["fishbrain"])])
    assert clean < 0.5 < rare


@pytest.mark.parametrize(
    "good, bad",
    [
        (["river", "stone", "paper", "light"], ["bonus", "prize", "offer", "click"]),
        (["река", "поле", "лист", "свет"], ["приз", "банк", "ключ", "бонд"]),
        (["河流", "石头", "花园", "窗户"], ["奖金", "优惠", "点击", "免费"]),
    ],
)
def test_bad_texts_are_known_by_their_wording_alone(good, bad):
    rng = random.Random(10)
    shared = {"r": "table", "р": "стол", "河": "桌子"}[good[0][0]]
    gap = "" if good[0][0] == "河" else " "

    def text(words):
        return gap.join(rng.choice([*words, shared, shared]) for _ in range(80)) + " ."

    model = quality_neighbours.fit([text(good if i % 2 else bad) for i in range(200)], np.arange(200) % 2)
    scores = model.scores([text(good if i % 2 else bad) for i in range(40)])
    assert scores[1::2].min() > 0.7 and scores[0::2].max() < 0.3


def test_held_out_ids_follow_their_checksum(spark):
    import zlib

    rows = spark.range(50).select("id", held_out(F.col("id")).alias("out")).collect()
    assert [r.out for r in rows] == [zlib.crc32(str(r.id).encode()) % 5 == 0 for r in rows]


def _counts(text):
    words, seen, doubled = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            doubled += line in seen
            seen.add(line)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), doubled, len(covered)


def test_line_rules_count_whole_texts_and_drop_boilerplate(spark):
    docs, labels = _labelled(spark, (lambda rng: _prose(rng).replace(" ", "## "), _prose), "quality")
    rows = line_quality.quality_rules(docs, labels).where("doc_id is not null").collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    good = [r.kept for r in rows if r.doc_id < 500 and not r.base_failed and r.doc_id % 2]
    bad = [r.kept for r in rows if r.doc_id < 500 and not r.doc_id % 2]
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.05


def test_the_most_likely_line_labels_equal_those_of_all_labellings():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lead, c = rng.normal(size=6), rng.uniform(0, 2)
        lines = line_quality.TextLines(None, lead[:, None], np.array([0, 6]), np.ones(6))
        found = line_quality.LineLabels(np.ones(1), c).content(lines)

        def value(y):
            return (lead * y).sum() + c * (y[1:] == y[:-1]).sum()

        every = [np.array([m >> k & 1 for k in range(6)]) for m in range(64)]
        assert value(found.astype(int)) == pytest.approx(max(map(value, every)))


def test_pseudonyms_keep_formats_and_links(spark):
    text = "Card 4111 1111 1111 1111, +1 (017) 555-7713, 10.0.0.7, born 1987-02-28, 123-45-6789, ann.9@mail.example.com"
    rows = [(1, text, "a"), (2, "paid 4111-1111-1111-1111", "b"), (3, None, None), (4, "", ""), (5, "4111111111111112 1987-02-30", "")]
    docs = spark.createDataFrame(rows + [(6, "1 " * 100_000 + "x" * 200_000, "")], "doc_id long, text string, old string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(docs, "key").collect()}
    new = got[1].text
    assert got[1].n_pseudonyms == 6 and re.sub(r"\d+\.\d+\.\d+\.\d+", "", re.sub("[a-z]", "a", new)).count("-") == text.count("-")
    assert not any(value in new for value in re.findall(r"[\d-]{9,}|ann\.9", text))
    card = re.search(r"Card ([\d ]{19})", new)[1].replace(" ", "")
    assert got[2].text.replace("-", "") == f"paid {card}" and got[1].old == "a"
    digits = [int(x) for x in card[::-1]]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert (got[3].text, got[4].text, got[5].text) == (None, "", rows[4][1])


def test_numbers_beside_cards_and_phones_are_no_part_of_them(spark):
    """The card and phone numbers are made up for the test."""
    values = ["4111 1111 1111 1111", "4111111111111111", "3782 822463 10005", "6212 3456 7890 1234 569", "+1 212 555 0100", "+49 30 1234 5678"]
    beside = ["{}", "{} 12/27", "{} 123", "{} 2027", "12/27 {}", "123 {}", "2027 {}", "1234 {} 5678", "{} 123-45-6789"]
    rows = [(len(beside) * i + k, form.format(value)) for i, value in enumerate(values) for k, form in enumerate(beside)]
    rows.append((1000, "4111 1111 1111 1111 5500 0000 0000 0004"))
    got = dict(pseudonyms.pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "key").select("doc_id", "text").collect())
    for i, value in enumerate(values):
        new = got[len(beside) * i]
        assert new != value
        for k, form in enumerate(beside[:-1]):
            if value.startswith(("6212", "+49")) and k in (2, 7):
                assert value not in got[len(beside) * i + k]  # a group may belong to either number
            else:
                assert got[len(beside) * i + k] == form.format(new)
        assert got[len(beside) * i + len(beside) - 1].startswith(new) and "123-45-6789" not in got[len(beside) * i + len(beside) - 1]
    assert got[1000][:19] == got[0] and "5500 0000" not in got[1000]


def test_phones_and_dates_are_found_in_their_usual_forms(spark):
    """The phone numbers and dates are made up for the test."""
    phones = ["(212) 555-0100", "212-555-0100", "212.555.0100", "1-212-555-0100", "+1 212 555 0100", "020 7946 0958", "01 23 45 67 89", "(030) 123 4567"]
    forms = {"12/31/1980": "%m/%d/%Y", "31/12/1980": "%d/%m/%Y", "31.12.1980": "%d.%m.%Y", "31-12-1980": "%d-%m-%Y", "1980/12/31": "%Y/%m/%d"}
    forms |= {"1/5/1980": "%m/%d/%Y", "31.12.80": "%d.%m.%y", "31 December 1980": "%d %B %Y", "Dec 31, 1980": "%b %d, %Y", "May 3, 1980": None}
    invalid = ["31.13.1980", "99/99/1980", "112-155-0100", "1.2.3"]
    values = phones + list(forms) + invalid
    docs = spark.createDataFrame([(i, f"on {v}, and") for i, v in enumerate(values)], "doc_id long, text string")
    rows = pseudonyms.pseudonymised(docs, "key").orderBy("doc_id").collect()
    new = dict(zip(values, (r.text[3:-5] for r in rows)))
    assert [v for v in values if new[v] == v] == invalid
    assert all(re.sub(r"\d", "9", new[v]) == re.sub(r"\d", "9", v) for v in phones)
    assert len({re.sub(r"\D", "", new[v])[-10:] for v in phones[:5]}) == 1
    for v, form in forms.items():
        assert form is None or datetime.strptime(new[v], form)


def test_number_pairs_are_permuted(spark):
    pairs = spark.range(12 * 7).select(pseudonyms.permuted_number(F.floor(F.col("id") / 7), F.col("id") % 7, 12, 7, "k").alias("x"))
    assert {tuple(r.x) for r in pairs.collect()} == {(a, b) for a in range(12) for b in range(7)}


def test_licences_are_found_and_inherited_from_the_nearest_folder(spark):
    rows = [
        (1, "LICENSE", "Released under the MIT License."),
        (2, "a/b/LICENSE", "Licensed under the Apache License, Version 2.0."),
        (3, "a/x.txt", "plain text"),
        (4, "a/b/c/x.txt", "more text"),
        (5, "a/b/y.txt", "code\nLicensed under CC BY-NC 4.0.\ncode"),
        (6, None, None),
        (7, "a/b/z.txt", ""),
    ]
    files = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, path string, text string, licence string")
    got = {r.doc_id: (r.licence, r.inherited_from) for r in licences.file_licences(files).collect()}
    assert got == {
        1: ("MIT", None),
        2: ("Apache-2.0", None),
        3: ("MIT", ""),
        4: ("Apache-2.0", "a/b"),
        5: ("CC-BY-NC-4.0", None),
        6: (None, None),
        7: ("Apache-2.0", "a/b"),
    }


def test_texts_without_anchor_words_reach_no_template():
    _, weighted = licences.template_weights()
    found = licences.anchors(weighted, licences.LEAST_SIMILARITY)
    for terms in weighted:
        rest = sum(w * w for t, w in terms.items() if t not in found)
        assert rest < licences.LEAST_SIMILARITY**2


GNU_TITLE = "                    GNU {}GENERAL PUBLIC LICENSE\n                       Version {}\n\n Copyright (C) Free Software Foundation, Inc.\n"
GNU_HEADER = """/*
 * This file is part of Example.
 *
 * Example is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{}}
"""
SECTION_13 = """
  13. Use with the GNU Affero General Public License.

  Notwithstanding any other provision of this License, you have
permission to link or combine any covered work with a work licensed
under version 3 of the GNU Affero General Public License into a single
combined work, and to convey the resulting work.
"""
BSD = """Copyright (c) 2020, Example
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE.
"""
ENDORSE = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
MIT = """Copyright (c) 2020 Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""


def test_the_wording_of_real_licence_files_is_known(spark):
    texts = [
        ("GPL-3.0", GNU_TITLE.format("", "3, 29 June 2007") + SECTION_13),
        ("GPL-3.0", "### GNU GENERAL PUBLIC LICENSE\n\nVersion 3, 29 June 2007\n" + SECTION_13),
        ("GPL-2.0", GNU_TITLE.format("", "2, June 1991")),
        ("LGPL-3.0", GNU_TITLE.format("LESSER ", "3, 29 June 2007")),
        ("AGPL-3.0", GNU_TITLE.format("AFFERO ", "3, 19 November 2007")),
        ("GPL-3.0", GNU_HEADER.format("", 3)),
        ("GPL-2.0", GNU_HEADER.format("", 2)),
        ("LGPL-2.1", GNU_HEADER.format("Lesser ", "2.1")),
        ("AGPL-3.0", GNU_HEADER.format("Affero ", 3)),
        ("BSD-2-Clause", BSD.format("")),
        ("BSD-3-Clause", BSD.format(ENDORSE)),
        ("MIT", MIT),
    ]
    rows = [(2 * i + k, f"{i}/{name}", text) for i, (_, t) in enumerate(texts) for k, (name, text) in enumerate([("LICENSE", t), ("a/x.c", "code")])]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    found = {r.doc_id: r.licence for r in licences.file_licences(files).collect()}
    assert [found[2 * i] for i in range(len(texts))] == [name for name, _ in texts]
    assert [found[2 * i + 1] for i in range(len(texts))] == [name for name, _ in texts]


def test_labelled_texts_are_whole_and_bounded_and_each_id_teaches_once(spark, monkeypatch):
    monkeypatch.setattr(labelled, "MOST_BYTES", 50_000)
    ids = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5]
    texts = {i: "long " * 20_000 if i % 7 == 0 else f"short text {i}" for i in ids}
    rows = [(i, t) for i, t in texts.items()] + [(ids[1], "z repeated id")] * 500
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in ids], "doc_id long, quality int")
    got = labelled_sample(docs, labels, "quality", {1: 1000, 0: 1000}).toPandas()
    assert sorted(got["text"]) == sorted(t for t in texts.values() if len(t) < 50_000)


def test_a_bsd_text_of_any_length_is_known(spark):
    body = next(text for name, text in licences.WORDINGS if name == "BSD-3-Clause" and len(text) > 500)
    spread = body.replace(" ", " " * 40)  # more white space than words
    found = licences.own_licences(spark.createDataFrame([(1, "Preface.\n\n" + spread)], "doc_id long, text string")).first()
    assert found.own_licence == "BSD-3-Clause" and found.similarity > 0.9


def test_texts_of_one_or_two_bytes_are_judged_like_others():
    texts = ["a", "b", "ab", "!"] * 20 + ["###", "#|", "#", "##"] * 20
    model = quality_neighbours.fit(texts, np.repeat([1, 0], 80))
    good, bad, nothing = model.scores(["a", "#", " "])
    assert good > 0.7 and bad < 0.3 and nothing == 0


def test_a_single_boilerplate_line_between_sentences_is_found():
    rng = random.Random(9)
    menu = "Home | About | Contact | Login"
    bad = ["\n".join([menu, "Share | Print | Email", "HOT OFFER!!! 50% OFF!!!"] * 4 + _prose(rng).split("\n")[:2]) for _ in range(60)]
    good = [_prose(rng) + (f"\n{menu}\n{_prose(rng)}" if i % 4 == 0 else "") for i in range(60)]
    model = line_quality.fit(good + bad, np.repeat([1, 0], 60))
    sentences = _prose(rng).split("\n")[:4]
    for place in range(1, 4):
        lines = [*sentences[:place], menu, *sentences[place:]]
        found = model.content(line_quality.read_lines(["\n".join(lines).encode()]))
        assert found.tolist() == [line != menu for line in lines]
