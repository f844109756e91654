"""Licences of files: notices found by sparse TF-IDF cosine, and inheritance down the folders.

Every line and every paragraph of a file, and its opening, is compared with the notices
and with the titles, headers and texts of licences below. Only those that hold one of a
few anchor words are weighed at all; the anchors are chosen so that the rest of any
notice is too light to reach the least similarity without them.
A file without a notice of its own takes the licence of the nearest folder above it
that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SIMILARITY = 0.6
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|notice|unlicense)([.-].*)?$"

_FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
_LATER = " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_ENDORSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_NO_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions: "
)

# Titles, opening paragraphs, source headers and, if short, whole texts of common licences: licence, wording.
WORDINGS = [
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", _FREE + "General Public License" + _LATER.format(3)),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", _FREE + "General Public License" + _LATER.format(2)),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-1.0", _FREE + "General Public License" + _LATER.format(1)),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.0", _FREE + "Library General Public License" + _LATER.format(2)),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", _FREE + "Lesser General Public License" + _LATER.format(3)),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", _FREE + "Lesser General Public License" + _LATER.format("2.1")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", _FREE + "Affero General Public License" + _LATER.format(3)),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MIT", _MIT),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", _BSD + _NO_WARRANTY),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", _BSD + _ENDORSE + _NO_WARRANTY),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
]
# Words without which a text is none of these wordings.
KEYS = {"gnu", "apache", "mozilla", "granted", "redistribution", "bsd", "commons"}

# One-sentence notices by which common licences are announced: licence, notice.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("proprietary", "Copyright. All rights reserved. No reproduction without permission"),
]
# Everyday words, which serve as anchors last.
COMMON = {"a", "all", "and", "any", "are", "by", "in", "is", "no", "of", "or", "person", "the", "this", "to", "use", "with", "work"}
# Lines of marks only, such as those of comments, end a paragraph. A title can take two lines with space between,
# and the licences of the BSD family differ in single paragraphs, so these are compared from end to end.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
OPENING = r"^[^\p{L}\p{N}]*+[^\n]++\n[^\p{L}\p{N}]*+[^\n]++"
BSD_BEGIN, BSD_END = "Redistribution and use in source", r"(?is)^.*?\bsuch\W+damage"
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"


def _terms(text: str) -> list[str]:
    return re.findall(TERM, text.lower())


def template_weights(templates: list[tuple[str, str]] = TEMPLATES) -> tuple[dict[str, float], list[dict[str, float]]]:
    """Rarity of every template term, and each template's terms with weights of total length one."""
    bags = [_terms(text) for _, text in templates]
    spread = {t: sum(t in bag for bag in bags) for bag in bags for t in bag}
    rarity = {t: math.log(1 + len(bags) / n) for t, n in spread.items()}
    weighted = []
    for bag in bags:
        raw = {t: bag.count(t) * rarity[t] for t in bag}
        length = math.sqrt(sum(w * w for w in raw.values()))
        weighted.append({t: w / length for t, w in raw.items()})
    return rarity, weighted


def anchors(weighted: list[dict[str, float]], least: float) -> set[str]:
    """Terms of which every text that reaches ``least`` with some template holds at least one."""
    chosen: set[str] = set()
    for terms in weighted:
        rest = sum(w * w for t, w in terms.items() if t not in chosen)
        for term, weight in sorted(terms.items(), key=lambda x: (x[0] in COMMON, -x[1], x[0])):
            if rest < least * least:
                break
            if term not in chosen:
                chosen.add(term)
                rest -= weight * weight
    return chosen


def best_licence(
    units: Iterable[str], notices: tuple[dict, list[dict]], wordings: tuple[dict, list[dict]]
) -> tuple[str | None, float | None]:
    """The licence whose notice or wording is most similar to any of the units, and the cosine.

    ``notices`` and ``wordings`` are the weights of TEMPLATES and WORDINGS.
    """
    best = (LEAST_SIMILARITY, "")
    for unit in units:
        counts = Counter(_terms(unit))
        for templates, (rarity, weighted) in ((TEMPLATES, notices), (WORDINGS, wordings)):
            if templates is WORDINGS and KEYS.isdisjoint(counts):
                continue
            unknown = math.log(1 + len(templates))
            own = {t: n * rarity.get(t, unknown) for t, n in counts.items()}
            length = math.sqrt(sum(w * w for w in own.values()))
            for (licence, _), template in zip(templates, weighted):
                cosine = sum(w * own.get(t, 0.0) for t, w in template.items()) / max(length, 1e-12)
                best = max(best, (round(cosine, 6), licence))
    return (best[1], best[0]) if best[1] else (None, None)


def own_licences(files: DataFrame) -> DataFrame:
    """Add ``own_licence`` and ``similarity`` of the best notice in every whole ``text``, or NULLs."""
    notices, wordings = template_weights(), template_weights(WORDINGS)
    some = "|".join(sorted(re.escape(t) for t in anchors(notices[1], LEAST_SIMILARITY) | KEYS))
    pattern = rf"(?i)(?<![a-z0-9])(?:{some})(?![a-z0-9])"
    text = F.col("text").cast("string")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(pattern))
    paragraphs = F.filter(F.split(text, PARAGRAPH_END), lambda x: x.contains("\n") & x.rlike(pattern))
    after = F.split(text, rf"(?i)\b{BSD_BEGIN}")  # each part is searched once, however long it is
    ends = F.transform(F.slice(after, 2, F.greatest(F.size(after) - 1, F.lit(0))), lambda x: F.regexp_extract(x, BSD_END, 0))
    bsd = F.transform(F.filter(ends, lambda x: x != ""), lambda x: F.concat(F.lit(BSD_BEGIN), x))
    others = F.filter(
        F.concat(F.array(F.regexp_extract(text, OPENING, 0)), bsd),
        lambda x: x.rlike(pattern),
    )

    def judge(batch: pd.Series) -> pd.DataFrame:
        found = [
            best_licence(units, notices, wordings) if units is not None and len(units) else (None, None) for units in batch
        ]
        return pd.DataFrame(found, columns=["own_licence", "similarity"]).astype({"similarity": "float64"})

    judged = F.pandas_udf(judge, "own_licence string, similarity double")(F.concat(lines, paragraphs, others))
    return files.withColumn("__best", judged).select(*files.columns, "__best.*")


def file_licences(files: DataFrame) -> DataFrame:
    """The licence of every file (``doc_id``, ``path``, ``text``): its own, or that of the nearest folder above.

    Returns per row ``doc_id``, ``path``, ``own_licence``, ``similarity``, ``licence``
    and ``inherited_from`` (the folder, for files without a notice). Without either, or
    without a path, ``licence`` is the own one or NULL. A folder with several licence
    files counts by the most similar notice, then the last licence in alphabetical order.

    Inheritance is worked out once per folder, whose number is far below that of files,
    and then joined to the files; large folders are split by adaptive execution.
    """
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    own = own_licences(files.select("doc_id", F.col("path").cast("string").alias("path"), "text")).drop("text")
    own = own.withColumn("folder", folder)
    notices = own.where(F.col("own_licence").isNotNull() & F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILES))
    granted = notices.groupBy(F.col("folder").alias("above")).agg(
        F.max(F.struct("similarity", "own_licence"))["own_licence"].alias("granted")
    )
    steps = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    folders = files.select(F.regexp_replace(F.col("path").cast("string"), "/?[^/]*$", "").alias("folder")).distinct()
    chain = folders.where("folder is not null").select("folder", F.explode(F.array_union(F.array(F.lit("")), ancestors)).alias("above"))
    nearest = chain.join(granted, "above").groupBy("folder").agg(
        F.max(F.struct(F.length("above"), "above", "granted")).alias("nearest")
    )
    out = own.join(nearest, "folder", "left")
    inherited = F.col("own_licence").isNull()
    return out.select(
        "doc_id",
        "path",
        "own_licence",
        "similarity",
        F.coalesce("own_licence", "nearest.granted").alias("licence"),
        F.when(inherited, F.col("nearest.above")).alias("inherited_from"),
    )
