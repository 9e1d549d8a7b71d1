"""License notices in text, whole or in part.

Each template is known by a few fingerprints: of every run of short word windows the least is kept (winnowing), so any
copied stretch of a few words shares one. An index from fingerprint to template and place picks candidates,
and an alignment in a band around the place tells which words match, how much of the template that is, and
where in the text it stands. Copies that are cut short or hold longer insertions are put together from
the runs of words that they share with the template.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from bosun.llm.words import rows, window_hashes, word_hashes

GNU = (("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")), ("LGPL", "Library General", ("2.0",)), ("AGPL", "Affero General", ("3.0",)))
# Licenses that are mostly named in a line: short name, name, versions.
NAMED = (
    *((short, f"GNU {kind} Public License", versions) for short, kind, versions in GNU),
    ("Apache", "Apache License", ("1.1", "2.0")),
    ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("CDDL", "Common Development and Distribution License", ("1.0", "1.1")),
    ("EUPL", "European Union Public Licence", ("1.1", "1.2")),
    ("BSL", "Boost Software License", ("1.0",)),
    ("Artistic", "Artistic License", ("1.0", "2.0")),
)
COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def spelled(version: str) -> list[str]:
    """How a version is written: 2.0 also as 2."""
    return [f"{word}{n}" for n in dict.fromkeys((version, version.removesuffix(".0"))) for word in ("version ", "v", "v. ", "")]


def named_notices() -> list[tuple[str, str]]:
    """Lines and file headers that differ only in a license's name and version."""
    out = []
    for short, name, versions in NAMED:
        out += [(f"{short}-{v}", f"Licensed under the {{{name} {as_}}}") for v in versions for as_ in spelled(v)]
    for short, kind, versions in GNU:
        for v in (None, *versions):
            either = f"either {{version {v.removesuffix('.0')}}} of the License, or (at your option) any later version" if v else "any version"
            for work in ("program", "library"):
                header = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {{GNU {kind} Public License}} as published by the Free Software Foundation, {either}."
                out.append((f"{short}-{v}" if v else short, header))
    for short, name in COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            out.append((f"CC-{short}-{v}", f"Licensed under {{CC {short} {v}}}."))
            out += [(f"CC-{short}-{v}", f"This work is licensed under a {{Creative Commons {name} {v}}} {port} License.") for port in ("International", "Unported")]
    return out


# Notices by license; a license can have several. Words in braces tell it from others: a copy has them unbroken.
NOTICES: tuple[tuple[str, str], ...] = (
    *named_notices(),
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "Licensed under the {MIT License}."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the {Apache License}, {Version 2.0}."),
    ("Apache-2.0", 'Licensed under the {Apache License}, {Version 2.0} (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-3.0", "This work is licensed under the {GNU General Public License, version 3}."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, {v. 2.0}. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-1.1", 'The contents of this file are subject to the {Mozilla Public License Version 1.1} (the "License"); you may not use this file except in compliance with the License.'),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the {Eclipse Public License v1.0} which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the {Eclipse Public License 2.0} which is available at"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the {Eclipse Public License v2.0} which accompanies this distribution"),
    ("ISC", "Licensed under the {ISC License}."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",
    ),
    ("CC0-1.0", "Licensed under {CC0 1.0}."),
    ("CC0-1.0", "Licensed under {Creative Commons Zero} v1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions",
    ),
    ("proprietary", "All rights reserved."),
)

WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
GRAM = 3  # words of a fingerprint
RUN = 2  # windows of which the least is kept


def winnowed(hashes: np.ndarray) -> dict[int, int]:
    """Place -> fingerprint for the least of every RUN neighbouring windows; all words make one if they are fewer."""
    grams = window_hashes(hashes, min(GRAM, len(hashes)))
    return {p: int(grams[p]) for i in range(max(1, len(grams) - RUN + 1)) for p in [i + int(grams[i : i + RUN].argmin())]} if len(hashes) else {}


def phrase(words: list[bytes]) -> bytes:
    """Words in a form in which one phrase can be sought in another."""
    return b" " + b" ".join(words) + b" "


class Templates:
    """The notices with their inverted index of fingerprints."""

    def __init__(self, notices: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in notices]
        self.words = [WORD.findall(text.lower().encode()) for _, text in notices]
        self.needed = [[phrase(WORD.findall(x.lower().encode())) for x in re.findall(r"\{(.*?)\}", text)] for _, text in notices]
        index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, found in enumerate(self.words):
            for place, mark in winnowed(word_hashes(found)).items():
                index[mark].append((t, place))
        self.index: Mapping[int, list[tuple[int, int]]] = dict(index)
        self.marks = np.array(sorted(index), np.uint64)

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """(template, place in the text where it would begin) for each fingerprint in the text."""
        grams = window_hashes(hashes, GRAM)
        return {(t, int(i) - place) for i in np.flatnonzero(np.isin(grams, self.marks)) for t, place in self.index[int(grams[i])]}


def aligned(template: list[bytes], text: list[bytes], begin: int, band: int) -> list[int]:
    """Places in `text` of the template's words in their best common order, with shifts of up to `band` words from `begin`."""
    width = 2 * band + 1
    best = np.zeros((len(template) + 1, width + 1), np.int32)
    for i, word in enumerate(template, 1):
        for k in range(width):
            j = begin + i - 1 + k - band  # the band moves along with the template
            same = 0 <= j < len(text) and text[j] == word
            best[i, k] = max(best[i - 1, k] + same, best[i, k - 1] if k else 0, best[i - 1, k + 1])
    found, i, k = [], len(template), width - 1
    while i and best[i, k]:
        j = begin + i - 1 + k - band
        if 0 <= j < len(text) and text[j] == template[i - 1] and best[i, k] == best[i - 1, k] + 1:
            found.append(j)
            i -= 1
        elif k and best[i, k] == best[i, k - 1]:
            k -= 1
        elif k + 1 < width and best[i, k] == best[i - 1, k + 1]:
            i, k = i - 1, k + 1
        else:
            i -= 1
    return found[::-1]


def joined(template: list[bytes], text: list[bytes], begins: list[int], gap: int) -> list[tuple[int, int, int]]:
    """(matching words, first place, last place) of chains of shared runs in the template's order, up to `gap` words apart.

    Runs have GRAM words at least, so that scattered common words don't count. A chain is given for each run that it can end with.
    """
    runs = []
    for begin in begins:
        i = max(0, -begin)
        while i < len(template) and begin + i < len(text):
            start = i
            while i < len(template) and begin + i < len(text) and text[begin + i] == template[i]:
                i += 1
            if i - start >= GRAM:
                runs.append((begin + start, start, i - start))
            i += 1
    runs.sort()
    chains: list[tuple[int, int, int]] = []
    for k, (place, start, size) in enumerate(runs):
        best = (size, place, place + size - 1)
        for j in range(k - 1, -1, -1):
            before, own, length = runs[j]
            if place - before > gap + len(template):
                break
            twice = max(0, before + length - place, own + length - start)  # words that both runs claim
            if own < start and twice < size and place + twice - before - length <= gap and chains[j][0] + size - twice > best[0]:
                best = (chains[j][0] + size - twice, chains[j][1], place + size - 1)
        chains.append(best)
    return chains


def notices_in(text: str | None, templates: Templates, least: float, band: int, least_words: int = 12, gap: int = 40) -> list[dict]:
    """All notices in a text in order of place; where two overlap, the one with more matching words."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    found = WORD.findall(data)
    matches = []
    begins: dict[int, list[int]] = defaultdict(list)
    for t, begin in templates.candidates(word_hashes(found)):
        begins[t].append(begin)
    whole = phrase(found) if begins else b""
    for t, places in begins.items():
        template, needed = templates.words[t], templates.needed[t]
        if not all(x in whole for x in needed):
            continue
        copies = [(len(at), at[0], at[-1]) for begin in places if (at := aligned(template, found, begin, band)) and len(at) >= least * len(template)]
        copies += [x for x in joined(template, found, places, min(gap, len(template))) if x[0] >= min(least_words, least * len(template))]
        for words, first, last in copies:
            if not needed or all(x in phrase(found[first : last + 1]) for x in needed):
                matches.append((words, words / len(template), -first, last, templates.names[t]))
    taken: list[dict] = []
    spans = [m.span() for m in WORD.finditer(data)] if matches else []
    for words, share, first, last, name in sorted(matches, reverse=True):
        start, end = spans[-first][0], spans[last][1]
        if all(end <= x["start"] or x["end"] <= start for x in taken):
            taken.append({"license": name, "coverage": share, "matched_words": words, "start": start, "end": end})
    for x in taken:  # from bytes to characters
        x |= {k: len(data[: x[k]].decode("utf-8", "surrogatepass")) for k in ("start", "end")}
    return sorted(taken, key=lambda x: x["start"])


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, least: float = 0.8, band: int = 4, least_words: int = 12, gap: int = 40) -> DataFrame:
    """One row for each notice in `docs`: doc_id, license, coverage (share of the template's words), matched_words, start, end (characters).

    A copy counts with a coverage of `least`, and a part of one with `least_words` words in runs. `band` is the words by which
    a copy may shift against its template, `gap` the most that can stand between two runs. Null and empty texts hold none;
    repeated rows are reported each.
    """
    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("license", pa.string()), ("coverage", pa.float64()), ("matched_words", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
    templates = Templates(notices)

    def scan(batches):
        for block in rows(batches):
            yield pa.RecordBatch.from_pylist([{"doc_id": r["doc_id"]} | x for r in block for x in notices_in(r["text"], templates, least, band, least_words, gap)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind.simpleString()}, license string, coverage double, matched_words long, start long, end long")
