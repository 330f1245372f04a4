"""Licence statements in text, found by how much a template helps to compress them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirescreen.llm.batches import map_rows

# What names a licence, or speaks of licensing.  MIT is a word in some languages, so it counts in capitals only.
CUE = (
    r"(?i:licen[sc]|copyleft|permission|redistribut|public domain|creative commons|free software|gpl|\bbsd\b|\bmpl\b|apache|mozilla|\bcc[ -]by|\bcc0)"
    r"|\bMIT\b|\bISC\b"
)

# Names of common licences, by SPDX identifier.
NAMES = [
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MIT", "MIT License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC License"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", "GPL v2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", "GPL v3"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "LGPL v3"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "AGPL v3"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "MPL 2.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
]

# Standard notices and conditions.
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_TWO = (
    f"{BSD_OPENING} Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
NOTICES = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("BSD-2-Clause or BSD-3-Clause", BSD_OPENING),
    ("BSD-2-Clause", BSD_TWO),
    ("BSD-3-Clause", f"{BSD_TWO} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-2.0", GNU_NOTICE.format("General Public License", 2)),
    ("GPL-3.0", GNU_NOTICE.format("General Public License", 3)),
    ("LGPL-3.0", GNU_NOTICE.format("Lesser General Public License", 3)),
    ("AGPL-3.0", GNU_NOTICE.format("Affero General Public License", 3)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]

# Every licence also goes by its identifier.  A statement has "license" or "under" before a name, or is a name of several words.
SHORT = [*NAMES, *((x, x.replace("-", " ")) for x in dict(NAMES))]
TEMPLATES = NOTICES + NAMES + [(x, f"{form} {name}") for x, name in SHORT for form in ("License:", "under", "under the")]

# Words that tell licences, their versions and their variants apart; numbers do so too.
TELLING = set(
    "apache mit bsd isc gnu gpl lgpl agpl lesser affero mozilla mpl cc cc0 creative sa nc nd sharealike noncommercial noderivatives".split()
)
# A name states a licence only with one of these words in or around it.
GRANTING = re.compile("licen[sc]|releas|distribut|permi|dedicat|terms|available|cc0?$")
NEAR = 3
# A number that only counts a list's items is no word.
WORD = re.compile(r"(?:^|(?<=\n)|(?<=[:;.,] )|(?<=and ))[*#/ ]*\(?\d[.)](?=\s)|(\d+(?:\.\d+)*|cc0|[^\W\d_]+)", re.IGNORECASE)
UNIT_END = re.compile(r"\n|(?<=[.!?])\s+(?=[^\W\d_a-z]|[\"'(])")
PIECE = 8  # so many words in a row are enough to know a longer notice by
BLOCK, LONGEST = 512, 160  # words that are compressed at once, and those of the longest template


def words_of(text: str) -> list[tuple[str, int, int]]:
    """Lower-case words and numbers with their places; 2.0 is 2, and "v" and "version" are left out."""
    found = ((m[1].lower(), m.start(1), m.end(1)) for m in WORD.finditer(text) if m[1])
    short = ((re.sub(r"(\.0+)+$", "", w) if w[0].isdigit() else re.sub(r"(?<=gpl)v$", "", w), a, b) for w, a, b in found)
    return [x for x in short if x[0] not in ("v", "version")]


def tells(word: str) -> bool:
    return word in TELLING or word[0].isdigit()


class Template:
    """Words of a licence's wording, and how a text differs from them."""

    def __init__(self, name: str, text: str):
        self.name, self.words = name, [w for w, _, _ in words_of(text)]
        self.telling = {w for w in self.words if tells(w)}
        self.matcher = SequenceMatcher(None, autojunk=False)
        self.matcher.set_seq2(self.words)

    def differences(self, ours: list[str], max_changed: float) -> tuple | None:
        """``(is a piece, number of differences, first, end, added words, lacking words)`` of
        the span of ``ours`` that states this licence.

        The span has every word that tells the licence and none that tells another, and at least half of
        the template; of a template of up to five words it has all, in a row.  Or it is
        a piece of a longer notice: ``PIECE`` words or more, of which ``max_changed`` may differ.
        """
        size, spans = len(self.words), [(0, len(ours))]
        if self.telling <= set(ours) and self.telling:
            rarest = min(self.telling, key=ours.count)
            spans += [(max(0, i - size), i + size) for i, w in enumerate(ours) if w == rarest] if len(ours) > 2 * size else []
        elif size <= PIECE:
            return None
        found = []
        for start, stop in spans:
            part = ours[start:stop]
            self.matcher.set_seq1(part)
            runs, end = [], None
            for m in self.matcher.get_matching_blocks()[:-1]:
                if end is None or m.a - end > size // 2 or any(map(tells, part[end : m.a])):
                    runs.append([])
                runs[-1].append(m)
                end = m.a + m.size
            found += filter(None, (self._judge(ours, start, part, run, max_changed) for run in runs))
        return min(found, default=None)

    def _judge(self, ours: list[str], start: int, part: list[str], run: list, max_changed: float) -> tuple | None:
        common, a, b = sum(m.size for m in run), run[0].a, run[-1].a + run[-1].size
        added, inner = [], []
        for m, n in zip(run, run[1:]):
            added += part[m.a + m.size : n.a]
            inner += self.words[m.b + m.size : n.b]
        lacking = self.words[: run[0].b] + inner + self.words[run[-1].b + run[-1].size :]
        first, end = start + a, start + b
        if not any(GRANTING.match(w) for w in ours[max(0, first - NEAR) : end + NEAR]):
            return None
        if len(self.words) <= 5:
            return None if added or lacking else (False, 0, first, end, added, lacking)
        if 2 * common >= len(self.words) and self.telling and not any(map(tells, lacking)):
            return False, len(added) + len(lacking), first, end, added, lacking
        if not self.telling and len(lacking) <= max_changed * len(self.words):
            return False, len(added) + len(lacking), first, end, added, lacking
        beside = ours[max(0, first - 1) : first] + ours[end : end + 1]
        if common >= PIECE and len(added) + len(inner) <= max_changed * common and not any(map(tells, beside + inner)):
            return True, len(added) + len(inner), first, end, added, lacking
        return None


class TemplateScan:
    """Compresses blocks of text alone and with each template as a raw dictionary, and lets
    the wording confirm the templates that help most."""

    def __init__(self, templates: list[tuple[str, str]], max_changed: float):
        self.templates, self.max_changed = [Template(*t) for t in templates], max_changed
        self.known = {w for t in self.templates for w in t.words}
        plain = dict(write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        params = zstandard.ZstdCompressionParameters.from_level(19, source_size=1 << 12, **plain)
        raw = lambda words: zstandard.ZstdCompressionDict(" ".join(words).encode().ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.alone = zstandard.ZstdCompressor(compression_params=params)
        self.helped = [zstandard.ZstdCompressor(compression_params=params, dict_data=raw(t.words)) for t in self.templates]
        self.find = lru_cache(10_000)(self._find)  # most statements recur word for word

    def winner(self, ours: list[str]) -> tuple | None:
        """``(licence or None, first, end, bytes alone, bytes with its template, added words, lacking words)``.

        Templates are ranked by the bytes they save.  The first that the wording confirms wins, or one that saves nearly as
        much and differs less.  If that fits several licences equally well, the span states none.
        """
        data = " ".join(ours).encode()
        alone = len(self.alone.compress(data))
        sizes = [len(c.compress(data)) for c in self.helped]
        fits, least = [], 0.0
        for i in sorted(range(len(sizes)), key=sizes.__getitem__):
            if fits and alone - sizes[i] < least:
                break
            if near := self.templates[i].differences(ours, self.max_changed):
                least = least if fits else 0.9 * (alone - sizes[i])
                fits.append((*near[:2], i, near))
        if not fits:
            return None
        piece, changed, i, (_, _, first, end, added, lacking) = min(fits, key=lambda x: x[:3])
        rivals = {self.templates[j].name for p, c, j, near in fits if (p, c) == (piece, changed) and near[2] < end and first < near[3]}
        return self.templates[i].name if len(rivals) == 1 else None, first, end, alone, sizes[i], added, lacking

    def _find(self, block: str) -> list[tuple]:
        """The winners of a block, then of what is before and after them, in order."""
        words, found = block.split(" "), []
        todo = [(0, len(words))]
        while todo:
            a, b = todo.pop()
            if a < b and (best := self.winner(words[a:b])):
                name, first, end, *rest = best
                found.append((a + first, a + end, name, *rest))
                todo += [(a, a + first), (a + end, b)]
        return sorted(x for x in found if x[2])

    def blocks(self, text: str) -> Iterator[list[tuple[str, int, int]]]:
        """Words of neighbouring lines and sentences that have a cue, or whose words are nearly
        all known from templates, as in the middle of a wrapped notice."""
        block, cue, start = [], False, 0
        for stop in [*(m.end() for m in UNIT_END.finditer(text)), len(text)]:
            unit = text[start:stop]
            words = words_of(unit)
            named = re.search(CUE, unit) is not None
            if named or words and sum(w in self.known for w, _, _ in words) >= 0.8 * len(words):
                block += [(w, start + a, start + b) for w, a, b in words]
                cue |= named
            elif words:
                if cue:
                    yield block
                block, cue = [], False
            start = stop
        if cue:
            yield block

    def statements(self, text: str) -> Iterator[tuple]:
        """``(start, stop, licence, ...)`` of every statement in a text, each in place."""
        for block in self.blocks(text):
            done, step = 0, BLOCK - LONGEST
            for at in range(0, max(1, len(block) - LONGEST), step):
                last = at + BLOCK >= len(block)
                for first, end, *rest in self.find(" ".join(w for w, _, _ in block[at : at + BLOCK])):
                    if at + first >= done and (last or first < step):
                        done = at + end
                        yield block[at + first][1], block[done - 1][2], *rest


def scan_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_changed: float = 0.1,
) -> DataFrame:
    """One row per licence statement: id, ``line`` on which it begins (from 0), ``statement`` (its words as they stand in
    the text), ``license``, ``plain_bytes``, ``template_bytes``, ``added_words``, ``missing_words``.

    Neighbouring lines and sentences that speak of licensing make a block, so a notice may be wrapped.  Each
    block is compressed alone and with every template as a dictionary, and templates are ranked by the bytes they save.
    The differences in wording confirm the winner: words that tell licences apart (names, versions, variants)
    must agree, others may differ.  What is left of the block is searched again.

    Null and empty texts state nothing, and an empty table gives an empty result.  Rows that repeat an id each give their
    rows.  The opening of the BSD conditions alone is ``BSD-2-Clause or BSD-3-Clause``.
    """

    def rows(part: Iterator[tuple]) -> Iterator[tuple]:
        scan = TemplateScan(templates, max_changed)
        for name, text in part:
            for start, stop, *found in scan.statements(text):
                yield name, text.count("\n", 0, start), text[start:stop], *found

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(
        docs.where(F.col(text_col).rlike(CUE)).select(id_col, text_col), rows,
        f"`{id_col}` {kind}, line int, statement string, license string, plain_bytes int, template_bytes int, added_words array<string>, missing_words array<string>",
    )
