"""License notices and texts in documents, found by fingerprints and confirmed by alignment.

The templates are the full texts in ``license_texts``, one file by SPDX id, and
the usual short notices.  They are cut into runs of three words, and of every
three neighbouring runs the one with the least hash is kept (winnowing), so any
five words copied from a template share a fingerprint with it.  The fingerprints
form an inverted index that every task holds.  Where a document hits the index,
the template is aligned with the words around the hit inside a band, which
allows for changed, missing and added words, and the share of the template that
matched is reported with its place in the text.  Licenses of one family differ
in a word or a number only, so these have to agree before a license is named.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlake.llm.text import PrefixHash, TextBlock, mix, text_blocks, words
from eventlake.sources.storage import read_table

RUN = 3
WINNOW = 3
BAND = 6
LONG = 95  # words from which a template is a license text, not a notice

_SIGN = np.ones(256, dtype=bool)
_SIGN[list(b"abcdefghijklmnopqrstuvwxyz0123456789")] = False
_SIGN[128:] = False

#: Words that tell a license from others with nearly the same text.
_KINDS = frozenset(b"affero lesser noncommercial sharealike noderivatives".split())
#: In a notice these tell licenses apart too, as does every word with a digit.
_NAMES = _KINDS | frozenset(b"nc sa nd commercial alike derivatives noderivs mit apache gpl lgpl agpl gfdl mpl bsd isc zlib "
                            b"unlicense ofl bsl wtfpl artistic unicode mozilla boost".split())

_GNU = (
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("LGPL", "Lesser General Public License", ("2", "2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
)
_CREATIVE = (
    ("BY", ("Attribution",)),
    ("BY-SA", ("Attribution-ShareAlike", "Attribution-Share Alike")),
    ("BY-ND", ("Attribution-NoDerivatives", "Attribution-NoDerivs")),
    ("BY-NC", ("Attribution-NonCommercial", "Attribution-Non-Commercial")),
    ("BY-NC-SA", ("Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike")),
    ("BY-NC-ND", ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs")),
)
_OTHERS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Licensed under the Simplified BSD License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Licensed under the New BSD License."),
    ("ISC", "Licensed under the ISC License."),
    ("Zlib", "Licensed under the zlib License."),
    ("Unlicense", "Released into the public domain under the Unlicense."),
    ("Unlicense", "Licensed under the Unlicense."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "Licensed under the Creative Commons CC0 1.0 Universal License."),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights "
                "to this software to the public domain worldwide. This software is distributed without any warranty."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
)


def _notices() -> Iterator[tuple[str, str]]:
    """Pairs of SPDX id and template: the short notices, then the full texts."""
    yield from _OTHERS
    for short, name, versions in _GNU:
        for version in versions:
            spdx = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            yield spdx, f"This work is licensed under the GNU {name}, version {version}."
            yield spdx, f"Licensed under the GNU {name}, version {version}."
            yield spdx, f"Licensed under the GNU {name} v{version}."
            yield spdx, f"Licensed under the {short}v{version}."
            yield spdx, f"Licensed under the {short} version {version}."
            for thing in ("program", "library"):
                yield spdx, (f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU "
                             f"{name} as published by the Free Software Foundation, either version {version} of the License")
            yield spdx, (f"you can redistribute it and/or modify it under the terms of the GNU {name} version {version} "
                         "as published by the Free Software Foundation")
    for short, names in _CREATIVE:
        for version in ("2.0", "2.5", "3.0", "4.0"):
            yield f"CC-{short}-{version}", f"Licensed under CC {short} {version}."
            for name in names:
                scope = "International" if version == "4.0" else "Unported"
                yield f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License."
                yield f"CC-{short}-{version}", f"Licensed under the Creative Commons {name} {version} License."
    for path in sorted(files("eventlake.llm").joinpath("license_texts").iterdir(), key=lambda p: p.name):
        spdx = path.name.removesuffix(".txt")
        yield spdx, f"SPDX-License-Identifier: {spdx}"
        yield spdx, path.read_text(encoding="utf-8")


#: Notices and license texts by SPDX license id.
NOTICES = tuple(_notices())


def _hashed(block: TextBlock) -> tuple[np.ndarray, np.ndarray, object]:
    """Word hashes, hashes of every run of words (0 where it would cross texts), and the words."""
    found = words(block, _SIGN)
    word = PrefixHash(block.data).spans(found.starts, found.ends)
    runs = np.zeros(len(word), dtype=np.uint64)
    if len(word) >= RUN:
        n = len(word) - RUN + 1
        own = word[:n]
        for k in range(1, RUN):
            own = mix(own + word[k : k + n])
        runs[:n] = np.where(found.doc[:n] == found.doc[RUN - 1 :], own, 0)
    return word, runs, found


def _telling(text: bytes, names: frozenset[bytes] = _NAMES) -> list[bytes]:
    """The words of a lower-case text that tell licenses apart, in order."""
    return [w for w in re.findall(rb"[a-z0-9\x80-\xff]+", text) if w in names or re.search(rb"[0-9]", w)]


class TemplateIndex:
    """Winnowed fingerprints of templates: fingerprint -> (template, word offset)."""

    def __init__(self, notices: tuple[tuple[str, str], ...]) -> None:
        self.names = [name for name, _ in notices]
        self.words: list[np.ndarray] = []
        self.telling: list[list[bytes]] = []
        self.band: list[int] = []  # words that may be added or missing on the way
        places: list[tuple[int, int, int]] = []
        for block in text_blocks(pa.array([text for _, text in notices])):
            block = block.lowered()
            word, runs, found = _hashed(block)
            for i in range(len(block)):
                lo, hi = found.first[i], found.first[i + 1]
                template = len(self.words)
                self.words.append(word[lo:hi])
                self.telling.append(_telling(bytes(block.data[block.offsets[i] : block.offsets[i + 1]])))
                self.band.append(max(BAND, int(hi - lo) // 16))
                own = runs[lo : max(lo + 1, hi - RUN + 1)]
                kept = {s + int(np.argmin(own[s : s + WINNOW])) for s in range(max(1, len(own) - WINNOW + 1))}
                places += [(int(own[offset]), template, offset) for offset in kept]
        places.sort()
        self.prints, self.first = np.unique(np.array([p[0] for p in places], dtype=np.uint64), return_index=True)
        self.first = np.append(self.first, len(places))
        self.template = np.array([p[1] for p in places], dtype=np.int64)
        self.offset = np.array([p[2] for p in places], dtype=np.int64)
        # Chance hits are many in a long text; a copy with a fifth of its words changed keeps about half of the fingerprints.
        self.least_hits = np.maximum(1, np.bincount(self.template, minlength=len(self.words)) // 8)

    def hits(self, runs: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, template, lowest and highest place of the template's first word) where enough fingerprints agree."""
        slot = np.minimum(np.searchsorted(self.prints, runs), len(self.prints) - 1)
        at = np.flatnonzero(self.prints[slot] == runs)
        first, counts = self.first[slot[at]], np.diff(self.first)[slot[at]]
        entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at = np.repeat(at, counts)
        template, place = self.template[entry], at - self.offset[entry]
        order = np.lexsort((place, template, doc[at]))
        at, template, place = doc[at][order], template[order], place[order]
        edge = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(template, prepend=-1))
        sizes = np.diff(np.append(edge, len(at)))
        for lo, size in zip(edge, sizes, strict=True):
            own, least = int(template[lo]), self.least_hits[template[lo]]
            left = place[lo : lo + size]
            while len(left) >= least:
                ends = np.searchsorted(left, left + self.band[own] - BAND, side="right")
                best = int(np.argmax(ends - np.arange(len(left))))
                if ends[best] - best < least:
                    break
                yield int(at[lo]), own, int(left[best]), int(left[ends[best] - 1])
                left = np.delete(left, slice(best, ends[best]))


def align(template: np.ndarray, text: np.ndarray, band: int = BAND) -> tuple[int, int, int]:
    """Most template words matched in order, each within band words of its place; first and last place in text.

    text begins band words before the place of the template's first word.  Of
    equally good alignments the tightest is given.
    """
    width, bits = 2 * band + 1, 21
    top, one = (1 << bits) - 1, 1 << 2 * bits
    padded = np.zeros(len(template) + 2 * band, dtype=np.uint64)
    text = np.asarray(text, dtype=np.uint64)[: len(padded)]
    padded[: len(text)] = text
    equal = np.lib.stride_tricks.sliding_window_view(padded, width) == np.asarray(template, dtype=np.uint64)[:, None]
    best = np.zeros(width + 1, dtype=np.int64)  # matches, top - first place, top - last place, packed into one number
    for i, same in enumerate(equal):
        row = np.append(best[1:], 0)  # this template word is missing
        shift = np.flatnonzero(same)
        if len(shift):
            before, place = best[shift], top - shift - i
            matched = np.where(before > 0, (before >> bits << bits) + one + place, one + (place << bits) + place)
            row[shift] = np.maximum(row[shift], matched)
        best[:width] = np.maximum.accumulate(row[:width])  # added words in the text
    found = int(best.max())
    return (found >> 2 * bits, top - (found >> bits & top), top - (found & top)) if found else (0, 0, 0)


@lru_cache(maxsize=4)
def _index(notices: tuple[tuple[str, str], ...]) -> TemplateIndex:
    return TemplateIndex(notices)


def _agrees(telling: list[bytes], length: int, text: bytes) -> bool:
    """Whether the words that tell licenses apart are the template's; a long text may only name no other kind."""
    if length < LONG:
        return _telling(text) == telling
    return _KINDS.intersection(_telling(text, _KINDS)) <= set(telling)


def _matches(block: TextBlock, index: TemplateIndex, least: float) -> Iterator[tuple[int, str, float, int, int]]:
    """(text, license, coverage, first byte, end byte) of each notice, the best where several overlap.

    Notices are ranked by the words matched, less those missing and those added.
    A template is aligned only when its turn comes by the words it can match at
    most, and not at all where it could only overlap a better one.
    """
    block = block.lowered()
    word, runs, found = _hashed(block)
    queues: dict[int, list[tuple]] = {}  # (less is better, whether aligned, ...)
    for doc, template, low, high in index.hits(runs, found.doc):
        own, band = index.words[template], index.band[template] + (high - low + 1) // 2
        begin = (low + high) // 2 - band
        lo, hi = max(int(found.first[doc]), begin), min(int(found.first[doc + 1]), begin + len(own) + 2 * band)
        most = int(np.isin(own, word[lo:hi]).sum())
        if most >= least * len(own):
            queues.setdefault(doc, []).append((len(own) - 2 * most, 0, template, begin, band, lo, hi))
    for doc, queue in queues.items():
        heapify(queue)
        taken: list[tuple[int, int]] = []
        while queue:
            _, aligned, *rest = heappop(queue)
            if aligned:
                coverage, first, template, last = -rest[0], *rest[1:4]
                if all(last < a or first > b for a, b in taken):
                    taken.append((first, last))
                    yield doc, index.names[template], coverage, int(found.starts[first]), int(found.ends[last])
                continue
            template, begin, band, lo, hi = rest
            own = index.words[template]
            if any(max(a - lo, hi - 1 - b) < least * len(own) for a, b in taken):
                continue
            n, first, last = align(own, np.concatenate([np.zeros(lo - begin, np.uint64), word[lo:hi]]), band)
            first, last = begin + first, begin + last
            text = bytes(block.data[found.starts[first] : found.ends[last]]) if n >= least * len(own) else b""
            if text and _agrees(index.telling[template], len(own), text):
                heappush(queue, (len(own) + last - first + 1 - 3 * n, 1, -n / len(own), first, template, last))


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, least: float = 0.8) -> DataFrame:
    """One row per license notice in a text: doc_id, license, coverage, first and end character, and the notice.

    notices are pairs of license id and template text; a notice counts when at
    least that share of the template's words is there, in order, and the words
    that tell its license from others (version, Lesser, NC) agree.  Words are
    compared without regard to signs and the case of A-Z.  Of overlapping
    notices the best match is reported, so a full text is one row.  Null and empty texts have none;
    repeated rows are reported each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(notices)
        for batch in batches:
            ids, rows = batch.column("doc_id"), []
            for block in text_blocks(batch.column("text")):
                for doc, name, coverage, start, end in _matches(block, index, least):
                    begin = int(block.offsets[doc])
                    before = bytes(block.data[begin:start]).decode("utf-8", "replace")
                    notice = bytes(block.data[start:end]).decode("utf-8", "replace")
                    rows.append((ids[block.first + doc].as_py(), name, coverage, len(before), len(before) + len(notice), notice))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = (ids.type, pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "license", "coverage", "start", "end", "notice"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, license string, coverage double, start bigint, end bigint, notice string")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document of a table folder."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
