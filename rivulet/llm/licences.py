"""Licence notices in documents, found by how well known notices compress them.

The surroundings of each word that hints at a notice are compressed alone and with each template as
the compressor's dictionary.  The template that saves most is the candidate,
and its wording decides: the words of the notice that are missing or differ
are reported, and must be few.  Version numbers must match exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Usual one-line notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0-only": "This program is licensed under the GNU General Public License, version 2",
    "LGPL-3.0-only": "Licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0-only": "Licensed under the GNU Affero General Public License, version 3",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
}

# Words that every notice has one of, largest share of a template's words that may differ, characters around a hint.
HINT = re.compile(r"licen[cs]e|public domain", re.IGNORECASE)
DIFFERENT = 0.25
BLOCK = 400

_WORDS = re.compile(r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9]|[A-Za-z0-9]")


def words_of(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


class Templates:
    """Templates as raw compression dictionaries."""

    def __init__(self, templates: dict[str, str]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.words = {name: words_of(text) for name, text in templates.items()}
        raw = {name: " ".join(words).encode() for name, words in self.words.items()}
        self.given = {
            name: zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for name, text in raw.items()
        }

    def first(self, block: str) -> tuple[int, int, str, int, int] | None:
        """The first notice in ``block``: its start and end, template, bytes saved and words that differ."""
        found = None
        while HINT.search(block) and (earlier := self.match(block)):
            found, block = earlier, block[: earlier[0]]
        return found

    def match(self, block: str) -> tuple[int, int, str, int, int] | None:
        """The notice in ``block`` with the fewest words that differ or come between."""
        places = list(_WORDS.finditer(block))
        words = [m[0].lower() for m in places]
        content = " ".join(words).encode()
        alone = len(self.plain.compress(content))
        saved = sorted(((alone - len(c.compress(content)), name) for name, c in self.given.items()), key=lambda s: (-s[0], s[1]))
        best, least = None, None
        for gain, name in saved:
            if gain <= 0:
                break
            wanted = self.words[name]
            same = SequenceMatcher(None, wanted, words, autojunk=False).get_matching_blocks()
            kept = {k for m in same for k in range(m.a, m.a + m.size)}
            missing = [w for k, w in enumerate(wanted) if k not in kept]
            decisive = any(any(c.isdigit() for c in w) or w.startswith("by") for w in missing)
            if not decisive and len(missing) <= DIFFERENT * len(wanted):
                first, last = same[0].b, same[-2].b + same[-2].size
                cost = len(missing) + last - first - len(kept)
                if best is None or cost < least:
                    best, least = (places[first].start(), places[last - 1].end(), name, gain, len(missing)), cost
        return best


def licence_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", templates: dict[str, str] | None = None) -> DataFrame:
    """Every licence notice in ``docs``.

    Returns ``doc_id``, ``start`` and ``end`` (characters, end exclusive) of the
    notice, ``licence``, ``bytes_saved`` by its template and
    ``words_different``.  A notice may run over line breaks.  Null and empty
    texts have no notices.  Other columns are ignored.
    """
    chosen = dict(templates or TEMPLATES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = Templates(chosen), {}
        for batch in batches:
            found = []
            for at, value in enumerate(batch.column(1)):
                body, done = value.as_py(), 0
                for hint in HINT.finditer(body):
                    if hint.start() < done:
                        continue
                    start = max(hint.start() - BLOCK // 2, done)
                    block = body[start : hint.end() + BLOCK // 2]
                    if block not in seen:
                        if len(seen) > 100_000:
                            seen.clear()
                        seen[block] = known.first(block)
                    if match := seen[block]:
                        done = start + match[1]
                        found.append((at, start + match[0], done, *match[2:]))
            columns = list(zip(*found, strict=True)) or [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            ids = batch.column(0).take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *[pa.array(c, t) for c, t in zip(columns[1:], kinds, strict=True)]], names)

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc {kind}, start long, end long, licence string, bytes_saved long, words_different long"
    names = [f.split()[0] for f in schema.split(", ")]
    hinted = docs.select(doc_id, text).where(F.col(text).rlike("(?i)" + HINT.pattern))
    return hinted.mapInArrow(scan, schema).withColumnRenamed("doc", doc_id)
