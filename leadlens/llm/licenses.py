"""Finds licence texts and notices in documents.

Texts are compared as sets of word bigrams by the Dice coefficient, after
lower-casing and dropping punctuation.  A licence is usually a small part of a
document, so each template is compared with every passage of its own length.
Size bounds rule most templates out: two sets of ``a`` and ``b`` bigrams have a
coefficient of at most ``2 * min(a, b) / (a + b)``, so a document that holds
too few of a template's bigrams is not compared with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadlens.llm.text import pieces, texts, word_hashes
from leadlens.sources.tables import read_table

SIMILARITY = 0.8

#: Mentions, notices and whole licences, by their SPDX names; the words are those of the published texts.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 notice": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."),
    "MIT": "Released under the MIT License.",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0 notice": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."),
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-2.1 notice": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version."),
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-3.0 notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "AGPL-3.0 notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
    "MPL-2.0 notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "CC0-1.0": "Licensed under CC0 1.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    # Whole licences, without the advice on how to apply them that some end with.
    **{f"{path.stem} text": path.read_text(encoding="utf-8")
       for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))},
}

_LETTERS = bytes(range(ord("A"), ord("Z") + 1))
_NORMAL = bytes.maketrans(_LETTERS + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", _LETTERS.lower() + b" " * 32)
_SHIFT = np.uint64(0x9E3779B97F4A7C15)


def bigrams(text: bytes | None) -> np.ndarray:
    """Hash of every pair of neighbouring words, in text order."""
    words = word_hashes((text or b"").translate(_NORMAL))
    return words[:-1] * _SHIFT + words[1:]


def _last_places(pairs: np.ndarray) -> np.ndarray:
    """Where each bigram stood last before, -1 for the first of its kind."""
    order = np.argsort(pairs, kind="stable")
    before = np.full(len(pairs), -1)
    again = pairs[order[1:]] == pairs[order[:-1]]
    before[order[1:][again]] = order[:-1][again]
    return before


def _distinct(places: np.ndarray, before: np.ndarray, length: int, total: int) -> np.ndarray:
    """How many different bigrams, of those at ``places``, the passage from each place on holds.

    A bigram counts for the passages that begin after its last occurrence and reach it.
    """
    starts = np.maximum(before[places], places - length) + 1
    counts = np.bincount(np.maximum(starts, 0), minlength=total + 1) - np.bincount(places + 1, minlength=total + 1)
    return np.cumsum(counts[:total])


class Scanner:
    """Templates prepared for the search; ``templates`` maps names to texts of at least two words."""

    def __init__(self, templates: dict[str, str]):
        self.templates = {name: np.unique(bigrams(text.encode())) for name, text in templates.items()}
        self.lengths = {name: len(bigrams(text.encode())) for name, text in templates.items()}
        self.all = np.unique(np.concatenate(list(self.templates.values())))
        #: Which templates (columns) have which bigrams (rows).
        self.has = np.stack([np.isin(self.all, template) for template in self.templates.values()], axis=1)

    def passages(self, text: bytes | None) -> Iterator[tuple[str, float, int, int]]:
        """Template, coefficient, first word and end word of each passage found.

        Of passages that overlap, only the most similar one counts, and of
        equally similar ones that of the longest template, then the first.
        """
        pairs = bigrams(text)
        if not len(pairs):
            return
        slot = np.minimum(np.searchsorted(self.all, pairs), len(self.all) - 1)
        at = np.flatnonzero(self.all[slot] == pairs)
        held = self.has[np.unique(slot[at])].sum(axis=0)
        before, found = None, []
        for column, (name, template) in enumerate(self.templates.items()):
            # Fewer shared bigrams cannot reach the similarity.
            if not held[column] or held[column] < SIMILARITY * len(template) / (2 - SIMILARITY):
                continue
            before = _last_places(pairs) if before is None else before
            length = self.lengths[name]
            shared = _distinct(at[self.has[slot[at], column]], before, length, len(pairs))
            likeness = 2 * shared / (_distinct(np.arange(len(pairs)), before, length, len(pairs)) + len(template))
            found += [(-likeness[first], -length, first, name) for first in np.flatnonzero(likeness >= SIMILARITY).tolist()]
        taken = np.zeros(len(pairs) + 1, bool)
        for likeness, length, first, name in sorted(found):
            end = min(first - length, len(pairs)) + 1
            if not taken[first:end].any():
                taken[first:end] = True
                yield name, float(-likeness), first, end


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """Return the licences that each document of ``docs`` (``doc_id``, ``text``) holds.

    One row per passage found: ``doc_id``, ``license``, ``similarity`` and the
    passage, from word ``first_word`` up to but not including ``end_word``.  Null, empty and one-word texts hold none.
    """
    scanner = Scanner(templates or TEMPLATES)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
        for batch in pieces(batches):
            rows = [(doc_id, *found) for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                                             texts(batch.column("text")))
                    for found in scanner.passages(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * len(kinds), kinds)],
                ["doc_id", "license", "similarity", "first_word", "end_word"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, license string, similarity double, first_word long, end_word long")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences found in the ``documents`` table."""
    return find_licenses(read_table(spark, base, "documents"))
