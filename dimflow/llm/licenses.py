"""Licences of texts: notices by TF-IDF similarity, and inheritance from directories.

Each line of a text is compared with short templates of well-known notices, by the cosine of
their sparse TF-IDF vectors, and each paragraph with the usual headers of source files.  A text
that is a notice, a header or the full text of a licence as a whole is a licence file, and holds
for every text in its directory and below that has no notice of its own and no nearer licence file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from importlib.resources import files as resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.hashing import Words, chunks
from dimflow.llm.storage import written

LEAST_SIMILARITY = 0.7
#: Usual wordings of licence notices.
TEMPLATES = {
    "all rights reserved": ["All rights reserved."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Released under the BSD License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["Subject to the terms of the Mozilla Public License, version 2.0."],
    "public domain": ["This work is in the public domain.", "Dedicated to the public domain under CC0 1.0."],
}
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:"
)
#: Paragraphs of the headers that source files carry, and whole headers.
HEADERS = {
    "AGPL-3.0": [_GNU.format("Affero General Public License", 3)],
    "Apache-2.0": [
        _APACHE,
        f"{_APACHE} Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the '
        "License for the specific language governing permissions and limitations under the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE "
        "file distributed with this work for additional information regarding copyright ownership. The ASF licenses this "
        'file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": [
        _BSD,
        f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "GPL-2.0": [_GNU.format("General Public License", 2)],
    "GPL-3.0": [_GNU.format("General Public License", 3)],
    "LGPL-2.1": [_GNU.format("Lesser General Public License", "2.1")],
    "LGPL-3.0": [_GNU.format("Lesser General Public License", 3)],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
}
#: Licences whose text also holds that of a weaker notice.
_INCLUDES = {"BSD-3-Clause": "BSD-2-Clause"}
_PARTING = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_LINE_FEED = 10


def full_texts() -> dict[str, list[str]]:
    """The full texts of well-known licences."""
    texts = {
        file.name.removesuffix(".txt"): [file.read_text(encoding="utf-8")]
        for file in sorted(resources("dimflow.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)
        if file.name.endswith(".txt")
    }
    texts["public domain"] = texts.pop("CC0-1.0")
    # The Affero licence differs from this one in its name and one section.
    named = texts["GPL-3.0"][0].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return texts | {"AGPL-3.0": [named]}


class Vectors:
    """TF-IDF vectors of templates; a word's further occurrences weigh less than its first."""

    def __init__(self, notices: dict[str, list[str]]):
        self.licenses = [name for name, texts in notices.items() for _ in texts]
        texts = [text.encode() for own in notices.values() for text in own]
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        words = Words(np.frombuffer(b"".join(texts), np.uint8), offsets, _PARTING)
        self.known, column = np.unique(words.hashes, return_inverse=True)
        counts = np.zeros((len(texts), len(self.known)))
        np.add.at(counts, (np.repeat(np.arange(len(texts)), np.diff(words.before)), column), 1)
        self.idf = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))) + 1
        self.unknown_idf = np.log(1 + len(texts)) + 1
        vectors = _damped(counts) * self.idf
        self.vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def best(self, group: np.ndarray, hashes: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For groups of words with two known words or more: group, nearest template, cosine."""
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hit = self.known[place] == hashes
        known = np.bincount(group[hit], minlength=groups)
        total = np.bincount(group, minlength=groups)
        # A vector with mostly unknown words can't reach the least similarity.
        likely = np.flatnonzero((known >= 2) & (known >= total * LEAST_SIMILARITY**2 / 2))
        row = np.full(groups, -1)
        row[likely] = np.arange(len(likely))
        used = hit & (row[group] >= 0)
        counts = np.zeros((len(likely), len(self.known)))
        np.add.at(counts, (row[group[used]], place[used]), 1)
        vectors = _damped(counts) * self.idf
        unknown = (total - known)[likely] * self.unknown_idf**2
        cosine = vectors @ self.vectors.T / np.sqrt((vectors**2).sum(axis=1) + unknown)[:, None]
        nearest = cosine.argmax(axis=1) if len(likely) else np.zeros(0, int)
        return likely, nearest, cosine[np.arange(len(likely)), nearest]

    def like(self, group: np.ndarray, hashes: np.ndarray, groups: int) -> Iterator[tuple[int, str]]:
        """The groups that are like a template, and its licence."""
        for found, template, cosine in zip(*self.best(group, hashes, groups), strict=True):
            if cosine >= LEAST_SIMILARITY:
                yield int(found), self.licenses[template]


def _damped(counts: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0)


class Templates:
    """Notices, headers and full licences, and the search for lines, paragraphs and texts like them."""

    def __init__(
        self,
        notices: dict[str, list[str]],
        headers: dict[str, list[str]] | None = None,
        full: dict[str, list[str]] | None = None,
    ):
        self.notices = Vectors(notices)
        self.headers = Vectors(headers) if headers else None
        self.full = Vectors(full) if full else None
        self.licenses = self.notices.licenses

    def scan(self, texts: pa.Array) -> tuple[list[list[str]], list[bool]]:
        """The licences that each text names or holds, and whether it is one as a whole."""
        names: list[set[str]] = [set() for _ in range(len(texts))]
        whole = [False] * len(texts)
        for row, data, offsets in chunks(texts):
            words = Words(data, offsets, _PARTING)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.before))
            starts = np.union1d(np.flatnonzero(data == _LINE_FEED) + 1, offsets[:-1])
            line = np.searchsorted(starts, words.start, side="right") - 1
            owner = np.searchsorted(offsets, starts, side="right") - 1
            for group, license in self.notices.like(line, words.hashes, len(starts)):
                names[row + owner[group]].add(license)
            for group, _ in self.notices.like(text, words.hashes, len(offsets) - 1):
                whole[row + group] = True
            if self.headers:
                # A line without words, or a new text, ends a paragraph.
                ends = (np.bincount(line, minlength=len(starts)) == 0) | np.isin(starts, offsets)
                paragraph = np.cumsum(ends) - 1
                first = np.searchsorted(paragraph, np.arange(paragraph[-1] + 1)) if len(starts) else paragraph
                for group, license in self.headers.like(paragraph[line], words.hashes, len(first)):
                    names[row + owner[first[group]]].add(license)
                for group, license in self.headers.like(text, words.hashes, len(offsets) - 1):
                    names[row + group].add(license)
                    whole[row + group] = True
            if self.full:
                for group, license in self.full.like(text, words.hashes, len(offsets) - 1):
                    # These words often stand in a licence's copyright line.
                    names[row + group] = names[row + group] - {"all rights reserved"} | {license}
                    whole[row + group] = True
        return [sorted(n - {_INCLUDES[x] for x in n & _INCLUDES.keys()}) for n in names], whole


def notices(text: Column | str, templates: dict[str, list[str]] | None = None) -> Column:
    """A struct of licenses (sorted names) and license_file for a text column; a null has none.

    With templates, only these notices are looked for.
    """
    ready = Templates(templates) if templates else Templates(TEMPLATES, HEADERS, full_texts())
    return _scanner(ready)(F.col(text) if isinstance(text, str) else text)


def _scanner(ready: Templates) -> Callable[[Column], Column]:
    @F.arrow_udf("licenses array<string>, license_file boolean")
    def scan(texts: pa.Array) -> pa.Array:
        names, whole = ready.scan(texts)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.list_(pa.string())), pa.array(whole, pa.bool_())], ["licenses", "license_file"]
        )

    return scan.asNondeterministic()


def inherited(files: DataFrame) -> DataFrame:
    """path and inherited: the licences of the nearest directory upwards that has a licence file.

    files has path (parts joined by slashes), licenses and license_file.  Several licence files
    in one directory hold together.  Paths that are null, have licences of their own, or lie
    under no licence file are not in the result, and a repeated path is there once.
    """
    parts = F.split("path", "/")
    holding = (
        files.where(F.col("license_file") & F.col("path").isNotNull())
        .select(F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("directory"), F.explode("licenses").alias("l"))
        .groupBy("directory")
        .agg(F.sort_array(F.collect_set("l")).alias("inherited"))
    )
    open_paths = files.where((F.size("licenses") == 0) & F.col("path").isNotNull()).select("path").distinct()
    depths = F.sequence(F.lit(0), F.size(parts) - 1)
    upwards = open_paths.select("path", F.explode(depths).alias("depth")).withColumn(
        "directory", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/")
    )
    found = upwards.join(holding, "directory")
    return found.groupBy("path").agg(F.max_by("inherited", "depth").alias("inherited"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, path, licenses, license_file and inherited licences of every document.

    A document's path is its source, language and id.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = F.concat_ws("/", "source", "lang", F.col("doc_id").cast("string"))
    files = docs.select(
        F.col("doc_id").cast("long"), path.alias("path"), notices(F.col("text").cast("string")).alias("n")
    ).select("doc_id", "path", "n.*")
    files = written(files, "licenses")
    return files.join(inherited(files), "path", "left").select(
        "doc_id", "path", "licenses", "license_file", F.coalesce("inherited", F.array().cast("array<string>")).alias("inherited")
    )
