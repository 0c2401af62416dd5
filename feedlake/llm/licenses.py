"""Licence scan: passages compared with licence templates by the Dice coefficient of their word pairs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least Dice coefficient of a match.
LEAST_DICE = 0.8
#: Licence and a paragraph or short notice by which it is known.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("Apache-2.0", 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)
_WORD = re.compile(r"[^\W_]+")


class Match(NamedTuple):
    license: str
    dice: float
    passage: int


def word_pairs(text: str) -> set[tuple[str, str]]:
    """Neighbouring words of a text in small letters, without punctuation."""
    words = _WORD.findall(text.lower())
    return set(zip(words, words[1:]))


class Scanner:
    """Templates with the range of passage sizes that can still reach the least coefficient."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST_DICE):
        self.least = least
        self.templates = [(name, pairs, least / (2 - least) * len(pairs), (2 - least) / least * len(pairs))
                          for name, text in templates if (pairs := word_pairs(text))]
        self.smallest = min((low for _, _, low, _ in self.templates), default=0)
        self.largest = max((high for *_, high in self.templates), default=0)
        self.known = set().union(*(pairs for _, pairs, _, _ in self.templates))

    def passages(self, text: str) -> Iterator[str]:
        """Lines, and paragraphs of several lines."""
        for paragraph in re.split(r"\n[ \t\r]*\n", text):
            lines = paragraph.split("\n")
            yield from lines
            if len(lines) > 1:
                yield paragraph

    def scan(self, text: str) -> list[Match]:
        """The best template for every passage that matches one."""
        found = []
        for at, passage in enumerate(self.passages(text)):
            pairs = word_pairs(passage)
            if not self.smallest <= len(pairs) <= self.largest or self.known.isdisjoint(pairs):
                continue
            fits = [(2 * len(pairs & own) / (len(pairs) + len(own)), name) for name, own, low, high in self.templates if low <= len(pairs) <= high]
            dice, name = max(fits, default=(0.0, ""))
            if dice >= self.least:
                found.append(Match(name, dice, at))
        return found


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  least: float = LEAST_DICE) -> DataFrame:
    """(key, licenses, n_passages, dice) of every row: the licences it names in order, how often, and the best coefficient.

    A null or empty text, or one without a match, has no licences and a null
    dice.  Rows are judged one by one, so repeated ones agree.
    """
    kind = docs.schema[key].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, least)
        for batch in batches:
            found = [scanner.scan(t) if t else [] for t in batch.column(1).to_pylist()]
            yield pa.record_batch([
                batch.column(0), pa.array([sorted({m.license for m in x}) for x in found], pa.list_(pa.string())),
                pa.array([len(x) for x in found], pa.int64()), pa.array([max((m.dice for m in x), default=None) for x in found], pa.float64()),
            ], ["id", "licenses", "n_passages", "dice"])

    return docs.select(F.col(key).alias("id"), text).mapInArrow(run, f"id {kind.simpleString()}, licenses array<string>, n_passages long, dice double").withColumnRenamed("id", key)
