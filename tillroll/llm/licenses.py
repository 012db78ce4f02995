"""Licence wording in texts, matched by templates with optional and replaceable regions.

A template is written in words. ``[...]`` marks a region that may be missing
and may hold further ones; ``{n}`` stands for up to ``n`` words of any kind,
such as a name. All other words are mandatory and must stand exactly as
written, one behind the other. The templates are compiled into one automaton
over words, which reads every text once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import documents


@dataclass(frozen=True)
class Template:
    """Wording that carries ``label``; ``name`` tells a label's templates apart."""

    name: str
    label: str
    markup: str


# short phrases by which texts name their licence
PHRASES = (
    Template("mit phrase", "mit", "under the mit license"),
    Template("apache phrase", "apache-2", "apache license version 2"),
    Template("cc phrase", "cc-by-nc", "cc by nc"),
)

# longer notices and licence texts
NOTICES = (
    Template("gpl notice", "gpl", "gnu general public license [as published by the free software foundation either] [version {1}]"),
    Template("lgpl notice", "lgpl", "gnu lesser general public license"),
    Template("agpl notice", "agpl", "gnu affero general public license"),
    Template("mpl notice", "mpl-2", "mozilla public license [v] [version] 2"),
    Template("cc attribution notice", "cc-by", "creative commons attribution [{1}] [4 0] [international] [public] license"),
    Template("spdx mit tag", "mit", "spdx license identifier mit"),
    Template("spdx apache tag", "apache-2", "spdx license identifier apache 2 0"),
    Template("spdx bsd tag", "bsd", "spdx license identifier bsd {1} clause"),
    Template("mit text", "mit", """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files {3} to deal in {1} software without restriction including without limitation the rights to use copy modify merge
        publish distribute sublicense and or sell copies of {1} software and to permit persons to whom {1} software is furnished to do so
        subject to the following conditions the above copyright notice and this permission notice [including the next paragraph] shall be
        included in all copies or substantial portions of {1} software"""),
    Template("isc text", "isc", """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies"""),
    Template("bsd text", "bsd", """redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the
        following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the
        following disclaimer in the documentation and or other materials provided with the distribution"""),
)
TEMPLATES = PHRASES + NOTICES

# words are runs of digits, letters and all characters beyond ASCII; in UTF-8 that holds byte by byte
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BREAK = re.compile(rb"[^0-9a-z\x80-\xff]")
# texts are split into words piece by piece, so memory does not follow the longest one
PIECE_BYTES = 1 << 20
# the automaton forgets its states beyond so many and works them out anew
STATES = 100_000


class Automaton:
    """Templates as one automaton over words, whose states are worked out when texts first reach them.

    A state is the set of template places that the words read so far may have
    arrived at. Reading begins anew at each word that can open a template.
    """

    def __init__(self, templates: tuple[Template, ...]):
        self.size = len(templates)
        self._words: list[bytes | None] = [None]
        self._next: list[set[int]] = [set()]
        self._final: dict[int, int] = {}
        for number, template in enumerate(templates):
            ends = self._compile(template.markup)
            if 0 in ends:
                raise ValueError(f"template {template.name!r} has no mandatory word")
            self._final.update((place, number) for place in ends)
        self.opening = {self._words[place] for place in self._next[0]}
        if None in self.opening:
            raise ValueError("a template must not begin with a replaceable region")
        self._known = {word for word in self._words if word is not None}
        self._steps: dict[tuple[frozenset, bytes | None], tuple[frozenset, list[int]]] = {}

    def _add(self, word: bytes | None, after: set[int]) -> int:
        self._words.append(word)
        self._next.append(set())
        for place in after:
            self._next[place].add(len(self._words) - 1)
        return len(self._words) - 1

    def _compile(self, markup: str) -> set[int]:
        """Add a template's places and return those where it can end."""
        ends, skipped = {0}, []
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", markup):
            if part == "[":
                skipped.append(ends)
            elif part == "]":
                ends = ends | skipped.pop()
            elif part[0] == "{":
                before = ends
                for _ in range(int(part[1:-1])):
                    before = {self._add(None, before)}
                    ends = ends | before
            else:
                ends = {self._add(part.encode(), ends)}
        return ends

    def step(self, state: frozenset, word: bytes) -> tuple[frozenset, list[int]]:
        """The state after ``word`` and the templates that are complete with it."""
        key = state, word if word in self._known else None
        found = self._steps.get(key)
        if found is None:
            if len(self._steps) > STATES:
                self._steps.clear()
            after = frozenset(p for place in state for p in self._next[place] if self._words[p] is None or self._words[p] == word)
            found = self._steps[key] = after, sorted({self._final[p] for p in after if p in self._final})
        return found

    def read(self, data: bytes) -> tuple[int, list, int]:
        """Words of a lower-cased text, ``[places, first, last]`` per template, and the words of the longest match."""
        start = frozenset([0])
        found: list = [None] * self.size
        # readings under way: [first word, state, templates completed so far]
        readings: list[list] = []
        longest = count = position = 0
        while position < len(data):
            stop = _BREAK.search(data, position + PIECE_BYTES)
            stop = stop.start() if stop else len(data)
            words = _WORD.findall(data, position, stop)
            for number, word in enumerate(words, count):
                if word in self.opening:
                    readings.append([number, start, set()])
                if readings:
                    for reading in readings:
                        first, state, done = reading
                        reading[1], complete = self.step(state, word)
                        for template in complete:
                            longest = max(longest, number - first + 1)
                            if template not in done:
                                done.add(template)
                                places, least, most = found[template] or (0, first, first)
                                found[template] = places + 1, min(least, first), max(most, first)
                    readings = [r for r in readings if r[1]]
            count += len(words)
            position = stop
        return count, found, longest


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """One row per document: ``doc_id, n_words, longest, found``.

    ``found`` lists the templates that match, each with its label, the number
    of words where a match begins, and the first and last of them, counted from
    0. ``longest`` is the number of words of the longest match, 0 without one.
    A null or empty text has no words and no match. Repeated rows are read once
    each, rows without ``doc_id`` too. An empty table gives no rows. Other
    columns of ``docs`` are ignored.
    """
    entry = "struct<template:string, label:string, places:bigint, first_word:bigint, last_word:bigint>"

    def scan(batches):
        automaton = Automaton(templates)
        for batch in batches:
            counts, lengths, lists = [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                words, found, longest = automaton.read((text.as_py() or b"").lower())
                counts.append(words)
                lengths.append(longest)
                lists.append([{"template": t.name, "label": t.label, "places": f[0], "first_word": f[1], "last_word": f[2]}
                              for t, f in zip(templates, found) if f])
            fields = [("template", pa.string()), ("label", pa.string()), *((n, pa.int64()) for n in ("places", "first_word", "last_word"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(lists, pa.list_(pa.struct(fields)))],
                ["doc_id", "n_words", "longest", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, f"doc_id long, n_words long, longest long, found array<{entry}>")


def license_labels(found: DataFrame) -> DataFrame:
    """Licences per document, those named by a phrase apart from all.

    ``score`` is the share of the text's words that its longest match covers: 1
    for a text that is licence wording and nothing else.
    """
    phrases = F.filter("found", lambda f: f["template"].isin([t.name for t in PHRASES]))
    joined = lambda entries: F.array_join(F.array_sort(F.array_distinct(F.transform(entries, lambda f: f["label"]))), ",")
    return found.withColumn("_phrases", phrases).select(
        "doc_id", "n_words",
        F.aggregate("_phrases", F.lit(0).cast("long"), lambda total, f: total + f["places"]).alias("n_base"),
        F.array_min(F.col("_phrases.first_word")).alias("first_word"), F.array_max(F.col("_phrases.last_word")).alias("last_word"),
        joined("_phrases").alias("base_labels"), joined("found").alias("labels"),
        F.when(F.col("n_words") > 0, F.col("longest") / F.col("n_words")).otherwise(0.0).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents."""
    return license_labels(find_licenses(documents(spark, folder)))
