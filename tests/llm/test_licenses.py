"""Licence templates against regular expressions over the words of a text."""

from __future__ import annotations

import random
import re

from tillroll.llm import licenses


def expression(markup: str) -> str:
    """The template as an expression over words that each end with a space."""
    parts = {"[": "(?:", "]": ")?"}
    return "".join(parts.get(t) or (rf"(?:\S+ ){{0,{t[1:-1]}}}" if t[0] == "{" else re.escape(t) + " ") for t in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", markup))


def brute_force(text, templates):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    line = "".join(w + " " for w in words)
    starts = [sum(len(w) + 1 for w in words[:k]) for k in range(len(words))]
    found = {}
    for template in templates:
        pattern = re.compile(expression(template.markup))
        places = [k for k, at in enumerate(starts) if pattern.match(line, at)]
        if places:
            found[template.name] = (template.label, len(places), places[0], places[-1])
    return len(words), found


def filled(draw: random.Random, markup: str) -> str:
    """A text that the template accepts, regions left out or filled at random."""
    while "[" in markup:
        markup = re.sub(r"\[([^\[\]]*)\]", lambda m: draw.choice(["", m[1]]), markup)
    return re.sub(r"\{(\d+)\}", lambda m: " ".join(draw.choices(["the", "Ünit", "7"], k=draw.randint(0, int(m[1])))), markup)


def test_templates_equal_expressions(spark):
    draw = random.Random(2)
    own = (licenses.Template("nested", "own", "open [very [much so] {2}] source {3} code"), licenses.Template("doubled", "own", "code code"))
    templates = licenses.TEMPLATES + own
    vocabulary = "the open very much so source code Under MIT license apache version 2 cc by nc é ß".split()
    texts = [None, "", " .,", "CC-BY-NC", "under the mit", "cc by nc by nc cc by nc", "code " * 40, "open source a b c d code"]
    for _ in range(250):
        parts = [draw.choice([draw.choice(vocabulary), filled(draw, draw.choice(templates).markup)]) for _ in range(draw.randint(1, 12))]
        words = " ".join(parts).split()
        if draw.random() < 0.3:
            words[draw.randrange(len(words))] = "changed"
        texts.append("".join(draw.choice([w, w.upper() if w.isascii() else w]) + draw.choice([" ", ", ", "\n"]) for w in words))
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[9], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, longest int")
    found = licenses.find_licenses(docs, templates).collect()
    assert len(found) == len(rows)
    for row in found:
        matches = {f.template: (f.label, f.places, f.first_word, f.last_word) for f in row.found}
        assert (row.n_words, matches) == brute_force(texts[9 if row.doc_id is None else row.doc_id], templates)


def test_labels_of_a_long_text_and_of_none(spark):
    notice = "Licensed under CC BY-NC 4.0. Released under the MIT License."
    long = "word " * 400_000 + notice + " word" * 400_000
    docs = spark.createDataFrame([(1, long), (2, notice), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.license_labels(licenses.find_licenses(docs)).collect()}
    assert tuple(rows[1])[:7] == (1, 800_012, 2, 400_002, 400_008, "cc-by-nc,mit", "cc-by-nc,mit")
    assert rows[2].score == 4 / 12 and 0 < rows[1].score < 1e-5
    assert tuple(rows[3]) == (3, 0, 0, None, None, "", "", 0.0)
    assert licenses.license_labels(licenses.find_licenses(docs.limit(0))).collect() == []
