"""Two tokenizers aligned word by word, against whole texts aligned token by token."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter
from itertools import accumulate

import pytest

from tillroll.llm import alignment

# made-up texts with odd white space, characters of several bytes, marks of tokenizers and bytes no piece has
ODD = [None, "", " ", "a ", "  a ", "a  b   c", "\n\na \t b", "don't 's  ", "é 日本語 テキスト 🙂🙂 𐍈𐍈x", "x　 y  z", "<s>a<0x41></s> <|endoftext|> <unk>",
       "▁a stays without tokens", "\x1c b\x00c", "ab" * 700]


def whole_text(aligner, text):
    """Tokens, groups and links of a text by reading both token lists side by side."""
    a = aligner._bytes.encode(" " + (text or ""), add_special_tokens=False).ids
    b = aligner._pieces.encode(text or "")
    spelled = [[aligner._byte_tokens[i] for i in a], [aligner._piece_tokens[i] for i in b]]
    if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
        return [0, 0, 0, 0, ""], []
    ends = [list(accumulate(map(len, s))) for s in spelled]
    links, groups, i, j, start = [], [], 0, 0, (0, 0)
    while i < len(a):
        links.append((a[i], b[j]))
        x, y = ends[0][i], ends[1][j]
        i, j = i + (x <= y), j + (y <= x)
        if x == y:
            groups.append(",".join(map(str, a[start[0]:i])) + "|" + ",".join(map(str, b[start[1]:j])))
            start = i, j
    return [len(a), len(b), len(groups), len(links), ";".join(groups)], links


@pytest.mark.parametrize("run, held_pairs", [(1 << 20, 1_000_000), (40, 150)])
def test_alignment_equals_that_of_whole_texts(spark, monkeypatch, run, held_pairs):
    draw = random.Random(3)
    words = ["".join(draw.choices("etaoinshrdluéß", k=draw.randint(1, 9))) for _ in range(300)]
    texts = ODD + [" ".join(draw.choices(words, k=draw.randint(1, 80))) + draw.choice(["", ".", ".\n"]) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[20], "x"), (20, texts[20], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    aligner = alignment.WordAligner(*(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)))
    monkeypatch.setattr(alignment, "RUN", run)
    # long texts are parted into words without a change
    for text in filter(None, texts):
        parts = [w for part in alignment.text_parts(text) for w in alignment.cut_words(part)]
        assert "".join(parts) == " " + text
    read = Counter()
    for numbers, slots in aligner.runs(texts):
        for number, slot in zip(numbers.tolist(), slots.tolist()):
            read[number] += int(aligner.counts[slot, 3])
    assert read == Counter({i: len(whole_text(aligner, t)[1]) for i, t in enumerate(texts)})
    expected = [(i, *whole_text(aligner, t)) for i, t, _ in rows]
    counts = Counter(link for _, _, links in expected for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    wanted = Counter((i, *figures[:4], sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), figures[4])
                     for i, figures, links in expected)
    assert Counter(map(tuple, alignment.align_documents(docs, held_pairs=held_pairs).collect())) == wanted


def test_no_documents(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_memory_of_new_words_is_bounded():
    draw = random.Random(5)
    words = [" " + "".join(draw.choices("etaoinshrdluéß", k=9)) for _ in range(20_000)]
    aligner = alignment.WordAligner(*(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)))
    tracemalloc.start()
    try:
        aligner.look_up(words)
        # what is kept of a word, and what aligning a lot of them takes for a while
        assert tracemalloc.get_traced_memory()[1] < 600 * len(words)
    finally:
        tracemalloc.stop()
