"""The store of encoded words that every worker keeps."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from tillroll.llm.tokens import WordTokens


def test_many_stored_words_take_little_memory_and_keep_their_ids():
    words = WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # made-up words, none of them twice
    texts = [" ".join(f"w{n}x" for n in range(start, start + 1000)) for start in range(0, 100_000, 1000)]
    # modules that the first call loads don't count
    list(words.ids(pa.array(["a"])))
    tracemalloc.start()
    try:
        for text in texts:
            for _ in words.ids(pa.array([text])):
                pass
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert kept < 60 * 100_000
    again = list(words.ids(pa.array(texts[::-1])))
    expected = words._tokenizer.encode_batch(texts[::-1], add_special_tokens=False)
    assert all(np.array_equal(ids, e.ids) for ids, e in zip(again, expected, strict=True))
