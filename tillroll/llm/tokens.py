"""Token ids of whole texts, with every distinct word encoded once per worker."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tillroll.llm.shingles import text_slices, word_hashes

# the word store starts afresh beyond so many words, so its memory is bounded
STORED_WORDS = 1_500_000


class WordTokens:
    """Token ids by a tokenizer whose pre-tokens never span white space or depend on A-Z case.

    The ids of a text are then those of its words in order. Words are looked up
    by their hash; only new ones reach the tokenizer.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        # tasks keep all cores busy as it is
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(file)
        self._mark = self._encode(["0"])[0].ids
        self._clear()

    def _encode(self, texts: list[str]):
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _clear(self) -> None:
        # arrays in the order of the hashes: a dict of Python numbers takes ten times the memory
        self._hashes = np.zeros(0, np.uint64)
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._pool = np.zeros(0, np.uint32)

    def _word_ids(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word. Words without a 0 go together, parted by a 0, which is a token of its own."""
        if len(self._mark) != 1:
            return [np.array(e.ids, np.uint32) for e in self._encode(words)]
        plain = [w for w in words if "0" not in w]
        found = iter(())
        if plain:
            ids = np.array([i for e in self._encode([" 0 ".join(plain[k:k + 512]) + " 0" for k in range(0, len(plain), 512)]) for i in e.ids], np.uint32)
            ends = np.flatnonzero(ids == self._mark[0])
            found = (ids[a:b] for a, b in zip(np.append(0, ends[:-1] + 1).tolist(), ends.tolist()))
        rest = iter([np.array(e.ids, np.uint32) for e in self._encode([w for w in words if "0" in w])])
        return [next(rest) if "0" in w else next(found) for w in words]

    def ids(self, column: pa.Array):
        """Yield each text's token ids (uint32)."""
        for _, bounds, data in text_slices(column):
            words, at, starts = word_hashes(bounds, data, punctuation=True)
            if len(self._hashes) > STORED_WORDS:
                self._clear()
            distinct, first, which = np.unique(words, return_index=True, return_inverse=True)
            slots = np.searchsorted(self._hashes, distinct)
            stored = slots < len(self._hashes)
            stored[stored] = self._hashes[slots[stored]] == distinct[stored]
            new = np.flatnonzero(~stored)
            if len(new):
                ends = np.append(starts[1:], len(data))
                texts = [data[starts[i]:ends[i]].tobytes().strip(b" \t\n\v\f\r").decode() for i in first[new].tolist()]
                found = self._word_ids(texts)
                lengths = np.array([len(x) for x in found], np.int64)
                self._hashes = np.insert(self._hashes, slots[new], distinct[new])
                self._starts = np.insert(self._starts, slots[new], len(self._pool) + np.cumsum(lengths) - lengths)
                self._lengths = np.insert(self._lengths, slots[new], lengths)
                self._pool = np.concatenate([self._pool, *found])
                slots = np.searchsorted(self._hashes, distinct)
            used = slots[which]
            lengths = self._lengths[used]
            ends = np.append(0, np.cumsum(lengths))
            ids = self._pool[np.repeat(self._starts[used] - ends[:-1], lengths) + np.arange(ends[-1])]
            for a, b, i, j in zip(ends[at[:-1]].tolist(), ends[at[1:]].tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                text = data[i:j].tobytes()
                # special tokens are matched with their case, before words are formed
                yield np.array(self._encode([text.decode()])[0].ids, np.uint32) if b"<|" in text else ids[a:b]


@lru_cache(maxsize=1)
def word_tokens(file: str, job: str) -> WordTokens:
    """The word store of this worker for one job, which goes on from task to task."""
    return WordTokens(file)
