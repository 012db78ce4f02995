"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers start afresh at a space or line feed behind a word, so each
distinct word is aligned once per worker and a text is put together from its words. Within a
word, the bytes that each token decodes to say where it ends. The spans that
tokenizers report end on whole characters, which several tokens may share.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shingles import in_portions
from tillroll.llm.tables import documents, save
from tillroll.session import new_run_id

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
# the store of aligned words starts afresh beyond so many, which bounds its memory
STORED_WORDS = 300_000
# new words go to the tokenizers in lots, whose results are many times their size
ALIGNED_TOGETHER = 2_000
# texts are worked on in runs of about so many characters
RUN = 1 << 19
# links of so many id pairs, the most frequent ones, are counted from a table that every worker holds
HELD_PAIRS = 1_000_000
# bytes of text whose results, many times as long, are handed on together
PORTION = 1 << 19
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def cut_words(text: str) -> list[str]:
    """``text`` behind one space, cut before each space or line feed that follows a character other than white space."""
    words, begun = [], ""
    for part in text.split(" "):
        begun += " "
        if "\n" in part:
            first, *lines = part.split("\n")
            begun += first
            for line in lines:
                if not begun[-1].isspace():
                    words.append(begun)
                    begun = ""
                begun += "\n" + line
        else:
            begun += part
        if not begun[-1].isspace():
            words.append(begun)
            begun = ""
    # a last space alone would be no word that the second tokenizer can read
    return [*words[:-1], (words[-1:] or [""])[0] + begun] if begun else words


def text_parts(text: str):
    """Parts of about RUN characters, cut at a space between words, which is left out."""
    start = end = 0
    while end < len(text):
        end = start + RUN
        while end < len(text) and (text[end] != " " or text[end - 1].isspace() or end + 1 == len(text)):
            end = text.find(" ", end + 1) % (len(text) + 1)
        end = min(end, len(text))
        yield text[start:end]
        start = end + 1


class WordAligner:
    """Tokens and links of words by a byte-level tokenizer and a sentence-piece model.

    A link is a token of each whose bytes overlap, packed as ``first id << 16 | second id``.
    """

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # tasks keep all cores busy as it is
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._bytes = Tokenizer.from_file(byte_file)
        self._bytes.encode_special_tokens = True
        self._pieces = model = SentencePieceProcessor(model_file=piece_file)
        # byte-level tokens spell each byte as a character: printable ones as themselves, the rest from U+0100 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        self._byte_tokens = [b""] * self._bytes.get_vocab_size()
        for token, number in self._bytes.get_vocab().items():
            self._byte_tokens[number] = bytes(spelled[c] for c in token)
        self._piece_tokens = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
                              for i in range(model.get_piece_size())]
        if any(b" " in piece.lstrip(b" ") for piece in self._piece_tokens) or max(len(self._byte_tokens), len(self._piece_tokens)) > 1 << 16:
            raise ValueError("words can't be aligned on their own: a piece goes on behind a space, or there are too many ids")
        self._sizes = [np.array([len(t) for t in tokens]) for tokens in (self._byte_tokens, self._piece_tokens)]
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.groups: list[str] = []
        # per word: tokens of both kinds, groups and links, all 0 where the tokens don't spell the word
        self.counts = np.zeros((0, 4), np.int32)
        self.starts, self.links = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def look_up(self, words: list[str]) -> np.ndarray:
        """The slot of each word; slots hold until the next call."""
        if len(self.slots) > STORED_WORDS:
            self._clear()
        new = list(dict.fromkeys(w for w in words if w not in self.slots))
        for start in range(0, len(new), ALIGNED_TOGETHER):
            self._align(new[start:start + ALIGNED_TOGETHER])
        return np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))

    def _align(self, words: list[str]) -> None:
        # the second tokenizer adds a space by itself, which words behind a line feed don't have
        found = [[e.ids for e in self._bytes.encode_batch_fast(words, add_special_tokens=False)],
                 [ids if w[0] == " " else ids[1:] for w, ids in zip(words, self._pieces.encode([w[w[0] == " ":] for w in words], num_threads=1))]]
        ids = [np.fromiter(chain.from_iterable(f), np.int64) for f in found]
        tokens = [np.fromiter(map(len, f), np.int64, len(words)) for f in found]

        # words that the tokens of both kinds spell lie one behind the other in one stretch of bytes
        data = "".join(words).encode()
        sizes = np.fromiter((len(w.encode()) for w in words), np.int64, len(words))
        whole = np.ones(len(words), bool)
        for kind, spellings in enumerate((self._byte_tokens, self._piece_tokens)):
            if b"".join(map(spellings.__getitem__, ids[kind].tolist())) != data:
                edges = np.cumsum(np.append(0, tokens[kind])).tolist()
                whole &= [b"".join([spellings[i] for i in ids[kind][i:j]]) == w.encode() for w, i, j in zip(words, edges[:-1], edges[1:])]
        kept = np.flatnonzero(whole)
        for kind in (0, 1):
            mine = np.repeat(whole, tokens[kind])
            ids[kind], tokens[kind] = ids[kind][mine], tokens[kind][kept]
        bounds = np.append(0, np.cumsum(sizes[kept]))
        ends = [np.cumsum(sizes[i]) for sizes, i in zip(self._sizes, ids)]
        cuts = np.sort(np.concatenate(ends))
        again = np.append(False, cuts[1:] == cuts[:-1])
        common, cuts = cuts[again], cuts[~again]
        links = (ids[0][np.searchsorted(ends[0], cuts)] << 16 | ids[1][np.searchsorted(ends[1], cuts)]).astype(np.uint32)
        counts = np.zeros((len(words), 4), np.int32)
        within = lambda places: np.diff(np.searchsorted(places, bounds, side="right"))
        counts[kept] = np.stack([*tokens, within(common), within(cuts)], 1)

        # the groups as text: tokens of the first kind, then of the second, group by group
        part = np.concatenate([np.searchsorted(common, e) * 2 + kind for kind, e in enumerate(ends)])
        order = np.argsort(part, kind="stable")
        part = part[order]
        marks = np.array([",", "|", ";"])[np.where(part[1:] == part[:-1], 0, np.where(part[:-1] % 2 == 0, 1, 2))].tolist() + [""]
        spelled = list(map(str.__add__, map(str, np.concatenate(ids)[order].tolist()), marks))
        edges = np.cumsum([0, *(counts[kept, 0] + counts[kept, 1])]).tolist()
        texts = dict(zip(kept.tolist(), ("".join(spelled[i:j]).rstrip(";") for i, j in zip(edges[:-1], edges[1:]))))
        self.groups += [texts.get(k, "") for k in range(len(words))]

        self.slots.update(zip(words, range(len(self.slots), len(self.slots) + len(words))))
        self.starts = np.append(self.starts, len(self.links) + np.cumsum(counts[:, 3], dtype=np.int64) - counts[:, 3])
        self.counts, self.links = np.concatenate([self.counts, counts]), np.append(self.links, links)

    def links_of(self, slots: np.ndarray) -> np.ndarray:
        """The links of the given words, one behind the other."""
        lengths = self.counts[slots, 3]
        ends = np.cumsum(lengths, dtype=np.int64)
        return self.links[np.repeat(self.starts[slots] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]

    def runs(self, texts: list[str | None]):
        """Yield ``(numbers of texts, slots of their words)`` in runs, for all texts that the tokens spell."""
        numbers, words, size = [], [], 0
        for number, text in enumerate(texts):
            if not text or len(text) > RUN and not all(map(self._spells, text_parts(text))):
                continue
            for part in text_parts(text):
                found = cut_words(part)
                numbers += [number] * len(found)
                words += found
                size += len(part)
                if size >= RUN:
                    yield self._run(numbers, words)
                    numbers, words, size = [], [], 0
        if words:
            yield self._run(numbers, words)

    def _spells(self, part: str) -> bool:
        slots = self.look_up(cut_words(part))
        return bool(self.counts[slots, 0].all())

    def _run(self, numbers: list[int], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        numbers, slots = np.array(numbers), self.look_up(words)
        failed = np.unique(numbers[self.counts[slots, 0] == 0])
        if len(failed):
            spelled = ~np.isin(numbers, failed)
            numbers, slots = numbers[spelled], slots[spelled]
        return numbers, slots


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str, job: str) -> WordAligner:
    """The word store of this worker for one job, which goes on from task to task."""
    return WordAligner(byte_file, piece_file)


def token_links(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links`` of every text; ``links`` holds 32 bits for each link."""
    job = new_run_id()

    def scan(batches):
        aligner = _aligner(*files, job)
        for batch in in_portions(batches, "text", PORTION):
            totals = np.zeros((batch.num_rows, 4), np.int64)
            groups, links = [[[] for _ in range(batch.num_rows)] for _ in range(2)]
            for numbers, slots in aligner.runs(batch.column("text").to_pylist()):
                edges = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])) if len(numbers) else numbers
                of_text = aligner.counts[slots]
                figures = np.add.reduceat(of_text, edges) if len(edges) else of_text
                found = np.split(aligner.links_of(slots), np.cumsum(figures[:, 3])[:-1])
                spelled = [aligner.groups[s] for s in slots.tolist()]
                for k, (number, i, j) in enumerate(zip(numbers[edges].tolist(), edges.tolist(), [*edges[1:].tolist(), len(slots)])):
                    totals[number] += figures[k]
                    groups[number].append(";".join(spelled[i:j]))
                    links[number].append(found[k].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(totals[:, k]) for k in range(4)), pa.array([";".join(g) for g in groups], pa.string()),
                 pa.array([b"".join(x) for x in links], pa.binary())], ["doc_id", *_COUNTS, "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary")


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch and the row of each."""
    links = [np.frombuffer(value or b"", "<u4") for value in batch.column("links").to_pylist()]
    return np.concatenate([np.zeros(0, np.uint32), *links]), np.repeat(np.arange(len(links)), [len(x) for x in links])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: how many links hold each pair of ids, and whether no other pair of its second id has more."""
    def scan(batches):
        _aligner.cache_clear()  # words are not needed from here on
        for batch in in_portions(batches, "links"):
            links = np.sort(_links(batch)[0])
            first = np.flatnonzero(np.append(True, links[1:] != links[:-1])) if len(links) else links.astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[first].astype(np.int64)), pa.array(np.diff(np.append(first, len(links))))], ["pair", "n"])

    counts = save(aligned.select("links").mapInArrow(scan, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    second = F.col("pair").bitwiseAND(0xFFFF)
    # one row per id of the second vocabulary, which has 65,536 at most
    highest = counts.groupBy(second.alias("second")).agg(F.max("n").alias("highest"))
    return save(counts.join(F.broadcast(highest), second == F.col("second")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))


def align_documents(docs: DataFrame, folder: str | None = None, groups_as=lambda groups: groups, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``groups`` lists the ids of both tokenizers between places where tokens of
    both end, as ``a1,a2|b1;a3|b2,b3``. Links are pairs of tokens whose bytes
    overlap; ``n_best`` counts those whose pair of ids is linked most often in
    all documents among the pairs of its second id, and ``count_sum`` adds up
    how often the pairs of the document's links are linked there. The first
    tokenizer reads the text behind a space, which the second adds by itself.

    ``folder`` holds the tokenizers' files, by default TOKENIZER_DIR. ``groups``
    can be long, so ``groups_as`` may turn it into another string column before
    it is written anywhere. Null and empty texts have no tokens, nor has a text
    that the tokens of either kind don't spell byte by byte: zeros and an empty
    ``groups``. Repeated rows are aligned and counted once each, rows without
    ``doc_id`` too. An empty table gives no rows. Other columns are ignored.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = save(token_links(docs, (os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER)))
                   .withColumns({"groups": groups_as(F.col("groups")), "_row": F.monotonically_increasing_id()}))
    table = pair_counts(aligned)
    # the lowest power of two that at most held_pairs counts reach
    digits = F.length(F.bin("n"))
    levels = {r["level"]: r["count"] for r in table.groupBy(digits.alias("level")).count().collect()}
    least = min(level for level in range(1, 65) if sum(n for k, n in levels.items() if k >= level) <= held_pairs)
    held = table.where(digits >= least).toArrow().combine_chunks().sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(held.column(c).to_numpy() for c in ("pair", "n", "best")))

    def scan(batches):
        pairs, n, best = shared.value
        pairs = np.append(pairs, 1 << 32).astype(np.int64)
        n, best = np.append(n, 0), np.append(best, False).astype(np.int64)
        for batch in in_portions(batches, "links"):
            links, rows = _links(batch)
            place = np.searchsorted(pairs, links.astype(np.int64))
            known = pairs[place] == links
            place[~known] = len(pairs) - 1
            figures = np.zeros((2, batch.num_rows), np.int64)
            for total, values in zip(figures, (best, n)):
                np.add.at(total, rows, values[place])
            rare = np.searchsorted(rows[~known], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *map(pa.array, figures),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(links[~known].astype(np.int64)))], [*names, "n_best", "count_sum", "rare"])

    names = ["_row", "doc_id", *_COUNTS, "groups"]
    result = ["doc_id", *_COUNTS, "n_best", "count_sum", "groups"]
    found = aligned.select(*names, "links").mapInArrow(
        scan, "_row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long, rare array<long>")
    if held.num_rows == sum(levels.values()):
        return found.select(*result)
    # links of seldom linked pairs get their counts by a join
    found = save(found)
    added = (found.select("_row", F.explode("rare").alias("pair")).join(table.where(digits < least), "pair").groupBy("_row")
             .agg(F.count_if("best").alias("_best"), F.sum("n").alias("_n")))
    more = {"n_best": "_best", "count_sum": "_n"}
    return found.join(added, "_row", "left").withColumns({c: F.col(c) + F.coalesce(m, F.lit(0)) for c, m in more.items()}).select(*result)


def _digest(groups: Column) -> Column:
    return F.when(groups == "", "").otherwise(F.sha2(groups, 256))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Both tokenizers aligned on all documents, their groups as a digest."""
    return align_documents(documents(spark, folder), groups_as=_digest).withColumnRenamed("groups", "groups_sha256")
