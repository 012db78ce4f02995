"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tillroll.llm.tables import save


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    junk = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 0").collect()}
    seen = [{r.doc_id for r in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, save(stage(spark, docs, folder))
        seen.append({r.doc_id for r in docs.select("doc_id").distinct().collect()})
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before.columns
    raw, good, distinct, apart, mixed, packed = seen
    assert len((raw - good) & junk) > 0.9 * len(junk) and len(raw - good) < 0.3 * len(raw)
    assert raw > good > distinct > apart
    assert apart == mixed == packed


def test_copies_are_dropped_by_row_and_not_by_id(spark):
    # made-up texts: a row delivered twice, ids that stand for two texts, and rows without id
    words = [" ".join(f"{topic}{n}" for n in range(40)) for topic in "abcde"]
    rows = [(1, words[0]), (1, words[0]), (2, words[1]), (2, words[2]), (3, words[1]), (None, words[3]), (None, words[3]),
            (None, words[4]), (4, words[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    distinct = corpus_pipeline.drop_copies(spark, docs, "")
    assert Counter(map(tuple, distinct.collect())) == Counter([(1, words[0]), (2, words[2]), (3, words[1]), (None, words[3]), (4, words[4])])
    apart = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert Counter(map(tuple, apart.collect())) == Counter([(1, words[0]), (2, words[1]), (2, words[2]), (None, words[3]), (4, words[4])])
