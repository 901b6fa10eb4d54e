"""The corpus pipeline over made-up documents: junk, toxic texts and copies go."""

from __future__ import annotations

import os
import random
import tempfile

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    rng = random.Random(0)
    words = {"en": "the river and people would like houses with gardens near our town".split(), "de": "und der fluss menschen würden gerne häuser mit gärten nahe unserer stadt".split()}
    rows = []
    for i in range(240):
        lang = "en" if i % 2 else "de"
        text = " ".join(rng.choices(words[lang], k=80))
        rows.append((i, f"{text} you idiot, you moron" if i % 6 == 0 else text, lang, "a", None))
    rows += [(1000 + i, rows[i][1], rows[i][2], "b", 7) for i in (1, 2, 3)]  # exact copies
    rows += [(2000, "12345 ... 678", "en", "b", 7), (2001, None, None, None, None)]
    tables = tempfile.mkdtemp(prefix="lendstar-corpus-")
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    documents.write.parquet(os.path.join(tables, "documents.parquet"))
    labels = [(i, int(i % 6 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(os.path.join(tables, "labels.parquet"))
    packed = corpus_pipeline.run(spark, tables)
    assert {x.doc_id for x in packed.select("doc_id").collect()} == {i for i in range(240) if i % 6}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "toxicity", "near_duplicates", "packing"]
