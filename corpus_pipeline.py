"""Prepare a table of documents for training a language model.

The stages run in the order of ``STAGES``.  Each takes (spark, docs, tables),
where docs is what the stage before kept and tables the folder of input tables,
and returns the documents it keeps with all their columns; the last one returns
where each piece of the remaining documents lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendstar.llm import best_fit, language, simhash, toxicity
from lendstar.llm.queries import read, tokenizer_file
from lendstar.sources.tables import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose language can't be told: no text, no letter, or hardly
    more likely to be one language than another."""
    return language.keep_identified(docs, language.fit_language(docs), least=0.35)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that score 0.3 or more for toxicity."""
    return toxicity.keep_civil(docs, toxicity.fit_toxicity(docs, read(spark, tables, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into sequences of at most 1,024 token ids."""
    return best_fit.pack_documents(docs, tokenizer_file("byte_bpe_50k.json").read_text())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name)
    return docs
