"""From raw documents to token ids, in five stages.

Documents in no known language go, lines that repeat an earlier line go, one
document of each group of near copies stays, sources are mixed to their target
weights in training order, and the result is encoded. Every stage is written
as Parquet below the checkpoint folder and read back by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.llm import bpe, language, lines, mixing, simhash
from nogood.llm.queries import CURRICULUM
from nogood.llm.stored import stored
from nogood.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised, by a model trained on their labels.
    Null texts and those without a letter go; if no document has a language, all
    others stay."""
    return language.in_known_language(docs, language.learn(docs), LEAST_LANGUAGE_SCORE)


def first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that match an earlier line of the corpus. One of
    which nothing is left goes; repeated rows stay."""
    return lines.without_repeated_lines(docs, similarity=0.8).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies or repeated rows, that of smallest id."""
    return simhash.one_of_each_group(docs, shingle=3, max_bits=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order; one that the mix repeats has several rows."""
    return mixing.mixed_documents(docs, CURRICULUM, max_repeats=3)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and the text decoded from them."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", first_lines),
    ("near-duplicate documents", one_of_near_copies),
    ("source mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
