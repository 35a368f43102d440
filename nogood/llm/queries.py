"""Text-corpus jobs: one function per job, ``(spark, folder) -> DataFrame``.

Each job reads whole tables of ``folder`` through an operator of this package
and returns one row per document (or per neighbour of a query vector).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.llm import (
    bpe, cross_entropy, discriminant, importance, language, lines, main_text, mixing, neighbours, passages, quality_rules, simhash, vector_codes,
)
from nogood.llm.stored import stored
from nogood.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (hex) of every document and the smallest id of its
    group of near copies."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", simhash.hex_digits(F.col("fp")).alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the
    text decoded from them. The vocabulary lies in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_digests(read_table(spark, folder, "documents"), model)


# Weights 5, 2 and 1 on average: heavy sources fade, light ones grow.
CURRICULUM = (((0.0, 7.0), (1.0, 3.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of every document, in training order."""
    mixed = mixing.plan_mix(read_table(spark, folder, "documents"), CURRICULUM, max_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "position")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document and how sure it is."""
    docs = read_table(spark, folder, "documents")
    model = language.learn(docs.where(~held_out(F.col("doc_id"))))
    return language.predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines of every document, and those that match an earlier line
    of the corpus."""
    return lines.count_repeated_lines(read_table(spark, folder, "documents"), similarity=0.8)


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = discriminant.score_quality(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a passage of 35 words found more
    than once in the corpus, and a digest of the other words."""
    return passages.repeated_passages(read_table(spark, folder, "documents"), length=35).drop("removed")


def score_by_cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer every document is to the good and harmless ones than to the rest."""
    target = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return cross_entropy.score_documents(read_table(spark, folder, "documents"), target)


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the
    benchmark texts."""
    return importance.draw_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=25)


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code of every embedding, its error and that of its label, and a
    digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings")
    books = vector_codes.train_codebooks(vectors)
    coded = stored(vector_codes.encode_vectors(vectors, books), "vector-codes")
    return vector_codes.with_label_errors(coded).select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))
