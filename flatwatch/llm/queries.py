"""Queries over the stored document tables, one per operator of this package.

Each takes (spark, data_dir); data_dir holds documents, labels, benchmark and
embeddings as Parquet.  Where a classifier is fitted, a fixed share of the
documents is held out of it by a checksum of their id.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatwatch.llm import (
    decontamination,
    languages,
    line_templates,
    mixing,
    packing,
    repeated_text,
    simhash,
    surrogates,
    token_counts,
    toxicity,
    vector_search,
)
from flatwatch.sources.tables import table_path


def stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's id falls in the fold kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def texts_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines whose template recurs over many texts."""
    return line_templates.drop_repeated_lines(stored(spark, data_dir, "documents"))


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for personal data.

    SURROGATE_KEY holds the secret; without it each run draws its own, and
    surrogates of two runs do not match.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)
    return surrogates.replace_personal_data(stored(spark, data_dir, "documents"), key)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold half of a benchmark item or more, with the item and the share that was found."""
    found = decontamination.find_leaks(stored(spark, data_dir, "documents"), stored(spark, data_dir, "benchmark"))
    return found.filter(F.col("share") >= decontamination.LEAST_SHARE)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 400-byte strings takes from each document, with a checksum of the rest."""
    return repeated_text.remove_repeats(stored(spark, data_dir, "documents"), with_text=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs, out = stored(spark, data_dir, "documents"), held_out(3, 1)
    labels = stored(spark, data_dir, "labels").select("doc_id", "toxic")
    # Labels grow with the documents, so they are joined the same way at every size and never broadcast.
    known = docs.filter(~out).join(labels.hint("merge"), "doc_id")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(known))
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, against the source's target."""
    return mixing.copies_taken(stored(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(stored(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document; the tokenizer's folder is named by TOKENIZER_DIR."""
    return token_counts.token_counts(stored(spark, data_dir, "documents"), token_counts.default_model())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth stored vector with all others."""
    vectors = stored(spark, data_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from documents that are not held out."""
    docs, out = stored(spark, data_dir, "documents"), held_out(4, 2)
    predicted = languages.predict_languages(docs, languages.fit_languages(docs.filter(~out)))
    return predicted.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048; TOKENIZER_DIR names the tokenizer's folder."""
    return packing.summarise_pieces(packing.pack_documents(stored(spark, data_dir, "documents"), packing.default_tokenizer()))
