"""Prepare a document table for training: five stages, each over all that the one before kept.

Run it with ``run(spark, data_dir)``.  A stage takes (spark, docs, data_dir)
and returns documents with their stored columns; its output is written to the
shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatwatch.llm import decontamination, languages, line_templates, mixing, simhash
from flatwatch.llm.queries import stored
from flatwatch.llm.scratch import Scratch

#: A text less like the labelled ones is rejected.  A text that shares no n-gram with them has 0;
#: held-out labelled texts have 0.51 or more, even those of one word.
LEAST_LIKENESS = 0.5
SHINGLE_WORDS = 4
MAX_BITS = 4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no letters, or unlike every labelled language."""
    return languages.keep_languages(docs, languages.fit_languages(docs), LEAST_LIKENESS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines of recurring templates out of the texts; documents stay."""
    return line_templates.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, stored(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target asks for."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the mix."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = stored(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
