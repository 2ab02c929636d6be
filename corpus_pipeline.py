"""A document collection made into training sequences, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns what it keeps.  All but the
last return the columns they were given, so stages can be left out or reordered:

1. ``language``: documents in none of the labelled languages go.
2. ``quality``: documents unlike the trusted ones of their language go.
3. ``exact_dedup``: of equal texts one stays.
4. ``near_dedup``: of each group of near copies one stays.
5. ``packing``: what is left is packed into sequences.

``run`` writes each stage's result before the next reads it, so a lost executor
costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamlens.llm import exact_dedup, jobs, language_id, packing, perplexity, simhash
from teamlens.llm.storage import stored
from teamlens.llm.words import tokenizer_file

LEAST_LANGUAGE_SCORE = 0.5
# Texts know fewer of their words in a language that isn't theirs.
LEAST_KNOWN_WORDS = 0.5


def language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    model = language_id.train(docs)
    found = language_id.identify(docs.select(F.struct("*").alias("row")), model, "row.text")
    recognised = (found.lang_pred != language_id.UNKNOWN) & (found.score >= LEAST_LANGUAGE_SCORE) & (found.known_words >= LEAST_KNOWN_WORDS)
    return found.where(recognised).select("row.*")


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return perplexity.judge_quality(docs, jobs.trusted_documents(spark, root), docs.columns).where("kept").select("row.*")


def exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("language", language),
    ("quality", quality),
    ("exact_dedup", exact_duplicates),
    ("near_dedup", near_duplicates),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of all documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
