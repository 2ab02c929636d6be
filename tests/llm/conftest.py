import pytest
from pyspark.sql import functions as F

from teamlens.llm.words import tokenizer_file


def with_odd_rows(docs):
    """Made-up rows beside the stored ones: missing values, odd white space, ties and a long text."""
    spark = docs.sparkSession
    texts = [None, "", " ", "\n\n x  y\t\tz ", "a  b  c", "a\x1cb\x1d c", "it's 're-'read' <|endoftext|> 12³ ½", "ǅ Σας İstanbul é 日本語",
             "Word " * 60_000, "x" * 50_000, "SAME text", "same TEXT", "Same texT", "...!!!  ,,,", "tail   "]
    rows = [(900_000 + i, text, None, "made up") for i, text in enumerate(texts)] + [(None, "no id", "en", None), (None, "no id", "en", None), (900_010, "SAME text", "en", None)]
    return docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))


@pytest.fixture(scope="session")
def docs(spark, odd):
    """Documents with nulls and repeats, and the odd rows above."""
    return with_odd_rows(spark.read.parquet(f"{odd}/documents.parquet")).withColumn("ids", F.lit("clash")).withColumn("row", F.lit(1)).cache()


@pytest.fixture(scope="session")
def word_bpe():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_file("byte_bpe_50k.json")
