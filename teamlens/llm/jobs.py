"""The operators applied to stored tables: each job takes ``(spark, root)``.

``root`` is a folder with ``<table>.parquet``.  Tokenizer files come from the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teamlens.llm import byte_bpe, conversations, exact_dedup, language_id, merkle, neighbours, packing, perplexity, personal_data, simhash, token_counts, token_files, url_filter
from teamlens.llm.storage import new_folder
from teamlens.llm.words import tokenizer_file

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def write_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and report what the files hold."""
    folder = new_folder(spark, "token-ids")
    token_files.write_token_files(_table(spark, root, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 ids."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents and decode the ids again, with digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, root, "documents").select("doc_id", "text"), ranks)
    counted = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    decoded = byte_bpe.decode_ids(counted, ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have equal texts, and which row of each group stays."""
    return exact_dedup.find_exact_duplicates(_table(spark, root, "documents"))


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that reviewers marked as good."""
    return _table(spark, root, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it stays."""
    judged = perplexity.judge_quality(_table(spark, root, "documents"), trusted_documents(spark, root), ["doc_id", "lang"])
    return judged.select("row.doc_id", "row.lang", "perplexity", "limit", "kept")


def recount_tokens(edited: DataFrame) -> DataFrame:
    """Token counts of documents before and after their ``edits``."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    counted = token_counts.count_tokens(edited.select("doc_id", "text", "edits"), ranks)
    return token_counts.apply_edits(counted, ranks).select("doc_id", "n_tokens", F.length("text").cast("long").alias("n_chars"), "encoded_chars")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it is in."""
    return simhash.find_near_duplicates(_table(spark, root, "documents"))


def held_out() -> Column:
    """Documents that the language model never learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, root, "documents").withColumn("held_out", F.coalesce(held_out(), F.lit(False)))
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), neighbours.learn_router(vectors))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules and else by the classifier."""
    weights = url_filter.train(url_filter.labelled_urls(spark))
    judged = url_filter.judge_urls(_table(spark, root, "pages").select("page_id", "url"), URL_RULES, weights)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def verify_documents(docs: DataFrame) -> DataFrame:
    """Check the text claimed for every document (``claimed_text``) against the manifest of ``docs``."""
    proofs = merkle.build_manifest(docs, "claimed_text")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def repair_conversations(rows: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation."""
    return conversations.repair_report(rows, conv_ids)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places found."""
    found = personal_data.find_personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    counts = [personal_data.count_of(kind.name, "certain").alias(f"n_{kind.name}") for kind in personal_data.CERTAIN]
    certain = personal_data.listed(F.col("certain"))
    return found.select("doc_id", *counts, F.sha2(certain, 256).alias("base_sha256"), personal_data.listed(F.concat("certain", "doubtful")).alias("spans"))
