"""Token files, packing, byte-level BPE and recounts against plain encoding of whole texts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from teamlens.llm.byte_bpe import decode_ids, encode_texts, encoding, segments
from teamlens.llm.packing import first_fit_decreasing, pack_documents, sequence_lengths
from teamlens.llm.storage import new_folder
from teamlens.llm.token_counts import CountedText, apply_edits, count_tokens
from teamlens.llm.token_files import FileIndex, TokenFiles, read_token_files, write_token_files
from teamlens.llm.words import tokenizer_file, word_encoder


def plain_ids(spec, texts, end_id):
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id] for text in texts]


def test_token_files_hold_every_document_in_order(spark, docs, word_bpe):
    folder = new_folder(spark, "token-test")
    write_token_files(docs, folder, word_bpe, end_id=2)
    rows = read_token_files(spark, folder).orderBy("start").collect()
    source = docs.select("doc_id", "text").collect()
    expected = Counter((row.doc_id, tuple(ids)) for row, ids in zip(source, plain_ids(word_bpe, [row.text for row in source], 2)))
    assert Counter((row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows) == expected
    assert [row.doc_id for row in rows] == sorted((row.doc_id for row in rows), key=lambda key: (key is not None, key))
    assert [row.start for row in rows] == [0, *np.cumsum([row.n_tokens for row in rows])[:-1]]

    files = TokenFiles(folder)
    assert sorted(map(len, files.get(900_010))) == sorted(len(ids) for key, ids in expected.elements() if key == 900_010)
    assert files.get(900_000)[0].tolist() == [2]
    assert files.get(-5) == [] and files.get(123_456_789) == []


def test_token_files_of_an_empty_table(spark, docs, word_bpe):
    folder = new_folder(spark, "token-test")
    write_token_files(docs.limit(0), folder, word_bpe, end_id=2)
    assert read_token_files(spark, folder).count() == 0


def test_perfect_hash_is_minimal_and_knows_absent_keys():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 50_000))
    index = FileIndex.build(keys.tolist(), list(range(1, len(keys) + 1)))
    assert sorted(index.hash.slots(keys)) == list(range(len(keys)))
    first, copies = index.find(keys)
    assert (first == np.arange(len(keys))).all() and (copies == 1).all()
    assert index.find(keys + 1)[1].sum() <= 2


def test_packing_places_every_id_once(docs, byte_bpe):
    pieces = pack_documents(docs, byte_bpe, end_id=0, groups=3).toPandas()
    source = docs.select("doc_id", "text").collect()
    texts = Counter((row.doc_id, tuple(ids)) for row, ids in zip(source, plain_ids(byte_bpe, [row.text for row in source], 0)))
    single = {key: ids for key, ids in texts if Counter(k for k, _ in texts.elements())[key] == 1}
    for key, group in pieces[pieces.doc_id.isin([k for k in single if k is not None])].sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(group.ids), "<u4").tolist() == list(single[key])
    assert pieces.length.sum() == sum(len(ids) for _, ids in texts.elements())
    filled = 0
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *np.cumsum(group.length)[:-1]]
        total = int(group.length.sum())
        filled += total if total & (total - 1) == 0 else 1024
        assert total <= 1024
    assert filled < 1.005 * pieces.length.sum()


def test_few_sequences_are_short(spark, data_dir, byte_bpe):
    lengths = pack_documents(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet"), byte_bpe, end_id=0).groupBy("sequence_id").agg(F.sum("length").alias("n"))
    short, padded, ids, count = lengths.agg(F.count_if(F.col("n") <= 64), F.sum(F.when(F.col("n").isin([1 << i for i in range(11)]), 0).otherwise(1024 - F.col("n"))), F.sum("n"), F.count("n")).first()
    assert short < 0.01 * count and padded < 0.01 * ids


def test_word_ids_of_odd_letters(word_bpe):
    """Letters that the tokenizer turns into a letter and a mark, or that join with the next."""
    picked = random.Random(11)
    letters = ["İ", "i", "ß", "ſ", "é", "e\u0301", "\u0307", "ŉ", "Ǆ", "ﬁ", "Σ", "ς", "日", "한", "ᄒ", "ᅡ", "A", "b", ".", ",", ". ", " ", "'s", "½", "7", "\u0345", "ͅΑ"]
    texts = ["BELEDİ.", "İ,", "AİB. C"] + ["".join(picked.choices(letters, k=picked.randint(1, 9))) for _ in range(30_000)]
    assert [tuple(ids) for ids in plain_ids(word_bpe, texts, 2)] == [(*np.frombuffer(word_encoder(word_bpe)(text), "<u2").tolist(), 2) for text in texts]


def test_packing_an_empty_table(docs, byte_bpe):
    assert pack_documents(docs.limit(0), byte_bpe, end_id=0).count() == 0


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    lengths = sorted((random.Random(3).randint(1, 100) for _ in range(500)), reverse=True)
    room, expected = [], []
    for i, length in enumerate(lengths):
        at = next((b for b, free in enumerate(room) if free >= length), len(room))
        if at == len(room):
            room.append(100)
            expected.append([])
        room[at] -= length
        expected[at].append(i)
    assert first_fit_decreasing(lengths, 100) == expected
    assert sequence_lengths(1020, 1024, 8) == [1020] and sequence_lengths(700, 1024, 8) == [512, 128, 32, 16, 8, 4]


def test_byte_bpe_round_trip(docs):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(docs.select("doc_id", "text", F.col("text").alias("original")), ranks)
    rows = decode_ids(encoded.withColumn("kept", F.col("ids")), ranks).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert bytes(row.decoded) == (row.original or "").encode()
        assert np.frombuffer(row.kept, "<u4").tolist() == encoding(ranks).encode_ordinary(row.original or "")


@pytest.mark.parametrize("text", ["ab  cd " * 5000, "\n \n x" * 9000, "a  b" * 9000, "x" * 100_000 + " y"])
def test_segments_join_up_exactly(text):
    encode = encoding(tokenizer_file("byte_bpe_multi_50k.tiktoken")).encode_ordinary
    parts = list(segments(text, 100))
    assert "".join(parts) == text
    assert [i for part in parts for i in encode(part)] == encode(text)


def test_edited_counts_equal_full_recounts():
    encode = encoding(tokenizer_file("byte_bpe_50k.tiktoken")).encode_ordinary
    rng = random.Random(5)
    for _ in range(150):
        text = "".join(rng.choice(["word", " ", "  ", "\n", "'s", "é", "12", ".", " ", " the"]) for _ in range(rng.randint(0, 1500)))
        counted = CountedText.count(text, encode)
        for _ in range(6):
            at, removed, inserted = rng.randint(0, len(text) + 3), rng.choice([0, 1, 5, 700]), rng.choice(["", " ", "x", "new words ", " \n", "a" * 40])
            counted.edit(at, removed, inserted)
            text = text[:at] + inserted + text[at + removed :]
            assert "".join(counted.segments) == text
            assert counted.tree[1] == len(encode(text))


def test_segments_stay_short_after_many_edits():
    encode = encoding(tokenizer_file("byte_bpe_50k.tiktoken")).encode_ordinary
    rng = random.Random(8)
    text = "some words of a text. " * 4_500
    counted = CountedText.count(text, encode)
    for i in range(3_000):
        at, removed, inserted = rng.randint(0, len(text)), rng.choice([0, 1, 30]), rng.choice(["", "x", " new words", " "])
        if i == 1_000:
            inserted = " a long remark" * 70_000
        before = counted.encoded
        counted.edit(at, removed, inserted)
        text = text[:at] + inserted + text[at + removed :]
        assert counted.encoded - before < len(inserted) + 5_000
    assert "".join(counted.segments) == text and counted.tree[1] == len(encode(text))
    assert max(map(len, counted.segments)) < 1_100 and counted.segments.count("") <= len(counted.segments) / 2
    counted.edit(0, len(text), "")
    assert (counted.segments, counted.tree[1]) == ([""], 0)


def test_edits_touch_little_of_a_long_text(docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    edits = F.array(F.struct(F.lit(50_000).alias("at"), F.lit(3).alias("removed"), F.lit("new ").alias("inserted")))
    counted = count_tokens(docs.select("doc_id", "text").withColumn("edits", edits), ranks)
    rows = apply_edits(counted, ranks).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.n_tokens == len(encoding(ranks).encode_ordinary(row.text))
    assert next(row.encoded_chars for row in rows if row.doc_id == 900_008) < 3000
