"""Learned operators on held-out rows, and exact parts against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from teamlens.llm import jobs, language_id, neighbours, perplexity, url_filter


def test_languages_on_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text"), "doc_id")
    held = found.where("held_out AND lang IS NOT NULL AND length(text) > 20").toPandas()
    assert (held.lang == held.lang_pred).mean() > 0.98
    assert held.score.between(0, 1).all()


def test_every_word_of_the_sample_is_known(docs):
    texts = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    model = language_id.train(texts, documents=1_000_000)
    words = {(row.lang, word) for row in texts.collect() for word in language_id._WORD.findall(row.text.lower())}
    assert set(zip(model["words"]["lang"].to_pylist(), model["words"]["entry"].to_pylist())) == words
    scores = language_id.Scores(model["words"], model["languages"])
    counts = {(r["lang"], r["entry"]): r["count"] for r in model["words"].to_pylist()}
    totals = [sum(n for (lang, _), n in counts.items() if lang == name) for name in model["languages"]]
    some = [word for _, word in sorted(words)[::97]] * 2
    plain = [sum(math.log(counts[lang, word] / total) if (lang, word) in counts else math.log(0.1 / (total + 1)) for word in some) for lang, total in zip(model["languages"], totals)]
    assert np.allclose(scores.total(np.array([scores.places[word] for word in some])), plain)


def test_language_of_odd_rows(docs):
    found = language_id.identify(docs.withColumn("score", F.lit("clash")), language_id.train(docs, documents=100)).collect()
    assert len(found) == docs.count()
    for row in found:
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in row.text or ""))
    empty = language_id.train(docs.limit(0))
    assert {row.lang_pred for row in language_id.identify(docs, empty).collect()} == {"und"}


def test_kneser_ney_probabilities_sum_to_one(spark):
    texts = spark.createDataFrame([("abracadabra abba cab",), ("bad cab, a dab",), (None,), ("",)], "text string")
    folder = perplexity.train(texts, order=3)
    names = [path.rsplit("/", 1)[-1] for path in spark.read.parquet(folder).inputFiles()]
    letters = sorted(set("\nabracadabra abba cab bad cab, a dab"))[1:]
    for context in ("ab", "zz", "\n\n", "ca"):
        logs = [perplexity.log_probabilities(np.array([*map(ord, context + c)], "<u4"), 3, lambda k: perplexity._look_up(folder, names, k))[0] for c in [*letters, "?"]]
        assert math.isclose(sum(map(math.exp, logs)), 1, rel_tol=1e-6)


def test_texts_go_through_the_model_once():
    sizes = []

    def look_up(wanted):
        sizes.append(len(wanted))
        return np.full(len(wanted), np.nan)

    assert len(perplexity.log_probabilities(perplexity.codes(["abc", None, "", "abd"], 3)[0], 3, look_up)) == 14 - 2
    assert len(sizes) == 1


def test_quality_separates_labelled_documents(spark, data_dir):
    root = str(data_dir / "sf0.1")
    judged = jobs.document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    assert judged[judged.quality == 1].kept.mean() > 0.985
    assert judged[judged.quality == 0].kept.mean() < 0.25
    text = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").toPandas().set_index("doc_id").text
    repeated = judged.doc_id.map(text).str.count(r"\b(\w+)[,.]?(?: \1\b[,.]?){4}") > 0
    assert judged[(judged.quality == 0) & repeated].kept.mean() < 0.12


@pytest.mark.parametrize("words", [1, perplexity.FILTER_WORDS])
def test_documents_with_ids_whatever_the_filter_lets_through(spark, monkeypatch, words):
    monkeypatch.setattr(perplexity, "FILTER_WORDS", words)
    docs = spark.range(-500, 2_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit(1).alias("word"))
    ids = spark.range(-700, 1_000, 7).select(F.col("id").alias("known"))
    found = perplexity.with_ids(docs.union(docs.where("doc_id = 0")).union(docs.limit(1).selectExpr("CAST(NULL AS BIGINT)", "text", "word")), ids)
    assert sorted(row.doc_id for row in found.collect()) == sorted([0, *(i for i in range(-700, 1_000, 7) if i >= -500)])


def test_quality_of_odd_rows(docs):
    judged = perplexity.judge_quality(docs, docs.where("doc_id < 500").select("doc_id"), docs.columns)
    rows = judged.collect()
    assert len(rows) == docs.count() and judged.select("row.*").columns == docs.columns
    assert all((row.perplexity is None) == (not row.row.text) for row in rows)
    unlimited = perplexity.judge_quality(docs, docs.limit(0).select("doc_id"), ["doc_id"]).where("perplexity IS NOT NULL")
    assert unlimited.where("NOT kept").count() == 0


def brute_force(rows, k):
    sound = [(key, np.array(v, float)) for key, v in rows if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    ids, points = np.array([key for key, _ in sound]), np.array([v for _, v in sound])
    found = {}
    for key, v in sound:
        if key % 20 == 0:
            scores = (points * v).sum(axis=1)
            order = [i for i in np.lexsort((ids, -scores)) if ids[i] != key]
            found[key] = [(int(ids[i]), scores[i]) for i in order[:k]]
    return found


def test_neighbours_recall_and_order(spark, data_dir):
    root = str(data_dir / "sf0.1")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected, found = brute_force(rows, 20), {}
    for row in jobs.nearest_vectors(spark, root).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert found.keys() == expected.keys()
    hits = [len({key for key, _ in expected[q]} & {key for key, _ in found[q]}) / 20 for q in expected]
    assert np.mean(hits) >= 0.9
    assert all(len(near) == 20 and near == sorted(near, key=lambda x: (-x[1], x[0])) for near in found.values())


def test_neighbours_recall_with_unequal_lengths(spark, data_dir):
    rows = spark.read.parquet(str(data_dir / "sf0.1/embeddings.parquet")).select("vec_id", "embedding").collect()
    rows = [(key, [x * (3.0 if v[0] > 0.15 else 1.0) for x in v]) for key, v in rows]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected, found = brute_force(rows, 20), {}
    for row in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), neighbours.learn_router(vectors)).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    assert np.mean([len({key for key, _ in expected[q]} & found[q]) / 20 for q in expected]) >= 0.92


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.0, 1.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.5]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (40, [None, 1.0]), (7, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), neighbours.learn_router(vectors), k=3)
    assert [(row.query_id, row["rank"], row.vec_id, row.score) for row in found.orderBy("query_id", "rank").collect()] == [
        (0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.5), (20, 1, 3, 0.5), (20, 2, 0, 0.0), (20, 3, 1, 0.0),
    ]
    assert neighbours.nearest(vectors.limit(0), vectors, neighbours.learn_router(vectors.limit(0))).count() == 0


def test_one_vector_of_another_length_does_not_set_the_length(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id long, embedding array<double>")
    for key in range(100, 110):  # some of these ids hash before all others
        odd_one = spark.createDataFrame([(key, [1.0, 2.0, 3.0])], vectors.schema)
        assert neighbours.learn_router(vectors.union(odd_one))[0].shape[0] == 2


def test_repeated_queries_are_asked_once(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(9)], "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id = 0")
    found = neighbours.nearest(vectors, asked.union(asked).union(asked), neighbours.learn_router(vectors), k=4)
    assert [(row["rank"], row.vec_id) for row in found.orderBy("rank").collect()] == [(1, 1), (2, 2), (3, 3), (4, 4)]


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("http://WWW.Example.com/en/A?x#y", "www.example.com", "/en/A", "www.example.com/en/", "allow"),
        ("https://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
        ("https://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
        ("http://a.net/fr/", "a.net", "/fr/", "net/fr/", "block"),
        ("http://casino-night.example.org/en/4", "casino-night.example.org", "/en/4", None, "block"),
        ("http://blog.thering.example.org/en/4", "blog.thering.example.org", "/en/4", None, "allow"),
        ("http://a.com?x=/", "a.com", "", None, None),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
    ],
)
def test_url_verdicts(spark, url_weights, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(url, "clash")], "url string, host string")
    row = url_filter.judge_urls(pages, jobs.URL_RULES, url_weights).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict in ({verdict} if verdict else {"allow", "block"})


@pytest.fixture(scope="module")
def url_weights(spark):
    return url_filter.train(url_filter.labelled_urls(spark))


def test_unwanted_hosts_are_recognised(spark, sf001):
    judged = jobs.page_verdicts(spark, sf001).where("rule IS NULL").toPandas()
    unwanted = judged.host.str.contains("casino|bets|pills|adult|ads-track")
    assert ((judged.verdict == "block") == unwanted).mean() > 0.98
