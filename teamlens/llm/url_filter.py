"""URL filter: host and path rules first, then a learned classifier.

The classifier is logistic regression on hashed character n-grams of host and
path, fitted to a small table of labelled URLs.  Fitting and scoring are
Spark's own functions throughout.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 4096
GRAMS = (3, 4, 5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A small labelled table.  To keep out: gambling, adult pages, drug sales,
# loans, advertising and trackers.  The hosts are invented.
UNWANTED_URLS = """
http://casino-royal.example.com/en/1 https://www.casino-spin.example.org/play http://best-casino.example.net/de/4.html
https://m.casino-win.example.org/fr/20 http://online-casino.example.com/slots https://win-big-casino.example.net/en/7
http://free-bets.example.com/en/3 https://www.free-bets.example.org/odds http://sports-bets.example.net/es/9
https://bets-now.example.com/de/12.html http://lucky-bet.example.org/en/5 https://poker-stars-win.example.net/fr/8
http://poker-room.example.com/en/2 https://jackpot-slots.example.org/de/77 http://slots-bonus.example.net/en/31
http://cheap-pills.example.com/fr/10 https://www.cheap-pills.example.net/buy http://pills-online.example.org/en/6
https://buy-pills.example.com/de/81 http://cheap-meds.example.net/es/14 https://cheap-viagra.example.org/en/55
http://adult-x.example.net/fr/7 https://www.adult-video.example.com/en/18 http://adult-chat.example.org/de/3
https://xxx-adult.example.net/en/41 http://sex-cams.example.com/es/22 https://hot-xxx.example.org/fr/63
http://ads-track.example.org/en/5 https://www.ads-track.example.com/pixel http://ads-server.example.net/de/90
https://track-ads.example.org/en/13 http://click-track.example.com/fr/44 https://banner-ads.example.net/es/2
http://popup-ads.example.org/en/71 https://payday-loans.example.com/en/8 http://fast-loans.example.net/de/19
"""
ORDINARY_URLS = """
http://news.example.com/en/1 https://www.citynews.example.org/de/4.html http://blog.garden.example.net/fr/20
https://weather.example.com/es/7?page=2 http://m.library.example.org/en/9 https://recipes.example.net/de/12.html
http://thetion.example.com/en/33#top https://blog.onthe.example.org/fr/5 http://www.erthin.example.net/es/8
https://m.ingand.example.com/de/2 http://tionher.example.org/en/31 https://www.thenan.example.net/en/77/
http://blog.reander.example.com/en/10?utm_source=feed https://history.example.net/museum http://science.example.org/en/6
https://docs.example.com/guide/81 http://school.example.net/es/14/ https://www.university.example.org/en/55
http://forum.example.net/fr/7 https://travel.example.com/en/18 http://music.example.org/de/3
https://blog.books.example.net/en/41 http://football.example.com/es/22?page=2&ref=x https://health.example.org/fr/63
http://www.council.example.org/en/5 https://maps.example.com/de/90 http://wiki.example.net/en/13
https://photos.example.org/fr/44.html http://m.theatre.example.com/es/2 https://radio.example.net/en/71
http://blog.anderth.example.org/en/8#top https://www.hathe.example.net/de/19 http://stering.example.com/fr/27
https://thand.example.org/es/61/ http://m.eresti.example.net/en/84 https://blog.ouent.example.com/de/35
"""


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table above as ``url`` and ``label``, 1 for sites to keep out."""
    lists = [F.struct(F.lit(label).alias("label"), F.split(F.lit(urls.strip()), r"\s+").alias("urls")) for urls, label in ((UNWANTED_URLS, 1.0), (ORDINARY_URLS, 0.0))]
    return spark.range(1).select(F.inline(F.array(*lists))).select(F.explode("urls").alias("url"), "label")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty if the URL is missing or has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the ``(verdict, host, path)`` rules that fits, as a struct, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    Of rules of one length, the first in the list wins.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda rule: len(rule[1]) + len(rule[2]), reverse=True)[::-1]:
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def hashed_grams(host: Column, path: Column) -> Column:
    """Distinct hash buckets of the character n-grams of host and path."""
    def grams(part: Column, mark: str, size: int) -> Column:
        marked = F.concat(F.lit("<"), part, F.lit(">"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (size - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.lit(mark), F.substring(marked, i, F.lit(size))), F.lit(BUCKETS)).cast("int"))

    return F.array_distinct(F.concat(*[grams(part, mark, size) for part, mark in ((host, "host"), (path, "path")) for size in GRAMS]))


def train(labelled: DataFrame) -> list[float]:
    """Weights of the buckets, then the intercept, from a small table of ``url`` and ``label`` (1 to block)."""
    grams = labelled.select("label", hashed_grams(*host_and_path(F.col("url"))).cast("array<string>").alias("grams"))
    buckets = CountVectorizerModel.from_vocabulary([str(i) for i in range(BUCKETS)], "grams", "features")
    rows = buckets.transform(grams).select("label", "features").persist()
    model = LogisticRegression(regParam=0.01, standardization=False).fit(rows)
    rows.unpersist()
    return [*model.coefficients.toArray().tolist(), model.intercept]


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], weights: list[float], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to every row.

    The verdict is that of the longest fitting rule, else the classifier's:
    ``block`` if ``score``, the probability of a site to keep out, is over one
    half.  Columns that already bear the new names are replaced.
    """
    source = pages.select(F.struct("*").alias("row"), F.col(url).alias("url"))
    parts = source.withColumns(dict(zip(("host", "path"), host_and_path(F.col("url")))))
    host, path = F.col("host"), F.col("path")
    table = F.split(F.lit(" ".join(map(repr, weights[:-1]))), " ").cast("array<double>")
    total = F.aggregate(hashed_grams(host, path), F.lit(weights[-1]), lambda total, gram: total + F.get(F.col("weights"), gram))
    scored = parts.withColumn("chosen", matching_rule(host, path, rules)).withColumn("weights", table).withColumn("score", 1 / (1 + F.exp(-total)))
    made = {
        "host": host, "path": path, "rule": F.col("chosen.rule"),
        "verdict": F.coalesce("chosen.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow")), "score": F.col("score"),
    }
    rest = [F.col(f"row.`{name}`") for name in pages.columns if name not in made]
    return scored.select(*rest, *(column.alias(name) for name, column in made.items()))
