"""Language identification by known words, backing off to character n-grams.

The model holds, per language, the log frequency of its words and of the
character n-grams of all its words.  A text's known words score by their
own frequency; an unseen word scores by the longest character n-grams the
model knows, so names and rare forms still count.

The model is a classifier fitted to a bounded sample of labelled documents:
``documents`` per language, drawn by a hash of their id.  It keeps every word and
n-gram of the sample, with a score only for the languages where it occurs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST_GRAM = 4
# Scores of unseen words that are kept, over all languages.
UNSEEN_SCORES = 400_000
WORDS_AT_ONCE = 20_000
# Sharpens the average word's posterior into a score for the whole text.
WORDS_THAT_COUNT = 8
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its borders marked."""
    marked = f"<{word}>"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


def train(labelled: DataFrame, documents: int = 2_000) -> dict:
    """Log frequencies by language, from ``text`` and non-null ``lang``.

    Returns ``languages``, and for ``words`` and ``grams`` the counts of their
    entries by language, sorted by entry.
    Every language has one vote whatever its share of the sample.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = dict(known.groupBy("lang").count().collect())  # a row for each language
    languages = sorted(sizes)
    if not languages:
        return {"languages": []}
    share = F.create_map(*[F.lit(part) for lang in languages for part in (lang, 1_000_000.0 * documents / sizes[lang])])
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) < share[F.col("lang")]).select("lang", "text")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[lang].update(_WORD.findall(text.as_py().lower()))
        rows = []
        for lang, words in counts.items():
            parts = Counter()
            for word, count in words.items():
                for length in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, length):
                        parts[gram] += count
            rows += [(lang, "words", *row) for row in words.items()] + [(lang, "grams", *row) for row in parts.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "kind", "entry", "count"])

    counts = drawn.mapInArrow(tally, "lang string, kind string, entry string, count long").groupBy("lang", "kind", "entry").agg(F.sum("count").alias("count"))
    found = counts.toArrow().sort_by([("entry", "ascending"), ("lang", "ascending")])
    return {"languages": languages} | {kind: found.filter(pc.equal(found["kind"], kind)).select(["entry", "lang", "count"]) for kind in ("words", "grams")}


class Scores:
    """Log frequencies of words or n-grams: one for each language where the entry occurs, and a floor for the others."""

    def __init__(self, table: pa.Table, languages: list[str]):
        langs = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
        counts = table["count"].to_numpy().astype(float)
        totals = np.bincount(langs, counts, len(languages))
        self.floor = np.log(0.1 / (totals + 1))
        self.langs, self.gains = langs, np.log(counts / totals[langs]) - self.floor[langs]
        entries = table["entry"].to_pylist()
        starts = [i for i, entry in enumerate(entries) if not i or entry != entries[i - 1]]
        self.places = {entries[start]: i for i, start in enumerate(starts)}
        self.starts = np.array([*starts, len(entries)])

    def total(self, places: np.ndarray) -> np.ndarray:
        """Sum of the log frequencies of the entries at ``places``, by language."""
        return self.tally(places)[0]

    def tally(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """That sum, and how many of the entries occur in each language."""
        sizes = self.starts[places + 1] - self.starts[places]
        ends = np.cumsum(sizes)
        rows = np.arange(sizes.sum()) + np.repeat(self.starts[places] - ends + sizes, sizes)
        langs = self.langs[rows]
        return len(places) * self.floor + np.bincount(langs, self.gains[rows], len(self.floor)), np.bincount(langs, minlength=len(self.floor))


class Identifier:
    """Scores texts with a trained model.

    The scores of unseen words are kept as they come, and given up when there
    are too many.
    """

    def __init__(self, model: dict):
        self.languages = model["languages"]
        if self.languages:
            self.words, self.grams = (Scores(model[kind], self.languages) for kind in ("words", "grams"))
            self.kept = np.zeros((max(2 * WORDS_AT_ONCE, UNSEEN_SCORES // len(self.languages)), len(self.languages)))
        self.unseen: dict[str, int] = {}

    def place(self, word: str) -> int:
        """Place of a known word, or less than zero for an unseen one, scored by its longest known n-grams."""
        if (place := self.words.places.get(word)) is None and (place := self.unseen.get(word)) is None:
            slot = len(self.unseen)
            place = self.unseen[word] = -1 - slot
            self.kept[slot] = 0
            for length in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
                found = [self.grams.places[gram] for gram in grams(word, length) if gram in self.grams.places]
                if found:
                    self.kept[slot] = self.grams.total(np.array(found)) / len(found)
                    break
        return place

    def __call__(self, text: str | None) -> tuple[str, float, float]:
        """Most likely language, its share, and the share of words it knows; ties go to the first in alphabetical order."""
        words = _WORD.findall((text or "").lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0, 0.0
        total, known = np.zeros(len(self.languages)), np.zeros(len(self.languages))
        for low in range(0, len(words), WORDS_AT_ONCE):
            if len(self.unseen) + WORDS_AT_ONCE > len(self.kept):
                self.unseen.clear()
            places = np.array([self.place(word) for word in words[low : low + WORDS_AT_ONCE]])
            logs, hits = self.words.tally(places[places >= 0])
            total += logs + self.kept[-1 - places[places < 0]].sum(axis=0)
            known += hits
        mean = total * (min(len(words), WORDS_THAT_COUNT) / len(words))
        share = np.exp(mean - mean.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum()), float(known[best] / len(words))


def identify(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``known_words`` (0 to 1) to every row, from its whole text alone.

    ``score`` compares the learned languages with each other; ``known_words``, the
    share of the text's words that the predicted language's sample held, tells
    whether the text is in any of them.
    A missing text, or one without a letter, is ``und`` with zeros.
    Columns that already bear the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = Identifier(shared.value)
        for batch in batches:
            found = [predict(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*found), (pa.string(), pa.float64(), pa.float64())))], ["row", *made])

    made = ("lang_pred", "score", "known_words")
    rest = [F.col(f"`{name}`") for name in docs.columns if name not in made]
    rows = docs.select(F.struct(*rest).alias("row"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, lang_pred string, score double, known_words double").select("row.*", *made)
