"""Personal data in texts: patterns propose spans, checks confirm them, nearby words settle doubtful ones.

Everything is an expression on the text column, so no row leaves the JVM.  The
patterns start only where a run of their characters starts and never give
characters back, which keeps them linear on texts of any length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
CONTEXT = 40
LEAST_SCORE = 0.5
CONTEXT_BONUS = 0.4
LOT = 200


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda found: F.length(digits(found)).between(least, most)


def is_card(found: Column) -> Column:
    """13 to 19 digits whose last one is their Luhn checksum."""
    return has_digits(13, 19)(found) & F.call_function("luhn_check", digits(found))


def is_address(found: Column) -> Column:
    """Four numbers, none over 255."""
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return found.rlike(rf"^{part}(\.{part}){{3}}$")


def is_iban(found: Column) -> Column:
    """An account number that leaves 1 when divided by 97, its first four characters last and A to Z read as 10 to 35."""
    plain = F.replace(found, F.lit(" "))
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    values = F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    left = F.aggregate(values, F.lit(0), lambda rest, value: (rest * F.when(value > 9, 100).otherwise(10) + value) % 97)
    return F.length(plain).between(15, 34) & (left == 1)


@dataclass(frozen=True)
class Kind:
    """Spans that match ``pattern`` and pass ``check`` get ``score``, and more if one of ``words`` is near.

    Every match contains ``sign``, so texts without it need no search.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float = 1.0
    words: tuple[str, ...] = ()
    sign: str = ""


# Found wherever their checks hold.
CERTAIN = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda found: F.lit(True), sign="@"),
    Kind("ip", r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_address),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", has_digits(9, 15), sign="+"),
)
# Their form alone says less: a checksum or words beside them decide.
DOUBTFUL = (
    Kind("iban", r"(?=[A-Z])(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", is_iban, 0.9, ("iban", "account", "konto", "compte", "cuenta")),
    Kind("local_phone", r"(?=[(0-9])(?<![0-9+(.-])(?<!\+[0-9]{1,4}[\x20.-])\(?[0-9]{2,5}\)?[\x20-][0-9]{3,4}[\x20-]?[0-9]{3,4}(?![0-9.-])", has_digits(8, 12), 0.2, ("phone", "call me", "mobile", "telefon", "téléphone", "teléfono")),
    Kind("us_social_security", r"(?=[0-9])(?<![0-9-])(?<!\+[0-9]{1,4}[\x20.-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda found: F.lit(True), 0.3, ("ssn", "social security")),
)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind in the order of the text, as code points, end exclusive.

    The text between matches gives their places and the words near them.  Matches
    are gone through in lots, so that the work grows with their number alone.
    """
    none = F.array().cast(SPANS)

    def add(state: Column, piece: Column) -> Column:
        before, match, after = piece["before"], piece["found"], piece["after"]
        start = state["at"] + F.length(before)
        end = start + F.coalesce(F.length(match), F.lit(0))
        score = F.lit(kind.score)
        if kind.words:
            near = F.lower(F.concat_ws(" ", F.right(before, F.lit(CONTEXT)), F.left(after, F.lit(CONTEXT))))
            score += F.when(near.rlike("|".join(kind.words)), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))
        known = F.when(match.isNotNull() & kind.check(match) & (score >= LEAST_SCORE), F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), known.alias("spans"))

    def in_lots(pieces: Column) -> Column:
        lots = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(LOT)), lambda first: F.slice(pieces, first, F.lit(LOT)))
        return bind(lots, lambda lots: bind(F.transform(lots, length_of), lambda lengths: F.flatten(F.transform(lots, lambda lot, i: spans_in(lot, _total(F.slice(lengths, F.lit(1), i)))))))

    def length_of(lot: Column) -> Column:
        return _total(F.transform(lot, lambda piece: F.length(piece["before"]) + F.coalesce(F.length(piece["found"]), F.lit(0))))

    def spans_in(lot: Column, start: Column) -> Column:
        return F.aggregate(lot, F.struct(start.alias("at"), none.alias("spans")), add)["spans"]

    between = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = bind(between, lambda between: F.arrays_zip(between.alias("before"), found.alias("found"), F.slice(between, F.lit(2), F.size(between)).alias("after")))
    return F.when(text.contains(kind.sign) & text.rlike(kind.pattern), bind(pieces, in_lots)).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``certain`` and ``doubtful``, the spans of both groups of kinds, to every row.

    Each is sorted by kind as listed above, then by place.  Spans of different
    kinds may overlap.  A missing or empty text has no spans.  Columns that
    already bear the new names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({name: F.concat(*[spans_of(whole, kind) for kind in kinds]) for name, kinds in (("certain", CERTAIN), ("doubtful", DOUBTFUL))})


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def count_of(kind: str, spans: str) -> Column:
    """Spans of one kind in the column ``spans``."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")
