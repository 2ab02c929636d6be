"""Manifest, conversation repair and personal data against plain recomputation."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from teamlens.llm import conversations, jobs, merkle, personal_data
from teamlens.llm.ordering import number_rows


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    fields = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return H("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def first(value):
    """Sort key that puts missing values first and text by its bytes."""
    return (value is not None, value.encode() if isinstance(value, str) else value)


def tree(digests):
    """Root of a list of digests, and the siblings of each."""
    proofs, places, level = [[] for _ in digests], list(range(len(digests))), list(digests)
    while len(level) > 1:
        for i, at in enumerate(places):
            run = level[at // 16 * 16 : at // 16 * 16 + 16]
            proofs[i] += run[: at % 16] + run[at % 16 + 1 :]
            places[i] = at // 16
        level = [H(*level[i : i + 16]) for i in range(0, len(level), 16)]
    return level[0], proofs


def plain_manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    names = sorted(groups, key=first)
    trees = {}
    for name in names:
        groups[name].sort(key=lambda row: (*first(row.doc_id), leaf_of(row, row.text)))
        trees[name] = tree([leaf_of(row, row.text) for row in groups[name]])
    root, upper = tree([trees[name][0] for name in names])
    return sorted(
        (str(row.doc_id), leaf_of(row, row.text), trees[name][0], root, H(*proof, *upper[i]), row.claimed_text == row.text)
        for i, name in enumerate(names) for row, proof in zip(groups[name], trees[name][1])
    )


def with_claims(docs):
    claimed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    return docs.withColumn("n_chars", F.length("text").cast("long")).withColumn("claimed_text", claimed)


@pytest.mark.parametrize("digits", [("d0", "d1", "d2"), ("d0",)])
def test_manifest_matches_plain_trees(docs, monkeypatch, digits):
    """Also with blocks of 16, so that trees are several blocks high."""
    monkeypatch.setattr(merkle, "DIGITS", digits)
    monkeypatch.setattr(merkle, "BLOCK", 16 ** len(digits))
    claimed = with_claims(docs).withColumn("rank", F.lit("clash")).withColumn("digest", F.lit(1)).cache()
    got = jobs.verify_documents(claimed).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == plain_manifest(claimed.collect())
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_manifest_of_few_documents(docs):
    one = with_claims(docs).limit(1).cache()
    (row,) = jobs.verify_documents(one).collect()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == H("")
    assert jobs.verify_documents(with_claims(docs).limit(0)).count() == 0


def test_rows_are_numbered_within_groups_of_any_size(spark):
    rows = spark.createDataFrame([(k, i * 7919 % 1000) for k, n in (("a", 1), ("big", 1000), (None, 3)) for i in range(n)], "name string, value int")
    groups = defaultdict(list)
    for row in number_rows(rows, ["name"], ["value"]).collect():
        groups[row.name].append((row["rank"], row.value, row.total))
    for name, n in (("a", 1), ("big", 1000), (None, 3)):
        assert sorted(groups[name]) == [(i, value, n) for i, value in enumerate(sorted(row[1] for row in groups[name]))]


def enumerated_repair(turns):
    """Cheapest edits by trying every choice for each turn with up to three inserted turns."""
    found = []
    gaps = ["", "u", "a", "ua", "au"]
    for inserted in product(gaps, repeat=len(turns) + 1):
        if sum(map(len, inserted)) > 3:
            continue
        for choices in product(["K", "Ru", "Ra", "D"], repeat=len(turns)):
            cost, edits, roles = 5 * len(inserted[0]), "I" * len(inserted[0]), inserted[0]
            for (role, fault), choice, gap in zip(turns, choices, inserted[1:]):
                if choice != "D" and fault in "bd":
                    break
                cost += {"K": 0, "R": 1, "D": 2}[choice[0]] + 5 * (fault == "t" and choice != "D") + 5 * len(gap)
                edits += choice[0] + "I" * len(gap)
                roles += ({"K": role, "D": ""}.get(choice, choice[-1])) + gap
            else:
                if re.fullmatch("(s?(ua)+)?", roles):
                    found.append((cost, edits))
    return min(found)


def test_cheapest_edits_match_enumeration():
    pairs = [role + fault for role in "sua-" for fault in ".tb"]
    picked = random.Random(5)
    cases = [()] + [(pair,) for pair in pairs] + list(product(pairs, repeat=2)) + [tuple(picked.choices(pairs, weights=[5, 2, 1] * 4, k=3)) for _ in range(60)]
    for turns in cases:
        assert conversations.cheapest_edits("".join(turns)) == enumerated_repair(turns), turns


def test_long_conversations_are_repaired_in_runs(monkeypatch):
    picked = random.Random(6)
    for size in (65, 200, 700):
        turns = "".join(picked.choice("ssuuuaaa-") + picked.choice("......tbd") for _ in range(size))
        whole = conversations.short_repair(turns)
        assert conversations.cheapest_edits(turns) == whole
        with monkeypatch.context() as patch:
            patch.setattr(conversations, "RUN", 4)
            assert conversations.cheapest_edits(turns) == whole


def plain_report(rows):
    """One conversation's rows as ``(turn, role, text)``, repaired one edit after another."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda row: tuple(map(first, row)))
    seen, pairs, counts = set(), "", {"b": 0, "d": 0, "t": 0, ".": 0}
    for _, role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        fault = "b" if not last else "d" if (role, text) in seen else "." if last in ".!?" else "t"
        seen.add((role, text))
        counts[fault] += 1
        pairs += (role[:1] if role[:1] in tuple("sua") else "-") + fault
    turns = [t for t, _, _ in rows if t is not None]
    cost, audit = conversations.short_repair(pairs)
    lines, rest = [], iter(rows)
    for edit in audit:
        _, role, text = next(rest) if edit != "I" else (None, None, "")
        if edit in "RI":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
    illegal = sum(pairs[i] + pairs[i + 2] not in ("su", "ua", "au") for i in range(0, len(pairs) - 2, 2))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, counts["b"], counts["d"], counts["t"], illegal, cost, audit, H("\n".join(lines))


def test_reports_match_plain_repairs(spark, odd):
    # Made-up turns with missing values, repeats, odd roles and white space.
    rows = [(1, None, "user", "Hi."), (1, 3, None, None), (1, 3, "assistant", "Yes!"), (2, 5, "tool", "x"), (3, 0, "", "a."), (3, 1, "user", "a.\n "),
            (None, 1, "user", "Lost?"), (None, 2, "assistant", "Found."), (4, 0, "user", "Same."), (4, 1, "user", "Same."), (4, 9, "assistant", "End."), (5, 1, "umpire", " \t")]
    rows += [(6, i // 2, "user" if i % 3 else "assistant", f"Turn {i}{'.' if i % 7 else ''}") for i in range(2500)]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").union(spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text")).withColumn("rank", F.lit("clash")).cache()
    groups = defaultdict(list)
    for row in given.collect():
        groups[row.conv_id].append((row.turn, row.role, row.text))
    asked = given.select("conv_id").union(spark.createDataFrame([(-1,)], "conv_id long"))
    got = {row[0]: tuple(row[1:]) for row in jobs.repair_conversations(given, asked).collect()}
    assert got.pop(-1) == (0, 0, 0, 0, 0, 0, "", H(""))
    assert got == {conv_id: plain_report(turns) for conv_id, turns in groups.items()}
    assert jobs.repair_conversations(given.limit(0), given.select("conv_id").limit(0)).count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind != "ip" or all(int(part) <= 255 for part in m[0].split(".")), "card": 13 <= len(number) <= 19 and luhn(number), "phone": 9 <= len(number) <= 15}
            if good[kind]:
                spans.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(spans)


def test_certain_spans_match_plain_patterns(spark, docs):
    picked = random.Random(7)
    pieces = ["a@b.c", "@", ".", "-", " ", "+", "x", "é😀", "1", "22", "255", "256", "0007", "1.2.3.4", "4111 1111 1111 1111", "4111-1111 11111111", "+1 (162) 555-6820", "_", "(", ")", "%"]
    texts = [None, "", "1 " * 2000, "9" * 2000, "a." * 2000, "x@" * 2000, "+1" * 2000, "a@b.co " * 3000] + ["".join(picked.choices(pieces, k=12)) for _ in range(3000)]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(docs.select("doc_id", "text")).withColumn("certain", F.lit("clash")).withColumn("spans", F.lit(1))
    found = personal_data.find_personal_data(given).select("text", personal_data.listed(F.col("certain")).alias("listed")).collect()
    for row in found:
        assert row.listed == plain_spans(row.text), (row.text or "")[:200]
    assert personal_data.find_personal_data(given.limit(0)).count() == 0


def test_patterns_are_linear_on_very_long_texts(spark):
    texts = [(piece * 300_000,) for piece in ("1 ", "9", "a.", "x@", "+1", "A", "Ab1-", "1.1")]
    found = personal_data.find_personal_data(spark.createDataFrame(texts, "text string")).select(F.size(F.concat("certain", "doubtful")))
    assert [row[0] for row in found.collect()][:4] == [0, 0, 0, 0]


def test_doubtful_spans_need_a_checksum_or_context(spark):
    # Made-up numbers; the account numbers are the usual published examples.
    texts = ["pay GB82 WEST 1234 5698 7654 32 now", "pay GB83 WEST 1234 5698 7654 32 now", "DE89370400440532013000", "call me: (0162) 555 6820", "lot (0162) 555 6820", "SSN 219-09-9999", "part 219-09-9999", "phone +1 (162) 555-6820", "219-09-9999 is my SSN"]
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    got = [row[0] for row in found.select(personal_data.listed(F.col("doubtful"))).collect()]
    assert got == ["iban:4:31", "", "iban:0:22", "local_phone:9:24", "", "us_social_security:4:15", "", "", "us_social_security:0:11"]
