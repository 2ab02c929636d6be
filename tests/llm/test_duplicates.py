"""Exact and near duplicates against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from teamlens.llm.exact_dedup import drop_exact_duplicates, equal_texts, find_exact_duplicates, whole_runs
from teamlens.llm.simhash import GrayIndex, drop_near_duplicates, find_near_duplicates, fingerprint, merge_links


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates_match_a_dictionary(docs):
    source, rows = docs.select("doc_id", "text").collect(), find_exact_duplicates(docs).collect()
    groups = {}
    for row in source:
        groups.setdefault(folded(row.text), []).append(row.doc_id)
    expected = sorted((str(key), str(max((k for k in keys if k is not None), default=None)), len(keys)) for keys in groups.values() for key in keys)
    assert sorted((str(row.doc_id), str(row.keep_id), row.group_size) for row in rows) == expected
    assert sum(row.kept for row in rows) == len(groups)
    assert all(row.doc_id == row.keep_id for row in rows if row.kept)

    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((folded(row.text), str(row.doc_id)) for row in kept.collect()) == sorted(
        (text, str(max((k for k in keys if k is not None), default=None))) for text, keys in groups.items()
    )
    assert drop_exact_duplicates(docs.limit(0)).count() == 0 == find_exact_duplicates(docs.limit(0)).count()


def test_equal_texts_with_shared_openings():
    texts = [b"a" * n for n in (0, 7, 8, 9, 8, 24, 25, 24, 0)] + [b"a" * 24 + b"x", b"b"]
    assert sorted(map(sorted, equal_texts(texts))) == [[0, 8], [1], [2, 4], [3], [5, 7], [6], [9], [10]]


def test_runs_stay_whole_and_share_blocks():
    digits = sorted([*range(1000), *[300] * 450, 999])
    batches = [pa.RecordBatch.from_pydict({"digits": digits[i : i + 100]}) for i in range(0, len(digits), 100)]
    blocks = [block.column(0).to_pylist() for block in whole_runs(iter(batches))]
    assert sum(blocks, []) == digits
    assert all(a[-1] != b[0] for a, b in zip(blocks, blocks[1:]))
    assert len(blocks) <= len(batches) + 1


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "a b c", "a  B\tc d\n\n e", "É é Ünï cod e x", "to " * 500])
def test_fingerprint(text):
    assert fingerprint(text) == plain_fingerprint(text)


def near_sets(codes, distance):
    """Smallest code reachable from each, by comparing all pairs."""
    label = {code: code for code in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            least = min(label[b] for b in codes if (a ^ b).bit_count() <= distance)
            changed |= least < label[a]
            label[a] = least
    return label


def test_gray_index_finds_every_link():
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(40)]
    codes = sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(30)})
    index = GrayIndex(np.array(codes, np.uint64))
    found = {frozenset((int(index.codes[a]), int(index.codes[b]))) for left, right in index.links(2) for a, b in zip(left, right)}
    assert found == {frozenset((a, b)) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 2}
    roots = np.arange(len(codes))
    for left, right in index.links(2):
        roots = merge_links(roots, left, right)
    labels = near_sets(codes, 2)
    assert len(set(roots)) == len(set(labels.values()))


def test_near_duplicates_match_all_pairs(docs):
    source, rows = docs.select("doc_id", "text").collect(), find_near_duplicates(docs).collect()
    prints = [(row.doc_id, plain_fingerprint(row.text)) for row in source]
    label = near_sets({code for _, code in prints}, 2)
    least = {}
    for key, code in prints:
        if key is not None:
            least[label[code]] = min(least.get(label[code], key), key)
    expected = sorted((str(key), f"{code:016x}", str(least.get(label[code]))) for key, code in prints)
    assert sorted((str(row.doc_id), row.fingerprint, str(row.component_id)) for row in rows) == expected

    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == sorted(str(least.get(group)) for group in set(label.values()))
    assert drop_near_duplicates(docs.limit(0)).count() == 0 == find_near_duplicates(docs.limit(0)).count()
