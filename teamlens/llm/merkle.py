"""Merkle manifest of a document collection, with a proof for every document.

Each document is a leaf of its source's tree, and the sources' roots are the
leaves of one more tree.  A node is the digest of up to 16 neighbours, so a
document's place is its rank in base 16.  Blocks of 4096 neighbours are rolled
up digit by digit: grouping by the digits that remain nests the nodes below as
structs.  The blocks' own digests are rolled up in the same way until each tree
has one.  Unfolding the nested structs again gives every leaf its proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamlens.llm.ordering import number_rows
from teamlens.llm.storage import stored

DIGITS = ("d0", "d1", "d2")
BLOCK = 16 ** len(DIGITS)
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "array<struct<before:string,after:string>>"


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each as its byte count, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _merges(depth: int) -> Column:
    """Whether the tree has several nodes at this depth of a block, so that they are digested again."""
    return F.col("total") > 16**depth


def roll_up(nodes: DataFrame) -> DataFrame:
    """Blocks (``tree``, ``block``, ``total``, ``digest``, ``below``) of nodes (``tree``, ``rank``, ``total``, ``digest``, ``below``)."""
    digits = [F.shiftright("rank", 4 * i).bitwiseAND(15).cast("int").alias(name) for i, name in enumerate(DIGITS)]
    level = nodes.select("tree", "total", F.floor(F.col("rank") / BLOCK).alias("block"), *digits, "digest", "below").repartition("tree", "block")
    for depth, digit in enumerate(DIGITS):
        below = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "digest", "below")))
        level = level.groupBy("tree", "block", "total", *DIGITS[depth + 1 :]).agg(below.alias("below"))
        joined = F.sha2(F.array_join("below.digest", ""), 256)
        level = level.withColumn("digest", F.when(_merges(depth), joined).otherwise(F.col("below")[0]["digest"]))
    return level


def climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks, blocks of blocks and so on; the last of these tables has one row for each tree."""
    levels = [stored(roll_up(nodes), "merkle")]
    while not levels[-1].where(F.col("total") > BLOCK).isEmpty():
        upper = levels[-1].select("tree", F.col("block").alias("rank"), F.ceil(F.col("total") / BLOCK).alias("total"), "digest", F.lit(None).cast("int").alias("below"))
        levels.append(stored(roll_up(upper), "merkle"))
    return levels


def unfold(blocks: DataFrame, keep: list[str]) -> DataFrame:
    """The nodes of ``blocks`` (``tree``, ``rank``, ``digest``, ``below``, ``path``), each with its siblings put before its block's ``path``."""
    rows = blocks.select("tree", "total", "path", *keep, F.col("block").alias("rank"), "below")
    for depth in reversed(range(len(DIGITS))):
        rows = rows.select("tree", "total", "path", *keep, "rank", F.col("below.digest").alias("run"), F.explode("below").alias("node"))
        at = F.col("node.digit")
        before, after = F.slice("run", F.lit(1), at), F.slice("run", at + 2, F.lit(16))
        step = F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))).cast(STEP)
        path = F.when(_merges(depth), F.concat(step, "path")).otherwise(F.col("path"))
        rows = rows.select("tree", "total", path.alias("path"), *keep, (F.col("rank") * 16 + at).alias("rank"), "node.digest", "node.below")
    return rows


def descend(levels: list[DataFrame], tops: DataFrame, keep: list[str]) -> DataFrame:
    """All leaves under ``levels`` with their proofs, starting from the path of each tree's top.

    Blocks meet the paths of their level in a join of one row for each block;
    within a block, proofs need none.
    """
    rows = tops.withColumn("rank", F.lit(0).cast("long"))
    for blocks in reversed(levels):
        paths = rows.select(F.col("tree").alias("tree_above"), F.col("rank").alias("rank_above"), "path", *keep)
        same = F.col("tree").eqNullSafe(F.col("tree_above")) & (F.col("block") == F.col("rank_above"))
        rows = unfold(blocks.join(paths, same), keep)
    return rows


def build_manifest(docs: DataFrame, claimed_text: str | None = None) -> DataFrame:
    """Digest and proof of every document: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded_root``.

    ``proof`` lists, from the leaf up, the digests left and right of the
    document's node.  ``folded_root`` follows it from the text in column
    ``claimed_text`` (the document's own by default) and equals ``root`` only if
    that text is the one in the manifest.  Missing fields are part of the digest.
    Within a source, documents are ordered by ``doc_id``, missing ids first, and
    those with equal ids by their digests.  Other columns take no part.  No
    documents give no rows.
    """
    own = [F.col(name) for name in FIELDS]
    claimed = leaf_digest([*own[:-1], F.col(claimed_text or "text")])
    leaves = stored(docs.select(F.col("source").alias("tree"), "doc_id", leaf_digest(own).alias("digest"), claimed.alias("claimed")), "leaves")
    numbered = number_rows(leaves, ["tree"], ["doc_id", "digest"])
    levels = climb(numbered.select("tree", "rank", "total", "digest", F.struct("doc_id", "claimed").alias("below")))

    subroots = levels[-1].select(F.lit(0).alias("all"), F.col("tree").alias("source"), F.col("digest").alias("subroot"))
    sources = number_rows(subroots, ["all"], ["source"])
    top = climb(sources.select(F.col("all").alias("tree"), "rank", "total", F.col("subroot").alias("digest"), F.struct("source", "subroot").alias("below")))
    root = top[-1].select("digest").first()

    start = top[-1].select("tree", F.array().cast(STEP).alias("path"))
    tops = descend(top, start, []).select(F.col("below.source").alias("tree"), "below.subroot", "path")
    folded = F.aggregate("path", F.col("below.claimed"), lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
    return descend(levels, tops, ["subroot"]).select(
        "below.doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root and root.digest).alias("root"), F.col("path").alias("proof"), folded.alias("folded_root")
    )
