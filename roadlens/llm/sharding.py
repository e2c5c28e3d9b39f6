"""Shards from a hierarchical weighted hash tree.

A document descends from the root through region and rack to a shard. At each
node every child draws ``-ln(u) / weight`` with ``u`` hashed from the document
id and the child's name, and the smallest draw wins, so a child gets a share in
proportion to its weight. A child's draw depends on nothing but its own name
and weight: when a weight changes, documents move only into or out of that
child's subtree.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.sequence import number_rows

#: Region -> rack -> shard -> weight.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def tree_of(shards: int, per_rack: int = 2, per_region: int = 4, base: int = 8) -> Tree:
    """The tree for a shard count.

    The first ``base`` shards fill regions of ``per_region`` and racks of
    ``per_rack``. Each further shard opens a region of its own, so growing from
    ``base`` or more moves documents only into the new shard.
    """
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        if shard < base:
            region, rack = f"r{shard // per_region}", f"k{shard % per_region // per_rack}"
        else:
            region, rack = f"x{shard}", "k0"
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def _descend(key: Column, node, path: str) -> Column:
    children = [(name, child) for name, child in node.items() if _weight(child) > 0]
    draws = []
    for place, (name, child) in enumerate(children):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2 ** 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(_weight(child))).alias("draw"),
                              F.lit(place).alias("place")))
    picked = F.least(*draws)["place"] if len(draws) > 1 else F.lit(0)
    out = None
    for place, (name, child) in enumerate(children):
        below = (_descend(key, child, f"{path}/{name}") if isinstance(child, Mapping)
                 else F.lit(int(name)))
        out = F.when(picked == place, below) if out is None else out.when(picked == place, below)
    return out


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard (int) that ``key`` reaches in ``tree``; a null key has one too."""
    if _weight(tree) <= 0:
        raise ValueError("the tree has no shard with a weight")
    return _descend(key, tree, "")


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id",
                  text_col: str = "text", blocks: int = 1024) -> DataFrame:
    """Every row's shard, its slot there, and its shard after adding one more.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law`` (``key``: id and shard count decide), ``shard``, ``slot`` (gapless
    from 0 in each shard) and ``grown_shard``. A null text has no bytes and
    checksum 0. Rows with equal ids share a shard and have slots of their own.
    Slots are counted in ``blocks`` hashed blocks per shard, so no task numbers
    a whole shard.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.col(id_col)
    rows = docs.select(
        key,
        (F.octet_length(body) + 1).cast("bigint").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, tree_of(shards)).alias("shard"),
        shard_of(key, tree_of(shards + 1)).alias("grown_shard"))
    block = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(blocks))
    numbered = number_rows(rows, [key, F.col("text_crc32")], block, ["shard"], "slot")
    return numbered.select(id_col, "size", "text_crc32", "law", "shard",
                           (F.col("slot") - 1).alias("slot"), "grown_shard")
