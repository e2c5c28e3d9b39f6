"""Exact top-k inner products by Fagin's threshold algorithm.

Candidates are dealt into blocks. In a block every dimension has a list of the
vectors sorted by that component. All lists are read from the ends that favour a
query, a stretch at a time; vectors met are scored in full. No vector still unmet
can score more than the components at the current ends together, so a query is
done once its kth score is above that bound. A block's queries read the lists
together, which turns their look-ups into matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.tables import written


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors.to_pylist()):
        row[:len(vector)] = vector
    return out


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 k: int, stretch: int = 32) -> list[tuple[int, int, int]]:
    """(query id, id, score) of each query's ``k`` best vectors other than its own."""
    n = len(vectors)
    lists = np.argsort(vectors, axis=0, kind="stable")
    sorted_values = np.take_along_axis(vectors, lists, axis=0)
    upward, downward = np.maximum(queries, 0), np.minimum(queries, 0)
    best = [(np.empty(0), np.empty(0, np.int64))] * len(queries)
    active, seen, depth = np.arange(len(queries)), np.zeros(n, bool), 0
    while len(active) and depth < n:
        until = min(n, depth + stretch)
        met = np.zeros(n, bool)
        met[lists[depth:until].ravel()] = True
        met[lists[n - until:n - depth].ravel()] = True
        met &= ~seen
        seen |= met
        found = ids[met]
        scores = queries[active] @ vectors[met].T
        scores[found[None, :] == query_ids[active, None]] = -np.inf
        bound = (upward[active] @ sorted_values[n - until] + downward[active] @ sorted_values[until - 1])
        going = np.ones(len(active), bool)
        cut = (np.partition(scores, len(found) - k, axis=1)[:, len(found) - k] if len(found) > k
               else np.full(len(active), -np.inf))
        for a, query in enumerate(active):
            near = scores[a] >= cut[a]
            near &= scores[a] > -np.inf
            value = np.concatenate((best[query][0], scores[a][near]))
            name = np.concatenate((best[query][1], found[near]))
            order = np.lexsort((name, -value))[:k]
            best[query] = value[order], name[order]
            # Equal scores go to the smaller id, so a tie with the bound reads on.
            going[a] = not (len(order) == k and value[order[-1]] > bound[a])
        active, depth, stretch = active[going], until, stretch * 2
    return [(int(q), int(name), int(value)) for q, (values, names) in zip(query_ids, best)
            for value, name in zip(values, names)]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
          id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = 16_384,
          query_rows: int = 1_024) -> DataFrame:
    """The ``k`` best other rows for every query row: ``query_id``, ``rank``, id, ``score``.

    Components are ``floor(scale * x)``, scores their inner products, ties go to
    the smaller id. Rows with a null id, or whose vector is null or holds a null
    or non-finite component, take no part. A shorter vector counts as ending in
    zeros. Scores are exact up to 2^53. Blocks bound what a task holds; their
    number follows the table.
    """
    infinite = F.lit(float("inf"))
    usable = F.col("vector").isNotNull() & F.col("id").isNotNull() & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    rows = written(
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                       F.coalesce(is_query, F.lit(False)).alias("query"))
        .filter(usable)
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))), "top_k")
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("query").alias("queries"),
                     F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    blocks, groups = sizes.n // block_rows + 1, sizes.queries // query_rows + 1
    width = max(1, sizes.width)

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select("id", "vector", dealt(blocks).alias("block"), every(groups).alias("group"))
    queries = rows.filter("query").select("id", "vector", dealt(groups).alias("group"),
                                          every(blocks).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            found = search_block(_matrix(left["vector"], width), left["id"].to_numpy(),
                                 _matrix(right["vector"], width), right["id"].to_numpy(), k)
        columns = list(zip(*found)) if found else [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (candidates.groupBy("block", "group").cogroup(queries.groupBy("block", "group"))
            .applyInArrow(search, "query_id bigint, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
