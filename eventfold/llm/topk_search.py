"""Exact search for the largest inner products, with a three-phase uniform threshold.

A score is the sum of partial scores, one for each group of vector components.
First, every block of vectors gives the best entries of each partial score list,
and their full scores set a cutoff for each query that its true results reach.
Second, with the cutoff known to all blocks, only vectors are collected that
reach the cutoff's even share in some list; all others must stay below it.
Third, these vectors' remaining partial scores are resolved, and the ones that
reach the cutoff are ranked.

Queries and vectors meet in blocks, so a task holds one block of each.

Cases: vectors that are null or hold a null or a non-finite component take no
part.  Shorter vectors count as filled up with zeros.  Ties go to the smaller id.
A query never finds its own row; rows that repeat its id can't be told from it
and are left out as well.  Of query rows that repeat an id, the smallest vector
asks.  Without other rows a query has no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.llm.tables import store

#: Groups of components, and so lists of partial scores.
LISTS = 4
#: Rows of a block of vectors and of a block of queries.
VECTOR_BLOCK = 8192
QUERY_BLOCK = 8192
#: Queries scored at once against a block of vectors, which bounds a task's memory.
_TILE = 256


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) for rows (vec_id, vector) with whole-number components.

    ``is_query`` picks the queries from the same rows.
    """
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = store(vectors.where(usable & F.col("vec_id").isNotNull()).select("vec_id", "vector"), "vectors")
    blocks = max(1, -(-vectors.count() // VECTOR_BLOCK))
    queries = vectors.where(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("asked"))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    there = (vectors.withColumn("v", block(blocks))
                    .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    asked = queries.withColumn("q", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(query_blocks)).cast("int"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def scored(queries: DataFrame) -> DataFrame:
        pairs = queries.withColumn("v", everywhere).groupBy("q", "v").cogroup(there.groupBy("q", "v"))
        return pairs.applyInArrow(lambda one, two: _block_scores(one, two, k), "query_id long, vec_id long, score long")

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda scores: scores.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    gathered = scored(asked.withColumn("cutoff", F.lit(None).cast("long")))
    cutoffs = store(ranked(gathered).where(F.col("rank") == k).select(F.col("query_id").alias("_id"), "score"),
                    "score-cutoffs")
    bounded = asked.join(cutoffs, F.col("query_id") == F.col("_id"), "left").withColumn(
        "cutoff", F.coalesce("score", F.lit(-(1 << 63)))).drop("_id", "score")
    return ranked(scored(bounded)).select("query_id", "rank", "vec_id", "score")


def _block_scores(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """One phase for one pair of blocks; queries without a cutoff are in the first."""
    out = [(np.zeros(0, np.int64),) * 3]
    if len(queries) and len(vectors):
        ids = vectors.column("vec_id").to_numpy()
        width = max(_width(queries.column("asked")), _width(vectors.column("vector")), 1)
        asked, there = _matrix(queries.column("asked"), width), _matrix(vectors.column("vector"), width)
        cuts = np.linspace(0, width, LISTS + 1).astype(int)
        cutoffs = queries.column("cutoff").to_pylist()
        names = queries.column("query_id").to_numpy()
        for at in range(0, len(asked), _TILE):
            tile = slice(at, at + _TILE)
            partial = [asked[tile, a:b] @ there[:, a:b].T for a, b in zip(cuts, cuts[1:]) if b > a]
            for row, found in _collected(partial, cutoffs[tile], k):
                score = sum(p[row, found] for p in partial).astype(np.int64)
                found, score = _best(ids[found], score, names[at + row], cutoffs[at + row], k)
                out.append((np.full(len(found), names[at + row]), found, score))
    return pa.table({name: pa.array(np.concatenate(parts), pa.int64())
                     for name, parts in zip(("query_id", "vec_id", "score"), zip(*out))})


def _collected(partial: list[np.ndarray], cutoffs: list[int | None], k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, the vectors whose scores must be resolved."""
    for row, cutoff in enumerate(cutoffs):
        if cutoff is None:  # the best of each list; one more, as the query may be among them
            size = partial[0].shape[1]
            tops = [np.argpartition(p[row], size - k - 1)[-k - 1:] if size > k + 1 else np.arange(size) for p in partial]
            yield row, np.unique(np.concatenate(tops))
        else:
            reached = np.zeros(partial[0].shape[1], bool)
            for p in partial:
                reached |= p[row] >= cutoff / len(partial)
            yield row, np.flatnonzero(reached)


def _best(ids: np.ndarray, scores: np.ndarray, own: int, cutoff: int | None, k: int) -> tuple[np.ndarray, np.ndarray]:
    keep = ids != own
    if cutoff is not None:
        keep &= scores >= cutoff
    ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _width(column: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(column)).as_py() or 0


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of the vectors, filled up with zeros; sums of products stay exact below 2 ** 53."""
    column = column.combine_chunks()
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out
