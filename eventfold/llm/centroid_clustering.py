"""k-means in whole numbers, with centroids filtered by N-simplex projection.

The distances from a vector to a few fixed pivots are enough to place it as the
apex of a simplex over them.  These few apex coordinates are computed once per
vector.  The distance between two apexes never exceeds that of their vectors, and
with one apex mirrored on the pivots' plane it never falls below it.  A centroid
whose lower bound lies above another one's upper bound can't be the nearest, so
exact whole-number distances are needed for the remaining ones only.

Cases: vectors that are null, of another length, or hold a null or non-finite
component take no part.  Repeated rows count each on its own; rows with a null id
are chosen last as first centroids.  With fewer vectors than centroids, every
vector starts one.  Ties go to the centroid with the smaller number.  An empty
table gives no rows.  Components must stay within 2 ** 21, so that squared
distances fit a long integer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.tables import store

#: Pivots of the simplex; more give tighter bounds and longer apex coordinates.
PIVOTS = 8
#: Allowance for rounding in the bounds, as a share of the values they are computed from.
_SLACK = 1e-6


def cluster(vectors: DataFrame, size: int, centroids: int = 16, rounds: int = 3, scale: int = 64,
            seed: int = 1, pivots: int = PIVOTS) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of each (vec_id, embedding) of ``size``.

    Components become ``floor(scale * x)``.  The first centroids are the vectors with the
    smallest SHA-256 of ``<seed>:<vec_id>``.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    usable = (F.size("embedding") == size) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(centroids).collect()
    centres = np.array([row["vector"] for row in first], np.int64).reshape(-1, size)
    simplex = Simplex(centres, pivots)
    placed = store(kept.withColumn("apex", simplex.apex(F.col("vector"))), "vectors-with-apex")
    for _ in range(rounds):
        centres = _moved(placed, simplex, centres)
    assigned = store(placed.select("vec_id", simplex.assignment(F.col("vector"), F.col("apex"), centres).alias("near"))
                           .select("vec_id", "near.*"), "assigned-vectors")
    names = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    named = vectors.sparkSession.createDataFrame(list(enumerate(names)), "_cluster int, centroid_sha256 string")
    total = assigned.agg(F.sum("distance").alias("inertia"))
    sums = assigned.groupBy(F.col("cluster").alias("_cluster")).agg(F.sum("distance").alias("cluster_inertia"))
    # one row per centroid
    facts = F.broadcast(named.join(sums, "_cluster").crossJoin(total))
    return assigned.join(facts, F.col("cluster") == F.col("_cluster")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moved(placed: DataFrame, simplex: Simplex, centres: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored mean of each one's vectors; empty ones stay."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"))
            near, _ = simplex.nearest(rows, _matrix(batch.column("apex")), centres)
            for number in np.unique(near):
                mine = rows[near == number]
                yield pa.record_batch([pa.array([number], pa.int32()), pa.array([len(mine)], pa.int64()),
                                       pa.array([mine.sum(0)], pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    sums = placed.select("vector", "apex").mapInArrow(summed, "cluster int, n long, sums array<long>")
    means = (sums.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos")
                 .agg(F.sum("n").alias("n"), F.sum("col").alias("total")))
    centres = centres.copy()
    for cluster, place, n, total in means.collect():  # one row per component of a centroid
        centres[cluster, place] = total // n
    return centres


class Simplex:
    """A simplex over pivots picked from some points, and the place of vectors above it."""

    def __init__(self, points: np.ndarray, pivots: int = PIVOTS):
        self.pivots = points[:1].astype(np.float64)
        #: Coordinates of the pivots after the first, which lies at the origin; lower triangular.
        self.corners = np.zeros((0, 0))
        while 0 < len(self.pivots) < pivots:
            apexes = self.place(points)
            best = int(apexes[:, -1].argmax())
            if apexes[best, -1] <= _SLACK * (1 + np.abs(apexes).max()):
                break  # all points lie in the pivots' plane
            self.pivots = np.vstack([self.pivots, points[best]])
            self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apexes[best]])

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Apex coordinates of the vectors from their distances to the pivots; the last one is the height."""
        squares = np.stack([((vectors - pivot) ** 2).sum(1) for pivot in self.pivots], 1)
        right = (squares[:, :1] - squares[:, 1:] + (self.corners ** 2).sum(1)) / 2
        flat = np.linalg.solve(self.corners, right.T).T if len(self.corners) else right
        height = np.sqrt(np.maximum(squares[:, 0] - (flat ** 2).sum(1), 0))
        return np.column_stack([flat, height])

    def candidates(self, apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """For each vector and centroid, whether it can be the nearest by the bounds."""
        there = self.place(centres)
        flat = sum((apexes[:, i, None] - there[:, i]) ** 2 for i in range(there.shape[1] - 1))
        lower = flat + (apexes[:, -1, None] - there[:, -1]) ** 2
        upper = flat + (apexes[:, -1, None] + there[:, -1]) ** 2
        slack = _SLACK * (1 + (apexes ** 2).sum(1, keepdims=True) + (there ** 2).sum(1).max())
        return lower <= upper.min(1, keepdims=True) + slack

    def apex(self, vector: Column) -> Column:
        @F.arrow_udf("array<double>")
        def placed(vectors: pa.Array) -> pa.Array:
            apexes = self.place(_matrix(vectors))
            return pa.array(list(apexes), pa.list_(pa.float64()))
        return placed(vector)

    def nearest(self, rows: np.ndarray, apexes: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid and its exact squared distance."""
        possible = self.candidates(apexes, centres)
        best, cluster = np.full(len(rows), np.iinfo(np.int64).max), np.zeros(len(rows), np.int32)
        for number, centre in enumerate(centres):
            asked = np.flatnonzero(possible[:, number])
            distance = ((rows[asked] - centre) ** 2).sum(1)
            closer = distance < best[asked]
            best[asked[closer]], cluster[asked[closer]] = distance[closer], number
        return cluster, best

    def assignment(self, vector: Column, apex: Column, centres: np.ndarray) -> Column:
        """The nearest centroid's number and its squared distance, as a struct (cluster, distance)."""
        @F.arrow_udf("cluster int, distance long")
        def found(vectors: pa.Array, apexes: pa.Array) -> pa.Array:
            near = self.nearest(_matrix(vectors), _matrix(apexes), centres)
            return pa.StructArray.from_arrays([pa.array(column) for column in near], ["cluster", "distance"])
        return found(vector, apex)


def _matrix(rows: pa.Array) -> np.ndarray:
    """Arrow rows of one length as a matrix."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
