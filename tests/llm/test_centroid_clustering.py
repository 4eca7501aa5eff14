import hashlib
import math

import numpy as np
from hypothesis import given, settings, strategies as st

from eventfold.llm import jobs
from eventfold.llm.centroid_clustering import Simplex


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 16), st.sampled_from([1, 30, 2 ** 20]))
def test_bounds_never_drop_the_nearest_centroid(seed, centroids, size):
    rng = np.random.default_rng(seed)
    rows = rng.integers(-size, size, (60, 6))
    rows[:30, 3:] = 0  # many rows in one plane, some of them alike
    rows[10:20] = rows[0]
    centres = rows[rng.integers(0, 60, centroids)]
    simplex = Simplex(centres, pivots=5)
    cluster, distance = simplex.nearest(rows, simplex.place(rows), centres)
    squares = ((rows[:, None] - centres[None]) ** 2).sum(2)
    assert cluster.tolist() == squares.argmin(1).tolist() and distance.tolist() == squares.min(1).tolist()


def brute_force(rows):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest()
    vectors = np.array([v for _, v in kept])
    centres = np.array([v for _, v in sorted(kept, key=order)[:16]])
    for turn in range(4):
        squares = ((vectors[:, None] - centres[None]) ** 2).sum(2)
        near = squares.argmin(1)
        for number in set(near.tolist()) if turn < 3 else ():
            centres[number] = vectors[near == number].sum(0) // (near == number).sum()
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    best = squares.min(1)
    return sorted((i, int(c), int(d), int(best[near == c].sum()), int(best.sum()), names[c])
                  for (i, _), c, d in zip(kept, near, best))


def embeddings(spark, rows, path):
    spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, cluster int").write.parquet(
        f"{path}/embeddings.parquet")


def test_clusters_equal_brute_force(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, v) for i, v in enumerate(rng.normal(0, 1, (300, 64)).astype("float32").tolist())]
    rows += [(i, rows[7][1]) for i in range(300, 400)]  # a group of copies
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64]
    embeddings(spark, rows + list(enumerate(odd, 1000)), tmp_path)
    got = jobs.cluster_embeddings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_fewer_vectors_than_centroids_and_none(spark, tmp_path):
    few = [(3, [0.5] * 64), (4, [0.5] * 64), (5, [-0.5] * 64)]
    embeddings(spark, few, tmp_path / "few")
    embeddings(spark, [(1, None)], tmp_path / "none")
    assert sorted(map(tuple, jobs.cluster_embeddings(spark, str(tmp_path / "few")).collect())) == brute_force(few)
    assert jobs.cluster_embeddings(spark, str(tmp_path / "none")).collect() == []
