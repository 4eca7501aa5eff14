"""Connected components by alternating star contractions.

Each round links every node first to the smallest node it is linked with
(large star), then to the smallest of those below it (small star).  Both keep
the components as they are, and a chain of n links shrinks to a star in about
log n rounds.  A node with many links never gathers them in one row: its
smallest neighbour is an aggregate, joined back to its links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.session import ensure_checkpoint_dir


# Up to so many links, Spark may broadcast the smallest neighbours; a broadcast passes through the driver.
MAX_BROADCAST_LINKS = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; ``links`` has two columns of one orderable type.

    ``component`` is the smallest node that can be reached, the node itself
    included.  Direction, repeats, self-links and rows with a null don't matter;
    nodes without a link to another aren't returned.
    """
    ensure_checkpoint_dir(links.sparkSession)
    one, two = (F.col(f"`{c}`") for c in links.columns)
    edges = (links.where(one != two).select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low"))
                  .distinct().checkpoint())
    state = _fingerprint(edges)
    while state[0]:
        merged = state[0] > MAX_BROADCAST_LINKS
        edges = _to_smallest(_to_smallest(_both_ways(edges), False, merged), True, merged).checkpoint()
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))


def _to_smallest(edges: DataFrame, keep_lower: bool, merged: bool) -> DataFrame:
    """Link the nodes around each ``high`` to the smallest one among them and itself.

    With ``keep_lower`` the edges point to lower nodes and all of them move;
    without it only the neighbours above the node do.  ``merged`` keeps Spark from
    broadcasting, whatever size it takes the links for.
    """
    least = edges.groupBy(F.col("high").alias("centre")).agg(F.least(F.min("low"), F.min("high")).alias("least"))
    around = edges.join(least.hint("merge") if merged else least, F.col("high") == F.col("centre"))
    if keep_lower:
        moved = around.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("centre").alias("high"), F.col("least").alias("low")))
    else:
        moved = around.where(F.col("low") > F.col("high")).select(
            F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where(F.col("high") != F.col("low")).distinct()


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1]
