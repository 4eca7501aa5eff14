"""Merkle manifest of a dataset: a digest for every row, and proofs that a row belongs to it.

Rows are the leaves of one tree per partition value (such as a language), in key
order; every ``ARITY`` neighbours have a parent, up to the partition's subroot.  The
subroots are the leaves of one more tree, whose top is the root of the dataset.

Each tree is kept as an append log in postorder.  Builders take aligned blocks of
leaves, a task each, and write nodes in the order in which they are completed; the
tops of the blocks are built upon in the same way.  A node's place in the log
follows from the sizes of the subtrees before it (:func:`position`).  So the
siblings that a proof needs are addressed directly, without pointers or a search.

Cases: a null value enters a leaf as ``-``, and null partition values form a tree of
their own.  Rows with equal keys stand in the order of their digests.  A partition
with one row has that row's leaf as its subroot.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold.llm.tables import store

ARITY = 8
#: Levels of a builder's block; it spans ``ARITY ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 4
_BLOCK = ARITY ** BLOCK_LEVELS
#: Name of the tree over the subroots; those of the partitions start with ``-`` or ``=``.
_TOP = "top"


def row_digest(df: DataFrame, columns: list[str], changed: dict[str, Column] | None = None) -> Column:
    """SHA-256 of a row's values, each with its length in bytes; ``changed`` replaces some of them."""
    parts = []
    for name in columns:
        text = (changed or {}).get(name, F.col(name))
        text = text if isinstance(df.schema[name].dataType, T.StringType) else text.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Manifest(NamedTuple):
    """A dataset's trees.

    ``leaves``: the rows with their place, ``tree``, ``index`` and ``leaves`` (how many the
    tree has).  ``parts``: the same for the trees' subroots in the topmost tree.  ``log``: all
    nodes, (tree, leaves, level, index, position, digest).
    """

    leaves: DataFrame
    parts: DataFrame
    log: DataFrame


def manifest(rows: DataFrame) -> Manifest:
    """The manifest of rows (key, part, leaf, ...), where ``leaf`` is the row's digest."""
    tree = F.coalesce(F.concat(F.lit("="), F.col("part")), F.lit("-"))
    leaves = _numbered(store(rows.withColumn("tree", tree), "row-digests"), ["key", "leaf"])
    log = _built(leaves)
    subroots = log.where(_is_top()).select(F.lit(_TOP).alias("tree"), F.col("tree").alias("part"),
                                           F.col("digest").alias("leaf"))
    parts = _numbered(store(subroots, "subroots"), ["part"])
    return Manifest(leaves, parts, log.unionByName(_built(parts)))


def check_proofs(of: Manifest, candidate: str = "leaf") -> DataFrame:
    """The leaves with ``subroot``, ``root``, ``proof_sha256`` and ``folded_root``.

    A row's proof is the digests of its siblings, level by level up to the root, from left
    to right.  ``folded_root`` is the root that follows from the proof and the digest in the
    column ``candidate``: the true root, unless that digest isn't the row's leaf.
    """
    below_top = F.col("tree") != _TOP
    blocks = of.log.where(below_top & (F.col("level") == 0)).select(
        "tree", "leaves", F.expr(f"index div {_BLOCK}").alias("block")).distinct()
    parts = of.parts.select("part", F.col("index").alias("place"), F.col("leaves").alias("parts"))
    wanted = (blocks.join(parts, F.col("tree") == F.col("part")).drop("part")
                    .mapInArrow(_addresses, "tree string, block long, step int, side int, _in string, _at long"))
    high = of.log.where(~below_top | (F.col("level") >= BLOCK_LEVELS) | _is_top()).select(
        F.col("tree").alias("_log"), "position", "digest")
    above = wanted.join(high, (F.col("_in") == F.col("_log")) & (F.col("_at") == F.col("position"))).select(
        "tree", "block", "step", "side", "position", "digest")
    inside = of.log.where(below_top & (F.col("level") < BLOCK_LEVELS)).select(
        "tree", F.expr(f"index div cast(power({ARITY}, {BLOCK_LEVELS} - level) as bigint)").alias("block"),
        F.lit(-1).alias("step"), F.lit(0).alias("side"), "position", "digest")
    here = of.leaves.withColumn("_candidate", F.col(candidate)).withColumn("block", F.expr(f"index div {_BLOCK}"))
    out = T.StructType(of.leaves.schema.fields + [
        T.StructField(name, T.StringType()) for name in ("subroot", "root", "proof_sha256", "folded_root")])
    return (here.groupBy("tree", "block").cogroup(above.unionByName(inside).groupBy("tree", "block"))
                .applyInArrow(_folded, out))


def position(level: int, index: int, leaves: int) -> int:
    """Place of a node in its tree's postorder log, from 0.

    Complete before it are the nodes below it, one for each level on its right edge, and
    all nodes that end further left.
    """
    last, place = min((index + 1) * ARITY ** level, leaves) - 1, level
    while last:
        place += last
        last //= ARITY
    return place


def height(leaves: int) -> int:
    """The level of a tree's top."""
    level = 0
    while ARITY ** level < leaves:
        level += 1
    return level


def _is_top() -> Column:
    """Whether a node of the log is its tree's top."""
    width = F.power(F.lit(float(ARITY)), "level")
    return (width >= F.col("leaves")) & ((F.col("level") == 0) | (width / ARITY < F.col("leaves")))


def _digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows (tree, ...) with their ``index`` in the tree by ``order``, and the tree's ``leaves``.

    The rows are sorted over all tasks; only the counts of each task are added up.
    """
    rows = rows.withColumn("_row", F.monotonically_increasing_id())  # parts rows that are alike
    by = ["tree", *order, "_row"]
    placed = store(rows.repartitionByRange(*by).sortWithinPartitions(*by).drop("_row").withColumn(
        "_row", F.monotonically_increasing_id()).withColumn("_task", F.spark_partition_id()), "sorted-digests")
    counts = placed.groupBy(F.col("tree").alias("_tree"), F.col("_task").alias("_part")).agg(
        F.count("*").alias("_n"), F.min("_row").alias("_first"))
    in_tree = Window.partitionBy("_tree")
    before = in_tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = store(counts.withColumn("leaves", F.sum("_n").over(in_tree)).withColumn(
        "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")), "task-counts")
    joined = placed.join(counts, (F.col("tree") == F.col("_tree")) & (F.col("_task") == F.col("_part")))
    return store(joined.withColumn("index", F.col("_row") + F.col("_start"))
                       .drop("_row", "_task", "_tree", "_part", "_n", "_first", "_start"), "numbered-digests")


def _built(leaves: DataFrame) -> DataFrame:
    """The log of all trees over leaves (tree, leaves, index, leaf)."""
    schema = "tree string, leaves long, level int, index long, position long, digest string"
    nodes = leaves.select("tree", "leaves", F.lit(0).alias("level"), "index", F.col("leaf").alias("digest"))
    highest = height(leaves.agg(F.max("leaves")).first()[0] or 0)
    log = None
    for level in range(0, max(highest, 1), BLOCK_LEVELS):
        grown = store(nodes.groupBy("tree", F.expr(f"index div {_BLOCK}")).applyInArrow(_grown, schema), "manifest-log")
        log = grown if log is None else log.unionByName(grown.where(F.col("level") > level))
        nodes = grown.where((F.col("level") == level + BLOCK_LEVELS)
                            & (F.col("leaves") > ARITY ** (level + BLOCK_LEVELS))).drop("position")
    return log


def _grown(block: pa.Table) -> pa.Table:
    """A block's nodes and all that is built on them, in the order of completion."""
    block = block.sort_by("index")
    tree, leaves, level, index = (block.column(name)[0].as_py() for name in ("tree", "leaves", "level", "index"))
    digests, rows = block.column("digest").to_pylist(), []
    for level in range(level, min(level + BLOCK_LEVELS, height(leaves)) + 1):
        rows += [(position(level, index + i, leaves), level, index + i, digest) for i, digest in enumerate(digests)]
        digests = [_digest(digests[at:at + ARITY]) for at in range(0, len(digests), ARITY)]
        index //= ARITY
    places, levels, indexes, digests = zip(*sorted(rows))
    return pa.table({
        "tree": pa.array([tree] * len(rows), pa.string()), "leaves": pa.array([leaves] * len(rows), pa.int64()),
        "level": pa.array(levels, pa.int32()), "index": pa.array(indexes, pa.int64()),
        "position": pa.array(places, pa.int64()), "digest": pa.array(digests, pa.string())})


def _siblings(level: int, index: int, leaves: int) -> Iterator[tuple[int, int]]:
    """(side, position) of the other children of a node's parent: side -1 on the left, 1 on the right."""
    first = index - index % ARITY
    for other in range(first, min(first + ARITY, -(-leaves // ARITY ** level))):
        if other != index:
            yield (-1 if other < index else 1), position(level, other, leaves)


def _addresses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the nodes stand that a block's proofs need from above the block; side 0: the two tops themselves."""
    for batch in batches:
        rows = []
        for block in batch.to_pylist():
            step, name = 0, (block["tree"], block["block"])
            for log, index, leaves, low in ((block["tree"], block["block"], block["leaves"], BLOCK_LEVELS),
                                            (_TOP, block["place"], block["parts"], 0)):
                top = height(leaves)
                for level in range(low, top):
                    rows += [(*name, step, side, log, at) for side, at in _siblings(level, index, leaves)]
                    index, step = index // ARITY, step + 1
                rows.append((*name, step, 0, log, position(top, 0, leaves)))
                step += 1
        if rows:
            columns = zip(("tree", "block", "step", "side", "_in", "_at"), zip(*rows), (
                pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int64()))
            yield pa.record_batch({name: pa.array(column, kind) for name, column, kind in columns})


def _folded(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
    """Proofs of a block's leaves from the block's part of the log and the nodes above it."""
    nodes = nodes.sort_by([("step", "ascending"), ("position", "ascending")]).to_pylist()
    inside = [node for node in nodes if node["step"] < 0]
    first, total = inside[0]["position"], leaves.column("leaves")[0].as_py()
    higher = nodes[len(inside):]
    subroot, root = (node for node in higher if node["side"] == 0)
    above = [tuple("".join(node["digest"] for node in higher if (node["step"], node["side"]) == (step, side))
                   for side in (-1, 1)) for step in range(root["step"]) if step != subroot["step"]]
    paths: dict[tuple[int, int], list[tuple[str, str]]] = {}

    def path(level: int, index: int) -> list[tuple[str, str]]:
        """What stands left and right of a node, and of each node above it."""
        if level == min(BLOCK_LEVELS, height(total)):
            return above
        if (level, index) not in paths:
            sides = {-1: "", 1: ""}
            for side, at in _siblings(level, index, total):
                sides[side] += inside[at - first]["digest"]
            paths[level, index] = [(sides[-1], sides[1]), *path(level + 1, index // ARITY)]
        return paths[level, index]

    proofs, folded = [], []
    for index, digest in zip(leaves.column("index").to_pylist(), leaves.column("_candidate").to_pylist()):
        steps = path(0, index)
        proofs.append(_digest([side for sides in steps for side in sides]))
        for left, right in steps:
            digest = _digest([left, digest, right])
        folded.append(digest)
    return (leaves.drop_columns(["_candidate", "block"])
                  .append_column("subroot", pa.array([subroot["digest"]] * len(leaves), pa.string()))
                  .append_column("root", pa.array([root["digest"]] * len(leaves), pa.string()))
                  .append_column("proof_sha256", pa.array(proofs, pa.string()))
                  .append_column("folded_root", pa.array(folded, pa.string())))
