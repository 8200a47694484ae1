"""Merkle manifest of a dataset: one root digest for all rows, and for each row the proof that it belongs to it.

Rows are the leaves of one tree per group (for example per source), and the
groups' roots are the leaves of one more tree. A proof lists the digests beside
a leaf's way to the root, so anyone who holds the root can check a row alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import broadcast_if_small, kept
from threadlens.operators.ranking import global_position

# Children of a node, and the levels that are built together: a block has 3**7 leaves.
ARITY, SPAN = 3, 7
PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row. Every value is written with its length in bytes, so no two different rows read the same."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height(leaves: Column) -> Column:
    """Levels above the leaves of a tree: the least h with ``ARITY`` ** h >= ``leaves``."""
    return reduce(Column.__add__, [(leaves > ARITY**k).cast("int") for k in range(40)])


def levels_above(nodes: list[str], levels: int) -> list[list[str]]:
    """``nodes`` and the ``levels`` above them. Each run of ``ARITY`` nodes, the last one perhaps shorter, has one parent."""
    from hashlib import sha256

    out = [nodes]
    for _ in range(levels):
        below = out[-1]
        out.append([sha256("".join(below[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)])
    return out


def blocks_of(nodes: DataFrame, carry: list[str], span: int) -> DataFrame:
    """``nodes(tree, leaves, level, index, node, ...)`` of one level, put together by aligned blocks of ``ARITY`` ** ``span``."""
    items = F.sort_array(F.collect_list(F.struct("index", "node", *carry)))
    block = F.floor(F.col("index") / ARITY**span).cast("long")
    return nodes.groupBy("tree", "leaves", "level", block.alias("block")).agg(items.alias("items"))


def nodes_above(blocks: DataFrame, span: int) -> DataFrame:
    """Every node that the blocks' own nodes determine, as ``(tree, leaves, level, index, node)``, their tops included."""

    @F.arrow_udf("array<struct<level:int,index:long,node:string>>")
    def grown(items: pa.Array, level: pa.Array, block: pa.Array, up: pa.Array) -> pa.Array:
        out = []
        for nodes, base, at, levels in zip(items, level.to_pylist(), block.to_pylist(), up.to_pylist()):
            made = levels_above(nodes.values.field("node").to_pylist(), levels)
            first = at * ARITY**span
            rows = []
            for n, row in enumerate(made[1:], 1):
                first //= ARITY
                rows += [(base + n, first + i, node) for i, node in enumerate(row)]
            out.append(rows)
        return pa.array(out, pa.list_(pa.struct({"level": pa.int32(), "index": pa.int64(), "node": pa.string()})))

    up = F.least(height(F.col("leaves")) - F.col("level"), F.lit(span))
    return blocks.select("tree", "leaves", F.explode(grown("items", "level", "block", up)).alias("n")).select("tree", "leaves", "n.*")


def upper_nodes(blocks: DataFrame, span: int) -> DataFrame:
    """The nodes on and above the blocks' tops. A round of Spark jobs covers ``span`` levels."""
    whole = height(F.col("leaves")) <= F.col("level")
    tops = nodes_above(blocks, span).filter((F.col("level") == span) | whole)
    # A tree of one leaf has no node above it: the leaf is its top.
    lone = blocks.filter("leaves = 1").select("tree", "leaves", "level", F.lit(0).cast("long").alias("index"), F.col("items")[0]["node"].alias("node"))
    parts = [kept(tops.unionByName(lone))]
    level = span
    while True:
        unfinished = parts[-1].filter((F.col("level") == level) & ~whole)
        if unfinished.isEmpty():
            return reduce(DataFrame.unionByName, parts)
        parts.append(kept(nodes_above(blocks_of(unfinished, [], span), span)))
        level += span


def missing_nodes(blocks: DataFrame, span: int) -> DataFrame:
    """Coordinates of the nodes that a block of leaves can't derive and that its proofs need: ``(tree, block, level, index)``.

    All its leaves share them: the siblings on the way from the block's top to the root.
    """
    top = height(F.col("leaves"))
    above = blocks.filter(top > span).select("tree", "leaves", "block", F.explode(F.sequence(F.lit(span), top - 1)).alias("level"))
    width = F.pow(F.lit(float(ARITY)), F.col("level") - span).cast("long")
    own = F.expr("block div width")
    run = above.withColumn("width", width).withColumn("own", own).withColumn("index", F.explode(F.sequence(
        F.col("own") - F.col("own") % ARITY, F.col("own") - F.col("own") % ARITY + ARITY - 1)))
    # A node exists if its first leaf does.
    exists = F.col("index") * F.col("width") * ARITY**span < F.col("leaves")
    return run.filter((F.col("index") != F.col("own")) & exists).select("tree", "block", "level", "index")


def paths_of(nodes: list[str], levels: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For each leaf of a block, the digests before and after its way up: inside the block, then ``above`` it."""
    made = levels_above(nodes, levels)
    paths = [above] * len(made[-1])
    for row in reversed(made[:-1]):
        below = []
        for i in range(len(row)):
            start = i - i % ARITY
            below.append([("".join(row[start:i]), "".join(row[i + 1 : start + ARITY])), *paths[i // ARITY]])
        paths = below
    return paths


def expand(blocks: DataFrame, fetched: DataFrame, carry: list[str], span: int) -> DataFrame:
    """One row per leaf with its ``path``, from its block and the nodes fetched for the block."""
    joined = blocks.join(fetched, ["tree", "block"], "left").select(
        "tree", "block", F.least(height(F.col("leaves")), F.lit(span)).alias("up"), "items", "beside"
    )
    columns = ["index", "node", *carry]
    kinds = {f.name: f.dataType for f in blocks.schema["items"].dataType.elementType}
    schema = "tree long, " + ", ".join(f"`{c}` {kinds[c].simpleString()}" for c in columns) + f", path {PATH}"

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tree, block, up = (batch.column(c)[i].as_py() for c in range(3))
                items, beside = batch.column(3)[i].values, batch.column(4)[i].as_py() or []
                above: dict[int, list[str]] = {}
                for n in beside:
                    own = block // ARITY ** (n["level"] - span)
                    above.setdefault(n["level"], ["", ""])[n["index"] > own] += n["node"]
                levels = max(above, default=span - 1) + 1
                outer = [tuple(above.get(level, ("", ""))) for level in range(span, levels)]
                paths = paths_of(items.field("node").to_pylist(), up, outer)
                ends = np.cumsum([0, *map(len, paths)])
                steps = [pa.array([step[side] for path in paths for step in path], pa.string()) for side in (0, 1)]
                path = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(steps, ["before", "after"]))
                leaves = [items.field(c) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array([tree] * len(paths), pa.int64()), *leaves, path], ["tree", *columns, "path"])

    return joined.mapInArrow(prove, schema)


def forest(leaves: DataFrame, carry: list[str], span: int) -> tuple[DataFrame, DataFrame]:
    """Proofs and roots of many trees, from ``leaves(tree, leaves, index, node)`` with the columns ``carry``.

    Blocks of leaves are the unit of work. Each asks once for the few nodes
    outside of it that any of its proofs needs, derives the nodes inside, and
    writes out the leaves' proofs, so the digests that neighbours share are
    neither stored nor shuffled for each leaf.
    """
    blocks = kept(blocks_of(leaves.withColumn("level", F.lit(0)), carry, span))
    nodes = upper_nodes(blocks, span)
    found = missing_nodes(blocks.drop("items"), span).join(nodes.drop("leaves"), ["tree", "level", "index"])
    fetched = found.groupBy("tree", "block").agg(F.sort_array(F.collect_list(F.struct("level", "index", "node"))).alias("beside"))
    roots = nodes.filter(height(F.col("leaves")) == F.col("level")).select("tree", F.col("node").alias("root"))
    return expand(blocks, fetched, carry, span), roots


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``: the dataset's own root only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def merkle_proofs(rows: DataFrame, group: str, key: str, leaf: str, carry: list[str], span: int = SPAN) -> DataFrame:
    """Every row with ``subroot`` of its group's tree, the ``root`` of all and the ``path`` that proves the row.

    ``leaf`` is a row's digest. In a tree leaves ascend by ``key`` (nulls first),
    then by digest, so repeated rows have leaves of their own. While a level has
    several nodes, each run of three (the last may be shorter) gets a parent,
    whose digest is that of its children's. ``span`` levels are built at a time. Groups ascend by value, null first,
    under one more tree of the same kind. Returns the columns ``group``, ``key``,
    ``leaf`` and ``carry`` besides. An empty table gives no rows.
    """
    given = rows.select(F.col(group).alias("_group"), F.col(key).alias("_key"), F.col(leaf).alias("node"), F.struct(*carry).alias("_rest"))
    placed = global_position(kept(given), [F.col("_group"), F.col("_key"), F.col("node")], "_at", "long")
    groups = placed.groupBy("_group").agg(F.min("_at").alias("_first"), F.count("*").alias("leaves"))
    groups = kept(global_position(kept(groups), [F.col("_group")], "tree", "long"))
    own = groups.withColumnRenamed("_group", "_of")
    leaves = placed.join(broadcast_if_small(own), F.col("_group").eqNullSafe(F.col("_of"))).withColumn("index", F.col("_at") - F.col("_first"))
    proofs, subroots = forest(leaves.select("tree", "leaves", "index", "node", "_key", "_rest"), ["_key", "_rest"], span)

    # The tree over the groups: its leaves are their roots, and each group's path goes on from its root.
    tops = kept(subroots).select(F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("leaves"),
                                 (F.col("tree") - 1).alias("index"), F.col("root").alias("node"))
    upper, root = forest(tops, [], span)
    found = root.select("root").first()
    upper = upper.select((F.col("index") + 1).alias("tree"), F.col("node").alias("subroot"), F.col("path").alias("_upper"))
    upper = kept(upper.join(groups.select("tree", "_group"), "tree"))
    return proofs.join(broadcast_if_small(upper), "tree").select(
        F.col("_group").alias(group), F.col("_key").alias(key), F.col("node").alias(leaf), "_rest.*", "subroot",
        F.lit(found["root"] if found else None).cast("string").alias("root"), F.concat("path", "_upper").alias("path"),
    )
