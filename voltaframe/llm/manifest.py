"""Merkle manifest of a table: one root digest, and a proof for every row.

Rows of a group are numbered in order, and every ``RUN`` neighbours become one
node, up to one node per group and then one for the table. The number of a row,
read in base ``RUN``, is its way through the tree: grouping one digit away after
the other nests the nodes of a block of rows into one struct. From it, each row
takes the siblings along its way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaframe.sources.tables import read_table
from voltaframe.workspace import run_folder

#: Neighbours that one node of the tree covers.
RUN = 3
#: Levels of the tree inside one block: 729 rows.
BLOCK_LEVELS = 6
BLOCK_ROWS = RUN**BLOCK_LEVELS

STEPS = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """Digest of values as text: ``-`` for null, else the bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``steps``."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place``, the row's number in its ``tree`` from 0, and ``size``, the tree's rows.

    Rows are stored in sorted ranges, so that no tree has to fit one task; the
    first number of each range follows from the ranges' sizes.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "ordered-rows")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in (tree, *order)]
    ordered = rows.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    position = F.monotonically_increasing_id()  # the range's number times 2**33, plus the row's
    ordered.withColumn("position", position).write.parquet(folder)
    stored = spark.read.parquet(folder).withColumn("range", F.shiftright("position", 33))
    sizes = stored.groupBy(tree, "range").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(tree)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    sizes = sizes.select(tree, "range", offset.alias("offset"), F.sum("n").over(whole).alias("size"))
    return stored.join(sizes, [tree, "range"]).withColumn("place", F.col("position") + F.col("offset")).drop("position", "offset", "range")


def _levels(size: Column) -> Column:
    """Levels that ``size`` nodes of a tree need inside one block."""
    powers = F.array(*[F.lit(RUN**k) for k in range(BLOCK_LEVELS)])
    return F.size(F.filter(powers, lambda p: size > p))


def nest(nodes: DataFrame) -> DataFrame:
    """One row per block: ``node``, its root, and ``nested``, all its nodes.

    ``nodes`` has ``tree``, ``place``, ``size``, ``node`` and ``item``, a struct of what
    the row carries. All groupings have the block among their keys, so only the
    first one moves rows.
    """
    at = F.col("place") % BLOCK_ROWS
    digits = {f"digit{k}": (at / RUN**k).cast("int") % RUN for k in range(BLOCK_LEVELS)}
    block = F.floor(F.col("place") / BLOCK_ROWS).alias("block")
    out = nodes.select("tree", block, "size", _levels(F.col("size")).alias("levels"), *[d.alias(n) for n, d in digits.items()], "node", F.col("item").alias("nested"))
    out = out.repartition("tree", "block")
    for k in range(BLOCK_LEVELS):
        left = list(digits)[k + 1 :]
        children = F.array_sort(F.collect_list(F.struct(f"digit{k}", "node", "nested")), lambda a, b: a[f"digit{k}"] - b[f"digit{k}"])
        out = out.groupBy("tree", "block", "size", "levels", *left).agg(children.alias("nested"))
        joined = F.sha2(F.array_join(F.transform("nested", lambda c: c["node"]), ""), 256)
        out = out.withColumn("node", F.when(F.col("levels") > k, joined).otherwise(F.col("nested")[0]["node"]))
    return out.select("tree", "block", "size", "levels", "node", "nested")


def _children(level: int) -> Column:
    """The children of a ``nested`` node of this level, each with its own way up."""

    def child(c: Column, i: Column) -> Column:
        before = F.array_join(F.transform(F.slice("nested", 1, i), lambda x: x["node"]), "")
        after = F.array_join(F.transform(F.slice("nested", i + 2, RUN), lambda x: x["node"]), "")
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        way = F.when(F.col("levels") >= level, F.concat(step, "steps")).otherwise(F.col("steps"))
        return F.struct(c["nested"].alias("nested"), way.alias("steps"))

    return F.transform("nested", child)


def unnest(blocks: DataFrame) -> DataFrame:
    """The rows of ``blocks`` (nested, levels, steps, ...): level by level, each node hands its
    way up to its children, who put their siblings before it."""
    others = [c for c in blocks.columns if c not in ("nested", "steps")]
    for level in range(BLOCK_LEVELS, 0, -1):
        blocks = blocks.select(*others, F.explode(_children(level)).alias("child")).select(*others, "child.*")
    return blocks.withColumnRenamed("nested", "item").drop("levels")


def prove(nodes: DataFrame) -> DataFrame:
    """Each node's ``item`` with ``steps``, its siblings on the way up, ``subroot``, the top
    of its ``tree``, and ``root``, the top of all trees.

    Blocks are stored. Their own nodes form a smaller forest of the same kind, or, once
    every tree has shrunk to one node, a single tree. What that gives for a block is
    grouped with the block, whose rows are then unfolded.
    """
    spark, folder = nodes.sparkSession, run_folder(nodes.sparkSession, "nested-blocks")
    nest(nodes).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    key = F.struct("tree", "block", "node").alias("item")
    if not blocks.where(F.col("size") > BLOCK_ROWS).isEmpty():
        size = F.ceil(F.col("size") / BLOCK_ROWS).alias("size")
        found = prove(blocks.select("tree", F.col("block").alias("place"), size, "node", key))
        above = found.select("item.tree", "item.block", F.struct("steps", "subroot", "root").alias("above"))
    elif blocks.select("tree").distinct().limit(2).count() > 1:
        tops = blocks.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", key)
        found = prove(numbered(tops, "tree", ["key"]))
        above = found.select("item.tree", "item.block", F.struct("steps", F.col("item.node").alias("subroot"), "root").alias("above"))
    else:
        own = F.struct(F.array().cast(STEPS).alias("steps"), F.col("node").alias("subroot"), F.col("node").alias("root"))
        above = blocks.select("tree", "block", own.alias("above"))
    whole = blocks.select("tree", "block", "levels", "nested").unionByName(above, allowMissingColumns=True)
    whole = whole.groupBy("tree", "block").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("levels", "nested", "above")])
    return unnest(whole.select("nested", "levels", "above.*"))


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of their ``group``), ``root`` and ``steps``.

    ``fold(leaf, steps)`` gives ``root`` for an unchanged row. Groups and rows go in
    ascending order, nulls first; rows equal in ``order`` go by their leaf, so the root
    does not depend on how the table is stored. An empty table has no rows and no root.
    """
    # Null and text keys as one text column: "" sorts before all that start with "=".
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = rows.select(tree, F.col(order).alias("key"), F.col(leaf).alias("node"), F.struct(*rows.columns).alias("item"))
    return prove(numbered(leaves, "tree", ["key", "node"])).select("item.*", "subroot", "root", "steps")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether a copy that may have lost
    its line breaks still leads to the root."""
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = F.when(touched & F.contains("text", F.lit("\n")), row_digest(*fields[:4], F.replace("text", F.lit("\n"), F.lit(""))))
    leaves = docs.select("doc_id", "source", row_digest(*fields).alias("leaf"), changed.alias("changed"))
    proven = with_proofs(leaves, group="source", order="doc_id")
    folded = fold(F.coalesce("changed", "leaf"), F.col("steps"))
    out = proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"), folded.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
