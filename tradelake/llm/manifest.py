"""A Merkle manifest of a dataset: one digest that stands for every row, and short proofs of each.

Rows are the leaves of one tree for each source; the trees' roots are the leaves
of a further one.  Every ``FANOUT`` consecutive nodes become one of the next
level.  Only every second level is stored.  To prove a leaf, the level between
is built again from the stored nodes below, within one aligned subtree at a
time, its nodes are given out as siblings, and it is dropped.

Everything is text and arrays in SQL expressions; a group holds ``FANOUT**2``
nodes at most, however many rows a source has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import discard, store

FANOUT = 16
#: Nodes below one node of the next stored level.
SUBTREE = FANOUT**2
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: A level of a proof: the siblings' digests left and right of the node, each as one text.
NO_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


def digest(text: Column) -> Column:
    """The lowercase hex sha256 of a text."""
    return F.sha2(text.cast("binary"), 256)


def leaf(columns: dict[str, Column]) -> Column:
    """A row's digest: of ``-`` for NULL, else the value's size in UTF-8 bytes, ``:`` and the value, of each column."""
    sized = [F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")) for c in columns.values()]
    return digest(F.concat(*[F.coalesce(c, F.lit("-")) for c in sized]))


def fold(node: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, node, lambda at, level: digest(F.concat(level["before"], at, level["after"])))


def number(nodes: DataFrame, tree: str, *order: str) -> tuple[DataFrame, str]:
    """``nodes`` with ``tree_id``, which ascends with ``tree`` (NULL first), ``place`` in it (from 0) and the tree's
    ``size``, and the folder that they are read from.

    Rows are sorted over all tasks; each task's rows of a tree then begin where
    those of earlier tasks end, which takes one small row a task and tree.
    """
    by = [F.asc_nulls_first(c) for c in (tree, *order)]
    ordered = nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    rows, path = store(ordered, "manifest_rows")
    task = F.shiftright("at", 33)
    spans = rows.groupBy(tree, task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(tree)
    earlier = F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = spans.select(
        F.col(tree).alias("_tree"), F.col("task").alias("_task"), (earlier - F.col("first")).alias("_shift"),
        F.min("first").over(whole).alias("tree_id"), F.sum("n").over(whole).alias("size"))
    joined = rows.join(spans, F.col(tree).eqNullSafe(F.col("_tree")) & (task == F.col("_task")))
    return joined.withColumn("place", F.col("at") + F.col("_shift")).drop("at", "_tree", "_task", "_shift"), path


@dataclass
class Trees:
    """``levels`` are the stored levels from the leaves up, in blocks of one subtree: ``tree_id``, ``block``,
    ``size`` (the tree's nodes on this level) and ``nodes`` (structs with ``node``).
    ``roots`` has ``tree_id`` and ``root``."""

    levels: list[DataFrame]
    roots: DataFrame


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _between(nodes: Column) -> Column:
    """The level above ``nodes``, which is not stored."""
    runs = F.sequence(F.lit(0), ((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: digest(_joined(F.slice(nodes, i * FANOUT + 1, FANOUT))))


def grow(leaves: DataFrame) -> Trees:
    """Trees over ``leaves``, which have ``tree_id``, ``place``, ``size``, ``node`` and any further columns."""
    levels, roots, nodes = [], None, leaves
    while True:
        kept = [c for c in nodes.columns if c not in ("tree_id", "place", "size")]
        blocks = nodes.groupBy("tree_id", F.expr(f"place DIV {SUBTREE}").alias("block")).agg(
            F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", *kept))).alias("nodes"))
        blocks, _ = store(blocks, "manifest_level")
        levels.append(blocks)
        between = blocks.select("tree_id", "block", "size", F.col("nodes.node").alias("below")).withColumn("between", _between(F.col("below")))
        node = (F.when(F.col("size") == 1, F.get("below", 0)).when(F.col("size") <= FANOUT, F.get("between", 0))
                .otherwise(digest(_joined(F.col("between")))))
        above = between.select("tree_id", F.col("block").alias("place"), F.ceil(F.col("size") / SUBTREE).alias("size"), node.alias("node"))
        done = above.where("size = 1").select("tree_id", F.col("node").alias("root"))
        roots = done if roots is None else roots.union(done)
        nodes = above.where("size > 1")
        if nodes.isEmpty():
            return Trees(levels, roots)


def prove(trees: Trees, root_proofs: DataFrame) -> DataFrame:
    """Every leaf's further columns and ``proof``.

    ``root_proofs`` has ``tree_id`` and ``proof``, the levels above each tree's
    root, and any further columns, which every leaf of the tree gets.
    """
    carried = [c for c in root_proofs.columns if c not in ("tree_id", "proof")]
    above = None
    for blocks in reversed(trees.levels):
        top = blocks.where(f"size <= {SUBTREE}").join(root_proofs, "tree_id")
        if above is not None:
            lower = blocks.where(f"size > {SUBTREE}").join(above, ["tree_id", "block"])
            top = top.unionByName(lower.select(top.columns))
        whole = top.withColumn("below", F.col("nodes.node")).withColumn("between", _between(F.col("below")))

        def siblings(nodes: str, i: Column) -> Column:
            left = i % FANOUT
            return F.struct(_joined(F.slice(nodes, i - left + 1, left)).alias("before"),
                            _joined(F.slice(nodes, i + 2, F.lit(FANOUT - 1) - left)).alias("after"))

        height = F.when(F.col("size") == 1, 0).when(F.col("size") <= FANOUT, 1).otherwise(2)
        proved = F.transform("nodes", lambda x, i: F.struct(
            x.alias("x"), F.slice(F.array(siblings("below", i), siblings("between", F.floor(i / FANOUT).cast("int"))), 1, height).alias("own")))
        rows = whole.select("tree_id", "proof", *carried, F.explode(proved).alias("p"))
        above = rows.select("tree_id", *carried, "p.x.*", F.concat("p.own", "proof").alias("proof")).withColumnRenamed("place", "block")
    return above.drop("tree_id", "block")


def prove_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``subroot`` of their source, the ``root`` of all and the ``proof`` of their ``leaf``.

    ``rows`` has ``source``, ``doc_id`` and ``leaf``; further columns come along
    in the struct ``more``, whatever their names.  Leaves ascend by ``doc_id``,
    NULL first, and rows with one id by their digests.  Each source has its own
    tree, the NULL one being the first; a lone leaf is its source's root.  An
    empty table gives no rows.
    """
    further = [c for c in rows.columns if c not in ("source", "doc_id", "leaf")]
    more = F.struct(*further) if further else F.lit(None).cast("string")
    # Stored first, as sorting samples the rows, which would digest every text twice.
    stored, path = store(rows.select("source", "doc_id", F.col("leaf").alias("node"), more.alias("more")), "manifest_leaves")
    leaves, ordered = number(stored, "source", "doc_id", "node")
    discard(rows.sparkSession, path)
    sources = grow(leaves)
    discard(rows.sparkSession, ordered)
    subroots = sources.roots.select(F.lit(0).alias("all"), F.col("tree_id").alias("source_tree"), F.col("root").alias("node"))
    everything = grow(number(subroots, "all", "source_tree")[0].drop("all"))
    top = everything.roots.select("tree_id", "root", F.expr(NO_PROOF).alias("proof"))
    root_proofs = prove(everything, top).select(F.col("source_tree").alias("tree_id"), F.col("node").alias("subroot"), "root", "proof")
    root_proofs, _ = store(root_proofs, "manifest_roots")
    return prove(sources, root_proofs).withColumnRenamed("node", "leaf")


def proved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether the proof still holds; a fifth of the texts are
    put in lower case after the manifest was made, which it must show."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = {c: F.col(c) for c in COLUMNS}
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, leaf(columns | {"text": lower}))
    proved = prove_rows(docs.select("source", "doc_id", leaf(columns).alias("leaf"), altered.alias("altered")))
    siblings = _joined(F.transform("proof", lambda level: F.concat(level["before"], level["after"])))
    folded = proved.select("doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"),
                           fold(F.coalesce("more.altered", "leaf"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
