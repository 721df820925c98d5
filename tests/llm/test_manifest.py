import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tradelake.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree, at):
    out = []
    for level in tree[:-1]:
        run = level[at - at % 16 : at - at % 16 + 16]
        out.append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        at //= 16
    return out


#: Sources with one leaf, full and broken runs, and more leaves than one stored subtree holds twice over.
SIZES = {None: 3, "a": 1, "b": 16, "c": 17, "d": 256, "e": 257, "é": 600, "Z": 2}


def test_proofs_equal_those_of_whole_trees(spark):
    rows = [(source, i, sha(f"{source} {i}"), "clash") for source, n in SIZES.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "source string, doc_id long, leaf string, place string").repartition(5)
    found = {(r.source, r.doc_id): r for r in manifest.prove_rows(df).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn(
        "wrong", manifest.fold(F.lit("0" * 64), F.col("proof"))).collect()}
    order = sorted(SIZES, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: levels([sha(f"{source} {i}") for i in range(SIZES[source])]) for source in order}
    top = levels([trees[source][-1][0] for source in order])
    assert len(found) == len(rows)
    for (source, i), r in found.items():
        assert [tuple(level) for level in r.proof] == siblings(trees[source], i) + siblings(top, order.index(source))
        assert (r.subroot, r.root, r.folded, r.more.place) == (trees[source][-1][0], top[-1][0], top[-1][0], "clash")
        assert r.wrong != r.root


def test_a_tree_of_more_than_two_stored_levels(spark):
    n = 70_000
    rows = spark.range(n).select(F.lit("s").alias("source"), F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    root = levels([sha(str(i)) for i in range(n)])[-1][0]
    proved = manifest.prove_rows(rows).withColumn("ok", manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert [tuple(r) for r in proved.groupBy("root", "ok", F.size("proof")).count().collect()] == [(root, True, 5, n)]


@pytest.mark.parametrize("row", [(None, "é", None), (7, None, "x"), (8, "", "")])
def test_a_leaf_tells_missing_values_from_empty_ones(spark, row):
    df = spark.createDataFrame([row], "doc_id long, text string, lang string")
    text = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    assert df.select(manifest.leaf({c: F.col(c) for c in df.columns})).first()[0] == sha(text)


def test_repeated_rows_and_missing_ids(spark, docs, none):
    leaf = manifest.leaf({c: F.col(c) for c in manifest.COLUMNS}).alias("leaf")
    odd = docs.union(docs.limit(5)).union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    proved = manifest.prove_rows(odd.select("source", "doc_id", leaf))
    assert proved.where(manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == odd.count()
    assert manifest.prove_rows(none.select("source", "doc_id", leaf)).count() == 0
