import hashlib
from collections import Counter

from pyspark.sql import functions as F

from tradelake.llm.fill_in_middle import fill_in_middle, restore

# Invented texts that hold markers, parts of markers and characters of one to four bytes.
ODD = ["<P>", "a<S", "P>", "<<P", "x<S>y", "é", "ж<M", "漢字" * 40, "🙂a" * 9, "<", "<P", ">" * 5]


def draws(doc_id, seed=1):
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]


def expected(doc_id, text):
    """Form, cuts and output of one text, by slices."""
    text, (one, two, whether, how) = text or "", draws(doc_id)
    low, high = sorted([one % (len(text) + 1), two % (len(text) + 1)])
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or whether % 100 >= 90:
        return len(text), "plain", None, None, text
    if how % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_slices_and_come_back(spark, docs, rows):
    odd = [(1000 + i, ODD[i % len(ODD)]) for i in range(20 * len(ODD))]
    texts = [(r[0], r[1]) for r in rows] + odd
    every = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    found = restore(fill_in_middle(every)).collect()
    assert Counter(tuple(r) for r in found) == Counter((i, *expected(i, t), t or "") for i, t in texts)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_missing_ids_and_empty_tables(spark, none):
    rows = spark.createDataFrame([(None, "some text")], "doc_id long, text string")
    assert restore(fill_in_middle(rows)).select("doc_id", "restored").collect() == [(None, "some text")]
    assert restore(fill_in_middle(none)).count() == 0


def test_another_seed_cuts_elsewhere(spark):
    rows = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("one two three four five").alias("text"))
    one, two = (fill_in_middle(rows, seed).select("doc_id", "output").collect() for seed in (1, 2))
    assert sum(a != b for a, b in zip(sorted(one), sorted(two), strict=True)) > 150
