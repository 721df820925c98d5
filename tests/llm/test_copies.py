import re
from collections import Counter

import pytest

from tradelake.llm import decontamination, groups, near_duplicates, substrings


def split(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def bag(text):
    w = split(text)
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def test_classes_are_what_similar_texts_connect(rows, docs):
    bags, classes = [bag(r[1]) for r in rows], list(range(len(rows)))
    for i, a in enumerate(bags):
        for j in range(i):
            b = bags[j]
            alike = (rows[i][1] or "") == (rows[j][1] or "") if not a or not b else sum((a & b).values()) >= 0.8 * sum((a | b).values())
            if alike:
                old, new = classes[i], classes[j]
                classes = [new if c == old else c for c in classes]
    lowest = {c: min(r[0] for r, d in zip(rows, classes, strict=True) if d == c) for c in classes}
    expected = sorted((r[0], lowest[c]) for r, c in zip(rows, classes, strict=True))
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == expected
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(lowest.values()))


def test_large_group_of_edited_copies_stays_together(spark):
    base = [f"b{i}" for i in range(200)]
    texts = [" ".join(base[:i] + ["x"] + base[i + 1 : i + 100] + ["y"] + base[i + 101 :]) for i in range(99)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}


def test_only_texts_with_company_are_moved(spark, monkeypatch):
    texts = [" ".join(f"t{i}w{k}" for k in range(100)) for i in range(300)]
    texts += [texts[7] + " more", texts[7], texts[8] + " more", None, None]
    moved, compare = [], near_duplicates.compare

    def watched(pairs, of):
        moved.extend(r.text for r in of.collect())
        return compare(pairs, of)

    monkeypatch.setattr(near_duplicates, "compare", watched)
    docs = spark.createDataFrame([(i or None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: c for i, c in classes.items() if i != c} == {300: 7, 301: 7, 302: 8, 304: 303}
    assert sorted(moved) == sorted([texts[7], texts[8], texts[300], texts[302]])


@pytest.mark.parametrize("length", [5, 13, 30])
def test_passages_of_earlier_documents_go(rows, docs, length):
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        w = split(text)
        for i in range(len(w) - length + 1):
            first.setdefault(tuple(w[i : i + length]), doc_id)
    expected = []
    for doc_id, text, *_ in rows:
        w = split(text)
        gone = {i + k for i in range(len(w) - length + 1) if first[tuple(w[i : i + length])] < doc_id for k in range(length)}
        expected.append((doc_id, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    found = substrings.remove_repeated_passages(docs, length).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, split(r.text)) for r in found) == sorted(expected)
    assert sum(r.n_removed for r in found) > 500


def test_rows_meet_common_and_rare_groups(spark, tmp_path):
    keys = [0] * 500 + [1] * 400 + list(range(2, 1500)) * 2 + [None, 5000]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key long, row long")
    counts = Counter(keys)
    every = spark.createDataFrame([(k, -k, counts[k]) for k in range(1400)], "key long, value long, count long")
    found = groups.with_group(rows, every, ["key"])
    assert found.columns == ["key", "row", "value"]
    assert sorted(map(tuple, found.collect())) == sorted((k, i, -k) for i, k in enumerate(keys) if k is not None and k < 1400)


def test_benchmark_items_are_found_in_spite_of_edits(spark, docs, rows):
    item = [f"item{i}" for i in range(40)]
    edited = [w for i, w in enumerate(item) if i not in (4, 21)] + ["more"]
    far = [w if i % 3 else "other" for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    texts = {900: item, 901: [w.upper() for w in edited], 902: far, 903: item[:20]}
    more = spark.createDataFrame([(i, "before it " + " ".join(t) + " and after") for i, t in texts.items()], "doc_id long, text string")
    every = docs.select("doc_id", "text").union(more)
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_items(every, benchmark).collect()}
    assert set(found) == {(900, 1), (901, 1)} and found[900, 1] == 0
    assert decontamination.remove_contaminated(every, benchmark).count() == len(rows) + 2


def test_very_short_and_very_long_benchmark_items(spark):
    long = [f"w{i * 7919 % 49999}" for i in range(50_000)]
    items = ["One two three  four five", "yes", " ".join(long), *(f"s{i} " * 9 for i in range(1000))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    edited = [w for i, w in enumerate(long) if i % 50]
    texts = ["so one TWO three four five it is", "one two three four", "one two other four five", "Yes", "yesterday", "x " + " ".join(edited), " ".join(long[:30_000]), "s7 " * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_items(docs, benchmark).collect()}
    assert found == {(0, 0): 0, (3, 1): 0, (5, 2): 1000, (7, 10): 0}


def test_empty_tables(spark, none):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == near_duplicates.one_of_each(none).count() == 0
    assert substrings.remove_repeated_passages(none).count() == 0
    assert decontamination.find_items(none, benchmark).count() == 0
