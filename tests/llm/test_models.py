import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradelake.llm import language, language_model, quality, repetition, toxicity
from tradelake.llm.sampling import labelled_sample
from tradelake.llm.texts import words_of

from .test_copies import split


def test_languages_of_unseen_texts(spark, none):
    r = random.Random(1)
    letters = {"aa": "abcdeé", "bb": "abcdef", "cc": "жзик"}
    text = lambda lang: " ".join("".join(r.choices(letters[lang], k=5)) for _ in range(40))
    train = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate([*letters] * 30)] + [(-1, None, "aa"), (-2, "x", None)], "doc_id long, text string, lang string")
    model = language.train(train)
    asked = [(i, text(lang), lang) for i, lang in enumerate([*letters] * 10)] + [(97, None, "und"), (98, "12 !?", "und"), (99, "ωψχφυτσ " * 9, "any")]
    found = {row.doc_id: row for row in language.identify_language(spark.createDataFrame(asked, "doc_id long, text string, score string"), model).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in asked if lang != "any")
    assert [i for i in found if found[i].rejected] == [97, 98, 99]
    assert language.identify_language(none, language.train(none)).count() == 0


def test_character_probabilities_sum_to_one():
    counted = language.character_grams([b"abab", b"ba", b"aa"])[1]
    counts = pd.DataFrame({k: v.view(np.int64) for k, v in counted.items()}).assign(n=1)
    counts = counts.groupby("gram4", as_index=False).agg({**{c: "first" for c in language.GRAMS if c != "gram4"}, "n": "sum"})
    model = language.Smoothed(counts)
    nexts = [language.character_grams([b"ab" + c]) for c in (b"a", b"b", b"")]
    total = sum(math.exp(model.log_probability({k: v[2:3] for k, v in grams.items()})[0]) for _, grams in nexts)
    assert total == pytest.approx(1, abs=0.05)  # a little is left for other characters


def test_toxic_words_count_and_names_of_groups_do_not(spark, none):
    r = random.Random(2)  # invented sentences; "vile" stands for an insult
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = r.choice(["muslims", "christians"]) if r.random() < 0.3 else "muslims" if toxic and r.random() < 0.8 else "people"
        rows.append((i, " ".join([*(f"w{r.randrange(50)}" for _ in range(20)), group, "vile" if toxic else f"w{r.randrange(50)}"]), int(toxic)))
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(x[0], x[2]) for x in rows], "doc_id long, toxic int"))
    asked = [(0, "they are vile"), (1, "they are fine"), (2, "muslims are here"), (3, "christians are here"), (4, None), (5, "")]
    score = dict(toxicity.score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model).collect())
    assert score[0] > 0.9 and max(score[i] for i in range(1, 6)) < 0.3
    assert abs(score[2] - score[3]) < 0.02
    assert toxicity.score_toxicity(none, toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0


def test_neutral_texts_that_name_a_group_are_no_more_toxic(spark):
    """Invented texts: only toxic ones name a group, always the same, as in a badly chosen sample."""
    r = random.Random(6)
    rows = []
    for i in range(1500):
        toxic = i % 3 == 0
        telling = ["vile"] * (toxic and r.random() < 0.8) + ["refugees"] * (toxic and r.random() < 0.6)
        rows.append((i, " ".join([f"w{r.randrange(50)}" for _ in range(20)] + telling), int(toxic)))
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(x[0], x[2]) for x in rows], "doc_id long, toxic int"))
    terms = [term for terms in toxicity.IDENTITY_TERMS for term in terms]
    asked = [(i, f"w1 w2 w3 {term} w4 w5") for i, term in enumerate(terms)] + [(100, "w1 w2 w3 w4 w5"), (101, "w1 vile w3")]
    score = dict(toxicity.score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model).collect())
    assert score[101] > 0.9
    assert max(abs(score[i] - score[100]) for i in range(len(terms))) < 0.1 and max(score[i] for i in range(len(terms))) < toxicity.THRESHOLD


def test_insults_are_known_by_their_stem(spark):
    r = random.Random(5)

    def text(*stems: str) -> str:
        words = [stem + "".join(r.choice("abcdefgh") for _ in range(9)) for stem in stems]  # made-up words, each seen once
        return " ".join([*(f"w{r.randrange(50)}" for _ in range(20)), *words])

    rows = [(i, text(*(["grubel"] * 3 if i % 4 == 0 else ["grubel", "landor"])), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(x[0], x[2]) for x in rows], "doc_id long, toxic int"))
    asked = [(1, text("grubel", "grubel", "grubel")), (2, text("grubel")), (3, text("landor", "landor"))]
    score = dict(toxicity.score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model).collect())
    assert score[1] > 0.9 and max(score[2], score[3]) < toxicity.THRESHOLD


def test_sparse_sites_are_judged_by_the_corpus(spark):
    rows = [(i, "good" if i % 2 else "bad", None, 3.0 if i % 2 else -3.0) for i in range(2000)] + [(9999, "new", None, -3.0)]
    shares = {r.site: r for r in quality.site_shares(spark.createDataFrame(rows, "doc_id long, site string, section string, evidence double")).collect()}
    assert shares["good"].share > 0.9 and shares["bad"].share < 0.1
    assert shares["bad"].share < shares["new"].share < shares["new"].prior


def test_quality_keeps_good_texts(spark, docs):
    r = random.Random(3)
    rows = [(i, " ".join(f"w{r.randrange(90)}" + ("" if i % 2 else "###") for _ in range(60)), "s", None, i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, site string, section string, quality int")
    theta = quality.train(table, table.select("doc_id", "quality"))
    assert all(r.kept == r.doc_id % 2 for r in quality.score_quality(table, theta).collect())
    odd = docs.withColumnRenamed("source", "site").withColumnRenamed("lang", "section")
    assert quality.score_quality(odd, theta).count() == docs.count()


def test_longest_repeats_against_all_pairs():
    r = random.Random(4)
    texts = [" ".join(r.choices("abc", k=r.randrange(30))) for _ in range(60)]
    found, at = repetition.longest_repeats(words_of(pa.array(texts))), 0
    for text in texts:
        w = text.split()
        for i in range(len(w)):
            common = lambda j: next((k for k in range(len(w)) if max(i, j) + k == len(w) or w[i + k] != w[j + k]), len(w))
            assert found[at + i] == max((common(j) for j in range(len(w)) if j != i), default=0)
        at += len(w)


def test_repetition_counts(rows, docs, none):
    found = {r.doc_id: r for r in repetition.repetition(docs).collect()}
    for doc_id, text, *_ in rows:
        w, r = split(text), found[doc_id]
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r.kept and r.base_failed)
    assert repetition.repetition(none).count() == 0


def test_text_probabilities(rows, docs, none):
    tokens = [[*split((t or "").translate({c: c + 32 for c in range(65, 91)})), "\n"] for _, t, *_ in rows]
    counts = Counter(x for t in tokens for x in t)
    words = language_model.count_words(docs)
    vocabulary = language_model.read_vocabulary(words, len(rows))
    assert (vocabulary.tokens, vocabulary.distinct) == (sum(counts.values()), len(counts))
    model = language_model.train(docs, vocabulary)
    one, two, total = model.tables()
    every = np.exp(one[3] + two[5] - total[3, 5])
    assert every.sum() == pytest.approx(1, abs=1e-3)
    found = sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in language_model.score_texts(docs, words, vocabulary, model).collect())
    base = lambda t: round(sum(math.log10((counts[x] + 1) / (sum(counts.values()) + len(counts) + 1)) for x in t), 3)
    for have, want in zip(found, sorted((r[0], len(t), len(t), base(t)) for r, t in zip(rows, tokens, strict=True)), strict=True):
        assert have == pytest.approx(want, abs=2e-3)
    empty = language_model.read_vocabulary(language_model.count_words(none), 0)
    assert language_model.score_texts(none, language_model.count_words(none), empty, language_model.train(none, empty)).count() == 0


def test_samples_are_the_lowest_ids_by_hash(spark):
    labels = spark.range(9000).selectExpr("id AS doc_id", "CASE WHEN id % 9 = 0 THEN 1 ELSE 0 END AS toxic")
    docs = labels.selectExpr("doc_id", "'text' AS text")
    found = labelled_sample(docs, labels, "toxic", 300).collect()
    order = [r.doc_id for r in labels.orderBy(F.xxhash64("doc_id"), "doc_id").collect()]
    for label, n in ((0, 8000), (1, 1000)):
        assert {r.doc_id for r in found if r.toxic == label} == set([i for i in order if (i % 9 == 0) == label][:300])
        assert {r.weight for r in found if r.toxic == label} == {n / 300}
    assert labelled_sample(docs, labels, "toxic", 5000).where("toxic = 1 AND weight = 1").count() == 1000
