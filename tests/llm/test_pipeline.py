import pytest

import corpus_pipeline
from tests.llm.test_copies import split

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string, row_key string, rejected string, kept string"


def sentence(i, n=60):
    return " ".join(f"word{(i * 7919 + k * (i + 3)) % 5000}" for k in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents with columns whose names the stages use themselves, and a benchmark item in one of them."""
    item = " ".join(f"item{k}" for k in range(30))
    texts = [sentence(i) for i in range(60)] + [sentence(3), sentence(4) + " more", None, "", "!!! 123", sentence(70) + " " + sentence(8, 40), sentence(71) + " " + item, sentence(72, 40_000)]
    rows = [(i, t, "en", "s", len(t or ""), "high", "many", f"key{i}", "no", None) for i, t in enumerate(texts)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_takes_effect_and_keeps_other_columns(spark, folder, tmp_path):
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left[name] = {r.doc_id: r for r in docs.collect()}
        if name != "packing":
            assert docs.schema == before.schema, name
            assert all((r.score, r.n_words, r.row_key, r.rejected, r.kept) == ("high", "many", f"key{i}", "no", None) for i, r in left[name].items()), name
    everything = set(range(68))
    assert everything - set(left["language"]) == {62, 63, 64}
    assert set(left["language"]) - set(left["near_duplicates"]) == {60, 61}
    assert set(left["near_duplicates"]) == set(left["passages"])
    assert split(left["passages"][65].text) == split(sentence(70)) and left["passages"][65].n_chars == len(left["passages"][65].text)
    assert set(left["passages"]) - set(left["benchmark"]) == {66}
    assert set(left["packing"]) == set(left["benchmark"])


def test_a_run_over_an_empty_table(spark, folder, tmp_path):
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
