"""Language of texts by character models with interpolated Kneser-Ney smoothing.

Each language has a model of the letters of its words: the probability of a
letter, or of the word's end, after the three characters before it, which begin
with the space before the word.  A model is a set of sorted hash arrays.  The
language with the lowest cross-entropy per character wins; a text that all
languages explain worse than any text they were learnt from is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sampling import labelled_sample
from .storage import discard, store
from .texts import KnownWords, Words, blocks, mix, remainder

ORDER = 4
#: Documents of each language that its model is fitted on, at most.
SAMPLE = 2000
#: A text is rejected above its language's worst sample text by this much, in nats per character.
MARGIN = 0.5
#: A task forgets its words once it knows this many.
KNOWN_WORDS = 1_000_000

UNKNOWN = "und"
GRAMS = [f"{kind}{n}" for n in range(1, ORDER + 1) for kind in ("gram", "context")]


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def character_grams(words: list[bytes]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """For each letter and each word's end, the word it is in and hashes of its grams and their contexts."""
    text = b"\n".join(words).decode(errors="replace").lower() + "\n"
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    word = np.cumsum(codes == 10) - (codes == 10)
    event = letter.copy()
    event[1:] |= letter[:-1]  # the end of a run of letters
    place = np.arange(len(codes))
    begin = np.maximum.accumulate(np.where(event & ~np.concatenate([[False], letter[:-1]]), place, 0))
    at = np.flatnonzero(event)
    spaced = np.append(np.where(letter, codes, 32), 32).astype(np.uint64)
    grams, context = {}, np.zeros(len(at), np.uint64)
    for n in range(1, ORDER + 1):
        grams[f"context{n}"] = mix(context + np.uint64(n))
        grams[f"gram{n}"] = mix(grams[f"context{n}"] * np.uint64(31) + spaced[at])
        before = np.maximum(at - n, begin[at] - 1)  # -1 is the added space
        context = context * np.uint64(0x9E3779B97F4A7C15) + spaced[before] + np.uint64(1)
    return word[at], grams


class Smoothed:
    """One language's probabilities: of each gram that occurs, and what a context leaves for shorter ones."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has ``n`` for each longest gram, and the hashes of the shorter ones in it."""
        self.grams, self.left = [], []
        lower = 1 / 1000.0  # of any character
        found = counts
        levels = {}
        for n in range(ORDER, 0, -1):
            levels[n] = found
            if n > 1:  # a shorter gram counts once for each different character before it
                found = found.assign(n=1).groupby(f"gram{n - 1}", as_index=False).agg({"n": "sum", **{c: "first" for c in GRAMS[: 2 * n - 3] if c != f"gram{n - 1}"}, f"context{n - 1}": "first"})
        previous = None
        for n in range(1, ORDER + 1):
            grams = levels[n]
            ones, twos = (grams["n"] == 1).sum(), (grams["n"] == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            of = grams.groupby(f"context{n}")["n"].agg(["sum", "size"])
            total, kinds = (of.loc[grams[f"context{n}"], c].to_numpy() for c in ("sum", "size"))
            shorter = lower if previous is None else previous.loc[grams[f"gram{n - 1}"]].to_numpy()
            p = (grams["n"].to_numpy() - discount) / total + discount * kinds / total * shorter
            previous = pd.Series(p, grams[f"gram{n}"].to_numpy())
            self.grams.append(_sorted(grams[f"gram{n}"].to_numpy(), np.log(p)))
            self.left.append(_sorted(of.index.to_numpy(), np.log(discount * of["size"].to_numpy() / of["sum"].to_numpy())))
        self.unknown = np.log(lower)

    def log_probability(self, grams: dict[str, np.ndarray]) -> np.ndarray:
        out = np.zeros(len(grams["gram1"]), np.float64)
        open_ = np.arange(len(out))
        for n in range(ORDER, 0, -1):
            value, found = _look_up(self.grams[n - 1], grams[f"gram{n}"][open_])
            out[open_[found]] += value[found]
            open_ = open_[~found]
            if not len(open_):
                return out
            value, found = _look_up(self.left[n - 1], grams[f"context{n}"][open_])
            out[open_[found]] += value[found]
        out[open_] += self.unknown
        return out


def _sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = keys.astype(np.uint64)
    order = np.argsort(keys)
    return keys[order], values[order].astype(np.float32)


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return table[1][at], table[0][at] == keys


class Scorer:
    """Sums of log-probabilities by text; keeps those of the words it has met."""

    def __init__(self, models: dict[str, Smoothed]):
        self.models = [models[lang] for lang in sorted(models)]
        self._forget()

    def _forget(self) -> None:
        self.known, self.values = KnownWords(), np.empty((1 << 15, len(self.models) + 1), np.float32)

    def score(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each text's cross-entropy per character for each language, and its number of characters."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        before = len(self.known)
        at, new = self.known.number(words)
        if len(new):
            while len(self.known) > len(self.values):
                self.values = np.concatenate([self.values, np.empty_like(self.values)])
            word, grams = character_grams([words.word(i) for i in new])
            self.values[before : len(self.known), 0] = np.bincount(word, minlength=len(new))
            for k, model in enumerate(self.models, 1):
                self.values[before : len(self.known), k] = np.bincount(word, model.log_probability(grams), len(new))
        sums = np.stack([words.per_text(self.values[at, k]) for k in range(len(self.models) + 1)])
        return -sums[1:] / np.maximum(sums[0], 1), sums[0]


def train(docs: DataFrame, sample_size: int = SAMPLE) -> tuple[dict[str, Smoothed], dict[str, float]]:
    """Each language's model, and the cross-entropy above which a text isn't in it.

    Learns from the rows of ``docs`` with a ``lang``.
    """
    sample, path = store(labelled_sample(docs.select("doc_id", "text"), docs, "lang", sample_size), "language_sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in blocks(batches):
            langs, names = pd.factorize(rows.column("lang").to_pandas())
            for k, lang in enumerate(names):
                of = np.flatnonzero(langs[words.text_of] == k)
                codes, distinct = pd.factorize(words.hashes[of])
                if not len(distinct):
                    continue
                some = np.empty(len(distinct), np.int64)
                some[codes] = of
                word, grams = character_grams([words.word(i) for i in some])
                found = pd.DataFrame({c: h.view(np.int64) for c, h in grams.items()}).assign(n=np.bincount(codes)[word])
                found = found.groupby(f"gram{ORDER}", as_index=False).agg({**{c: "first" for c in GRAMS if c != f"gram{ORDER}"}, "n": "sum"})
                yield pa.RecordBatch.from_pandas(found[[*GRAMS, "n"]].assign(lang=lang), preserve_index=False)

    schema = ", ".join(f"{c} long" for c in [*GRAMS, "n"]) + ", lang string"
    counts = sample.select("text", "lang").mapInArrow(count, schema).groupBy("lang", f"gram{ORDER}")
    counts = counts.agg(F.sum("n").alias("n"), *(F.first(c).alias(c) for c in GRAMS if c != f"gram{ORDER}")).toArrow().to_pandas()  # grams of the sample
    models = {lang: Smoothed(found) for lang, found in counts.groupby("lang")}
    names = sorted(models)

    def entropy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(models)
        for rows, words in blocks(batches):
            values, n = scorer.score(words)
            own = pd.Index(names).get_indexer(rows.column("lang").to_pandas())
            use = (n > 0) & (own >= 0)
            yield pa.RecordBatch.from_arrays([rows.column("lang").filter(pa.array(use)), pa.array(values[own[use], np.flatnonzero(use)])], ["lang", "worst"])

    limits = sample.select("text", "lang").mapInArrow(entropy, "lang string, worst double").groupBy("lang").agg(F.max("worst").alias("worst")).collect() if models else []
    discard(docs.sparkSession, path)
    return models, {row["lang"]: row["worst"] + MARGIN for row in limits}


def identify_language(docs: DataFrame, model: tuple[dict[str, Smoothed], dict[str, float]]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected`` added.

    Texts without letters, NULL ones among them, are ``und``, score 0 and are
    rejected; so is every text if no language was learnt.  Of languages that
    fit equally well, the first by name is taken.
    """
    names = sorted(model[0])
    limits = np.array([model[1][name] for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model[0])
        for rows, words in blocks(batches):
            values, n = scorer.score(words)
            some = n > 0 if names else np.zeros(len(rows), bool)
            best = values.argmin(axis=0) if names else np.zeros(len(rows), np.int64)
            least = values.min(axis=0) if names else np.zeros(len(rows))
            share = 1 / np.exp(np.clip((least - values) * n, -700, 0)).sum(axis=0) if names else least
            lang = np.array([*names, UNKNOWN], object)[np.where(some, best, len(names))]
            rejected = ~some | (least > (limits[best] if names else 0))
            added = [pa.array(lang, pa.string()), pa.array(np.where(some, share, 0.0)), pa.array(np.where(some, least, np.nan)), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays([*rows.columns, *added], [*rows.schema.names, *NEW])

    docs = docs.drop(*NEW)
    return docs.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "lang_pred string, score double, cross_entropy double, rejected boolean"]))


NEW = ["lang_pred", "score", "cross_entropy", "rejected"]


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models learnt from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    found = identify_language(docs.select("doc_id", "text"), train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
