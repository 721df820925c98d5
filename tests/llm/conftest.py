import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, score string"


def words(random_, n, kinds=400):
    return [f"w{random_.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="session")
def rows():
    """Invented texts with copies, edited copies, shared passages and odd rows."""
    r = random.Random(7)
    texts = [" ".join(words(r, r.randrange(1, 120))) for _ in range(40)]
    base, passage = words(r, 150), words(r, 20)
    texts += [" ".join(base), " ".join(base)]
    for i in range(6):  # copies with one word replaced
        copy = list(base)
        copy[20 * i + 5] = "edited"
        texts.append("\n".join([" ".join(copy[:70]), " ".join(copy[70:])]))
    texts += [" ".join(words(r, 15) + passage + words(r, 15)) for _ in range(5)]
    texts += [None, "", " \n\t", "!!! ???", "one", "one", "a b c d", "again and again " * 60, " ".join(words(r, 30_000)), "É\u0085x y \x1cz <|endoftext|> it's"]
    texts.append(texts[0])
    return [(i, t, "en", "s", len(t or ""), "clash", "clash") for i, t in enumerate(texts)] + [(3, texts[3], "en", "s", 1, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
