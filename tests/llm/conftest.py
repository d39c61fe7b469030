import random

import pytest

SCHEMA = "doc_id long, text string, language string, score double, row long, kept boolean"


def sentence(chance: random.Random, n: int) -> list[str]:
    return ["".join(chance.choice("aeioustrnl") for _ in range(chance.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Invented documents: exact and near copies, shared passages, nulls, empty
    and odd texts, a long text, and columns named like the operators' own."""
    chance = random.Random(5)
    base = sentence(chance, 120)
    passage = sentence(chance, 60)
    near = lambda k: " ".join(base[:k] + ["changed"] + base[k + 1:])
    texts = [
        " ".join(base), near(30), near(90), " ".join(base), near(60).upper(),
        " ".join(sentence(chance, 40) + passage + sentence(chance, 30)),
        " ".join(passage) + "\n" + " ".join(sentence(chance, 80)),
        " ".join(sentence(chance, 20) + passage[:49]),
        None, "", " \t\n", "one", "one two three", "one two three", "É中 \U0001f600  x\x85y z\r\n\n end ",
        " ".join(sentence(chance, 9000)), "Ab" * 4000, "word " * 300, "word " * 300,
    ]
    return [(k, t, "x", 0.5, 1, False) for k, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark, rows):
    """With a repeated row and rows without an id besides."""
    more = [rows[0], rows[0], (None, rows[0][1], None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows + more, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
