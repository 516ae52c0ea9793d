import random

import pytest

DOCUMENT = "doc_id long, text string, source string, lang string, size string, shard string, key string"
WORDS = ["a", "the", "ü", "foo", "barbaz", "x" * 30, "漢字", "Foo"]


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: NULL, empty, white space only, repeated rows, very long, ties and shared passages."""
    random.seed(11)
    texts = [" ".join(random.choice(WORDS) for _ in range(random.randint(0, 90))) for _ in range(40)]
    texts += [None, "", " \n\t", "a" * 49, "a" * 50, "a" * 400, "é" * 70, "long " * 30_000]
    texts += [texts[3] + " tail", texts[3] + " tail", "head " + texts[4], texts[5].replace("foo", "fox", 1)]
    return [(i, t, [None, "b", "a", ""][i % 4], ["en", None][i % 2]) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with extra columns whose names the operators also use."""
    return spark.createDataFrame([(*row, "size", "shard", "key") for row in odd_texts], DOCUMENT)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="session")
def nameless_docs(spark):
    """Repeated rows, and rows without an id."""
    text = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    rows = [(7, text), (7, text), (None, text), (None, None), (9, text)]
    return spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], DOCUMENT)
