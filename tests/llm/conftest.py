import random

import pytest

COLUMNS = "doc_id long, text string, row string, doc string, fp string, words string, gone string, hits string, c0 string"


def prose(seed, n, words="ba be bi bo bu da de di do du fa fe fi fo fu ga ge gi go gu".split()):
    r = random.Random(seed)
    return " ".join("".join(r.choices(words, k=r.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with null, empty and very long texts, repeated rows, null ids and column names that operators use."""
    texts = [(1, None), (2, ""), (3, " \n\n "), (4, "word"), (4, "word"), (None, prose(1, 80)), (None, None), (5, prose(2, 300_000)),
             (6, prose(1, 80)), (7, "\n".join(["same line"] * 50)), (8, "é" * 3000), (9, "\x00   \U0001f600")]
    return spark.createDataFrame([(i, t, *"abcdefg") for i, t in texts], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
