import pytest

from crumbline.llm import queries

# Made up: null, empty and white texts, a long one, copies, ties and repeated rows.
WORDS = [f"w{i:03d}" for i in range(400)]
LONG = " ".join(WORDS)
TEXTS = [
    (1, LONG, "b"), (2, LONG, "b"), (3, LONG.replace("w100", "x"), None), (4, None, "a"), (5, "", "a"), (6, " \n ", "a"),
    (7, "short text", "c"), (7, "short text", "c"), (None, "A first. A second. A third. A fourth.", "c"),
    (9, "Before. A first. A second. A third. After.", "a"), (10, "word " * 5000, "b"),
]


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i, t, s, "clash") for i, t, s in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer():
    return queries.tokenizer_path()
