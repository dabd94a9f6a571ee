import os

import pytest

TEXT_ROWS = "doc_id long, text string, kept_text string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: nulls, empty and repeated rows, repeated ids, a long text and a clashing column."""
    passage = " ".join(f"word{i}" for i in range(40))
    rows = [(1, passage, "x"), (2, "Intro here. " + passage, None), (2, "Intro here. " + passage, None), (3, None, "x"),
            (4, "", "x"), (5, " \n\t ", "x"), (None, passage + " end", "x"), (6, "a b", "x"), (7, "A b", "x"),
            (8, "one", "x"), (9, "été " * 30_000, "x"), (9, "other text under the same id", "x")]
    return spark.createDataFrame(rows, TEXT_ROWS)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
