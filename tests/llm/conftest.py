import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import frames
from tallyhouse.llm.queries import get_default_tokenizer_path
from tests.llm.support import make_documents, make_low_quality_text, prose


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(get_default_tokenizer_path())


@pytest.fixture(scope="session")
def long_text():
    """Return a text longer than one block."""
    return " ".join([prose(0, 40_000)] * 10)


@pytest.fixture(scope="session")
def labelled(spark):
    """Return 600 documents and their quality labels. Every fourth document is low quality."""
    docs = make_documents(
        spark,
        [
            prose(n, 50 + n % 70) if n % 4 else make_low_quality_text(n)
            for n in range(600)
        ],
    )
    return docs, docs.selectExpr("doc_id", "int(doc_id % 4 > 0) as quality")


@pytest.fixture
def early_salting(monkeypatch):
    """Lower the salting threshold so that keys with four or more rows are treated as hot."""
    monkeypatch.setattr(frames, "LANE_ROWS", 3)
