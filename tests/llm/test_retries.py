"""Check that results are unchanged when Spark tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.token_counts import TokenCountCache, TokenCounter
from tests.llm.support import make_documents, prose
from tests.support import rows


def inject_task_failure_once(docs):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failure made up for the test")

    return docs.coalesce(2).mapInArrow(fail_first_attempt, docs.schema)


def deduplicated(docs, folder):
    return drop_exact_duplicates(docs)


def counted(docs, folder):
    counter = TokenCounter(
        "characters", lambda texts: list(map(len, texts.to_pylist()))
    )
    return TokenCountCache(folder, counter).count(docs)


@pytest.mark.parametrize("job", [deduplicated, counted])
def test_task_retry_does_not_drop_or_duplicate_rows(spark, tmp_path, job):
    docs = make_documents(spark, [prose(n % 70, 5 + n % 7) for n in range(200)])
    assert rows(job(inject_task_failure_once(docs), f"{tmp_path}/a")) == rows(
        job(docs, f"{tmp_path}/b")
    )
