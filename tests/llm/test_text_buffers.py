import pytest

import corpus_pipeline
from tallyhouse.llm import frames, language, near_dedup
from tallyhouse.session import TEXT_BUFFER_SETTINGS, limit_text_buffers
from tests.llm.support import DOCUMENT_SCHEMA, prose

STAGES = dict(corpus_pipeline.STAGES)
READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"
VECTORED_IO_KEY = "parquet.hadoop.vectored.io.enabled"


@pytest.fixture
def session(spark):
    """Return a fresh Spark session on which no pipeline stage has run."""
    return spark.newSession()


def write_and_read_documents(session, directory, texts):
    docs = [(doc_id, text, "aa", "s0") for doc_id, text in enumerate(texts)]
    session.createDataFrame(docs, DOCUMENT_SCHEMA).coalesce(1).write.parquet(
        f"{directory}/documents.parquet"
    )
    return session.read.parquet(f"{directory}/documents.parquet")


def buffers(session):
    return {key: session.conf.get(key, None) for key in TEXT_BUFFER_SETTINGS}


@pytest.mark.parametrize(
    ("name", "kept"), [("language_id", 120), ("near_dedup", 1), ("bpe_encode", 120)]
)
def test_worker_batches_do_not_exceed_block_size(
    session, tmp_path, monkeypatch, name, kept
):
    # Synthetic near-duplicates of a single text.
    base_text = prose(1, 6000)
    texts = [f"{base_text} {i}" for i in range(120)]
    original_blocks = frames.blocks
    max_bytes = frames.BLOCK_BYTES
    assert sum(map(len, texts)) > 1.5 * max_bytes

    def blocks_with_size_check(batches, *columns):
        for batch in batches:
            if batch.nbytes > max_bytes:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_blocks([batch], *columns)

    for module in (frames, language, near_dedup):
        monkeypatch.setattr(module, "blocks", blocks_with_size_check)
    result = STAGES[name](
        session, write_and_read_documents(session, tmp_path, texts), str(tmp_path)
    )
    assert sorted(row.doc_id for row in result.collect()) == list(range(kept))


@pytest.mark.parametrize("name", ["exact_dedup", "mix_sources"])
def test_jvm_only_stages_limit_text_buffers(session, name):
    STAGES[name](session, session.createDataFrame([], DOCUMENT_SCHEMA), "")
    assert buffers(session) == TEXT_BUFFER_SETTINGS


def test_explicit_buffer_settings_are_not_overridden(session):
    session.conf.set(READER_BATCH_SIZE_KEY, "32")
    session.conf.set(f"spark.hadoop.{VECTORED_IO_KEY}", "true")
    limit_text_buffers(session)
    assert buffers(session) == TEXT_BUFFER_SETTINGS | {
        READER_BATCH_SIZE_KEY: "32",
        VECTORED_IO_KEY: None,
    }


def test_pipeline_run_restores_buffer_settings(session, tmp_path):
    write_and_read_documents(session, tmp_path, [prose(1), prose(2)])
    session.conf.set(READER_BATCH_SIZE_KEY, "32")
    assert not corpus_pipeline.run(session, str(tmp_path)).isEmpty()
    assert buffers(session) == dict.fromkeys(TEXT_BUFFER_SETTINGS) | {
        READER_BATCH_SIZE_KEY: "32"
    }
