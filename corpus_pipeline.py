"""Convert raw documents to token IDs in training order.

    spark-submit corpus_pipeline.py SOURCE_DIR OUTPUT_DIR [--work-dir WORK_DIR]

Each stage consumes the previous stage's output. Results are materialized as Parquet in shared
storage, so losing an executor only reruns tasks in the current stage. Every stage except the last
preserves its input columns, and all stages return an empty DataFrame for empty input.

Stages share executors, so each one limits the session's text buffer sizes.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.frames import (
    add_file_order_index,
    sha256,
    text_or_empty,
    make_unique_column_name,
)
from tallyhouse.llm.language import LanguageIdentifier
from tallyhouse.llm.mixing import word_count
from tallyhouse.llm.near_dedup import NearDuplicateDetector
from tallyhouse.llm.queries import (
    get_default_tokenizer_path,
    build_ramped_curriculum,
    read_table,
)
from tallyhouse.llm.storage import load_or_compute, fingerprint_input_files
from tallyhouse.session import (
    TEXT_BUFFER_SETTINGS,
    build_session,
    configured,
    limit_text_buffers,
    get_unset_settings,
)
from tallyhouse.sources.files import staged


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on `lang` and drop texts that clearly match no known language.

    Null texts and texts without letters are dropped. A null `lang` alone never drops a row, even
    if the whole column is null.
    """
    limit_text_buffers(spark)
    return LanguageIdentifier.fit(docs).keep_recognised(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest ID. Null text is treated as empty."""
    limit_text_buffers(spark)
    return drop_exact_duplicates(docs, keep_largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each cluster's smallest ID.

    Texts without words and rows with a null ID are never treated as near-duplicates.
    """
    limit_text_buffers(spark)
    return NearDuplicateDetector(width=5, percent=80).drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in training order, with up to three per document.

    Null is treated as a separate source. Texts without words are excluded.
    """
    limit_text_buffers(spark)
    position_col = make_unique_column_name(docs, "position")
    return (
        build_ramped_curriculum(docs)
        .mix(docs, word_count(text_or_empty("text")), position_col)
        .drop(position_col)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into `sequence`, `doc_id`, `lang`, `source`, `n_tokens` and packed `tokens`.

    `sequence` records the file order of `docs`, and a `lossless` flag marks rows whose tokens
    decode to the original text. Null text produces no tokens. Other columns are dropped.
    """
    limit_text_buffers(spark)
    metadata_cols = ["sequence", "doc_id", "lang", "source"]
    digest = sha256(text_or_empty("text")).alias("digest")
    indexed_df = add_file_order_index(docs, "sequence").select(
        *metadata_cols, "text", digest
    )
    encoded_df = BytePairCodec.load(get_default_tokenizer_path()).round_trip(
        indexed_df, keep=[*metadata_cols, "digest"]
    )
    is_lossless = sha256(col("decoded")) == col("digest")
    return encoded_df.select(
        *metadata_cols, "n_tokens", "tokens", is_lossless.alias("lossless")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet` in `sf_dir`.

    The session's buffer settings are restored afterwards.
    """
    docs = read_table(spark, sf_dir, "documents")
    with configured(spark, get_unset_settings(spark, TEXT_BUFFER_SETTINGS)):
        for _, stage in STAGES:
            docs = staged(stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run the same pipeline as `run`, checkpointing intermediate stages under `work_dir`.

    A restart skips completed stages unless the source files have changed. The caller writes the
    final stage's output. Checkpoints are never deleted, so use a new `work_dir` after changing
    a stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = f"{work_dir}/{fingerprint_input_files(docs)}"
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = load_or_compute(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    parser.add_argument(
        "--work-dir", help="keep finished stages here, and resume from them"
    )
    options = parser.parse_args()
    run_pipeline = (
        partial(run_resumably, work_dir=options.work_dir) if options.work_dir else run
    )
    run_pipeline(build_session("corpus-pipeline"), options.source_dir).write.parquet(
        options.output_dir
    )


if __name__ == "__main__":
    main()
