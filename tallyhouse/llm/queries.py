"""Queries that run each corpus operator on a full table, given a session and a source directory.

The directory contains `documents.parquet` (doc_id, text, lang, source), `labels.parquet` (doc_id,
quality) and `pages.parquet` (page_id, url). Trained models hold out one fold of the documents for
evaluation, selected by the CRC-32 of the id.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, crc32, lit, row_number, sha2, struct

from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.exact_dedup import group_exact_duplicates
from tallyhouse.llm.language import LanguageIdentifier
from tallyhouse.llm.mixing import Curriculum, word_count
from tallyhouse.llm.near_dedup import NearDuplicateDetector
from tallyhouse.llm.quality_classifier import QualityClassifier
from tallyhouse.llm.quality_rules import QualityRules
from tallyhouse.llm.suffix_tree import SuffixTreeModel
from tallyhouse.llm.token_counts import TokenCountCache, TokenCounter
from tallyhouse.llm.urls import ALLOW, BLOCK, apply_url_rules
from tallyhouse.sources.files import create_scratch_folder, staged

TOKENIZER_FILE = "byte_bpe_50k.json"
# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, in which the largest id is kept."""
    return group_exact_duplicates(
        read_table(spark, source_dir, "documents"), keep_largest=True
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(
        docs, keep=["doc_id"]
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of a good label, training on two of three folds."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, source_dir, "labels").filter(~held_out)
    scored = QualityClassifier.fit(docs, labels).score(docs, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def url_verdicts(
    spark: SparkSession, source_dir: str, blocked_urls: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the URL blocklist."""
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rules).toDF("host", "path", "verdict")
    return apply_url_rules(read_table(spark, source_dir, "pages"), rules, blocked_urls)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the thresholds and tree model."""
    docs = read_table(spark, source_dir, "documents")
    rules = QualityRules.fit(docs, read_table(spark, source_dir, "labels"))
    return rules.judge(docs, keep=["doc_id"])


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words taken from each document and their curriculum positions."""
    docs = read_table(spark, source_dir, "documents")
    sizes = staged(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    plan = build_ramped_curriculum(sizes).plan(sizes, col("size"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def token_counts(
    spark: SparkSession,
    source_dir: str,
    tokenizer: str | None = None,
    cache_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than `limit` tokens.

    Pass `cache_dir` to persist the counts across runs. Otherwise, the cache starts empty.
    """
    counter = TokenCounter.load(tokenizer or get_default_tokenizer_path())
    cache = TokenCountCache(cache_dir or create_scratch_folder(spark), counter)
    counts = cache.count(read_table(spark, source_dir, "documents")).drop("cached")
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = SuffixTreeModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each document's connected component, linking pairs with 80% or more bigram overlap."""
    return NearDuplicateDetector(width=2).groups(
        read_table(spark, source_dir, "documents")
    )


def token_round_trips(
    spark: SparkSession, source_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    codec = BytePairCodec.load(tokenizer or get_default_tokenizer_path())
    return codec.round_trip(
        read_table(spark, source_dir, "documents"), keep=["doc_id"]
    ).select(
        "doc_id",
        "n_tokens",
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` under `source_dir`."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path of `TOKENIZER_FILE`, using the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def build_ramped_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum whose mean weights cycle through 1, 2, 3 by source name, nulls last.

    All weights start at 2 and ramp linearly over training, so the mix begins balanced and ends
    with the lowest-weighted sources phased out.
    """
    source_window = Window.orderBy(col("source").asc_nulls_last())
    mean_weight = (row_number().over(source_window) - 1) % 3 + 1
    sources = docs.select("source").distinct()
    return Curriculum(sources.withColumn("weights", array(lit(2), 2 * mean_weight - 2)))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
