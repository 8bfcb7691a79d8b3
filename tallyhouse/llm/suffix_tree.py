"""Language-model scoring with a word-level probabilistic suffix tree.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token, which also serves
as the context of the first word. The root of the tree is the unigram distribution with add-one
smoothing. The tree then grows one word of context at a time, using exact corpus-wide counts:

1. A context is a candidate if it occurs a minimum number of times.
2. Its frequent next words get their own probabilities, smoothed towards its suffix's distribution.
   All other words back off to that suffix and share the remaining probability mass.
3. It is retained if its divergence from the suffix's distribution exceeds a complexity penalty, or
   if it is the suffix of a longer retained context.

Each token is predicted by the longest retained suffix of the words before it.

The tree is a Spark table of n-grams that grows with the corpus. An n-gram's key is its encoded
tokens joined by spaces. Common words are encoded as short codes; other words are stored as is.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log,
    log10,
    octet_length,
    replace,
    rint,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    ByteStringIndex,
    Words,
    to_binary_array,
    get_byte_buffers,
    hash_ends,
    hash_rows,
    encode_row_keys,
    get_parent_indices,
    find_run_offsets,
    sum_segments,
)
from tallyhouse.llm.bloom import BloomFilter
from tallyhouse.llm.frames import (
    HotKeys,
    blocks,
    column,
    map_texts,
    get_shuffle_partitions,
    text_or_empty,
)
from tallyhouse.llm.parcels import (
    pre_aggregate_counts,
    find_frequent_keys,
    join_and_sum,
)
from tallyhouse.llm.storage import load_arrays, save_arrays
from tallyhouse.session import configured
from tallyhouse.sources.files import staged, staging

# The end-of-text token is represented by the empty string.
END = b""
# A code is an uppercase letter (no token starts with one) plus two of the 94 visible ASCII characters.
_CODE_RADICES = (26, 94, 94)
# Maximum number of n-grams in each task's in-memory lookup. The rest are resolved by a join.
_HELD_GRAMS = 500_000
# Fraction of texts sampled to estimate that join's hot keys, which are also added to the lookup.
_SKEW_SAMPLE = 0.02
# Number of training tokens per bucket when counting n-grams.
_TOKENS_PER_BUCKET = 2_000_000
# Fixed-point unit for logarithms, so that sums across tasks are order-independent.
_LOG_UNIT = 2.0**-32
_SPARK_CONF = {
    # Every step materializes a table, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join, which avoids a sort, when all partitions of one side are this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Keys and probabilities rarely repeat, so dictionary encoding does not help.
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TreeGrowthParams:
    """Hyperparameters that control tree growth.

    A context, or a word following a context, is frequent if it occurs at least `min_count` times,
    regardless of corpus size. `prior_count` is the smoothing weight of the suffix's distribution. A
    context must gain `penalty` times log(tokens) nats for each probability that it adds.

    `min_share` does not affect scores: an n-gram whose count is below this fraction of all tokens
    is resolved by a join instead of being sent to the tasks, unless it is a hot key in the texts
    being scored.
    """

    max_depth: int = 3
    min_share: float = 2e-7
    min_count: int = 5
    prior_count: float = 10.0
    penalty: float = 0.5


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model: all unigrams and tree n-grams in `grams`, and the coded words in `alphabet`.

    `grams` has the columns `key`, `count` and `weight`, the amount each occurrence adds to a text's
    unigram score. N-grams with a count of at least `held_from` are sent to the tasks.
    """

    grams: DataFrame
    tokens: int
    kinds: int
    held_from: int
    alphabet: ByteStringIndex

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text: str = "text",
        growth: TreeGrowthParams = TreeGrowthParams(),
    ) -> "SuffixTreeModel":
        """Fit a model on the full texts of `docs`, including duplicates. Null texts count as empty.

        The n-grams are staged in the shared folder until the application ends; `save` persists them.
        """
        texts = docs.select(text_or_empty(text).alias("text"))
        spark = docs.sparkSession
        is_frequent = col("count") >= growth.min_count
        with configured(spark, _SPARK_CONF), staging(spark) as stage:
            with staging(spark) as stage_temp:
                vocabulary = stage_temp(_count_words(texts))
                n_tokens, vocab_size = vocabulary.agg(
                    zeroifnull(F.sum("count")), F.count("*")
                ).first()
                min_lookup_count = max(growth.min_count, growth.min_share * n_tokens)
                alphabet = _build_alphabet(vocabulary, min_lookup_count)

                def encode_keys(words: pa.StringArray) -> list[pa.Array]:
                    return [_encode_words(words.cast(pa.binary()), alphabet)]

                unigrams = stage(
                    map_texts(vocabulary, "key", encode_keys, "key binary")
                )

            unigram_prob = (col("count") + 1) / (n_tokens + vocab_size + 1)
            levels = [
                unigrams.where(is_frequent).withColumn("probability", unigram_prob)
            ]
            n_buckets = _buckets(spark, n_tokens, _TOKENS_PER_BUCKET)
            for length in range(2, growth.max_depth + 2):
                count_fn = partial(
                    _count_ngrams, alphabet, length, _build_bloom_filter(levels[-1])
                )
                with staging(spark) as stage_temp:
                    frequent = stage_temp(
                        find_frequent_keys(texts, count_fn, growth.min_count, n_buckets)
                    )
                    if frequent.isEmpty():
                        break
                    levels.append(
                        stage(_add_smoothed_probabilities(frequent, levels[-1], growth))
                    )

            ngrams = unigrams.withColumn("weight", lit(0).cast("long"))
            if levels[1:]:
                weights = _compute_ngram_weights(
                    reduce(DataFrame.unionByName, levels[1:]), n_tokens, growth, stage
                )
                tree = (
                    ngrams.where(is_frequent)
                    .unionByName(weights)
                    .groupBy("key", "count")
                )
                tree = tree.agg(F.sum("weight").alias("weight"))
                ngrams = tree.unionByName(ngrams.where(~is_frequent))
            ngrams = staged(ngrams)
        return cls(
            ngrams,
            n_tokens,
            vocab_size,
            _find_count_threshold(ngrams, min_lookup_count, _HELD_GRAMS),
            alphabet,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SuffixTreeModel":
        """Load a model written by `save`. Its n-grams are read lazily from `folder`."""
        arrays = load_arrays(spark, f"{folder}/tree", cls)
        alphabet = ByteStringIndex(
            to_binary_array(arrays["spellings"], arrays["offsets"])
        )
        return cls(
            spark.read.parquet(f"{folder}/grams"), *arrays["sizes"].tolist(), alphabet
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the n-grams and alphabet to a new folder, for scoring other corpora later."""
        word_bytes, offsets = get_byte_buffers(self.alphabet.keys)
        sizes = [self.tokens, self.kinds, self.held_from]
        arrays = {"sizes": sizes, "spellings": word_bytes, "offsets": offsets}
        self.grams.write.parquet(f"{folder}/grams")
        save_arrays(spark, f"{folder}/tree", type(self), arrays)

    def score(
        self, docs: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return `key`, `n_tokens`, `n_known`, `base_score` and `score` for each row of `docs`.

        `score` is the full text's log10 probability, and `base_score` is its unigram equivalent.
        `n_known` counts the tokens seen in training. Common n-grams are scored map-side. The rest
        are counted per text and resolved by a join, which gives identical scores.

        A null, empty or blank text has only the end-of-text token. A model fitted on no rows has
        an empty vocabulary and scores 0. Null keys, duplicate keys and duplicate rows are scored
        normally. Other columns are ignored.
        """
        texts = docs.select(column(key).alias("id"), text_or_empty(text).alias("text"))
        with configured(docs.sparkSession, _SPARK_CONF):
            scored = self._sums(texts)
        normaliser = col("n_tokens") * float(np.log10(self.tokens + self.kinds + 1))
        base_score = col("logs") * _LOG_UNIT - normaliser
        return scored.select(
            col("id").alias(key),
            "n_tokens",
            col("known").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("lift") * _LOG_UNIT).alias("score"),
        )

    def _sums(self, texts: DataFrame) -> DataFrame:
        """Return each text's `id`, `n_tokens` and n-gram sums `known`, `logs` and `lift`."""
        spark = texts.sparkSession
        key_str = col("key").cast("string")
        is_unigram = ~key_str.contains(" ")
        score_cols = {
            "known": is_unigram.cast("long"),
            "logs": when(
                is_unigram, _to_fixed_point(log10(col("count") + 1))
            ).otherwise(0),
            "lift": col("weight"),
        }
        ngrams = self.grams.withColumns(score_cols)
        in_lookup = col("count") >= self.held_from
        lookup = ngrams.where(in_lookup).select("key", *score_cols).toArrow()
        rare_ngrams = ngrams.where(~in_lookup).select("key", *score_cols)
        n_spaces = F.length("key") - octet_length(replace(key_str, lit(" ")))
        depth, n_rare = self.grams.agg(
            zeroifnull(F.max(n_spaces)), count_if(~in_lookup)
        ).first()
        make_scorer = partial(
            _Scorer,
            self.alphabet,
            _build_bloom_filter(self.grams.where(~is_unigram)),
            depth + 1,
        )

        sample = texts.sample(_SKEW_SAMPLE, seed=0).coalesce(
            spark.sparkContext.defaultParallelism
        )
        sample_counts = find_frequent_keys(
            sample, make_scorer(lookup).missing, 2, get_shuffle_partitions(texts)
        )
        hot_keys = HotKeys(
            sample_counts.withColumn("count", col("count") / _SKEW_SAMPLE), "key"
        ).keys
        if hot_keys:
            hot_ngrams = rare_ngrams.join(
                broadcast(spark.createDataFrame(hot_keys)), "key", "semi"
            ).toArrow()
            lookup = pa.concat_tables(
                [lookup, hot_keys.join(hot_ngrams, "key")], promote_options="default"
            )

        n_buckets = _buckets(spark, n_rare, _HELD_GRAMS)
        return join_and_sum(
            texts,
            make_scorer(lookup).score,
            ["n_tokens", *score_cols],
            rare_ngrams,
            n_buckets,
        )


class _Scorer:
    """Computes partial scores from an in-memory lookup of n-gram keys and score components."""

    def __init__(
        self,
        alphabet: ByteStringIndex,
        tree_filter: BloomFilter,
        max_length: int,
        lookup: pa.Table,
    ):
        self.alphabet = alphabet
        self.in_tree = tree_filter
        self.longest = max_length
        self.held = ByteStringIndex(lookup["key"].cast(pa.binary()).combine_chunks())
        score_cols = (values.fill_null(0).to_numpy() for values in lookup.columns[1:])
        self.parts = np.column_stack([np.append(values, 0) for values in score_cols])

    def score(self, texts: pa.StringArray) -> tuple[list[np.ndarray], pa.Table]:
        """Return per-text token counts and sums, and the lookup misses as (`key`, `text`, `times`)."""
        tokens = _TokenBatch(texts, self.alphabet)
        keys, key_ids, text_ids = tokens.grams(self.in_tree, self.longest)
        lookup_indices = self.held.find(keys)[key_ids]
        totals = np.zeros((len(texts), self.parts.shape[1]), np.int64)
        offsets = find_run_offsets(text_ids)
        np.add.at(
            totals,
            text_ids[offsets[:-1]],
            sum_segments(self.parts.take(lookup_indices, axis=0), offsets),
        )
        misses = np.flatnonzero(lookup_indices < 0)
        pairs, counts = np.unique(
            text_ids[misses] * len(keys) + key_ids[misses], return_counts=True
        )
        unmatched = {
            "key": keys.take(pairs % len(keys)),
            "text": pairs // len(keys),
            "times": counts,
        }
        return [np.diff(tokens.offsets), *totals.T], pa.table(unmatched)

    def missing(self, texts: pa.StringArray) -> pa.Table:
        """Return each `key` missing from the lookup, with a `count` of 1 per text containing it."""
        keys = self.score(texts)[1]["key"]
        return pa.table({"key": keys, "count": np.ones(len(keys), np.int64)})


class _TokenBatch:
    """The concatenated tokens of a batch of texts, as indices into the encoded vocabulary `names`.

    An n-gram is identified by the position of its last token. Positions wrap around, so the last
    text's end-of-text token precedes the first text.
    """

    def __init__(self, texts: pa.StringArray, alphabet: ByteStringIndex):
        words = Words.split(texts, lower=True)
        self.end = len(words.vocabulary)
        self.names = _encode_words(
            pa.concat_arrays([words.vocabulary, pa.array([END])]), alphabet
        )
        self.ids = np.insert(words.ids, words.offsets[1:], self.end)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.hashes_at = cache(partial(_positional_hash, hash_ends(self.names)))

    def columns(self, places: np.ndarray, length: int) -> list[np.ndarray]:
        """Return the token ids of the n-grams ending at `places`, one array per token in order."""
        return [
            self.ids.take(places - lag, mode="wrap") for lag in reversed(range(length))
        ]

    def keys(self, places: np.ndarray, length: int) -> pa.BinaryArray:
        """Return the keys of the n-grams ending at `places`."""
        encoded_tokens = map(self.names.take, self.columns(places, length))
        return pc.binary_join_element_wise(*encoded_tokens, b" ")

    def whole(self, places: np.ndarray, length: int) -> np.ndarray:
        """Filter `places` to positions whose n-gram does not cross a text boundary."""
        for lag in range(1, length - 1):
            places = places[self.ids.take(places - lag, mode="wrap") != self.end]
        return places

    def passing(
        self, places: np.ndarray, length: int, bloom: BloomFilter
    ) -> np.ndarray:
        """Filter `places` to positions whose n-gram passes the Bloom filter."""
        columns = enumerate(self.columns(places, length))
        hashes = sum(self.hashes_at(position).take(ids) for position, ids in columns)
        # Probe in chunks, since a probe uses many times the memory of its input hashes.
        chunks = np.array_split(hashes, len(hashes) // (1 << 13) + 1)
        return places[np.concatenate([bloom.probe(chunk) for chunk in chunks])]

    def distinct(
        self, places: np.ndarray, length: int
    ) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the distinct n-gram keys at `places` and each position's index into them."""
        key_ids, uniques = pd.factorize(encode_row_keys(self.columns(places, length)))
        unique_positions = np.empty(len(uniques), np.int64)
        unique_positions[key_ids] = places
        return self.keys(unique_positions, length), key_ids

    def extensions(self, length: int, halves: BloomFilter) -> np.ndarray:
        """Return the positions of candidate n-grams whose two (n-1)-grams both pass `halves`."""
        if length == 2:
            maybe_frequent = halves.probe(self.hashes_at(0)).take(self.ids)
        else:
            # One of any two adjacent (n-1)-grams is at an even position, so probe those first
            # and then only the odd positions next to a hit.
            maybe_frequent = np.zeros(len(self.ids), bool)
            maybe_frequent[
                self.passing(np.arange(0, len(self.ids), 2), length - 1, halves)
            ] = True
            odd_positions = (
                2
                * np.flatnonzero(
                    (np.roll(maybe_frequent, 1) | np.roll(maybe_frequent, -1))[1::2]
                )
                + 1
            )
            maybe_frequent[self.passing(odd_positions, length - 1, halves)] = True
        return self.whole(
            np.flatnonzero(maybe_frequent & np.roll(maybe_frequent, 1)), length
        )

    def grams(
        self, tree_filter: BloomFilter, max_length: int
    ) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
        """Return distinct unigram and candidate n-gram keys, and each occurrence's key and text index.

        The tree contains the suffix of each of its n-grams, so only n-grams that pass `tree_filter`
        are extended.
        """
        positions = [np.arange(len(self.ids))]
        keys = [self.names]
        key_ids = [self.ids]
        for length in range(2, max_length + 1):
            positions.append(
                self.passing(self.whole(positions[-1], length), length, tree_filter)
            )
            distinct_keys, inverse = self.distinct(positions[-1], length)
            key_ids.append(inverse + sum(map(len, keys)))
            keys.append(distinct_keys)
        text_ids = get_parent_indices(self.offsets)[np.concatenate(positions)]
        return pa.concat_arrays(keys), np.concatenate(key_ids), text_ids


def _build_alphabet(vocabulary: DataFrame, min_count: float) -> ByteStringIndex:
    """Index the words that get a short code, most frequent first so that keys compress well."""
    threshold = _find_count_threshold(vocabulary, min_count, np.prod(_CODE_RADICES) - 1)
    common_words = vocabulary.where(
        (col("count") >= threshold) & (col("key") != END)
    ).toArrow()
    ranked = common_words.sort_by([("count", "descending"), ("key", "ascending")])
    return ByteStringIndex(pa.array([END, *ranked["key"].to_pylist()], pa.binary()))


def _buckets(spark: SparkSession, size: int, room: int) -> int:
    """Return the bucket count for `size` items at `room` per bucket, with at least one per core."""
    return max(size // room + 1, spark.sparkContext.defaultParallelism)


def _encode_words(words: pa.BinaryArray, alphabet: ByteStringIndex) -> pa.BinaryArray:
    """Replace words in the alphabet with their codes, leaving other words unchanged."""
    indices = alphabet.find(words)
    digits = np.column_stack(np.unravel_index(np.maximum(indices, 0), _CODE_RADICES))
    codes = (digits + list(b"A!!")).astype(np.uint8).ravel()
    return pc.if_else(
        indices >= 0, to_binary_array(codes, 3 * np.arange(len(words) + 1)), words
    )


def _positional_hash(hashes: np.ndarray, places: np.ndarray | int) -> np.ndarray:
    """Combine token hashes with their positions in an n-gram. The results sum to its hash."""
    return hash_rows([hashes, np.asarray(places, np.uint64)]).view(np.int64)


def _build_bloom_filter(ngrams: DataFrame) -> BloomFilter:
    """Build a Bloom filter of `ngrams`. False positives add work but do not affect results."""

    def hash_keys(keys: pa.StringArray) -> list[np.ndarray]:
        tokens = Words.split(keys)
        positions = (
            np.arange(len(tokens.ids))
            - tokens.offsets[get_parent_indices(tokens.offsets)]
        )
        return [
            sum_segments(
                _positional_hash(hash_ends(tokens.vocabulary)[tokens.ids], positions),
                tokens.offsets,
            )
        ]

    hashes = map_texts(ngrams, "key", hash_keys, "hash long", keep=[])
    return BloomFilter.build(hashes, hashed=True, rows=ngrams.count())


def _find_count_threshold(ngrams: DataFrame, min_count: float, room: int) -> int:
    """Return a count threshold of at least `min_count` that selects at most `room` n-grams."""
    log_bin = floor(log(1.1, "count"))
    histogram = (
        ngrams.where(col("count") >= min_count)
        .groupBy(log_bin)
        .agg(F.max("count"), F.count("*"))
    )
    for _, max_count, bin_size in sorted(histogram.collect(), reverse=True):
        if (room := room - bin_size) < 0:
            return max_count + 1
    return int(np.ceil(min_count))


def _add_smoothed_probabilities(
    ngrams: DataFrame, lower_order: DataFrame, growth: TreeGrowthParams
) -> DataFrame:
    """Add `context`, its count `total`, the smoothed `probability` and the suffix's as `expected`.

    A context or suffix has at most one n-gram per word; adaptive execution splits skewed partitions.
    """
    key, key_len = col("key"), F.length("key")
    first_len, last_len = (
        octet_length(substring_index(key.cast("string"), " ", n)) for n in (1, -1)
    )
    context = substring(key, 1, key_len - last_len - 1)
    suffix = substring(key, first_len + 2, key_len)
    totals = lower_order.select(
        col("key").alias("context"), col("count").alias("total")
    )
    priors = lower_order.select(
        col("key").alias("suffix"), col("probability").alias("expected")
    )
    ngrams = ngrams.withColumn("suffix", suffix).join(priors, "suffix").drop("suffix")
    ngrams = ngrams.withColumn("context", context).join(totals, "context")
    return ngrams.withColumn(
        "probability", _smooth_towards_prior(col("count"), col("expected"), growth)
    )


def _smooth_towards_prior(
    count: Column, prior: Column, growth: TreeGrowthParams
) -> Column:
    """Return `count` as a fraction of the context's `total`, smoothed towards `prior`."""
    return (count + growth.prior_count * prior) / (col("total") + growth.prior_count)


def _log_probability_ratio() -> Column:
    """Return the log10 ratio of an n-gram's smoothed probability to that of its suffix."""
    return log10(col("probability") / col("expected"))


def _deterministic_sum(value: Column, unit: float) -> Column:
    """Compute an order-independent sum by accumulating whole and fractional units as integers."""
    whole_units = floor(value / unit)
    scale = 2.0**30
    fraction = rint((value / unit - whole_units) * scale).cast("long")
    return (F.sum(whole_units) + F.sum(fraction) / scale) * unit


def _contexts(ngrams: DataFrame, n_tokens: int, growth: TreeGrowthParams) -> DataFrame:
    """Aggregate smoothed n-grams by `context` into `total`, a `diverges` flag and `backoff`.

    `backoff` is the log probability ratio shared by all next words without their own n-gram.
    """
    contexts = ngrams.groupBy("context", "total").agg(
        F.count("*").alias("own"),
        F.sum("count").alias("seen"),
        _deterministic_sum(col("expected"), 2.0**-60).alias("expected"),
        _deterministic_sum(col("count") * _log_probability_ratio(), 2.0**-10).alias(
            "gain"
        ),
    )
    remaining_count = col("total") - col("seen")
    remaining_mass = greatest(1 - col("expected"), lit(float(np.finfo(float).eps)))
    backoff = log10(
        _smooth_towards_prior(remaining_count, remaining_mass, growth) / remaining_mass
    )
    # Kullback-Leibler divergence from the suffix's distribution, weighted by the context's count.
    gain = (col("gain") + remaining_count * backoff) * float(np.log(10))
    diverges = gain > col("own") * float(growth.penalty * np.log(n_tokens))
    return contexts.select(
        "context", "total", diverges.alias("diverges"), backoff.alias("backoff")
    )


def _compute_ngram_weights(
    ngrams: DataFrame,
    n_tokens: int,
    growth: TreeGrowthParams,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return `key`, `count` and `weight` for retained contexts and the n-grams that extend them.

    A context's weight is its backoff, since a next token always follows. An n-gram's weight
    replaces that backoff with its own log probability ratio. An n-gram that is also a retained
    context gets both rows.
    """
    contexts = stage(_contexts(ngrams, n_tokens, growth))
    context_str = col("context").cast("string")
    suffix_cols = (
        substring_index(context_str, " ", -length)
        for length in range(1, growth.max_depth)
    )
    suffixes = array_remove(array(context_str, *suffix_cols), context_str).cast(
        "array<binary>"
    )
    diverging = contexts.where("diverges")
    required_suffixes = diverging.select(explode(suffixes).alias("context")).distinct()
    ancestors = contexts.where(~col("diverges")).join(
        required_suffixes, "context", "semi"
    )
    retained = diverging.unionByName(stage(ancestors))
    backoff = _to_fixed_point(col("backoff"))
    extensions = ngrams.select(
        "key",
        "count",
        "context",
        _to_fixed_point(_log_probability_ratio()).alias("lift"),
    )
    extensions = extensions.join(retained.select("context", "backoff"), "context")
    extensions = extensions.select(
        "key", "count", (col("lift") - backoff).alias("weight")
    )
    return stage(extensions).union(retained.select("context", "total", backoff))


def _to_fixed_point(log_value: Column) -> Column:
    return rint(log_value / _LOG_UNIT).cast("long")


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each token's `key` and `count`. Tasks pre-aggregate, so their output is shuffled as is."""

    def count_block(block: pa.StringArray) -> pa.Table:
        words = Words.split(block, lower=True)
        counts = np.append(
            np.bincount(words.ids, minlength=len(words.vocabulary)), len(block)
        )
        keys = pa.concat_arrays([words.vocabulary, pa.array([END])])
        return pa.table({"key": keys, "count": counts})

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in pre_aggregate_counts(
            count_block(block["text"]) for block in blocks(batches, "text")
        ):
            yield from table.to_batches(max_chunksize=1 << 16)

    counts = texts.mapInArrow(count_partition, "key binary, count long")
    return counts.repartition("key").groupBy("key").agg(F.sum("count").alias("count"))


def _count_ngrams(
    alphabet: ByteStringIndex, length: int, halves: BloomFilter, texts: pa.StringArray
) -> pa.Table:
    """Return the `key` and `count` of each n-gram of `length` whose two (n-1)-grams pass `halves`."""
    tokens = _TokenBatch(texts, alphabet)
    keys, key_ids = tokens.distinct(tokens.extensions(length, halves), length)
    return pa.table({"key": keys, "count": np.bincount(key_ids)})
