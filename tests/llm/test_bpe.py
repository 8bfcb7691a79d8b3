import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm.bpe import BytePairCodec, UnsupportedTokenizer
from tallyhouse.llm.queries import get_default_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    make_documents,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"'''   \n\tsdmtaA1!é漢😀²\u00a0\u2003\x1c\x85\u0301",
    "re",
    "ve",
    "ll",
    "the",
    "--",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=30)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(get_default_tokenizer_path())


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
@example(
    texts=[
        "it'",
        "s <|endof",
        "text|> ",
        "x",
        "a" * 63,
        "a" * 1001,
        "-" * 300,
        "\n" * 99,
    ]
)
@example(
    texts=["".join(random.Random(0).choices("aeinrst", k=3000)), "0123456789" * 40]
)
def test_token_ids_match_library_and_round_trip(codec, library_tokenizer, texts):
    ids, offsets = codec.ids_of(pa.array(texts))
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [list(token_ids) for token_ids in np.split(ids, offsets[1:-1])] == expected
    assert codec.texts_of(ids, offsets).to_pylist() == texts


def test_edge_case_texts_round_trip(spark, codec, library_tokenizer, long_text):
    texts = [*EDGE_CASE_TEXTS * 2, long_text]
    docs = with_conflicting_columns(make_documents(spark, texts))
    encoded = collect_sorted_by_key(
        codec.encode(docs).withColumn("again", codec.decode(col("token_ids")))
    )
    for text, row, round_trip in zip(
        texts, encoded, collect_sorted_by_key(codec.round_trip(docs)), strict=True
    ):
        assert (
            row.token_ids
            == library_tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert (
            row.token_ids
            == np.frombuffer(round_trip.tokens, "<u4", round_trip.n_tokens).tolist()
        )
        assert row.again == round_trip.decoded == (text or "") and row.text == text


def test_decoding_arbitrary_ids_matches_library(spark, codec, library_tokenizer):
    rng = random.Random(0)
    id_lists = [rng.choices([*range(90, 260), 50256, 60000], k=12) for _ in range(300)]
    df = spark.createDataFrame(
        enumerate([*id_lists, None, [None, -5]]), "n int, ids array<int>"
    )
    decoded = [
        row.text
        for row in collect_sorted_by_key(
            df.withColumn("text", codec.decode(col("ids"))), "n"
        )
    ]
    assert decoded == [
        *library_tokenizer.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
    ]


def test_load_rejects_unsupported_tokenizer():
    with pytest.raises(UnsupportedTokenizer):
        BytePairCodec.load(
            Path(get_default_tokenizer_path()).with_name("word_bpe_49k.json")
        )


def test_empty_input_returns_no_rows(spark, codec):
    assert codec.round_trip(make_documents(spark, [])).isEmpty()
