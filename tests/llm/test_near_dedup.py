import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_dedup import NearDuplicateDetector
from tallyhouse.llm.shingles import ShingleSets
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    reference_connected_components,
    make_documents,
    replace_random_words,
    reference_near_duplicate_components,
    prose,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows


def make_numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes_and_overlaps_match_reference(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        prose(1),
        replace_random_words(prose(1), 5, 1),
        "one two",
    ]
    shingle_sets = ShingleSets(pa.array(texts), width)
    reference_sets = [shingle_set(t, width) for t in texts]
    left_indices, right_indices = np.divmod(np.arange(len(texts) ** 2), len(texts))
    assert list(shingle_sets.sizes) == list(map(len, reference_sets))
    assert list(shingle_sets.overlaps(left_indices, right_indices)) == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@pytest.mark.parametrize("size", [8, 80, 800])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    starts = (10 * size * n + shift for n in range(200) for shift in (0, size // 4))
    texts = pa.array([make_numbered_words(start, start + size) for start in starts])
    signatures = ShingleSets(texts, 1).signatures(192)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.6, abs=0.015)


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_all_pairs_reference(spark, early_salting, long_text, width):
    variants = [replace_random_words(prose(1, 200), n % 25, n) for n in range(150)]
    boilerplate = [f"{prose(2, 100)} {prose(100 + n, n % 40)}" for n in range(100)]
    chain = [make_numbered_words(4 * n, 4 * n + 100) for n in range(60)]
    # The first pair has a Jaccard similarity of exactly 0.8; the second falls just below it.
    spans = [(500, 580), (500, 600), (700, 779), (700, 799)]
    boundary_cases = [
        make_numbered_words(start, end + width - 1) for start, end in spans
    ]
    texts = [
        *variants,
        *boilerplate,
        *chain,
        *boundary_cases,
        *EDGE_CASE_TEXTS * 2,
        *[prose(3)] * 100,
    ]
    texts += [
        long_text,
        f"{long_text} end",
        prose(3).upper(),
        *map(prose, range(10, 30)),
    ]
    random.Random(width).shuffle(texts)

    result = collect_sorted_by_key(
        NearDuplicateDetector(width=width).groups(
            with_conflicting_columns(make_documents(spark, texts))
        )
    )
    assert [row.component_id for row in result] == reference_near_duplicate_components(
        texts, width
    )
    assert [row.n_shingles for row in result] == [
        len(shingle_set(text, width)) for text in texts
    ]
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)


def test_finds_duplicates_that_do_not_match_bucket_representative(spark):
    # With one band of one bin, most of these unrelated duplicate pairs share a single LSH bucket.
    texts = [
        f"{make_numbered_words(0, 70)} {make_numbered_words(100 * n, 100 * n + 30)}"
        for n in range(1, 30)
    ]
    texts += [text.upper() for text in texts]
    result = collect_sorted_by_key(
        NearDuplicateDetector(width=1, bands=1, band_bins=1).groups(
            make_documents(spark, texts)
        )
    )
    assert [row.component_id for row in result] == [*range(29)] * 2


def test_keeps_one_full_row_per_component(spark):
    text = prose(1, 200)
    expected = [
        (1, text, None, None),
        (5, None, "x", "s"),
        (6, "", "x", "s"),
        (None, "a", "x", "s"),
    ]
    duplicates = [
        (1, text, None, None),
        (2, replace_random_words(text, 1, 1), "x", "s"),
        (None, text, "x", "s"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(duplicates + expected, DOCUMENT_SCHEMA)
    )
    result = NearDuplicateDetector().drop(docs)
    assert result.columns == docs.columns
    assert rows(result, "doc_id", "text", "lang", "source") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().groups(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("task_edges", [0, 1000])
def test_connected_components_handles_paths_stars_and_loops(
    spark, early_salting, task_edges
):
    path = random.Random(0).sample(range(-10, 10), 20)
    edges = [
        *zip(path, path[1:]),
        *((99, n) for n in range(50, 70)),
        (70, 70),
        (81, 80),
        (80, 81),
    ]
    labels = reference_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_edges
    )
    assert sorted(result.collect()) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )
