"""Texts and comparisons that the corpus tests share. All texts are made up for the tests."""

import random
import re
import string
import zlib
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.llm.statements import load_sql_statement

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "nu", "pe", "sa", "ri", "ko", "ma"],
    "bb": ["sch", "ür", "zt", "öw", "chg", "bä", "df", "gy", "vß", "ehr"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One  TWO",
    "12345 !!!",
    "no\u00a0break\u2003wide\x1cunit\x85next",
    "É é İ ß 漢字 😀 \x00 nul",
    "\nline\n\nline\n line\nline\r\n \n \n",
    "a b c a b c a b",
    "x" * 5000,
]
# Names that collide with output or intermediate columns (ignoring case) or need quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "size",
    "count",
    "content",
    "label",
    "weight",
    "score",
    "Kept",
    "component",
    "target",
    "position",
    "tokens",
    "sequence",
    "lane",
    "own_0",
    "identity_0",
    "0",
    "a.b `c`",
)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split `text` into words on ASCII whitespace (reference implementation)."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def prose(seed: int, length: int = 80, language: str = "aa") -> str:
    """Generate `length` random words in a synthetic language."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(length)
    )
    return " ".join(map("".join, word_syllables))


def make_low_quality_text(seed: int) -> str:
    """Generate text corrupted with symbols, all caps or repeated words."""
    corrupt_word = [
        lambda w: f"{w}###",
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w} {w} {w}",
    ][seed % 3]
    return " ".join(map(corrupt_word, prose(seed).split()))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in `text` with unique tokens."""
    tokens = text.split()
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame from `texts`, using each text's index as its `doc_id`."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column to `docs` for each name in `CONFLICTING_COLUMNS`."""
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted_by_key(df: DataFrame, key: str = "doc_id") -> list:
    """Collect the rows of `df`, sorted by `key`."""
    return sorted(df.collect(), key=lambda row: row[key])


def run_sql(name: str, source_dir: str) -> pa.Table:
    """Run the packaged SQL statement `name` in DuckDB against the tables in `source_dir`."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        return connection.sql(load_sql_statement(name)).to_arrow_table()


def shingle_set(text: str | None, width: int) -> set[tuple]:
    """Return the set of word shingles in `text` (reference implementation)."""
    tokens = split_words(text, lower=True)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_connected_components(vertices, edges) -> dict[int, int]:
    """Map each vertex to the smallest vertex in its connected component."""
    labels = {vertex: vertex for vertex in vertices}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_near_duplicate_components(
    texts: list[str | None], width: int, threshold_pct: int = 80
) -> list[int]:
    """Return each text's near-duplicate component, using all-pairs Jaccard similarity."""
    shingle_sets = [shingle_set(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return list(reference_connected_components(range(len(texts)), edges).values())
