"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from spokeflow.named_queries import Query, sql_definition
from tests.comparison import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "word",
    "ends with spaces  ",
    "  Tabs\tand\r\nline ends \n \n again",
    "Ünïcödé ÉTÉ été \u00a0 wide\u3000space \u2003x ▁marked",
    "日本語のテキスト、空白なし。🙂🧿\x00 nul",
    "it's <|endoftext|> <s> </s> <unk> <0x41> they'll 12345.67",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame, coalesced to two partitions to keep the tests fast."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. In practice, sequences from different seeds share no word 5-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioulmnrstéü", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def replace_random_words(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with new words at `num_edits` random positions."""
    edit_indices = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"edit{seed}x{index}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def generate_random_strings(
    seed: int, parts: Sequence[str], count: int, longest: int = 30
) -> list[str]:
    """Generate `count` strings, each concatenating up to `longest` randomly chosen parts."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, longest))) for _ in range(count)
    ]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(spark: SparkSession, query: Query, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    assert_same_rows(
        query(spark, data_dir).toArrow(),
        connection.sql(sql_definition(query)).to_arrow_table(),
    )
