"""Helpers for building small test corpora. All texts here are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.sources.literals import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two words",
    "12 34 !!",
    "It's  3.14,\tA.b; they'll \n\n y\xa0 z\N{EM SPACE} \x85 w  ",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} J\N{COMBINING CARON} ΟΔΟΣ İstanbul ǅ",
    "日本語のテキストには空白がない。" * 40,
    "👩‍👩‍👧 🙂🙂\x00\x1c\x7f",
    "a<|endoftext|>b <|endoftext|> <|startoftext|> c <|endof",
    "=" * 3000,
    " " * 700 + "end",
]

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = "key node root row size group rate copies score cell shard digest part start a.b".split()


def generate_text(
    rng: Random,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "tus", "é", "sho"),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame of `rows` in up to two partitions, with extra columns to expose name collisions in operators."""
    df = create_local_dataframe(spark, rows, schema).coalesce(2)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
