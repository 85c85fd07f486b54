"""Synthetic test data and reference implementations for the LLM operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.session import create_local_df

_SYLLABLES = "ka lo mi ne ru sa ti vo é ön".split()
WORDS = [
    a + b + c for a in ["", *_SYLLABLES] for b in ["", *_SYLLABLES] for c in _SYLLABLES
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two WORDS",
    "two words",
    "ÉCOLE école\u00a0no-break\u2003wide \x1c\x00 🚧",
    "it's 'll  \n\n  x \u00a0 y\u3000 z <|endoftext|>  <|endoftext|>a \n",
    "x" * 20_000,
]


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic sentences whose word frequencies follow Zipf's law."""
    rng = random.Random(seed)
    words = rng.choices(
        WORDS, [1 / rank for rank in range(3, len(WORDS) + 3)], k=n_words
    )
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return "".join(
        sentence.capitalize() + "." + rng.choice("   \n") for sentence in sentences
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts in up to three partitions, using each text's index as its ID."""
    return create_text_df(spark, enumerate(texts))


def create_text_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` pairs in up to three partitions."""
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's own names, plus one that needs quoting."""
    return df.withColumns(
        dict.fromkeys([*column_names.split(), "odd.name"], F.lit("clash"))
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    """Map each node to the lowest node ID in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted([components[src], components[dst]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
