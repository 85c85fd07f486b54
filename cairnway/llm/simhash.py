"""Near-duplicate detection with SimHash (Charikar, 2002), using pivot distance tables for search."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cairnway.functions.values import column_named
from cairnway.llm.batches import MEBIBYTE, split_text_batches
from cairnway.llm.components import propagate_component_min
from cairnway.llm.pivots import hamming_links
from cairnway.llm.texts import select_id_and_text, whole_text
from cairnway.operators.joins import balanced_join, salted_join
from cairnway.operators.ranking import top_n_per_group
from cairnway.session import checkpoint, checkpoint_with_count_bounds, ship_package

HASH_SEED = 42

_SHINGLES_PER_BATCH = 2**16 - 1


def simhash_fingerprints(
    docs: DataFrame,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and the 64-bit SimHash ``fingerprint`` of its full text.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles. Shingles are
    sequences of ``shingle_words`` words with A-Z lowercased, and are not deduplicated. A shorter
    text forms a single shingle. Null texts and texts without words have a fingerprint of zero.
    """
    return _with_fingerprint(
        select_id_and_text(docs, id_column, text_column), shingle_words
    )


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row, including duplicates: ``doc_id``, ``fingerprint`` and
    ``component_id``, the smallest id in the component. Texts without words share a component. Edges
    depend only on text, so rows with the same id can be in different components. A component whose
    ids are all null has a null ``component_id``. Other columns are ignored, and empty input returns
    no rows.
    """
    fingerprints = simhash_fingerprints(docs, shingle_words, id_column, text_column)
    components = _with_first_of_group(fingerprints, "doc_id", max_distance)
    return components.select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each SimHash component, preserving all columns.

    Null ids sort last. Ties on id are broken by a hash of the text, then of the whole row, so
    exactly one of several identical rows is kept. Empty input returns no rows.
    """
    doc_id = column_named(id_column)
    text = whole_text(text_column).alias("text")
    key = F.struct(doc_id.isNull(), doc_id.alias("id"), F.xxhash64(text)).alias("key")
    fingerprints = _with_fingerprint(docs.select(key, text), shingle_words)
    duplicate_keys, n_duplicate_keys, n_tied_keys = checkpoint_with_count_bounds(
        _with_first_of_group(fingerprints, "key", max_distance)
        .groupBy("key", F.expr("key = first").alias("is_first"))
        .count()
        .filter("count > 1 OR NOT is_first"),
        F.col("is_first"),
    )
    keyed_rows = docs.select(key, F.struct("*").alias("row"))
    deduplicated = balanced_join(
        keyed_rows, duplicate_keys.select("key"), "key", "anti", n_duplicate_keys
    )
    if n_tied_keys:
        tied_keys = duplicate_keys.filter("is_first").select("key")
        tied_rows = balanced_join(keyed_rows, tied_keys, "key", "semi", n_tied_keys)
        deduplicated = deduplicated.union(
            top_n_per_group(tied_rows, ["key"], [F.xxhash64(F.to_json("row"))])
        )
    return deduplicated.select("row.*")


def _with_first_of_group(
    fingerprints: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Add a ``first`` column holding the minimum of ``column`` in each row's component."""
    fingerprints = checkpoint(fingerprints)
    # Exact duplicates share a fingerprint, so they collapse to a single node before the search.
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min(column)).toDF("node", "first")
    )
    edges = hamming_links(nodes.selectExpr("node", "node AS fingerprint"), max_distance)
    component_mins = propagate_component_min(nodes, edges, "first").toDF(
        "fingerprint", "first"
    )
    return salted_join(fingerprints, component_mins, "fingerprint", "left")


def _with_fingerprint(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the non-null ``text`` column with its ``fingerprint``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    ship_package(df.sparkSession)
    schema = df.drop("text").schema.add("fingerprint", "long")
    return df.mapInArrow(partial(_compute_fingerprints, shingle_words), schema)


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 4 * MEBIBYTE):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        bits = np.array(
            [_majority_bits(text.lower().split(), shingle_words) for text in texts]
        )
        fingerprints = np.packbits(bits, bitorder="little").view("<i8")
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        hash_bytes = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes, bitorder="little")
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
    return 2 * bit_counts > len(hashes)
