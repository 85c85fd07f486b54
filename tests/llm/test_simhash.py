"""Tests for SimHash deduplication against reference fingerprints and brute-force distances."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from cairnway.llm import components, pivots
from cairnway.llm.components import connected_components
from cairnway.llm.simhash import drop_near_duplicates, simhash_components
from cairnway.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reference_connected_components,
    with_conflicting_columns,
    create_text_df,
)
from tests.support import assert_same_rows


def _reference_simhash(text: str | None, width: int) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    hashes = [
        xxh64(" ".join(words[i : i + width]), seed=42).intdigest() for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _reference_duplicate_groups(
    fingerprints: list[int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(range(len(fingerprints)), edges)


def _to_signed_int64(number: int) -> int:
    return number - (number >> 63 << 64)


def _generate_similar_fingerprints(n_fingerprints: int) -> list[int]:
    """Generate distinct fingerprints by flipping a few bits of previously generated ones."""
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < n_fingerprints:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return fingerprints


@pytest.mark.parametrize("width, max_distance", [(3, 2), (1, 5)])
def test_components_match_brute_force(spark, width, max_distance):
    variants = [f"{prose(seed % 3, 700)} {prose(seed, seed % 7)}" for seed in range(45)]
    texts = [*EDGE_CASE_TEXTS, *variants, *variants[:3], "far too long " * 23_000]
    fingerprints = [_reference_simhash(text, width) for text in texts]
    groups = _reference_duplicate_groups(fingerprints, max_distance)
    assert len(set(groups.values())) < len(set(fingerprints))

    docs = with_conflicting_columns(
        documents(spark, texts), "fingerprint component_id node cell"
    )
    expected = [
        (doc_id, _to_signed_int64(fingerprints[doc_id]), group)
        for doc_id, group in groups.items()
    ]
    assert_same_rows(simhash_components(docs, width, max_distance), expected)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (4, "a b c"),
        (4, "a b c"),
        (None, "a b c"),
        (None, "alone"),
        (7, "A B C"),
        (7, "x"),
    ]
    docs = with_conflicting_columns(create_text_df(spark, rows), "row")
    expected = [(4, 4), (4, 4), (None, 4), (None, None), (7, 4), (7, 7)]
    assert_same_rows(simhash_components(docs).drop("fingerprint"), expected)
    expected_docs = with_conflicting_columns(
        create_text_df(spark, [(4, "a b c"), (None, "alone"), (7, "x")]), "row"
    )
    assert_same_rows(drop_near_duplicates(docs), expected_docs)


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_id_does_not_merge_or_drop_components(spark):
    text = prose(0, 700)
    variants = (f"{text} {prose(seed, 3)}" for seed in range(100))
    near_duplicate = next(
        v
        for v in variants
        if (_reference_simhash(v, 3) ^ _reference_simhash(text, 3)).bit_count() == 1
    )
    docs = create_text_df(
        spark, [(7, near_duplicate), (7, "x"), (9, "x"), *[(4, text)] * 100]
    )
    assert_same_rows(drop_near_duplicates(docs), [(4, text), (7, "x")])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_candidate_pairs_match_pivot_lower_bound_filter(monkeypatch, max_distance):
    monkeypatch.setattr(pivots, "_PAIRS_AT_ONCE", 200)
    fingerprints = np.array(_generate_similar_fingerprints(400), np.uint64)
    tiles = np.arange(400) % 2
    distances = pivots.pivot_distances(
        fingerprints, pivots.pivot_families(max_distance).T.ravel()
    )
    lower_bounds = np.abs(distances[:, None] - distances).max(axis=2)
    assert (
        lower_bounds <= np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    ).all()

    batches = pivots.find_candidate_pairs(tiles, distances, max_distance)
    actual = sorted(
        sorted(pair) for left, right in batches for pair in zip(left, right)
    )
    expected = np.argwhere(
        np.triu((lower_bounds <= max_distance) & (tiles[:, None] == tiles), 1)
    )
    assert actual == expected.tolist()
    assert len(actual) < 1_000


@pytest.mark.usefixtures("as_if_large")
def test_tiling_skewed_cells_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(pivots, "ROWS_PER_LANE", 3)
    fingerprints = _generate_similar_fingerprints(400)
    nodes = create_local_df(
        spark,
        enumerate(map(_to_signed_int64, fingerprints)),
        "node long, fingerprint long",
    )
    edges = pivots.hamming_links(nodes, 2).collect()
    assert reference_connected_components(
        range(400), edges
    ) == _reference_duplicate_groups(fingerprints, 2)


def test_contracts_graph_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    nodes = random.Random(2).sample(range(-500, 500), 500)
    chain = zip(nodes[:250], nodes[1:250])
    star = ((nodes[250], leaf) for leaf in nodes[251:400])
    edges = [*chain, *star, *zip(nodes[400::2], nodes[401::2]), (nodes[0], nodes[0])]
    actual = connected_components(
        create_local_df(spark, edges, "node long, other long")
    )
    expected = reference_connected_components(nodes, edges).items()
    assert_same_rows(actual, [(node, root) for node, root in expected if node != root])
