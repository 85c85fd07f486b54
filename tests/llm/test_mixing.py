"""Tests for temperature-based source weights and document sampling."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairnway.llm.mixing import SourceMixer
from cairnway.llm.temperature import MixingTarget, solve_mixture
from cairnway.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, to_sorted_rows

COLUMNS = "doc_id long, source string, text string"
SOURCE_SIZES = np.array([9_000, 700, 250, 50])
SOURCES = ["web"] * 1_500 + ["books"] * 300 + [None] * 120 + ["law"] * 60
ROWS = [
    (doc_id, source, "word " * (doc_id % 19)) for doc_id, source in enumerate(SOURCES)
]


def _solve_mixing_weights(spark, sizes, **target_kwargs):
    sources = create_local_df(spark, [[int(size)] for size in sizes], "n_tokens long")
    exponent = solve_mixture(sources, MixingTarget(**target_kwargs)).exponent
    return exponent, sizes**exponent / (sizes**exponent).sum()


def test_exponent_meets_target_entropy(spark):
    _, weights = _solve_mixing_weights(
        spark, SOURCE_SIZES, entropy=0.8, max_repeats=1_000
    )
    assert 0.8 <= -(weights @ np.log(weights)) / np.log(4) < 0.8 + 1e-6


def test_max_repeats_takes_precedence_over_target_entropy(spark):
    _, weights = _solve_mixing_weights(
        spark, SOURCE_SIZES, entropy=0.8, max_repeats=4, budget=1.5
    )
    assert 4 - 1e-5 < (1.5 * SOURCE_SIZES.sum() * weights / SOURCE_SIZES).max() <= 4


def test_exponent_is_bounded_by_uniform_and_proportional_weights(spark):
    assert (
        _solve_mixing_weights(spark, SOURCE_SIZES, entropy=0.1)[0]
        == _solve_mixing_weights(spark, SOURCE_SIZES[:1])[0]
        == 1
    )
    assert _solve_mixing_weights(spark, SOURCE_SIZES, max_repeats=1_000)[
        0
    ] == pytest.approx(0, abs=1e-5)
    with pytest.raises(ValueError, match="budget"):
        MixingTarget(max_repeats=1, budget=2)


@pytest.mark.usefixtures("either_size")
def test_source_budgets_are_filled_with_whole_epochs_and_blocks(spark):
    docs = create_local_df(spark, ROWS, COLUMNS)
    mixer = SourceMixer(MixingTarget(0.95, 3.5, 1.0))
    plan = mixer.plan(docs)
    mixed = mixer.mix(docs, plan).collect()
    source_plans = plan.collect()
    assert sum(source.weight for source in source_plans) == pytest.approx(1)
    assert {source.source: source.full_epochs for source in source_plans}["law"] == 3
    for source in source_plans:
        source_rows = [row for row in mixed if row.source == source.source]
        assert (
            abs(sum(len(row.text.split()) + 1 for row in source_rows) - source.budget)
            <= 10
        )
        doc_counts = Counter(row.doc_id for row in source_rows)
        distinct_counts = {
            doc_counts[doc_id] for doc_id, name, _ in ROWS if name == source.source
        }
        assert distinct_counts <= {source.full_epochs, source.full_epochs + 1}
        schedule = sorted(
            {(row.mix_order, row.mix_epoch, row.mix_block) for row in source_rows}
        )
        assert len(schedule) == len({entry[1:] for entry in schedule})
        assert 0 <= schedule[0][0] and schedule[-1][0] <= 1
        block_orders = [
            [block for _, epoch, block in schedule if epoch == i] for i in (0, 1)
        ]
        assert block_orders[0] != block_orders[1]


def test_sampling_depends_on_seed_not_partitioning_and_avoids_shuffle(spark):
    docs = create_local_df(spark, ROWS, COLUMNS)
    target = MixingTarget(entropy=0, budget=0.5)
    mixed = SourceMixer(target).mix(docs)
    assert_same_rows(SourceMixer(target).mix(docs.repartition(5)), mixed)
    assert to_sorted_rows(
        SourceMixer(target, seed=1).mix(docs)[["doc_id"]]
    ) != to_sorted_rows(mixed[["doc_id"]])
    assert not re.search(r"Python|Arrow|Pandas|\) Exchange", physical_plan(mixed))


def test_proportional_mix_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        (None, None, None),
        *[(1, "a", "")] * 2,
        (2, "a", "long " * 200_000),
        (3, "", "x"),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, COLUMNS), "row origin ticket epoch cut mix_order"
    )
    mixed = SourceMixer(MixingTarget(entropy=0)).mix(docs)
    assert mixed.columns[-3:] == ["mix_epoch", "mix_block", "mix_order"]
    assert_same_rows(mixed.drop(*mixed.columns[-3:]), docs.drop("mix_order"))


def test_handles_custom_token_counts_zero_budget_and_empty_input(spark):
    docs = create_local_df(
        spark, [(7, "a", "x"), (None, "a", "y"), (-3, "a", "z")], COLUMNS
    )
    mixer = SourceMixer(MixingTarget(budget=0), tokens=F.col("doc_id"))
    plan = mixer.plan(docs)
    assert plan.first().n_tokens == 9 and mixer.mix(docs, plan).isEmpty()
    assert SourceMixer().mix(create_local_df(spark, [], COLUMNS)).isEmpty()
