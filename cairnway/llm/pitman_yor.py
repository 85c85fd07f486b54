"""Fit a hierarchical Pitman-Yor language model (Teh, 2006) to all tokens of a corpus.

In the Chinese restaurant franchise representation, each context word has a restaurant whose
customers are the words that follow it. These restaurants share one parent, which has a customer
for each of their tables and a uniform base distribution over the vocabulary plus one unknown word.

Words and word pairs are hash-partitioned separately, so the pairs of a frequent word or context
are spread across all shards. Each Gibbs sweep has two steps:

1. Word shards aggregate each word's table counts and resample the parent's seating. They then
   sample each word's parent probability and each restaurant's auxiliary variable, which scales
   its rate of new tables.
2. Pairs are conditionally independent given those draws, so pair shards resample each pair's
   seating separately.

A singleton pair (one seen only once) always has exactly one table and is excluded from the sweeps.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.llm.parcels import (
    MESSAGE_SCHEMA,
    MESSAGES_TYPE,
    apply_to_messages,
    cogroup_with_messages,
)
from cairnway.llm.restaurants import Franchise, ParentTotals, Prior
from cairnway.llm.stages import stored, working_table
from cairnway.llm.texts import whole_text
from cairnway.session import new_scratch_path, ship_package

TEXT_PER_PAIR_SHARD = 8 * 2**20
PAIR_SHARDS_PER_WORD_SHARD = 2

_SHARD_SCHEMA = f"shard long, n_tables long, state binary, sent {MESSAGES_TYPE}"
_COUNTED_SCHEMA = f"""
    {_SHARD_SCHEMA}, n_tokens long, n_singles long, singles binary, counts {MESSAGES_TYPE}"""


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model's Gibbs samples, in ``shard, state`` DataFrames that grow with the corpus.

    Attributes:
        franchise: The priors and sharding configuration.
        words: Each word's count and its per-sample table counts.
        pairs: Each pair's customer count minus the discount times its mean table count.
        samples: The parent restaurant's totals for each sample.
        n_tokens: The number of training tokens, including end tokens.
    """

    franchise: Franchise
    words: DataFrame
    pairs: DataFrame
    samples: tuple[ParentTotals, ...]
    n_tokens: int


def fit_pitman_yor(
    docs: DataFrame,
    burn_in: int = 3,
    n_samples: int = 3,
    context_prior: Prior = Prior(discount=0.8, concentration=10.0),
    parent_prior: Prior = Prior(discount=0.7, concentration=10.0),
    seed: int = 0,
    text_column: str = "text",
) -> PitmanYorModel:
    """Fit the model to all tokens, keeping the ``n_samples`` Gibbs sweeps after ``burn_in``.

    Each text is tokenized into words with A-Z lowercased, followed by an end token, so null or
    empty text yields only the end token. Duplicate rows are all counted, and other columns are
    ignored. Empty input produces a model that treats every token as unknown. The result does not
    depend on partitioning.
    """
    if burn_in < 0 or n_samples < 1:
        raise ValueError("burn_in must not be negative, and n_samples must be positive")
    spark = docs.sparkSession
    texts = docs.select(whole_text(text_column).alias("text"))
    ship_package(spark)
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    n_pair_shards = math.ceil(n_bytes / TEXT_PER_PAIR_SHARD)
    n_word_shards = math.ceil(n_pair_shards / PAIR_SHARDS_PER_WORD_SHARD)
    franchise = Franchise(
        context_prior, parent_prior, n_samples, n_pair_shards, n_word_shards, seed
    )

    with (
        working_table(spark) as store_counts,
        working_table(spark) as store_pairs,
        working_table(spark) as store_words,
    ):
        messages = texts.mapInArrow(franchise.count_pairs, MESSAGE_SCHEMA)
        pair_counts = store_counts(
            apply_to_messages(
                messages, franchise.merge_pairs, _COUNTED_SCHEMA, n_pair_shards
            )
        )
        messages = pair_counts.select(F.inline("counts"))
        words = store_words(
            apply_to_messages(
                messages, franchise.merge_words, _SHARD_SCHEMA, n_word_shards
            )
        )
        pairs, n_words = pair_counts, _total(words, "n_tables")
        totals = [ParentTotals(n_words, 0, n_words)]
        n_singletons = _total(pair_counts, "n_singles")

        for sweep in range(burn_in + n_samples + 1):
            if sweep:
                resample = partial(franchise.seat_pairs, sweep, sweep > burn_in)
                pairs = store_pairs(
                    _deliver_messages(words, pairs, resample, n_pair_shards)
                )
            parent_totals = totals[-1]._replace(
                n_customers=n_singletons + _total(pairs, "n_tables")
            )
            resample = partial(franchise.seat_parent, sweep, parent_totals)
            words = store_words(
                _deliver_messages(pairs, words, resample, n_word_shards)
            )
            totals.append(parent_totals._replace(n_tables=_total(words, "n_tables")))

        weights = pairs.select("shard", "state")
        weights = weights.mapInArrow(franchise.average_pairs, weights.schema)
        path = new_scratch_path(spark, "language-model")
        return PitmanYorModel(
            franchise,
            stored(words.select("shard", "state"), f"{path}/words"),
            stored(
                weights.union(pair_counts.select("shard", "singles")), f"{path}/pairs"
            ),
            tuple(totals[-n_samples:]),
            _total(pair_counts, "n_tokens"),
        )


def _deliver_messages(
    senders: DataFrame, recipients: DataFrame, handler: Callable, n_shards: int
) -> DataFrame:
    messages = senders.select(F.inline("sent"))
    return cogroup_with_messages(recipients, messages, handler, _SHARD_SCHEMA, n_shards)


def _total(shards: DataFrame, column: str) -> int:
    return shards.agg(F.sum(column)).first()[0] or 0
