"""Per-shard counting and Gibbs sampling steps for :mod:`cairnway.llm.pitman_yor`.

In a word's state, ``opened`` counts tables in the restaurant where it is the context. ``served``
counts tables serving that word across context restaurants, which are its customers in the parent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cairnway.llm.archive import from_archive, to_archive
from cairnway.llm.batches import split_text_batches
from cairnway.llm.parcels import Inbox, pack_messages, build_messages, shard_for_keys
from cairnway.llm.seating import sample_table_counts
from cairnway.llm.word_pairs import (
    KEY_DTYPE,
    TEXT_BYTES_PER_BLOCK,
    TokenBlock,
    pair_keys,
)


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor hyperparameters for one level of the hierarchy."""

    discount: float
    concentration: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.concentration > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, the concentration above 0"
            )

    def new_table_weight(self, n_tables: np.ndarray | int) -> np.ndarray | float:
        """Return the unnormalised weight of opening a new table, i.e. backing off to the parent."""
        return self.concentration + self.discount * n_tables

    def draw_pull(
        self, n_tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the auxiliary variable that makes per-word seatings conditionally independent."""
        return rng.gamma(self.new_table_weight(n_tables) / self.discount, self.discount)


class ParentTotals(NamedTuple):
    """Total counts for the shared parent restaurant after one sweep."""

    n_words: int
    n_customers: int
    n_tables: int

    def weights(
        self, prior: Prior, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Return predictive word probabilities scaled by ``concentration + n_customers``."""
        base_weight = prior.new_table_weight(self.n_tables) / (self.n_words + 1)
        return customers - prior.discount * tables + base_weight


@dataclass(frozen=True)
class Franchise:
    """Shared configuration and per-shard training steps for the Chinese restaurant franchise."""

    context_prior: Prior
    parent_prior: Prior
    n_samples: int
    n_pair_shards: int
    n_word_shards: int
    seed: int

    def count_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count each distinct pair per text block and send the count to the pair's shard."""
        for batch in split_text_batches(batches, TEXT_BYTES_PER_BLOCK):
            yield self._pairs_of(TokenBlock.of(batch["text"]))

    def merge_pairs(self, received: pa.Table) -> pa.Table:
        """Aggregate a shard's pair counts, initialise table counts and emit per-word counts."""
        shard = received["recipient"][0].as_py()
        discount = self.context_prior.discount
        keys, word_keys, customers = _aggregate_pair_counts(
            *Inbox(received, KEY_DTYPE, KEY_DTYPE, np.int32).fields
        )
        is_singleton = customers == 1
        lexicon, (context, word) = _build_lexicon(word_keys)
        aggregations = (
            (context, is_singleton),
            (word, is_singleton),
            (word, customers),
        )
        sums = [
            _sum_by_group(groups, values, len(lexicon))
            for groups, values in aggregations
        ]
        count_messages = self._to_words(shard, lexicon, *sums)
        singletons = {
            "keys": keys[is_singleton],
            "weights": np.full(is_singleton.sum(), 1 - discount, np.float32),
        }

        lexicon, (context, word) = _build_lexicon(word_keys[:, ~is_singleton])
        state = {"lexicon": lexicon, "context": context, "word": word}
        state |= {
            "customers": customers[~is_singleton],
            "table_sum": np.zeros(len(word), np.int64),
        }
        initial_tables = np.sqrt(state["customers"]).astype(np.int64)
        return (
            self._pair_row(shard, state, initial_tables)
            .append_column("n_tokens", [[int(customers.sum())]])
            .append_column("n_singles", [[int(is_singleton.sum())]])
            .append_column("singles", [[to_archive(singletons)]])
            .append_column("counts", pack_messages(count_messages))
        )

    def merge_words(self, received: pa.Table) -> pa.Table:
        """Aggregate each word's count and the table counts of the singleton pairs containing it."""
        keys, *partial_counts = Inbox(
            received, KEY_DTYPE, np.int64, np.int64, np.int64
        ).fields
        keys, indices = np.unique(keys, return_inverse=True)
        context_tables, parent_customers, counts = (
            _sum_by_group(indices, values, len(keys)) for values in partial_counts
        )
        state = {
            "keys": keys,
            "count": counts,
            "opened": context_tables,
            "served": parent_customers,
        }
        state["samples"] = np.empty((0, 3, len(keys)), np.int64)
        shard = received["recipient"][0].as_py()
        return _build_shard_row(
            shard, len(keys), state, self._to_words(shard, keys[:0])
        )

    def seat_pairs(
        self, sweep: int, keep_sample: bool, row: pa.Table, received: pa.Table
    ) -> pa.Table:
        """Resample the table counts of a shard's pairs, conditioned on the draws for its words."""
        shard = row["shard"][0].as_py()
        state = from_archive(row["state"][0])
        context_aux, probabilities = Inbox(received, np.float32, np.float32).fields
        rates = (
            context_aux.astype(float)[state["context"]] * probabilities[state["word"]]
        )
        rng = np.random.default_rng([self.seed, sweep, 1, shard])
        tables = sample_table_counts(
            state["customers"], rates, self.context_prior.discount, rng
        )
        state["table_sum"] += keep_sample * tables
        return self._pair_row(shard, state, tables)

    def seat_parent(
        self, sweep: int, parent_totals: ParentTotals, row: pa.Table, received: pa.Table
    ) -> pa.Table:
        """Resample the parent's table counts for a shard's words and reply with new draws."""
        shard = row["shard"][0].as_py()
        state = from_archive(row["state"][0])
        inbox = Inbox(received, KEY_DTYPE, np.int64, np.int64)
        prior = self.parent_prior
        indices = state["keys"].searchsorted(inbox.fields[0])
        context_tables, parent_customers = (
            state[name] + _sum_by_group(indices, counts, len(state["keys"]))
            for name, counts in zip(("opened", "served"), inbox.fields[1:])
        )
        # The parent is a single restaurant, so all shards must draw the same auxiliary variable.
        parent_aux = prior.draw_pull(
            parent_totals.n_tables, np.random.default_rng([self.seed, sweep])
        )
        rng = np.random.default_rng([self.seed, sweep, 2, shard])
        rates = np.full(len(parent_customers), parent_aux / (parent_totals.n_words + 1))
        parent_tables = sample_table_counts(
            parent_customers, rates, prior.discount, rng
        )
        state["samples"] = np.r_[
            state["samples"], [[context_tables, parent_customers, parent_tables]]
        ][-self.n_samples :]

        sampled_weights = rng.gamma(
            parent_totals.weights(prior, parent_customers, parent_tables)
        )
        probabilities = sampled_weights / (
            prior.concentration + parent_totals.n_customers
        )
        context_aux = self.context_prior.draw_pull(context_tables, rng)
        draws = (
            values.astype(np.float32)[indices]
            for values in (context_aux, probabilities)
        )
        return _build_shard_row(shard, parent_tables.sum(), state, inbox.reply(*draws))

    def average_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Reduce non-singleton pairs to their keys and mean discounted counts."""
        for batch in batches:
            for shard, state in zip(
                batch["shard"].to_pylist(), map(from_archive, batch["state"])
            ):
                keys = pair_keys(
                    *(state["lexicon"][state[field]] for field in ("context", "word"))
                )
                discounts = (
                    self.context_prior.discount * state["table_sum"] / self.n_samples
                )
                weights = (state["customers"] - discounts).astype(np.float32)
                averaged_state = to_archive({"keys": keys, "weights": weights})
                yield pa.record_batch({"shard": [shard], "state": [averaged_state]})

    def _pairs_of(self, block: TokenBlock) -> pa.RecordBatch:
        context, word, counts = block.counted_pairs()
        shards = shard_for_keys(pair_keys(context, word), self.n_pair_shards)
        order = np.argsort(shards, kind="stable")
        return build_messages(
            shards[order], 0, context[order], word[order], np.int32(counts[order])
        )

    def _pair_row(self, shard: int, state: dict, tables: np.ndarray) -> pa.Table:
        lexicon = state["lexicon"]
        sums = [
            _sum_by_group(state[field], tables, len(lexicon))
            for field in ("context", "word")
        ]
        return _build_shard_row(
            shard, tables.sum(), state, self._to_words(shard, lexicon, *sums)
        )

    def _to_words(
        self, shard: int, keys: np.ndarray, *counts: np.ndarray
    ) -> pa.RecordBatch:
        return build_messages(
            shard_for_keys(keys, self.n_word_shards), shard, keys, *counts
        )


def _aggregate_pair_counts(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pair keys, their context and word keys, and their total counts."""
    keys, indices = np.unique(pair_keys(contexts, words), return_inverse=True)
    word_keys = np.empty((2, len(keys)), KEY_DTYPE)
    word_keys[0, indices], word_keys[1, indices] = contexts, words
    return keys, word_keys, _sum_by_group(indices, counts, len(keys))


def _build_lexicon(word_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lexicon, indices = np.unique(word_keys, return_inverse=True)
    return lexicon, indices.astype(np.int32).reshape(word_keys.shape)


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, values, n_groups).astype(np.int64)


def _build_shard_row(
    shard: int, n_tables: int, state: dict, messages: pa.RecordBatch
) -> pa.Table:
    columns = {
        "shard": [shard],
        "n_tables": [int(n_tables)],
        "state": [to_archive(state)],
    }
    return pa.table({**columns, "sent": pack_messages(messages)})
