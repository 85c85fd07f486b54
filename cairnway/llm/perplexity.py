"""Score documents with a fitted Pitman-Yor model, without broadcasting any part of it.

Each text block sends the model's shards one lookup request per distinct word and word pair,
regardless of frequency, then computes its documents' scores from the responses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.llm.archive import from_archive, to_archive
from cairnway.llm.batches import lengths_to_offsets, split_text_batches
from cairnway.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    build_messages,
    shard_for_keys,
    cogroup_with_messages,
)
from cairnway.llm.pitman_yor import PitmanYorModel
from cairnway.llm.restaurants import Franchise, ParentTotals
from cairnway.llm.stages import stored, working_table
from cairnway.llm.texts import select_id_and_text
from cairnway.llm.word_pairs import KEY_DTYPE, TEXT_BYTES_PER_BLOCK, TokenBlock
from cairnway.session import new_scratch_path

BASE_SMOOTHING = 0.1

_WEIGHT_DTYPE = np.dtype("<f4")
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    model: PitmanYorModel,
    n_passes: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute the log probability of each document's full text. Returns one row per input row:

    - ``doc_id``, ``n_tokens`` (including the end token) and ``n_known`` (tokens seen in training).
    - ``score``: the sum of log10 predictive token probabilities, each probability averaged over
      the Gibbs samples. The per-token ``perplexity`` is derived from it.
    - ``base_score``: the same sum under a unigram baseline with additive ``BASE_SMOOTHING``.

    Documents are split across up to ``n_passes`` sequential passes, which reduces peak shuffle
    storage without affecting results. Null or empty text is scored as a single end token. Null and
    duplicate ids are passed through, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_column, text_column)
    scorer = _Scorer(model.franchise, model.samples, model.n_tokens)
    n_passes = max(min(n_passes, model.franchise.n_pair_shards), 1)

    def score_bucket(bucket: int) -> DataFrame:
        bucket_df = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(n_passes)) == bucket
        )
        with working_table(spark) as store_blocks:
            blocks = store_blocks(
                bucket_df.mapInArrow(_blocks, "shard long, state binary")
            )
            return stored(
                _score_blocks(blocks, model, scorer), new_scratch_path(spark, "scores")
            )

    scores = reduce(DataFrame.union, map(score_bucket, range(n_passes)))
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _score_blocks(
    blocks: DataFrame, model: PitmanYorModel, scorer: _Scorer
) -> DataFrame:
    franchise = model.franchise
    word_responses, pair_responses = (
        cogroup_with_messages(
            shards,
            blocks.mapInArrow(request_fn, MESSAGE_SCHEMA),
            lookup_fn,
            MESSAGE_SCHEMA,
            n_shards,
        )
        for shards, n_shards, request_fn, lookup_fn in (
            (
                model.words,
                franchise.n_word_shards,
                scorer.ask_for_words,
                scorer.describe_words,
            ),
            (
                model.pairs,
                franchise.n_pair_shards,
                scorer.ask_for_pairs,
                _look_up_pair_weights,
            ),
        )
    )
    responses = word_responses.withColumn("of_pairs", F.lit(False))
    responses = responses.union(pair_responses.withColumn("of_pairs", F.lit(True)))
    return cogroup_with_messages(blocks, responses, scorer.sum_block, _SCORES_SCHEMA)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        split_text_batches(batches, TEXT_BYTES_PER_BLOCK), first_block_id
    ):
        ids = batch["doc_id"]
        id_arrays = {
            "doc_ids": np.array(ids.fill_null(0)),
            "is_null": np.array(ids.is_null()),
        }
        state = to_archive(TokenBlock.of(batch["text"])._asdict() | id_arrays)
        yield pa.record_batch({"shard": [block_id], "state": [state]})


def _load_shard_states(
    batches: Iterator[pa.RecordBatch], *field_names: str
) -> Iterator[tuple[int, dict]]:
    for batch in batches:
        for shard_id, state in zip(batch["shard"].to_pylist(), batch["state"]):
            yield shard_id, from_archive(state, *field_names)


def _places(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    indices = sorted_keys.searchsorted(keys)
    return np.where(
        np.pad(sorted_keys, (0, 1))[indices] == keys, indices, len(sorted_keys)
    )


def _look_up_pair_weights(rows: pa.Table, received: pa.Table) -> pa.Table:
    inbox = Inbox(received, KEY_DTYPE)
    weights = np.zeros(len(inbox.fields[0]), _WEIGHT_DTYPE)
    for state in map(from_archive, rows["state"]):
        weights += np.pad(state["weights"], (0, 1))[
            _places(state["keys"], *inbox.fields)
        ]
    return pa.table(inbox.reply(weights))


@dataclass(frozen=True)
class _Scorer:
    franchise: Franchise
    samples: tuple[ParentTotals, ...]
    n_tokens: int

    def ask_for_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block_id, state in _load_shard_states(batches, "lexicon"):
            keys = state["lexicon"]
            yield build_messages(
                shard_for_keys(keys, self.franchise.n_word_shards), block_id, keys
            )

    def ask_for_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block_id, state in _load_shard_states(batches, *TokenBlock._fields):
            keys, _ = np.unique(TokenBlock(**state).pair_keys(), return_counts=True)
            yield build_messages(
                shard_for_keys(keys, self.franchise.n_pair_shards), block_id, keys
            )

    def describe_words(self, rows: pa.Table, received: pa.Table) -> pa.Table:
        """Look up each word's count and its per-sample backoff weight and parent probability.

        An unknown-word entry with no customers or tables is appended after the shard's words.
        """
        keys = np.empty(0, KEY_DTYPE)
        counts = np.zeros(1, np.int64)
        seatings = np.zeros((len(self.samples), 3, 1), np.int64)
        for state in map(from_archive, rows["state"]):
            keys = state["keys"]
            counts = np.r_[state["count"], counts]
            seatings = np.concatenate([state["samples"], seatings], axis=2)
        sample_stats = []
        prior = self.franchise.parent_prior
        for totals, (context_tables, parent_customers, parent_tables) in zip(
            self.samples, seatings
        ):
            parent_weights = totals.weights(prior, parent_customers, parent_tables)
            sample_stats.append(
                self.franchise.context_prior.new_table_weight(context_tables)
            )
            sample_stats.append(
                parent_weights / (prior.concentration + totals.n_customers)
            )
        inbox = Inbox(received, KEY_DTYPE)
        indices = _places(keys, *inbox.fields)
        return pa.table(
            inbox.reply(
                counts[indices], *np.array(sample_stats, _WEIGHT_DTYPE).take(indices, 1)
            )
        )

    def sum_block(self, block_row: pa.Table, responses: pa.Table) -> pa.Table:
        state = from_archive(block_row["state"][0])
        doc_ids = pa.array(state.pop("doc_ids"), mask=state.pop("is_null"))
        block = TokenBlock(**state)
        is_pair = np.array(responses["of_pairs"])
        sample_dtypes = [_WEIGHT_DTYPE, _WEIGHT_DTYPE] * len(self.samples)
        counts, *sample_stats = Inbox(
            responses.filter(~is_pair), np.int64, *sample_dtypes
        ).fields
        [weights] = Inbox(responses.filter(is_pair), _WEIGHT_DTYPE).fields

        context, word = block.contexts(), block.tokens
        probabilities = weights[
            np.unique(block.pair_keys(), return_inverse=True)[1]
        ].astype(float)
        for backoff, parent_probs in zip(sample_stats[::2], sample_stats[1::2]):
            probabilities += (backoff.astype(float) / len(self.samples)).take(
                context
            ) * parent_probs.take(word)
        probabilities /= self.franchise.context_prior.concentration + counts[context]
        smoothed_total = self.n_tokens + BASE_SMOOTHING * (self.samples[0].n_words + 1)

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, lengths_to_offsets(block.per_text)[:-1])

        return pa.table(
            {
                "doc_id": doc_ids,
                "n_tokens": block.per_text,
                "n_known": sum_by_document(np.sign(counts)[word]),
                "base_score": sum_by_document(
                    np.log10((counts + BASE_SMOOTHING) / smoothed_total)[word]
                ),
                "score": sum_by_document(np.log10(probabilities)),
            }
        )
