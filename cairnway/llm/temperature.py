"""Solve for the temperature sampling exponent of a source mixture. All sums run in Spark."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A single job evaluates every midpoint these bisection steps could need, for any number of sources.
_BISECTIONS_PER_JOB = 6
_N_JOBS = 4
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixingTarget:
    """Constraints on a mixture. A source's weight is its token share raised to an exponent.

    The exponent is lowered from 1 (proportional weights) towards 0 (uniform weights) until the
    target entropy is reached or the repetition limit would be exceeded, whichever comes first.

    Attributes:
        entropy: Target entropy of the weights, as a fraction of the entropy of uniform weights.
        max_repeats: Maximum number of epochs over any source.
        budget: Number of tokens to sample, as a multiple of the total token count.
    """

    entropy: float = 1.0
    max_repeats: float = 4.0
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 <= self.budget <= self.max_repeats):
            raise ValueError(
                "entropy must be from 0 to 1, and budget from 0 to max_repeats"
            )


class Mixture(NamedTuple):
    """Weights ``n_tokens^exponent / normaliser``, with their entropy and maximum oversampling."""

    exponent: float
    normaliser: float
    entropy: float
    most_oversampled: float


def solve_mixture(sources: DataFrame, target: MixingTarget) -> Mixture:
    """Find the exponent by bisection, given one or more sources with positive ``n_tokens``."""

    def within_repeat_limit(mixture: Mixture) -> bool:
        return mixture.most_oversampled * target.budget <= target.max_repeats * (
            1 + _ROUNDING_TOLERANCE
        )

    def can_lower_exponent(mixture: Mixture) -> bool:
        return (
            mixture.entropy < target.entropy - _ROUNDING_TOLERANCE
            and within_repeat_limit(mixture)
        )

    interval = (0.0, 1.0)
    for _ in range(_N_JOBS):
        candidates = _evaluate_exponents(sources, *interval)
        if not can_lower_exponent(candidates[-1]):
            return candidates[-1]
        while len(candidates) > 2:
            mid = len(candidates) // 2
            candidates = (
                candidates[: mid + 1]
                if can_lower_exponent(candidates[mid])
                else candidates[mid:]
            )
        lower, upper = candidates
        interval = (lower.exponent, upper.exponent)
    return lower if within_repeat_limit(lower) else upper


def _evaluate_exponents(sources: DataFrame, low: float, high: float) -> list[Mixture]:
    n_steps = 2**_BISECTIONS_PER_JOB
    weight = F.pow("n_tokens", "exponent")
    total_weight = F.sum(weight)
    entropy = F.log(total_weight) - F.sum(weight * F.log(weight)) / total_weight
    mixtures = (
        sources.select(
            "n_tokens", F.explode(F.sequence(F.lit(0), F.lit(n_steps))).alias("step")
        )
        .withColumn("exponent", low + (high - low) / n_steps * F.col("step"))
        .groupBy("exponent")
        .agg(
            total_weight,
            F.coalesce(F.try_divide(entropy, F.log(F.count("*"))), F.lit(1.0)),
            F.max(weight / F.col("n_tokens")) * F.sum("n_tokens") / total_weight,
        )
    )
    return sorted(Mixture(*row) for row in mixtures.collect())
