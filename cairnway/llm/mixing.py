"""Mix sources by temperature sampling, using token budgets and block permutations. No Python UDFs.

Each source's documents are hash-partitioned into blocks. Each *epoch* (one pass over the source)
reads the blocks in a new pseudo-random order, and the final epoch stops at the source's token
budget. The cutoff is found from running totals over a narrow projection, first across blocks and
then within the boundary block. A source of n documents has about sqrt(n) blocks, so groups stay
small even for very large sources. Each document is then selected by its own hash, so text is never
shuffled or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.values import column_named
from cairnway.llm.temperature import MixingTarget, Mixture, solve_mixture
from cairnway.llm.texts import WORD_PATTERN, whole_text
from cairnway.operators.joins import balanced_join
from cairnway.session import checkpoint


class SourceMixer:
    """Plans and samples a weighted mixture of the sources in a document table.

    A document's token count is its word count plus one end token, unless ``tokens`` overrides it.
    Counts that are null or below 1 are treated as 1. Null is a valid source, and null text is
    treated as empty. Rows with the same id and text are kept or dropped together; ids may be null.
    Empty input returns no rows. The result depends on ``seed``, but not on partitioning or row
    order.
    """

    def __init__(
        self,
        target: MixingTarget = MixingTarget(),
        seed: int = 0,
        tokens: Column | None = None,
        source_column: str = "source",
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        text = whole_text(text_column)
        tokens = (
            F.regexp_count(text, F.lit(WORD_PATTERN)) + 1 if tokens is None else tokens
        )
        self._target, self._seed = target, F.lit(seed)
        self._tokens = F.greatest(tokens.cast("long"), F.lit(1)).alias("n_tokens")
        # Wrap the source in a struct to make the join key null-safe.
        self._origin = F.struct(column_named(source_column).alias("source")).alias(
            "origin"
        )
        self._ticket = F.xxhash64(self._seed, column_named(id_column), text).alias(
            "ticket"
        )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per ``source``.

        Each row has ``n_documents``, ``n_tokens``, ``exponent``, ``weight``, the token ``budget``
        and ``n_blocks``. Together, ``full_epochs`` and ``cut`` (the cutoff in the final, partial
        epoch) meet the budget to within half a document.
        """
        doc_sizes = checkpoint(docs.select(self._origin, self._ticket, self._tokens))
        sources = self._budgets(doc_sizes)
        doc_blocks = balanced_join(
            doc_sizes, sources.select("origin", "n_blocks", "full_epochs"), "origin"
        )
        doc_blocks = doc_blocks.withColumn("turn", self._turn(F.col("full_epochs")))

        remainders = sources.select(
            "origin", (F.col("budget") % F.col("n_tokens")).alias("left")
        )
        blocks = _running_totals(doc_blocks, "turn").join(remainders, "origin")
        boundaries = blocks.filter("before <= left AND left < before + n_tokens")
        last_blocks = checkpoint(
            boundaries.selectExpr("origin", "turn", "left - before AS left")
        )

        boundary_docs = balanced_join(
            doc_blocks, last_blocks.drop("left"), ["origin", "turn"], "semi"
        )
        selected_hash = F.when(
            F.expr("2 * before + n_tokens <= 2 * left"), F.col("ticket")
        )
        cutoffs = (
            _running_totals(boundary_docs, "ticket")
            .join(last_blocks, "origin")
            .groupBy("origin")
            .agg(F.max(F.struct("turn", selected_hash.alias("ticket"))).alias("cut"))
        )
        plan = sources.join(cutoffs, "origin")
        return checkpoint(plan.select("origin.source", "*").drop("origin"))

    def mix(self, docs: DataFrame, plan: DataFrame | None = None) -> DataFrame:
        """Return each document, with all its columns, once per epoch in which it is sampled.

        Adds or replaces three columns: ``mix_epoch`` (zero-based), ``mix_block`` (the block within
        the source) and ``mix_order`` (from 0 to 1). Sorting by ``mix_order`` keeps blocks
        contiguous and spreads each source evenly over the whole run.
        """
        total_epochs = _epoch_progress(F.col("full_epochs"), F.col("cut.turn"))
        mix_cols = {
            "mix_epoch": F.col("epoch"),
            "mix_block": _block(),
            "mix_order": _epoch_progress(F.col("epoch"), F.col("turn")) / total_epochs,
        }
        input_cols = {
            name: F.col("row")[name]
            for name in docs.columns
            if name.lower() not in mix_cols
        }
        columns = (value.alias(name) for name, value in (input_cols | mix_cols).items())
        return self._drawn(docs, plan).select(*columns)

    def resample(self, docs: DataFrame, plan: DataFrame | None = None) -> DataFrame:
        """Return the rows of :meth:`mix` with only the input columns, when order is not needed."""
        return self._drawn(docs, plan).select("row.*")

    def _drawn(self, docs: DataFrame, plan: DataFrame | None) -> DataFrame:
        plan = self.plan(docs) if plan is None else plan
        plan = plan.select(
            F.struct("source").alias("origin"), "n_blocks", "full_epochs", "cut"
        )
        keyed_docs = docs.select(F.struct("*").alias("row"), self._origin, self._ticket)
        return (
            balanced_join(keyed_docs, plan, "origin")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), "full_epochs")))
            .withColumn("turn", self._turn(F.col("epoch")))
            .filter("epoch < full_epochs OR struct(turn, ticket) <= cut")
        )

    def _budgets(self, doc_sizes: DataFrame) -> DataFrame:
        aggregates = F.count("*").alias("n_documents"), F.sum("n_tokens").alias(
            "n_tokens"
        )
        sources = checkpoint(doc_sizes.groupBy("origin").agg(*aggregates))
        n_tokens = sources.agg(F.sum("n_tokens")).first()[0] or 0
        mixture = (
            solve_mixture(sources, self._target)
            if n_tokens
            else Mixture(1.0, 1.0, 1.0, 1.0)
        )
        weight = F.pow("n_tokens", mixture.exponent) / mixture.normaliser
        budget = F.round(weight * (n_tokens * self._target.budget)).cast("long")
        return sources.withColumns(
            {
                "exponent": F.lit(mixture.exponent),
                "weight": weight,
                "budget": budget,
                "n_blocks": F.ceil(F.sqrt("n_documents")),
            }
        ).withColumn("full_epochs", F.expr("budget div n_tokens"))

    def _turn(self, epoch: Column) -> Column:
        """Return the sort key of a document's block in the permutation for ``epoch``."""
        return F.xxhash64(self._seed, "origin", epoch, _block())


def _block() -> Column:
    return F.pmod("ticket", "n_blocks")


def _epoch_progress(epoch: Column, sort_key: Column) -> Column:
    """Estimate the fractional epochs completed at a block's ``sort_key``, a signed 64-bit hash."""
    return epoch + 0.5 + sort_key / 2.0**64


def _running_totals(df: DataFrame, order_column: str) -> DataFrame:
    """Sum ``n_tokens`` by source and ``order_column``; ``before`` is the exclusive running sum."""
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("origin").orderBy(order_column)
    )
    totals = df.groupBy("origin", order_column).agg(F.sum("n_tokens").alias("n_tokens"))
    return totals.withColumn("before", running_total - F.col("n_tokens"))
