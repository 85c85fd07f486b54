"""Split conversations into parts with a bounded number of turns, regardless of turn numbering.

Conversations that fit in one part are only counted. In longer ones, duplicate rows are collapsed
into a count, then range-partitioned and sorted, so that no task holds the whole conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnway.operators.joins import balanced_join
from cairnway.operators.sequence import RANGE_ID, partition_by_range, get_num_ranges
from cairnway.session import checkpoint, checkpoint_with_count_bounds

TURN_ORDER = ("turn", "role", "text")


def split_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part``, its conversation's ``n_parts``, and its ``copies`` in that part."""
    # Wrap the join key in a struct to make the joins null-safe.
    keyed_df = turns.select(F.struct("conv_id").alias("conversation"), *TURN_ORDER)
    sizes_df = keyed_df.groupBy("conversation").agg(
        F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    )
    long_df, n_long = checkpoint_with_count_bounds(sizes_df.filter("n_parts > 1"))
    parts_df = keyed_df.selectExpr("*", "0L AS part", "1L AS n_parts", "1 AS copies")
    if n_long:
        single_part_df = balanced_join(
            parts_df, long_df.drop("n_parts"), "conversation", "anti", n_long
        )
        multi_part_df = balanced_join(
            keyed_df, long_df, "conversation", "inner", n_long
        )
        parts_df = single_part_df.unionByName(
            _split_runs_into_parts(_with_turn_offsets(multi_part_df), turns_per_part)
        )
    return parts_df.select(
        "conversation.conv_id", "part", "n_parts", *TURN_ORDER, "copies"
    )


def _with_turn_offsets(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and its per-conversation running sum ``end``."""
    distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    range_window = Window.partitionBy(RANGE_ID, "conversation").orderBy(*TURN_ORDER)
    ranges_df = partition_by_range(distinct_df, "conversation", *TURN_ORDER)
    ranges_df = checkpoint(
        ranges_df.withColumn("end", F.sum("copies").over(range_window))
    )

    conversation_window = Window.partitionBy("conversation").orderBy(RANGE_ID)
    range_offset = F.sum(F.sum("copies")).over(conversation_window) - F.sum("copies")
    offsets_df = ranges_df.groupBy(RANGE_ID, "conversation").agg(
        range_offset.alias("before")
    )
    # Only the first conversation in a range can have started in an earlier range.
    carryover_df = offsets_df.filter("before > 0")
    joined_df = balanced_join(
        ranges_df, carryover_df, [RANGE_ID, "conversation"], "left", get_num_ranges(df)
    )
    return joined_df.withColumn("end", F.expr("end + coalesce(before, 0)"))


def _split_runs_into_parts(runs_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split each run of duplicate turns across the parts it overlaps."""
    start = F.col("end") - F.col("copies")
    end = F.col("end")
    part_ids = F.sequence(
        F.floor(start / turns_per_part), F.floor((end - 1) / turns_per_part)
    )
    part_start = F.col("part") * turns_per_part
    copies = F.least(end, part_start + turns_per_part) - F.greatest(start, part_start)
    return runs_df.withColumn("part", F.explode(part_ids)).select(
        "conversation",
        *TURN_ORDER,
        "part",
        "n_parts",
        copies.cast("int").alias("copies"),
    )
