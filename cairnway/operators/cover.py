"""Greedy maximum coverage: select the sites that together cover the most demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnway.functions.coordinates import Position
from cairnway.operators.radius import radius_join
from cairnway.session import checkpoint, create_local_df


def greedy_cover(
    demand: DataFrame,
    sites: DataFrame,
    weight_col: str,
    site_id: str,
    demand_position: Position,
    site_position: Position,
    radius_m: float,
    max_sites: int,
) -> DataFrame:
    """Select up to ``max_sites`` sites, each time the one that covers the most uncovered weight.

    Ties go to the smaller ``site_id``, and selection stops when no site adds coverage. Returns
    ``pick_no`` (from 1), ``site_id``, the marginal gain ``added`` and the running total ``covered``.

    Demand is scanned once and aggregated into areas covered by the same set of sites. The number of
    areas and of sites per area depends only on the sites, so each iteration is a small job.
    """
    locations = (
        demand.groupBy(*demand_position)
        .agg(F.sum(weight_col).alias("_weight"))
        .filter("_weight > 0")
    )
    candidates = sites.groupBy(*site_position).agg(F.min(site_id).alias(site_id))
    uncovered = checkpoint(
        radius_join(locations, candidates, demand_position, site_position, radius_m)
        .groupBy(*demand_position, "_weight")
        .agg(F.sort_array(F.collect_list(site_id)).alias("reached_by"))
        .groupBy("reached_by")
        .agg(F.sum("_weight").alias("weight"))
    )

    selected, covered_weight = [], 0
    for pick_no in range(1, max_sites + 1):
        best = (
            uncovered.select(F.explode("reached_by").alias("site"), "weight")
            .groupBy("site")
            .agg(F.sum("weight").alias("added"))
            .orderBy(F.desc("added"), "site")
            .first()
        )
        if best is None:
            break
        covered_weight += best.added
        selected.append((pick_no, best.site, best.added, covered_weight))
        uncovered = uncovered.filter(~F.array_contains("reached_by", best.site))

    weight_type = uncovered.schema["weight"].dataType
    schema = StructType().add("pick_no", "integer").add(sites.schema[site_id])
    schema = schema.add("added", weight_type).add("covered", weight_type)
    return create_local_df(sites.sparkSession, selected, schema)
