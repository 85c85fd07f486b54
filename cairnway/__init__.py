"""CSV to Parquet conversion and geospatial analytics on Spark.

This module exports the general-purpose operators. Analyses of the dispatch tables are in
:mod:`cairnway.plans`, and streaming jobs are in :mod:`cairnway.streaming`.
"""

from cairnway.operators.centres import relocate_sites, spherical_centres
from cairnway.operators.clusters import density_clusters, linked_groups
from cairnway.operators.corridor import corridor_join
from cairnway.operators.cover import greedy_cover
from cairnway.operators.density import approximate_counts, busiest_places
from cairnway.operators.distance import (
    distance_join,
    distance_summary,
    geodesic_distance,
    great_circle_distance,
    valid_coordinates,
)
from cairnway.operators.earliest import earliest_join
from cairnway.operators.map_tiles import tile_counts
from cairnway.operators.matching import greedy_matches
from cairnway.operators.median import geometric_medians
from cairnway.operators.nearest import nearest_join, with_nearest
from cairnway.operators.radius import TimeWindow, radius_join
from cairnway.operators.site_index import ValidAt
from cairnway.operators.stays import stays
from cairnway.session import build_session
from cairnway.sources.compaction import compact_table
from cairnway.sources.convert import (
    Conversion,
    convert_datasets,
    convert_datasets_strict,
    csv_to_parquet,
)
from cairnway.sources.csv_files import csv_scan, csv_sink
from cairnway.sources.deliveries import MergedDeliveries
from cairnway.sources.errors import MalformedCsvError
from cairnway.sources.incremental import IncrementalConversion
from cairnway.sources.parquet import parquet_scan, parquet_sink, replace_partitions
from cairnway.sources.parsing import scan_as_text
from cairnway.sources.profiling import infer_types, profile_columns
from cairnway.sources.spatial import SpatialTable
from cairnway.sources.uploads import check_headers, gather_by_header
from cairnway.sources.versioned import VersionedTable

__all__ = [
    "Conversion",
    "IncrementalConversion",
    "MalformedCsvError",
    "MergedDeliveries",
    "SpatialTable",
    "TimeWindow",
    "ValidAt",
    "VersionedTable",
    "approximate_counts",
    "build_session",
    "busiest_places",
    "check_headers",
    "compact_table",
    "convert_datasets",
    "convert_datasets_strict",
    "corridor_join",
    "csv_scan",
    "csv_sink",
    "csv_to_parquet",
    "density_clusters",
    "distance_join",
    "distance_summary",
    "earliest_join",
    "gather_by_header",
    "geodesic_distance",
    "geometric_medians",
    "great_circle_distance",
    "greedy_cover",
    "greedy_matches",
    "infer_types",
    "linked_groups",
    "nearest_join",
    "parquet_scan",
    "parquet_sink",
    "profile_columns",
    "radius_join",
    "relocate_sites",
    "replace_partitions",
    "scan_as_text",
    "spherical_centres",
    "stays",
    "tile_counts",
    "valid_coordinates",
    "with_nearest",
]
