"""Run an analysis on the converted tables and write the output to <target>/result."""

from __future__ import annotations

import inspect
from collections.abc import Sequence

from cairnway.jobs.launch import CommandLineApp
from cairnway.plans import (
    addresses,
    assignments,
    coverage,
    exports,
    geocoding,
    hotspots,
    journeys,
    positions,
    response,
    routine,
    siting,
    storage,
    trends,
    uploads,
    vehicles,
)

_MODULES = (
    routine,
    trends,
    positions,
    assignments,
    coverage,
    siting,
    response,
    geocoding,
    addresses,
    hotspots,
    journeys,
    vehicles,
    uploads,
    storage,
    exports,
)

ANALYSES: tuple[routine.AnalysisFn, ...] = tuple(
    function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the analysis selected on the command line."""
    app = CommandLineApp(__doc__)
    for analysis in ANALYSES:
        app.add_analysis(analysis)
    app.run(argv)


if __name__ == "__main__":
    main()
