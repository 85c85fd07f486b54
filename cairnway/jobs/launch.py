"""Argument parsing, logging and Spark session setup shared by all entry points."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cairnway.session import build_session
from cairnway.sources.parquet import write_atomically

Command = Callable[[SparkSession, Namespace], DataFrame]


class CommandLineApp:
    """A CLI whose subcommands are functions that return a DataFrame to display."""

    def __init__(self, description: str):
        self._parser = ArgumentParser(description=description)
        self._commands = self._parser.add_subparsers(
            dest="name", metavar="command", required=True
        )

    def add(
        self, command: Command, *path_args: str, named_after: Callable | None = None
    ):
        """Register ``command`` with positional ``path_args``; return its parser to add options."""
        func = named_after or command
        summary = func.__doc__.partition("\n")[0].replace("``", "").replace("%", "%%")
        parser = self._commands.add_parser(
            func.__name__, help=summary, description=summary
        )
        parser.set_defaults(command=command)
        for name in path_args:
            parser.add_argument(
                name, help="a path or URI on any file system that Spark can use"
            )
        return parser

    def add_analysis(self, analysis: Callable[..., DataFrame]) -> None:
        """Register ``analysis(spark, data_dir)`` as a subcommand writing to ``<target>/result``.

        Analyses that accept a ``target`` write their intermediate tables to ``<target>/tables``.
        """
        accepts_target = "target" in inspect.signature(analysis).parameters

        def run_analysis(spark: SparkSession, options: Namespace) -> DataFrame:
            kwargs = {"target": f"{options.target}/tables"} if accepts_target else {}
            return write_atomically(
                analysis(spark, options.data_dir, **kwargs), f"{options.target}/result"
            )

        self.add(run_analysis, "data_dir", "target", named_after=analysis)

    def run(self, argv: Sequence[str] | None = None) -> None:
        """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
        options = self._parser.parse_args(argv)
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("cairnway").setLevel(logging.INFO)
        options.command(build_session(f"cairnway {options.name}"), options).show(
            truncate=60
        )
