"""Subcommand registration and shared CLI options."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.trades import BarRules
from tickloom.plans.inputs import read_bar_rules
from tickloom.sources.catalog import Catalog, Versioned
from tickloom.sources.daily_tables import Period
from tickloom.sources.settings import read_settings
from tickloom.sources.tables import write_table

Option = tuple[str, dict[str, Any]]
Handler = Callable[[SparkSession, Namespace], None]


def option(name: str, description: str, **kwargs: Any) -> Option:
    """Define an ``argparse`` option. It is required unless it has a default or an action, such as a boolean flag."""
    if name.startswith("--"):
        kwargs["required"] = not kwargs.keys() & {"default", "action"}
    if kwargs.get("default") is not None:
        description += " (default: %(default)s)"
    return name, {"help": description, **kwargs}


class CommandRegistry:
    """Registry of a module's subcommands. Each handler's docstring is used as its help text."""

    def __init__(self) -> None:
        self._declared: list[tuple[Handler, tuple[Option, ...]]] = []

    def add(self, *options: Option) -> Callable[[Handler], Handler]:
        """Register the decorated function as a subcommand of the same name."""

        def decorator(handler: Handler) -> Handler:
            self._declared.append((handler, options))
            return handler

        return decorator

    def add_to(self, subparsers: Any) -> None:
        """Add a subparser for each registered subcommand."""
        for handler, options in self._declared:
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)


DATA = option("--data", "folder with the input tables")
STORE = option("--store", "root folder of the feature store")
TABLE = option(
    "--table",
    "bar table in the store, as NAME[:VERSION]",
    type=Versioned.parse,
    default="bars:1",
)
VIEW = option(
    "--view",
    "view to read through, as NAME[:VERSION]",
    type=Versioned.parse,
    default="bars_view:1",
)
PARENT_TABLE = option(
    "--table",
    "table to create the view on if it is missing",
    type=Versioned.parse,
    default=None,
)
PRODUCTS = option(
    "--products", "products to use instead of all", nargs="+", default=None
)
OUTPUT = option("--output", "folder to write to")
OPTIONAL_OUTPUT = option(
    "--output",
    "new Parquet folder to write to, instead of showing some rows",
    default=None,
)
FEATURES = option(
    "--features",
    "JSON or YAML file with the feature entries in order",
    type=Path,
    default=None,
)
BAR_SETTINGS = option(
    "--bar-settings",
    "JSON or YAML file to use instead of the bar_settings table",
    type=Path,
    default=None,
)


def read_rules(spark: SparkSession, options: Namespace) -> BarRules:
    """Load the bar rules specified by the ``DATA`` and ``BAR_SETTINGS`` options."""
    return read_bar_rules(
        spark,
        options.data,
        options.bar_settings and read_settings(options.bar_settings),
    )


def read_view(
    spark: SparkSession, options: Namespace, period: Period | None = None
) -> DataFrame:
    """Read bars from the view specified by the ``STORE``, ``VIEW`` and ``PARENT_TABLE`` options."""
    return Catalog(spark, options.store).view(options.view, options.table, period).rows


def deliver(df: DataFrame, output_path: str | None) -> None:
    """Write ``df`` to ``output_path``, or show its first rows if no path is given."""
    if output_path:
        write_table(df, output_path)
    else:
        df.show(truncate=False)
