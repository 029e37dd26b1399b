"""Shared command-line arguments."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changewell.sources import catalog
from changewell.sources.store import Store
from changewell.streaming.runner import StreamSettings

FEED_HELP = "the captured feed: a table of captures, or in the format text one file per connection"
TOPIC_HELP = "the topic: a folder, or the format kafka"


def add_command(
    subparsers, name: str, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register ``handler`` as a subcommand, with its docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def add_store_args(parser: ArgumentParser, name: str, group_title: str) -> None:
    """Add ``--NAME``, ``--NAME-format`` and ``--NAME-option``, which together specify a dataset."""
    group = parser.add_argument_group(group_title)
    group.add_argument(
        f"--{name}",
        metavar="PATH",
        help="its location; required unless it is a connector's",
    )
    group.add_argument(
        f"--{name}-format", default="parquet", metavar="FORMAT", help="default: parquet"
    )
    group.add_argument(
        f"--{name}-option",
        type=key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option for Spark's reader or writer",
    )


def store_from_args(args: Namespace, name: str) -> Store:
    """Build a ``Store`` from the arguments added by :func:`add_store_args`."""
    arg_values = vars(args)
    store = Store(
        arg_values[name],
        arg_values[f"{name}_format"],
        dict(arg_values[f"{name}_option"]),
    )
    if store.holds_files and not store.path:
        raise SystemExit(f"--{name} is required for the format {store.format}")
    return store


def add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="the folder for saved progress",
    )
    parser.add_argument(
        "--interval",
        help='keep running, with a batch every so often, such as "30 seconds"',
    )
    parser.add_argument(
        "--accept-disorder",
        action="store_true",
        help="go on when a message comes after higher offsets were counted",
    )


def stream_settings_from_args(args: Namespace) -> StreamSettings:
    return StreamSettings(
        args.checkpoint, args.interval, accept_disorder=args.accept_disorder
    )


def add_namespace_args(
    parser: ArgumentParser,
    group_title: str = "the folder that holds the namespace's tables",
) -> None:
    parser.add_argument(
        "--namespace",
        default="wiki_changes",
        help="the database; default: wiki_changes",
    )
    add_store_args(parser, "tables", group_title)


def namespace_from_args(spark: SparkSession, args: Namespace) -> catalog.Namespace:
    return catalog.Namespace(spark, args.namespace, store_from_args(args, "tables"))


def add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save-to",
        metavar="PATH",
        help="write the whole result to a new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="otherwise print this many rows",
    )


def deliver(result: DataFrame, args: Namespace) -> None:
    """Write the result to Parquet or print it, according to the arguments added by :func:`add_output_args`."""
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(args.show, truncate=False)
