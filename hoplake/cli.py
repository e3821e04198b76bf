"""Command-line interface to fetch pages, run the pipeline, maintain layers and run queries."""

import inspect
import logging
import tempfile
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import date, datetime

from hoplake import commands
from hoplake.jobs.lake import STEPS
from hoplake.jobs.quality import MAX_FAULT_PCT
from hoplake.queries import catalog, parameters
from hoplake.session import local_settings, start_session
from hoplake.sources.directory import Directory
from hoplake.sources.layers import Overwrite
from hoplake.sources.scratch import allow_local_scratch
from hoplake.sources.tables import FILES_PER_BATCH


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        _describe_queries(options.name)
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hoplake").setLevel(logging.INFO)
    allow_local_scratch(tempfile.gettempdir())
    settings = local_settings(options.local) if options.local else {}
    options.action(start_session(settings | dict(options.conf)), options)


def _describe_queries(query_name: str | None) -> None:
    if query_name is None:
        for name, query in catalog().items():
            print(f"{name:26}{_docstring_summary(query)}")
        return
    print(inspect.getdoc(catalog()[query_name]))
    for parameter in parameters(catalog()[query_name]):
        default = parameter.default
        text = ",".join(default) if isinstance(default, tuple) else default
        print(f"  --param {parameter.name}={text}")


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


_KEY_VALUE_ARG = {
    "type": _key_and_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_PATH_ARG = {"required": True, "metavar": "PATH"}
_OVERWRITE_ARG = {
    "choices": list(Overwrite),
    "help": "replace the whole layer, or only folders with rows",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hoplake", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--conf", **_KEY_VALUE_ARG, help="a Spark setting; may be repeated"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, add_options in {
        commands.fetch: _fetch_options,
        commands.run: _run_options,
        commands.load: _load_options,
        commands.gate: _gate_options,
        commands.merge: _merge_options,
        commands.backfill: _backfill_options,
        commands.history: _history_options,
        commands.star: _star_options,
        commands.expire: _expire_options,
        commands.erase: _erase_options,
        commands.compact: _compact_options,
        commands.stream: _stream_options,
        commands.query: _query_options,
    }.items():
        summary = _docstring_summary(handler)
        command = subparsers.add_parser(
            handler.__name__, help=summary, description=summary
        )
        command.set_defaults(action=handler)
        add_options(command)
    queries_parser = subparsers.add_parser(
        "queries", help="List the queries, or describe one."
    )
    queries_parser.add_argument("name", nargs="?", choices=catalog(), metavar="NAME")
    return parser


def _fetch_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add("url", help="the address of the paged listing")
    add("--data", **_PATH_ARG, help="the directory of fetch_runs and listing_pages")
    add(
        "--max-records",
        type=int,
        help="request only the pages that hold so many records",
    )
    add(
        "--connections",
        type=int,
        default=Directory.connections,
        help="requests at a time",
    )
    add(
        "--attempts",
        type=int,
        default=Directory.attempts,
        help="requests per page at most",
    )
    add(
        "--complete-run",
        type=int,
        metavar="RUN_ID",
        help="request only what that run lacks",
    )


def _run_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add("--data", **_PATH_ARG, help="the directory of fetch_runs and listing_pages")
    add("--lake", **_PATH_ARG, help="the folder that holds the four layers")
    for layer in commands.LAYERS:
        add(f"--{layer}", metavar="PATH", help=f"another place for the {layer} layer")
    add(
        "--run-date",
        **_DATE_ARG,
        help="clean the loads from this date on (default: today in UTC)",
    )
    add(
        "--runs-since",
        **_DATE_ARG,
        help="ingest only the runs started from this date on",
    )
    add("--max-records", type=int, help="keep only each run's first records")
    add("--overwrite", **_OVERWRITE_ARG, default=Overwrite.STATIC.value)
    add(
        "--progress",
        metavar="PATH",
        help="note finished steps here, and resume from them",
    )
    add("--steps", nargs="+", choices=STEPS, default=STEPS, help="run only these steps")
    add("--retries", type=int, default=1, help="further attempts for a step that fails")
    add(
        "--retry-delay",
        type=float,
        default=120,
        metavar="SECONDS",
        help="the wait before each",
    )


def _load_options(command: ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--pages", metavar="PATH", help="a folder of files page-NUMBER.json"
    )
    source.add_argument("--dump", metavar="PATH", help="a Parquet table of listings")
    add = command.add_argument
    add("--bronze", **_PATH_ARG, help="the raw layer")
    add(
        "--loaded-at",
        type=datetime.fromisoformat,
        help="the load's stamp (default: now)",
    )
    add("--overwrite", **_OVERWRITE_ARG, default=Overwrite.DYNAMIC.value)
    add(
        "--strict", action="store_true", help="load nothing if a page file is malformed"
    )


def _add_raw_load_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add("--bronze", **_PATH_ARG, help="the raw layer")
    add("--since", **_DATE_ARG, help="take only the loads from this date on")
    add(
        "--until", **_DATE_ARG, help="take only the loads up to and including this date"
    )


def _gate_options(command: ArgumentParser) -> None:
    _add_raw_load_options(command)
    add = command.add_argument
    add("--published", **_PATH_ARG, help="where the dates that pass go")
    add("--quarantine", **_PATH_ARG, help="where the dates that fail go")
    add(
        "--max-fault-pct",
        type=int,
        default=MAX_FAULT_PCT,
        help="the tolerable share of a fault",
    )


def _merge_options(command: ArgumentParser) -> None:
    _add_raw_load_options(command)
    command.add_argument("--silver", **_PATH_ARG, help="the cleaned layer")


def _backfill_options(command: ArgumentParser) -> None:
    command.add_argument("table", choices=commands.BACKFILLS)
    _add_raw_load_options(command)
    command.add_argument(
        "--output", **_PATH_ARG, help="the table; its other dates stay"
    )


def _history_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add("--bronze", **_PATH_ARG, help="the raw layer")
    add("--output", **_PATH_ARG, help="the table of versions")
    add(
        "--rebuild",
        action="store_true",
        help="start over, to forget rows that were removed",
    )


def _star_options(command: ArgumentParser) -> None:
    _add_raw_load_options(command)
    command.add_argument("--output", **_PATH_ARG, help="the folder of the four tables")


def _expire_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add("--bronze", **_PATH_ARG, help="the raw layer")
    add("--archive", **_PATH_ARG, help="where the last rows of vanished listings go")
    add(
        "--run-date",
        **_DATE_ARG,
        required=True,
        help="the date from which days are counted back",
    )
    add("--keep-days", type=int, required=True, help="how many days before it stay")


def _erase_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add(
        "--ids",
        **_PATH_ARG,
        help="a text file, or a folder of them, with one id per line",
    )
    add("--lake", **_PATH_ARG, help="the folder that holds the layers")
    add(
        "--run-date",
        **_DATE_ARG,
        required=True,
        help="the date of the counts to bring in line",
    )
    add(
        "--raw-copy",
        action="append",
        default=[],
        metavar="PATH",
        help="another layer of raw rows, such as an archive; may be repeated",
    )


def _compact_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add("layer", choices=commands.LAYERS)
    add("path")
    add("--rows-per-file", type=int, default=1_000_000)


def _stream_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add(
        "job",
        choices=commands.STREAMS,
        help="the first three read responses, the rest raw rows",
    )
    add("--input", **_PATH_ARG, help="the folder in which Parquet files arrive")
    add("--output", **_PATH_ARG, help="the table to keep current")
    add(
        "--checkpoint",
        **_PATH_ARG,
        help="where the stream notes its progress and state",
    )
    add(
        "--interval",
        help="such as '1 minute'; without it the stream stops when it has caught up",
    )
    add("--files-per-batch", type=int, default=FILES_PER_BATCH)


def _query_options(command: ArgumentParser) -> None:
    add = command.add_argument
    add("name", choices=catalog(), metavar="NAME", help="see the command 'queries'")
    add("--data", **_PATH_ARG, help="the directory of the input tables")
    add("--param", **_KEY_VALUE_ARG, help="a parameter of the query; may be repeated")
    add("--output", metavar="PATH", help="a new folder for the result, as Parquet")
    add("--rows", type=int, default=20, help="how many rows to show without --output")
