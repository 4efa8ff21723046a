"""Load ballot-box bulletins, publish the comparison of the two rounds, and query the results."""

import argparse
import inspect
import logging
import posixpath
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyframe.audits.files import (
    find_duplicate_files,
    audit_headers,
    find_ragged_lines,
)
from tallyframe.catalog import QUERIES, STREAM_JOBS
from tallyframe.operators.comparison import BY_STATE
from tallyframe.paths import qualify
from tallyframe.plans import compaction, labels, landing, publish, results
from tallyframe.session import build_session
from tallyframe.sinks.console import PREVIEW_ROWS, Preview, show_previews
from tallyframe.sinks.parquet import ERROR, WRITE_MODES, store_table, write_table
from tallyframe.sources.archives import (
    ARCHIVE_SUFFIX,
    DATA_SUFFIX,
    LANDING_FOLDER,
    Landing,
)
from tallyframe.sources.delimited import BulletinReader
from tallyframe.sources.dialect import BULLETIN_DIALECT, Dialect
from tallyframe.sources.files import read_whole_files
from tallyframe.sources.tables import stream_table, table_path
from tallyframe.streaming.facts import ArchiveIngest
from tallyframe.streaming.monitoring import ReportingProgress
from tallyframe.workspace import new_scratch_path

_ARGUMENTS = {
    "store": {"help": "bucket or folder that holds the landing folder"},
    "raw": {"help": "folder of delimited bulletin files"},
    "published": {"help": "folder of the published tables"},
    "target": {"help": "folder to write to"},
    "facts": {"help": "folder of a fact table that grows load by load"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name listed by `queries`",
    },
    "data": {"help": "folder of the Parquet input tables"},
    "job": {"choices": STREAM_JOBS, "help": "the result to keep current"},
    "inbox": {
        "help": "folder in which archives (archive-ingest) or else Parquet files arrive"
    },
    "--landing": {"default": LANDING_FOLDER, "help": "landing folder within the store"},
    "--suffix": {
        "default": ARCHIVE_SUFFIX,
        "help": "suffix of the objects, or * for any",
    },
    "--members": {
        "nargs": "+",
        "default": [DATA_SUFFIX],
        "help": "suffixes of members to copy",
    },
    "--separator": {
        "default": BULLETIN_DIALECT.separator,
        "help": "field separator of the files",
    },
    "--encoding": {
        "default": BULLETIN_DIALECT.encoding,
        "help": "character set of the files",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep complete tables instead of replacing them",
    },
    "--labelled": {
        "action": "store_true",
        "help": "use the folders and labels that readers know",
    },
    "--file-rows": {
        "type": int,
        "default": compaction.FILE_ROWS,
        "help": "most rows in a file",
    },
    "--vote-type": {
        "choices": ("int", "bigint"),
        "default": "int",
        "help": "type of vote sums",
    },
    "--table": {
        "choices": publish.TABLES,
        "default": "scorecard",
        "help": "table to export",
    },
    "--tables": {
        "nargs": "+",
        "default": results.REVIEWED_TABLES,
        "help": "tables to show",
    },
    "--mode": {
        "choices": WRITE_MODES,
        "default": ERROR,
        "help": "what to do if the target exists",
    },
    "--target": {"help": "folder to write the whole result to"},
    "--sections": {
        "help": "Parquet register of sections, which reporting-progress needs"
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, a batch per interval ('1 minute')",
    },
    "--batch-files": {"type": int, "help": "most files to take in one batch"},
    "--rows": {"type": int, "default": PREVIEW_ROWS, "help": "how many rows to print"},
}
_DIALECT = ("--separator", "--encoding")
_PUBLISHING = ("--resume", "--labelled", "--vote-type", *_DIALECT)

_Handler = Callable[[SparkSession, argparse.Namespace], None]
_COMMANDS: dict[str, tuple[_Handler, tuple[str, ...]]] = {}


def _command(name: str, *arguments: str) -> Callable[[_Handler], _Handler]:
    """Register a subcommand with the named `_ARGUMENTS`, using its docstring as help text."""

    def register(handler: _Handler) -> _Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _dialect(args: argparse.Namespace) -> Dialect:
    return Dialect(args.separator, args.encoding)


def _publishing_options(args: argparse.Namespace) -> dict:
    return {
        "overwrite": not args.resume,
        "dialect": _dialect(args),
        "contest": replace(BY_STATE, vote_type=args.vote_type),
        "labelled": args.labelled,
    }


def _print_preview(title: str, df: DataFrame, max_rows: int = PREVIEW_ROWS) -> None:
    show_previews([Preview(title, df, max_rows)])


@_command("list", "store", "--landing", "--suffix", "--rows")
def _list(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the archives waiting in the landing folder."""
    objects_df = Landing.from_folder(
        spark, args.store, args.landing, args.suffix
    ).listing()
    _print_preview(
        f"{objects_df.count()} objects", objects_df.orderBy("object_key"), args.rows
    )


@_command("expand", "store", "raw", "--landing", "--members", "--rows")
def _expand(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the delimited files from the landing archives into the raw folder."""
    archives = Landing.from_folder(spark, args.store, args.landing)
    extraction = landing.extract_archives(archives, args.raw, args.members)
    _print_preview(
        f"{extraction.files.count()} files written", extraction.files, args.rows
    )
    _print_preview(
        f"{extraction.damaged.count()} damaged archives", extraction.damaged, args.rows
    )
    _print_preview(
        f"{extraction.clashing.count()} clashing members",
        extraction.clashing,
        args.rows,
    )


@_command("publish", "raw", "published", *_PUBLISHING, "--rows")
def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the presidential facts and the eight result tables from the raw folder."""
    options = _publishing_options(args)
    scorecard_df = publish.publish_from_raw(spark, args.raw, args.published, **options)
    _print_preview("scorecard", scorecard_df, args.rows)


@_command("run", "store", "raw", "published", "--landing", *_PUBLISHING, "--rows")
def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full scheduled pipeline: expand, then publish."""
    archives = Landing.from_folder(spark, args.store, args.landing)
    options = _publishing_options(args)
    scorecard_df = publish.publish_from_landing(
        archives, args.raw, args.published, **options
    )
    _print_preview("scorecard", scorecard_df, args.rows)


@_command("dry-run", "store", "--landing", *_DIALECT, "--rows")
def _dry_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preview the scorecard for the landing archives without extracting or publishing them."""
    archives = Landing.from_folder(spark, args.store, args.landing)
    _print_preview("scorecard", results.dry_run(archives, _dialect(args)), args.rows)


@_command("explore", "raw", "target", *_DIALECT)
def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the facts for all offices to a new folder and preview their round comparison."""
    results.explore_all_offices(spark, args.raw, args.target, _dialect(args))


@_command("audit", "raw", *_DIALECT, "--rows")
def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show header mismatches, ragged lines and duplicate files in the raw folder."""
    files_df = read_whole_files(spark, args.raw)
    dialect = _dialect(args)
    has_header_mismatch = (
        "reordered OR array_size(missing_columns) + array_size(extra_columns) > 0"
    )
    findings = {
        "odd headers": audit_headers(files_df, dialect=dialect).filter(
            has_header_mismatch
        ),
        "ragged lines": find_ragged_lines(files_df, dialect),
        "redundant copies": find_duplicate_files(files_df).filter("redundant"),
    }
    show_previews([Preview(title, df, args.rows) for title, df in findings.items()])


@_command("load", "raw", "data", "--mode", *_DIALECT)
def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all rows from the raw folder into the ballot_rows table used by the queries."""
    ballots_df = BulletinReader(dialect=_dialect(args)).read_folder(spark, args.raw)
    path = table_path(args.data, "ballot_rows")
    print(write_table(ballots_df, path, args.mode), path)


@_command("append", "raw", "facts", *_DIALECT)
def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the facts for all offices in the raw folder to a fact table as a single load."""
    facts_df = publish.read_raw_facts(spark, args.raw, None, _dialect(args))
    compaction.FactTable(spark, args.facts).append(facts_df)


@_command("compact", "facts", "--file-rows", "--rows")
def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a fact table's loads into a few files per round and state."""
    table = compaction.compact_facts(spark, args.facts, args.file_rows)
    _print_preview("files", table.layout(), args.rows)


@_command("show", "published", "--tables", "--rows")
def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preview the published tables."""
    _print_preview(
        "tables", results.show_results(spark, args.published, args.tables, args.rows)
    )


@_command("export", "published", "target", "--table", "--mode", "--rows")
def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a published table with the column labels that downstream consumers expect."""
    published_df = results.open_result(spark, args.published, args.table)
    _print_preview(
        args.table,
        labels.export_labelled(published_df, args.target, args.mode),
        args.rows,
    )


@_command("query", "query", "data", "--target", "--mode", "--rows")
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result_df = QUERIES[args.query](spark, args.data)
    if args.target:
        result_df = store_table(result_df, args.target, args.mode)
    _print_preview(args.query, result_df, args.rows)


def _ingest_archives(job: ArchiveIngest, args: argparse.Namespace) -> None:
    def ingest_new_archives(*_) -> None:
        archives = Landing.from_folder(
            job.spark, *posixpath.split(qualify(job.spark, args.inbox))
        )
        job.catch_up_with_folder(archives, args.batch_files)

    ingest_new_archives()
    if args.every:
        polling_writer = (
            job.spark.readStream.format("rate")
            .load()
            .writeStream.foreachBatch(ingest_new_archives)
        )
        polling_writer = polling_writer.option(
            "checkpointLocation", new_scratch_path(job.spark, "clock")
        )
        polling_writer.trigger(processingTime=args.every).start().awaitTermination()


@_command(
    "stream",
    "job",
    "inbox",
    "target",
    "--sections",
    "--every",
    "--batch-files",
    "--rows",
)
def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on new files in its input folder, resuming from the last run."""
    job_class = STREAM_JOBS[args.job]
    if (job_class is ReportingProgress) != bool(args.sections):
        raise ValueError(
            "--sections goes with reporting-progress, and with no other job"
        )
    lookup_tables = [spark.read.parquet(args.sections)] if args.sections else []
    job = job_class(spark, args.target, *lookup_tables)
    if job_class is ArchiveIngest:
        _ingest_archives(job, args)
    else:
        stream_df = stream_table(spark, args.inbox, job.input_table, args.batch_files)
        if args.every:
            job.start(stream_df, processingTime=args.every).awaitTermination()
        else:
            job.catch_up(stream_df)
    _print_preview(args.job, job.read(), args.rows)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:34} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyframe").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyframe {args.command}"
    )
    try:
        args.handler(spark, args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"tallyframe: {error}", file=sys.stderr)
        return 1
    return 0
