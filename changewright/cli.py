"""Command-line interface with one subcommand per file job and one for warehouse queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from changewright.jobs import (
    archive,
    change_key,
    evolving,
    flatten,
    incremental,
    packs,
    screening,
)
from changewright.jobs.report import report_schema_and_preview
from changewright.layout import Mode
from changewright.operators.records import PREVIEW_ROWS
from changewright.queries.catalog import all_queries
from changewright.session import build_session
from changewright.sinks.files import FORMATS, write_table
from changewright.sources.landing import DirectoryLanding
from changewright.streaming import files as streams


def run_feeds(
    spark: SparkSession, settings: str, output: str, file_format: str = "csv"
) -> None:
    """Run the change-key job for every feed in a JSON settings file."""
    feeds = [
        change_key.FeedSettings(**feed)
        for feed in json.loads(Path(settings).read_text())
    ]
    change_key.multi_feed_job(spark, feeds, output, file_format)


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Run a query on the claims warehouse and write or preview the result."""
    result_df = all_queries()[name](spark, data_dir)
    if output is None:
        report_schema_and_preview(result_df, sys.stdout, PREVIEW_ROWS)
    else:
        write_table(result_df, output, file_format)


COMMANDS: dict[str, Callable] = {
    "flatten": flatten.flatten_job,
    "flatten-directories": flatten.flatten_directories_job,
    "change-key": change_key.change_key_job,
    "change-key-wide": change_key.wide_change_key_job,
    "change-key-validated": screening.validated_change_key_job,
    "change-key-incremental": incremental.incremental_change_key_job,
    "feeds": run_feeds,
    "merge-layouts": evolving.merge_layouts_job,
    "repair": screening.repair_job,
    "drop-resent": screening.drop_resent_job,
    "archive": archive.archive_files_job,
    "pack": packs.pack_files_job,
    "restore": packs.restore_files_job,
    "stream-flatten": streams.stream_flatten_job,
    "stream-change-key": streams.stream_change_key_job,
    "query": run_query,
}

# argparse settings by job parameter name. The job's signature determines which are required.
POSITIONALS = {
    "inputs": {
        "nargs": "+",
        "metavar": "DIRECTORY",
        "help": "directories of delivered files",
    },
    "settings": {
        "help": "JSON file: a list of {name, inputs, sidecar, key_count, mode}"
    },
    "name": {
        "metavar": "NAME",
        "choices": sorted(all_queries()),
        "help": "one of: %(choices)s",
    },
    "archive": {"help": "folder that the command pack wrote"},
    "paths": {
        "nargs": "+",
        "metavar": "PATH",
        "help": "files to restore, as its index names them",
    },
    "data_dir": {"help": "folder with the warehouse's Parquet tables"},
}
OPTIONS = {
    "output": {"help": "folder to write to"},
    "key_count": {"type": int, "help": "number of primary-key fields"},
    "width": {"type": int, "help": "number of fields in a record"},
    "sidecar": {"help": "file that names the fields"},
    "sidecar_name": {"help": "name of the sidecar in each directory"},
    "mode": {
        "choices": [mode.value for mode in Mode],
        "help": "how to slice and key a record",
    },
    "delimiter": {"help": "text between the flattened fields"},
    "null_marker": {"help": "text for a null field, which is otherwise skipped"},
    "escape": {
        "help": "character before a quote within quotes; by default another quote"
    },
    "legacy_form": {
        "action": "store_true",
        "help": "null and '' alike, file names escaped",
    },
    "key": {"nargs": "+", "help": "names of the primary-key columns"},
    "renames": {
        "type": json.loads,
        "help": "JSON object of other names and the columns they mean",
    },
    "files_per_commit": {"type": int, "help": "number of files to commit together"},
    "pack_bytes": {"type": int, "help": "size of a pack before compression"},
    "file_format": {"choices": FORMATS, "help": "format of the output"},
    "single_file": {"action": "store_true", "help": "write one file, through one task"},
    "keep_accepted_lines": {
        "action": "store_true",
        "help": "store accepted lines raw as well",
    },
    "run_no": {"type": int, "help": "number to tag this run's rows with"},
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
}
# Directory read flags, added to every job that takes `inputs`.
READ_OPTIONS = {
    "recursive": "read the files in subdirectories too",
    "escaped_names": "keep file names percent-escaped, as in a%%20b.csv",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="changewright",
        description="Prepare, replay and audit change-data-capture feeds.",
    )
    parser.add_argument(
        "--master", help="Spark master, if not the one that spark-submit sets"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            command,
            help=summary,
            description=summary,
            argument_default=argparse.SUPPRESS,
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in POSITIONALS:
                subparser.add_argument(name, **POSITIONALS[name])
            elif name in OPTIONS:
                flag = "--" + name.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(flag, required=required, **OPTIONS[name])
        if "inputs" in inspect.signature(job).parameters:
            for name, help_text in READ_OPTIONS.items():
                subparser.add_argument(
                    "--" + name.replace("_", "-"), action="store_true", help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = COMMANDS[args.pop("command")]
    if len(args.get("inputs", ())) == 1:
        # Schedulers often pass a whitespace-separated list as a single argument.
        (args["inputs"],) = args["inputs"]
    if "report" in inspect.signature(job).parameters:
        args["report"] = sys.stdout
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("changewright").setLevel(logging.INFO)

    spark = build_session(args.pop("master"))
    try:
        if read_options := {
            name: args.pop(name) for name in READ_OPTIONS if name in args
        }:
            args["inputs"] = DirectoryLanding(spark, args["inputs"], **read_options)
        result = job(spark, **args)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"changewright: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
