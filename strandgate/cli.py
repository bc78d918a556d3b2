"""The command line: ``python -m strandgate COMMAND --input TABLES --output FOLDER``."""

import argparse
import json
import posixpath
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from strandgate import formats
from strandgate.plans import loads, local_folder, patching, pending, schedule, staged
from strandgate.plans.resources import Resources
from strandgate.plans.uploads import conflict_holders
from strandgate.queries import all_queries
from strandgate.rules import RuleProfile
from strandgate.runtime import start_session
from strandgate.scaling.joins import union_all
from strandgate.sources import resource_files
from strandgate.sources.catalog_json import load_search_results
from strandgate.sources.folder import list_folder, read_single_file
from strandgate.sources.output import Output
from strandgate.sources.tables import Inputs
from strandgate.streaming import arrivals, edits, landing, lines
from strandgate.streaming.pending import (
    Run,
    run_scheduled_validations,
    followed_catalog,
)

_RESOURCE_READERS = {
    "chrom_sizes": resource_files.read_chrom_sizes,
    "assembly_report": resource_files.read_assembly_report,
    "genome_lines": resource_files.read_genome_lines,
}
_MERGE_ON_READ_TABLES = {
    "patched_catalog": lambda kept: patching.patched_catalog(kept).current(),
    "edited_catalog": lambda kept: edits.edited_catalog(kept).current(),
    "followed_catalog": lambda kept: followed_catalog(kept).current(),
    "fastq_facts": lambda kept: lines.fastq_facts(kept).current(),
    "copies": arrivals.registered_copies,
}


class Commands:
    """One method per command. The first line of its docstring is the command's help."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.spark = start_session()
        self.inputs = Inputs(self.spark, options.input)
        self.output = Output(self.spark, options.output)
        self.resources = Resources(
            self.inputs,
            genome_store=(
                Output(self.spark, options.genomes) if options.genomes else None
            ),
            own_schemas={path: _read_json(path) for path in options.schema_file},
            decode_binaries=options.decode_binaries,
            profile=RuleProfile.from_json(
                _read_json(options.rules) if options.rules else {}
            ),
        )

    @property
    def objects(self) -> DataFrame:
        """The uploads: real files if a storage folder is given, else the stored_objects table."""
        folder = self.options.storage
        return (
            list_folder(self.spark, folder) if folder else self.inputs["stored_objects"]
        )

    def validate(self) -> None:
        """Judge the pending uploads and leave the catalog as it is."""
        catalog = self.inputs["file_catalog"]
        results = pending.validate_pending(
            catalog, self.objects, self.resources, self.output, self.options.limit
        )
        if self.options.payloads:
            pending.publish_payloads(results, catalog, self.output)

    def run(self) -> None:
        """Judge the pending uploads whose credentials expired and, with --patch, write back."""
        patching.validate_and_patch(
            self.inputs.with_all_columns("file_catalog"),
            self.objects,
            self.inputs["upload_credentials"],
            lambda: self.inputs["catalog_edits"],
            self.resources,
            self.output,
            self.options.run_at or datetime.now(UTC),
            patch=self.options.patch,
            ignore_active_credentials=self.options.ignore_active_credentials,
            only_uuids=self.options.uuid,
            limit=self.options.limit,
        )

    def schedule(self) -> None:
        """Make daily runs, each on the catalog that the last one left in the output."""
        schedule.run_on_schedule(
            self.options.run_at,
            self.inputs.with_all_columns("file_catalog"),
            self.objects,
            self.inputs["upload_credentials"],
            self.resources,
            self.output,
        )

    def recheck(self) -> None:
        """Judge named entries again, whatever their upload status."""
        uuids = self.options.uuid or self.spark.read.parquet(self.options.uuid_table)
        catalog = self.inputs["file_catalog"]
        outcomes = pending.recheck(uuids, catalog, self.objects, self.resources)
        holders = conflict_holders(outcomes, catalog)
        self.output.publish({"outcomes": outcomes, "conflict_holders": holders})

    def folder(self) -> None:
        """Check the files of a folder against a list of arguments."""
        arguments = local_folder.read_arguments(self.spark, self.options.arguments)
        local_folder.validate_folder(
            self.options.folder, arguments, self.resources, self.output
        )

    def file(self) -> int:
        """Check one file and print its report; the exit status is 1 unless it is valid."""
        options = self.options
        found = read_single_file(self.spark, options.path)
        schema_name = options.schema_name or next(iter(options.schema_file), None)
        given = vars(options) | {"schema_name": schema_name}
        columns = {
            name: (
                lit(given[name]).cast(sql_type) if name in given else col("object_path")
            )
            for name, sql_type in local_folder.ARGUMENT_TYPES.items()
        }
        beside_it = None
        if (
            options.content_type == formats.SPEC_CONTENT_TYPE
            and options.validate_onlist_files
        ):
            beside_it = list_folder(self.spark, posixpath.dirname(options.path) or ".")
            beside_it = beside_it.select("object_path")
        arguments = found.select("object_path").withColumns(columns)
        genomes = (
            read_single_file(self.spark, path) for path in options.reference_files or ()
        )
        outcome = local_folder.validate_files(
            union_all(found, *genomes),
            arguments,
            self.resources,
            self.output,
            beside_it,
        ).first()
        print(outcome.problem or outcome.report)
        return int(outcome.outcome != "validated")

    def staged(self) -> None:
        """Check the staged files before submission."""
        job = (
            staged.publish_findings if self.options.findings else staged.validate_staged
        )
        job(
            self.inputs.staged(),
            self.inputs["staged_alignments"],
            self.resources,
            self.output,
        )

    def load(self) -> None:
        """Load the valid rows of the staged interval files, or of the tables with one schema."""
        files = self.inputs.staged()
        name = self.options.schema_name
        if name:
            loads.load_tables(files, self.resources.table_schemas, name, self.output)
        else:
            loads.load_intervals(files, self.resources.chrom_sizes, self.output)

    def stream(self) -> None:
        """Take up what has arrived since the job last ran with this output."""
        inputs, output = self.inputs, self.output

        def arriving(table: str) -> DataFrame:
            return inputs.stream(table, self.options.files_per_batch)

        match self.options.job:
            case "validation":
                paths = inputs["stored_objects"].select("object_path")
                arrivals.validate_arrivals(
                    arriving("stored_objects"),
                    inputs["file_catalog"],
                    paths,
                    self.resources,
                    output,
                )
            case "duplicates":
                arrivals.register_content(arriving("stored_objects"), output)
            case "arrivals":
                arrivals.count_daily_arrivals(arriving("stored_objects"), output)
            case "catalog":
                snapshot = inputs.with_all_columns("file_catalog")
                edits.upsert_edits(arriving("catalog_edits"), snapshot, output)
            case "fastq":
                lines.track_fastq_stats(
                    arriving("staged_lines"), inputs["staged_files"], output
                )
            case "intervals":
                lines.quarantine_bad_intervals(
                    arriving("staged_lines"),
                    inputs["staged_files"],
                    inputs["chrom_sizes"],
                    output,
                )

    def follow(self) -> None:
        """Merge the catalog's new edits, judge whatever is pending then, and write back."""
        timed = [Run(run_at) for run_at in self.options.run_at]
        run_scheduled_validations(
            self.inputs.stream("catalog_edits"),
            timed or [Run(datetime.now(UTC), takes_all=True)],
            self.inputs.with_all_columns("file_catalog"),
            self.objects,
            self.resources,
            self.output,
        )

    def export(self) -> None:
        """Publish, as one plain table, what another job keeps as changes in the input folder."""
        name = self.options.table
        self.output.publish(
            {name: _MERGE_ON_READ_TABLES[name](Output(self.spark, self.options.input))}
        )

    def landing(self) -> None:
        """Judge the files that are new or changed in a folder since the job last ran."""
        progress = self.options.progress or f"{self.output.location}/_progress"
        landing.validate_landed_files(
            self.options.folder,
            self.inputs["file_catalog"],
            self.resources,
            progress,
            self.output,
        )

    def query(self) -> None:
        """Publish the result of a named check or report."""
        name = self.options.name
        self.output.publish({name: all_queries()[name](self.spark, self.options.input)})

    def import_catalog(self) -> None:
        """Load the JSON search results in the input folder into a typed catalog."""
        load_search_results(self.options.input, self.output, self.options.one_per_line)

    def import_resources(self) -> None:
        """Add lookup tables to the output folder, from the text files of each assembly."""
        for table, read in _RESOURCE_READERS.items():
            if given := getattr(self.options, table):
                rows = union_all(
                    *(read(self.spark, path, assembly) for assembly, path in given)
                )
                rows.write.parquet(f"{self.output.location}/{table}.parquet")


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text("utf-8"))


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    add = shared.add_argument
    add("--input", default=".", help="folder with the tables as NAME.parquet")
    add("--output", required=True, help="folder to publish the results in")
    add("--genomes", help="folder that keeps prepared genomes between runs")
    add(
        "--schema-file",
        action="append",
        default=[],
        help="own table schema, named by its path",
    )
    add("--rules", help="JSON file with rules that differ from the archive's")
    add(
        "--decode-binaries",
        action="store_true",
        help="look inside CRAM, bigBed and bigWig files",
    )

    parser = argparse.ArgumentParser(prog="strandgate", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        method: Callable, reads_uploads: bool = False
    ) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        own = commands.add_parser(name, parents=[shared], help=method.__doc__)
        own.set_defaults(command=method)
        if reads_uploads:
            own.add_argument(
                "--storage",
                help="folder of real files to read, with a folder per bucket",
            )
        return own

    add = command(Commands.validate, reads_uploads=True).add_argument
    add("--limit", type=int, help="take only this many of the longest-waiting uploads")
    add("--payloads", action="store_true", help="also write a JSON report per upload")

    add = command(Commands.run, reads_uploads=True).add_argument
    add(
        "--run-at",
        type=_instant,
        help="ISO time to compare expirations with; now by default",
    )
    add(
        "--patch",
        action="store_true",
        help="publish the catalog with the results merged in",
    )
    add(
        "--ignore-active-credentials",
        action="store_true",
        help="judge files that may yet change",
    )
    add(
        "--uuid",
        action="append",
        default=[],
        help="take this entry instead of the pending ones",
    )
    add("--limit", type=int, help="take only this many of the longest-waiting uploads")

    add = command(Commands.schedule, reads_uploads=True).add_argument
    add(
        "--run-at", type=_instant, nargs="+", required=True, help="ISO time of each run"
    )

    recheck = command(Commands.recheck, reads_uploads=True)
    add = recheck.add_mutually_exclusive_group(required=True).add_argument
    add("--uuid", action="append")
    add(
        "--uuid-table",
        help="Parquet table with uuid and, optionally, a corrected md5sum",
    )

    add = command(Commands.folder).add_argument
    add("folder")
    add(
        "--arguments",
        required=True,
        help="JSON lines with object_path, file_format and so on",
    )

    add = command(Commands.file).add_argument
    add("path")
    add("--file-format", required=True)
    for name in (
        "file-format-type",
        "content-type",
        "assembly",
        "md5sum",
        "schema-name",
    ):
        add(f"--{name}")
    add(
        "--reference-file",
        dest="reference_files",
        nargs=1,
        help="the genome of a CRAM file",
    )
    add("--max-errors", type=int, help="stop counting a table's errors here")
    add("--skip-onlists", dest="validate_onlist_files", action="store_false")

    add = command(Commands.staged).add_argument
    add(
        "--findings",
        action="store_true",
        help="list every located fault instead of verdicts",
    )

    command(Commands.load).add_argument("--schema-name")

    add = command(Commands.stream).add_argument
    add(
        "job",
        choices=(
            "validation",
            "duplicates",
            "arrivals",
            "catalog",
            "fastq",
            "intervals",
        ),
    )
    add("--files-per-batch", type=int)

    add = command(Commands.follow, reads_uploads=True).add_argument
    add(
        "--run-at",
        type=_instant,
        nargs="+",
        default=[],
        help="ISO time of each run; else now",
    )

    command(Commands.export).add_argument("table", choices=list(_MERGE_ON_READ_TABLES))

    add = command(Commands.landing).add_argument
    add("folder")
    add(
        "--progress",
        help="folder of the stream's checkpoint; inside the output by default",
    )

    query = command(Commands.query)
    query.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in all_queries().items()
    )

    command(Commands.import_catalog).add_argument("--one-per-line", action="store_true")

    add = command(Commands.import_resources).add_argument
    for table in _RESOURCE_READERS:
        add(
            f"--{table.replace('_', '-')}",
            nargs=2,
            action="append",
            metavar=("ASSEMBLY", "PATH"),
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    return options.command(Commands(options)) or 0
