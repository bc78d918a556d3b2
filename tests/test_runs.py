"""End-to-end CLI tests. Uploads and credentials are synthetic."""

import hashlib
import json
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from strandgate.cli import main
from strandgate.operators.catalog import WORK_ITEM_COLUMNS, build_work_items
from strandgate.plans import schedule
from strandgate.plans.local_folder import validate_folder
from strandgate.plans.patching import patched_catalog
from strandgate.plans.resources import Resources
from strandgate.sources.output import Output
from strandgate.sources.tables import Inputs
from tests.brute_force import InMemoryTables, catalog, runs
from tests.support import (
    BASE_TIMESTAMP,
    make_arrow_table,
    assert_same_rows,
    packed,
    make_upload_tables,
    write_files,
    write_tables,
)

TEXT_METADATA = {"file_format": "txt"}


@pytest.fixture
def tables(spark, tmp_path):
    expirations = {
        "first": "02",
        "twin": "02",
        "copy": "03",
        "edited": "02",
        "open": "09",
    }
    return write_tables(
        tmp_path / "tables",
        **make_upload_tables(
            first=(packed("same"), TEXT_METADATA),
            twin=(packed("same"), TEXT_METADATA),
            copy=(packed("same"), TEXT_METADATA),
            edited=(b"plain", TEXT_METADATA | {"md5sum": 'a"\té'}),
            open=(packed("other"), TEXT_METADATA),
        ),
        upload_credentials=[
            dict(
                uuid=uuid,
                issued_at=BASE_TIMESTAMP,
                expiration=f"2025-01-{day}T00:00:00Z",
            )
            for uuid, day in expirations.items()
        ],
        catalog_edits=[
            dict(edit_id=1, uuid="edited", edited_at=BASE_TIMESTAMP, etag="changed")
        ],
    )


@pytest.fixture
def command(tables, output):
    return lambda name, *args: main(
        [name, "--input", tables, "--output", output.location, *args]
    )


def test_validate_publishes_tables_and_payloads(command, output):
    command("validate", "--limit", "2", "--payloads")
    assert_same_rows(
        output.read("verdicts"),
        [("copy", "validated", []), ("edited", "invalidated", ["gzip", "md5sum"])],
    )
    assert output.read("facts").where("uuid = 'edited'").first().file_size == 5
    payload = json.loads(
        output.read("payloads").where("uuid = 'edited'").first().payload
    )
    details = json.loads(payload["validation_error_detail"])
    assert details == {
        row.error_key: row.detail for row in output.read("errors").collect()
    }
    assert details["md5sum"].startswith('original md5sum a"\té does not match')
    assert payload["file_size"] == 5


def test_run_updates_catalog_only_with_patch_flag(command, output):
    command("run", "--run-at", "2025-01-03")
    assert_same_rows(
        output.read("verdicts").select("uuid"), [("first",), ("twin",), ("edited",)]
    )
    with pytest.raises(LookupError):
        output.read("catalog")

    uuid_args = ("--uuid", "open", "--uuid", "edited")
    command(
        "run",
        "--run-at",
        "2025-01-03",
        "--patch",
        "--ignore-active-credentials",
        *uuid_args,
    )
    actions_df = patched_catalog(output).current().join(output.read("actions"), "uuid")
    assert_same_rows(
        actions_df.select("uuid", "action", "upload_status"),
        [("open", "patched", "validated"), ("edited", "etag changed", "pending")],
    )
    assert_same_rows(
        output.read("refused").select("uuid", "current_etag"), [("edited", "changed")]
    )


def test_patch_writes_one_row_and_resubmitted_entry_replaces_it(
    spark, command, tables, output, tmp_path
):
    def patch_entry(uuid):
        command("run", "--patch", "--ignore-active-credentials", "--uuid", uuid)
        return output.read("catalog_changes").select("uuid", "upload_status")

    assert_same_rows(patch_entry("first"), [("first", "validated")])
    assert_same_rows(patch_entry("open"), [("open", "validated")])
    resubmitted = [
        vars(entry) | {"etag": "2" if entry.uuid == "first" else "1"}
        for entry in InMemoryTables(tables).file_catalog
    ]
    pq.write_table(
        make_arrow_table("file_catalog", resubmitted), f"{tables}/file_catalog.parquet"
    )
    assert_same_rows(patch_entry("twin"), [("twin", "validated"), ("first", "pending")])
    assert list(output.paths("catalog")) == [1]

    main(
        f"export patched_catalog --input {output.location} --output {tmp_path}/plain".split()
    )
    exported_df = Output(spark, tmp_path / "plain").read("patched_catalog")
    assert exported_df.count() == 5
    assert_same_rows(
        exported_df.where("file_size > 0").select("uuid"), [("open",), ("twin",)]
    )


def test_schedule_resumes_after_failure_and_exits_early_when_nothing_is_pending(
    command, output
):
    run_times = ["2025-01-02T04:20", "2025-01-10T04:20", "2025-01-11T04:20"]
    command("schedule", "--run-at", run_times[0])
    failing_df = output.spark.range(1).selectExpr(
        "string(raise_error('stopped')) AS uuid"
    )
    with patch.object(schedule, "patched_entries", return_value=failing_df):
        with pytest.raises(Exception, match="stopped"):
            command("schedule", "--run-at", *run_times)
    failed_runs_df = Output(output.spark, f"{output.location}/failed").read_all(
        "run_log"
    )
    assert_same_rows(failed_runs_df.drop("run_at"), [(2, "failed")])
    command("schedule", "--run-at", *run_times)
    command("schedule", "--run-at", *run_times)

    assert_same_rows(
        output.read_all("results").selectExpr("uuid", "error_keys"),
        [
            ("first", []),
            ("twin", []),
            ("edited", ["gzip", "md5sum"]),
            ("copy", ["content_md5sum_error"]),
            ("open", []),
        ],
    )
    assert_same_rows(
        output.read_all("run_log").drop("run_at"),
        [(5, "finished"), (2, "finished"), (0, "nothing pending")],
    )


def test_recheck_reads_files_from_storage_folder(command, output, tmp_path):
    storage = write_files(tmp_path / "storage", {"bucket/first": packed("same")})
    command(
        "recheck",
        "--storage",
        storage,
        "--uuid",
        "first",
        "--uuid",
        "twin",
        "--uuid",
        "nobody",
    )
    assert_same_rows(
        output.read("outcomes").select("uuid", "outcome"),
        [
            ("first", "validated"),
            ("twin", "file not found"),
            ("nobody", "unknown uuid"),
        ],
    )


def test_file_command_uses_custom_schema_and_error_limit(command, tmp_path, capsys):
    content = packed("n\nx\ny\nz\n")
    schema = b'{"fields": [{"name": "n", "type": "integer"}]}'
    folder = write_files(
        tmp_path / "own", {"table.csv.gz": content, "schema.json": schema}
    )
    options = (
        f"--file-format csv --schema-file {folder}/schema.json --max-errors 2".split()
    )
    checksum = hashlib.md5(content).hexdigest()
    assert (
        command("file", f"{folder}/table.csv.gz", "--md5sum", checksum, *options) == 1
    )
    facts, errors = capsys.readouterr().out.split("Errors:\n  tabular_file_error: ")
    assert f"table.csv.gz: invalidated\nFacts:\n  file_size: {len(content)}\n" in facts
    assert json.loads(errors)["number_of_errors"] == 2


def test_folder_command_reads_arguments_file(command, output, tmp_path):
    manifest = [
        {
            "object_path": "a/notes.txt",
            "file_format": "txt",
            "md5sum": hashlib.md5(b"x").hexdigest(),
        },
        {"object_path": "a/notes.txt", "uuid": "again", "file_format": "bigWig"},
        {"object_path": "absent", "file_format": "txt"},
    ]
    Path(tmp_path / "arguments").write_text("\n".join(map(json.dumps, manifest)))
    folder = write_files(tmp_path / "files", {"a/notes.txt": b"x"})
    command("folder", folder, "--arguments", f"{tmp_path}/arguments")
    assert_same_rows(
        output.read("outcomes").select("uuid", "outcome"),
        [
            ("a/notes.txt", "invalidated"),
            ("again", "bad arguments"),
            ("absent", "file not found"),
        ],
    )
    assert [row.value for row in output.read("reports").collect()] == [
        "/a/notes.txt: invalidated",
        "Facts:",
        "  file_size: 1",
        "Errors:",
        "  gzip: txt file should be gzipped",
    ]


def test_folder_validation_matches_brute_force_on_edge_cases(
    spark, awkward, output, tmp_path
):
    data = InMemoryTables(awkward)
    inputs = Inputs(spark, awkward)
    outcomes_df = validate_folder(
        write_files(tmp_path / "files", catalog.storage(data)),
        build_work_items(inputs["file_catalog"]).select(*WORK_ITEM_COLUMNS),
        Resources(inputs),
        output,
    )
    assert_same_rows(
        outcomes_df.select("uuid", "outcome", "error_keys", "file_size", "read_count"),
        runs.validate_local_folder(data),
    )


def test_file_command_uses_imported_resources_with_genome_store(spark, tmp_path):
    vcf_bytes = packed("1\t2\t.\tCG\tT\t.\t.\t.\n")
    contents = {
        "sizes": b"chr1\t4\n",
        "report": b"1\trole\t1\tChromosome\tna\t=\tna\tunit\t4\tchr1\n",
        "fasta": b">chr1\nACGT\n",
        "calls": vcf_bytes,
    }
    root = write_files(tmp_path, contents)
    main(
        f"""import-resources --output {root}/tables --chrom-sizes GRCh38 {root}/sizes
        --assembly-report GRCh38 {root}/report --genome-lines GRCh38 {root}/fasta""".split()
    )
    exit_code = main(
        f"""file {root}/calls --input {root}/tables --output {root}/out --genomes {root}/genomes
        --file-format vcf --assembly GRCh38 --md5sum {hashlib.md5(vcf_bytes).hexdigest()}""".split()
    )
    assert exit_code == 0


@pytest.mark.parametrize(
    "words, table, rows",
    [
        ("staged", "verdicts", 0),
        ("load", "rows", 0),
        ("stream duplicates", "register", 4),
        ("stream arrivals", "daily_totals", 1),
        ("stream catalog", "catalog", 5),
        ("follow", "verdicts", 5),
        ("stream validation", "verdicts", 5),
        ("stream fastq", "facts", 0),
        ("stream intervals", "quarantine", 0),
    ],
)
def test_other_commands_publish_expected_table(command, output, words, table, rows):
    assert command(*words.split()) == 0
    assert output.read(table).count() == rows


def test_query_command_publishes_named_query(command, output):
    command("query", "pending_file_count")
    assert_same_rows(output.read("pending_file_count"), [(5, True)])
