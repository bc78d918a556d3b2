"""Tests for reading stored objects and folders. All corrupt inputs are synthetic."""

import gzip
import io
import tracemalloc
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandgate.plans import local_folder
from strandgate.plans.local_folder import scan_lines
from strandgate.runtime import TASK_BYTES_SETTING
from strandgate.sources import streams
from strandgate.sources.bam import iter_coordinate_runs
from strandgate.sources.catalog_json import load_search_results
from strandgate.sources.folder import list_folder, repartition_by_size, walk_with_budget
from strandgate.sources.listing import FileTree
from strandgate.sources.objects import checksums
from strandgate.sources.reads import read_runs
from tests import support
from tests.brute_force import (
    InMemoryTables,
    group_by,
    runs,
    sequences,
    storage,
    text_file,
)
from tests.support import assert_same_rows, bam, packed, write_files

hypothesis_settings = settings(max_examples=300, deadline=None, database=None)
fragments = st.sampled_from(
    [b"a", b"\n", b"\r", b"\xef\xbb\xbf", "é".encode(), b"\xff", b"\xe2\x82"]
)
texts = st.lists(fragments, max_size=30).map(b"".join)
gzip_member_strategy = st.one_of(
    texts.map(packed), st.sampled_from([b"\0" * 7, b"junk", packed(bytes(999))])
)


@hypothesis_settings
@given(
    st.lists(gzip_member_strategy, max_size=4).map(b"".join),
    st.integers(0, 12),
    st.integers(2, 40),
)
def test_checksums_and_content_do_not_depend_on_chunk_size(
    data, truncate_by, chunk_size
):
    stored_bytes = data[: len(data) - truncate_by] if truncate_by % 3 == 1 else data
    state, content = storage.unpack(stored_bytes)
    with patch.object(streams, "PIECE_BYTES", chunk_size):
        reader = streams.ObjectReader(io.BytesIO(stored_bytes))
        chunks = list(reader.content)
        summary = reader.finish()
    assert list(summary.values()) == [
        len(stored_bytes),
        storage.md5(stored_bytes),
        state,
        storage.content_md5(stored_bytes),
    ]
    assert content in (None, b"".join(chunks))
    assert all(len(chunk) <= chunk_size for chunk in chunks)


def in_pieces(content, chunk_size):
    return [content[i : i + chunk_size] for i in range(0, len(content), chunk_size)]


@hypothesis_settings
@given(texts, st.integers(1, 9), st.integers(1, 12))
def test_line_runs_track_line_numbers_and_chunk_offsets(content, chunk_size, max_chars):
    expected = dict(storage.split_numbered_lines(content))
    lines = {}
    for run in streams.line_runs(in_pieces(content, chunk_size), max_chars):
        for line_no, text in enumerate(run["text"].split("\n"), run["first_no"]):
            assert (
                run.get("chars_before", 0) == len(lines.get(line_no, ""))
                and len(text) <= max_chars
            )
            lines[line_no] = lines.get(line_no, "") + text
            if len(expected[line_no]) > max_chars:
                assert text and run["is_last"] == (lines[line_no] == expected[line_no])
                assert run["line_start"] == expected[line_no][0]
            else:
                assert "chars_before" not in run
    assert list(lines.items()) == list(expected.items())


@hypothesis_settings
@given(st.integers(0, 4), st.integers(0, 200), st.integers(1, 60))
def test_bam_content_must_end_on_record_boundary(num_records, length, chunk_size):
    content = bam([(0, pos) for pos in range(num_records)])[:length]
    outcome, count = runs.check_bam(content)
    decoded = iter_coordinate_runs(in_pieces(content, chunk_size))
    if outcome == "invalid":
        with pytest.raises(ValueError):
            list(decoded)
    else:
        expected = [([0, count - 1][:count], max(count - 2, 0))] if count else []
        assert [(run["positions"], run["left_out"]) for run in decoded] == expected


def test_unsorted_bam_run_keeps_all_records():
    (run,) = iter_coordinate_runs([bam([(0, 1), (0, 3), (0, 2), (0, 4)])])
    assert (run["positions"], run["left_out"]) == ([1, 3, 2, 4], 0)


edge_case_lines = ["", "\r", "A\r", "!\r", "AX", "é!", "@", "+", "AC\n"]
fastq_record_strategy = st.tuples(
    *(
        st.sampled_from([line] * 40 + edge_case_lines)
        for line in ("@r", "AC", "+", "!!")
    )
).map("\n".join)


@hypothesis_settings
@given(st.lists(fastq_record_strategy, max_size=6).map("\n".join), st.integers(1, 50))
def test_fastq_preaggregation_preserves_errors_and_read_lengths(text, chunk_size):
    full_file = text_file(storage.split_numbered_lines(text.encode()))
    all_runs = list(read_runs(in_pieces(text.encode(), chunk_size), 99))
    text_runs = [run for run in all_runs if "text" in run]
    unaggregated = text_file(
        [
            line
            for run in text_runs
            for line in enumerate(run["text"].split("\n"), run["first_no"])
        ]
    )
    read_stats = [run["tally"] for run in all_runs if "tally" in run]
    assert list(sequences.find_fastq_errors(unaggregated)) == list(
        sequences.find_fastq_errors(full_file)
    )
    assert all(stats == (stats[0], 2, 2, 2 * stats[0]) for stats in read_stats)
    lengths = sequences.get_read_lengths(unaggregated) + [2] * sum(
        stats[0] for stats in read_stats
    )
    assert sorted(lengths) == sequences.get_read_lengths(full_file)


def test_listing_includes_hidden_empty_and_special_character_files(
    spark, tmp_path, as_if_huge
):
    names = [
        "/.hidden",
        "/_under/x",
        "/a b+c%20#?:é.gz",
        *(f"/{n}/{n}/deep" for n in range(9)),
    ]
    contents = {name: name.encode() for name in names} | {"/empty": b""}
    listing = list_folder(spark, write_files(tmp_path / "with space", contents))
    assert_same_rows(
        checksums(listing).select("object_path", "calculated_md5sum"),
        [(name, storage.md5(content)) for name, content in contents.items()],
    )


def test_file_deleted_after_listing_is_quarantined(spark, tmp_path, output):
    listing = list_folder(spark, write_files(tmp_path / "files", {"a.txt": b"1"}))
    missing_file = listing.selectExpr(
        "'/b.txt'", "concat(location, '-gone')", "listed_size", "modified_at"
    )
    with patch.object(
        local_folder, "list_folder", return_value=listing.union(missing_file)
    ):
        assert_same_rows(scan_lines(spark, "anywhere", output), [("/a.txt", 1, "1")])
    assert_same_rows(
        output.read("quarantine"), [("/b.txt", "vanished after it was listed")]
    )


def test_flat_folder_is_listed_in_bounded_memory(tmp_path):
    def measure_peak_bytes(entry_count):
        folder = tmp_path / str(entry_count)
        folder.mkdir()
        for number in range(entry_count):
            entry = folder / f"{number:040}"
            entry.mkdir() if number % 2 else entry.touch()
        tree = FileTree(folder.as_uri())
        tracemalloc.start()
        listed_count = sum(
            map(len, tree.batches(walk_with_budget(tree, [""], 100), 100))
        )
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert listed_count == entry_count
        return peak

    measure_peak_bytes(200)
    assert measure_peak_bytes(10_000) < 2 * measure_peak_bytes(500)


def test_files_are_partitioned_by_size(spark):
    target_bytes = 1 << 20
    size_expr = f"IF(id % 40 = 0, {50 * target_bytes}L, pmod(xxhash64(id), {target_bytes // 4})) AS listed_size"
    files = spark.range(400).selectExpr(
        "string(id) AS object_path", size_expr, "listed_size AS size"
    )
    with support.settings(spark, {TASK_BYTES_SETTING: str(target_bytes)}):
        assignments = (
            repartition_by_size(files)
            .selectExpr("spark_partition_id() AS task", "size")
            .collect()
        )
    assert len(assignments) == 400
    for partition_files in group_by(assignments, lambda file: file.task).values():
        assert sum(sorted(file.size for file in partition_files)[:-1]) <= target_bytes


def test_line_scan_matches_reference_on_edge_case_files(
    spark, awkward, tmp_path, output
):
    data = InMemoryTables(awkward)
    folder = write_files(tmp_path / "files", storage.storage(data))
    assert_same_rows(scan_lines(spark, folder, output), storage.folder_line_scan(data))


def test_large_files_keep_line_numbers_and_truncated_gzip_yields_no_lines(
    spark, tmp_path, output
):
    content = "".join(f"line {n}\n" for n in range(1, 600_001)).encode()
    compressed = gzip.compress(content, 1)
    folder = write_files(
        tmp_path / "files",
        {"a.txt": content, "b.txt": compressed, "c.txt": compressed[:-1]},
    )
    lines = scan_lines(spark, folder, output)
    match_counts = (
        lines.where("line_text = concat('line ', line_no)")
        .groupBy("object_path")
        .count()
    )
    assert_same_rows(match_counts, [("/a.txt", 600_000), ("/b.txt", 600_000)])
    assert lines.count() == 1_200_000
    assert_same_rows(output.read("quarantine").select("object_path"), [("/c.txt",)])


def test_search_results_load_with_defaults(tmp_path, output):
    pages = {
        "1.json": b'{\n "total": 3,\n "@graph": [{"uuid": "a", "lab": {"name": "x"}},\n'
        b' {"uuid": "b", "validate_onlist_files": false, "reference_files": []}]\n}',
        "more/2.json": '{"@graph": [{"uuid": " É", "reference_files": ["r", null, "r"]}]}'.encode(),
        "more/3.json": b'{"@graph": []}',
    }
    catalog = load_search_results(write_files(tmp_path / "pages", pages), output)
    assert_same_rows(
        catalog.select("uuid", "validate_onlist_files", "reference_files"),
        [("a", True, None), ("b", False, []), (" É", True, ["r", None, "r"])],
    )


def test_malformed_search_result_publishes_nothing(tmp_path, output):
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        load_search_results(
            write_files(tmp_path / "pages", {"1.json": b'{"@graph": [{'}), output
        )
    assert output.versions() == []
