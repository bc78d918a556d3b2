"""Large files give the same results whether read in byte ranges or whole. Reads are synthetic."""

import gzip
import hashlib
import io
import random
import struct
import zlib

import pytest

from strandgate.operators.catalog import WORK_ITEM_COLUMNS, build_work_items
from strandgate.plans.resources import Resources
from strandgate.plans.uploads import validate_uploads
from strandgate.runtime import CHUNK_CHARACTERS_SETTING, TASK_BYTES_SETTING
from strandgate.sources import objects
from strandgate.sources.folder import list_folder
from strandgate.sources.ranges import read_from_range, should_split, split_into_ranges
from strandgate.sources.streams import ObjectReader
from strandgate.sources.tables import Inputs
from tests.brute_force import InMemoryTables, runs, storage
from tests.support import (
    assert_same_rows,
    bam,
    settings,
    make_upload_tables,
    write_files,
    write_tables,
)

SMALL_TASKS_CONF = {TASK_BYTES_SETTING: "6000", CHUNK_CHARACTERS_SETTING: "20000"}


def compress_in_blocks(content, size=3001):
    def compress_block(chunk):
        compressed = zlib.compress(chunk, wbits=-15)
        header = struct.pack(
            "<4s6xH2sHH", b"\x1f\x8b\x08\x04", 6, b"BC", 2, len(compressed) + 25
        )
        return header + compressed + struct.pack("<II", zlib.crc32(chunk), len(chunk))

    return b"".join(
        compress_block(content[i : i + size])
        for i in range(0, len(content) + size, size)
    )


def record(pos, extra=b""):
    name, seq_len = b"read%d\0" % pos, pos % 90
    fields = struct.pack(
        "<iiBBHHHiiii", 0, pos, len(name), 9, 0, 1, 0, seq_len, -1, -1, 0
    )
    body = (
        name
        + bytes(4)
        + hashlib.shake_128(name).digest((seq_len + 1) // 2 + seq_len)
        + extra
    )
    return struct.pack("<i", len(fields + body)) + fields + body


def reads(count):
    rng = random.Random(count)
    sequences = ("".join(rng.choices("ACGT", k=30 + n % 50)) for n in range(count))
    return "".join(f"@r\n{bases}\n+\n@{bases[1:]}\n" for bases in sequences).encode()


def make_high_entropy_reads(count):
    """Generate FASTQ reads with random quality scores, which gzip only to about half their size."""
    rng = random.Random(count)
    base_table = b"ACGT" * 64
    quality_table = bytes(range(33, 97)) * 4
    return b"".join(
        b"@r%d\n%s\n+\n%s\n"
        % (
            n,
            rng.randbytes(100).translate(base_table),
            rng.randbytes(100).translate(quality_table),
        )
        for n in range(count)
    )


def compress_with_flushes(content, size=1 << 17):
    """Compress into one gzip member, flushing after each chunk as parallel gzip tools do."""
    compressor = zlib.compressobj(wbits=31)
    chunks = (content[i : i + size] for i in range(0, len(content), size))
    flushed = [
        compressor.compress(chunk) + compressor.flush(zlib.Z_SYNC_FLUSH)
        for chunk in chunks
    ]
    return b"".join(flushed) + compressor.flush()


def cut(object_bytes, range_size=1 << 19):
    reader = ObjectReader(io.BytesIO(object_bytes))
    return list(split_into_ranges(reader, range_size)), reader.finish()


@pytest.fixture
def passes(monkeypatch):
    """Record the input row count per object path for each call to `scan_objects`."""
    counts_per_scan = []
    original_scan = objects.scan_objects

    def spy_scan(df, *args, **kwargs):
        counts_per_scan.append(dict(df.groupBy("object_path").count().collect()))
        return original_scan(df, *args, **kwargs)

    monkeypatch.setattr(objects, "scan_objects", spy_scan)
    return counts_per_scan


def test_fastq_and_bam_validation_is_split_across_tasks(spark, tmp_path, passes):
    sorted_records = [record(pos) for pos in range(400)]
    # Tags that look like records give a false record boundary to a range starting inside them.
    decoy = record(400, extra=b"".join(record(pos) for pos in range(300)))
    contents = {
        "sorted.bam": sorted_records,
        "unsorted.bam": sorted_records[200:] + sorted_records[:200],
        "decoy.bam": [*sorted_records, decoy, record(401)],
        "cut.bam": [*sorted_records, record(400)[:-1]],
    }
    contents = {
        name: compress_in_blocks(bam([]) + b"".join(records))
        for name, records in contents.items()
    }
    contents |= {
        "sound.fastq": compress_in_blocks(reads(900)),
        "faulty.fastq": compress_in_blocks(reads(500) + b"@r\nAC\n+\n!\n" + reads(400)),
        "broken.fastq": compress_in_blocks(reads(900))[:-40],
        "plain.fastq": reads(12_000),
    }
    standard_gzip_files = {
        "faulty_member.fastq": gzip.compress(
            make_high_entropy_reads(30_000) + b"@r\nAC\n+\n!\n", 1
        ),
        "one_member.fastq": gzip.compress(make_high_entropy_reads(30_000), 1),
        "cut_member.fastq": gzip.compress(make_high_entropy_reads(30_000), 1)[:-999],
    }
    # These are stragglers as long as there are more cores than files of their size.
    contents |= list(standard_gzip_files.items())[
        : spark.sparkContext.defaultParallelism - 1
    ]
    uploads = {
        name: (data, {"file_format": name.split(".")[1]})
        for name, data in contents.items()
    }
    inputs = Inputs(
        spark, write_tables(tmp_path / "tables", **make_upload_tables(**uploads))
    )
    write_files(tmp_path / "files" / "bucket", contents)
    objects_df = list_folder(spark, tmp_path / "files")
    work_items_df = build_work_items(inputs["file_catalog"]).select(*WORK_ITEM_COLUMNS)
    with settings(spark, SMALL_TASKS_CONF):
        results_df = validate_uploads(
            work_items_df, objects_df, Resources(inputs), None
        )
    assert_same_rows(
        results_df.drop("errors"),
        runs.validate_pending_files(InMemoryTables(inputs.folder)),
    )
    _, range_counts, rescan_counts = passes
    assert len(range_counts) == len(contents) and min(range_counts.values()) >= 3
    assert set(rescan_counts) == {"/bucket/decoy.bam", "/bucket/cut.bam"}


def test_line_numbers_are_preserved_across_ranges(spark, tmp_path):
    rng = random.Random(0)
    sizes = [*rng.choices([0, 0, 1, 40, 300], k=300), 30_000, 5]
    lines = (
        "\N{BYTE ORDER MARK}é" * bool(size) + rng.randbytes(size).hex()
        for size in sizes
    )
    content = "\n".join(lines).encode()
    objects_df = list_folder(
        spark, write_files(tmp_path, {"a": compress_in_blocks(content, 97)})
    )
    with settings(spark, SMALL_TASKS_CONF):
        lines_df = objects.unpack_as(objects_df, "text").whole_lines()
    assert_same_rows(
        lines_df.drop("object_path"), storage.split_numbered_lines(content)
    )


@pytest.mark.parametrize(
    "pack",
    [
        lambda content: gzip.compress(content, 1),
        lambda content: gzip.compress(content, 9),
        lambda content: gzip.compress(content[:3_000_001])
        + gzip.compress(content[3_000_001:]),
        lambda content: compress_with_flushes(content) + bytes(100),
    ],
    ids=["fast", "best", "two members", "flushed and padded"],
)
def test_standard_gzip_is_readable_from_every_range(pack):
    content = make_high_entropy_reads(40_000)
    compressed = pack(content)
    splits, facts = cut(compressed)
    assert facts["calculated_md5sum"] == hashlib.md5(compressed).hexdigest()
    assert facts["content_md5sum"] == hashlib.md5(content).hexdigest()
    assert sum(split["window"] is not None for split in splits) >= 3
    assert sum(split["length"] for split in splits) == len(content)
    for split in splits:
        assert (
            b"".join(read_from_range(io.BytesIO(compressed), split))
            == content[split["content_at"] :]
        )
        assert split["line_ends_before"] == content.count(b"\n", 0, split["content_at"])


def test_nested_deflate_blocks_are_not_used_as_split_points():
    content = compress_with_flushes(make_high_entropy_reads(20_000))
    splits, facts = cut(gzip.compress(content, 0))
    assert (
        len(splits) == 1 and facts["content_md5sum"] == hashlib.md5(content).hexdigest()
    )


@pytest.mark.parametrize("change", [bytes.lower, lambda content: content[:-5]])
def test_range_read_fails_if_content_changed_after_split(change):
    content = make_high_entropy_reads(6_000)
    with pytest.raises(ValueError, match="other content"):
        list(read_from_range(io.BytesIO(change(content)), cut(content)[0][-1]))


def test_standard_gzip_is_split_only_to_avoid_a_straggler():
    gzip_file = io.BytesIO(gzip.compress(reads(900)))
    bgzf_file = io.BytesIO(compress_in_blocks(reads(900)))
    assert should_split(gzip_file, 1000, bytes_per_core=5000)
    assert not should_split(gzip_file, 1000, bytes_per_core=10**9)
    assert should_split(bgzf_file, 1000, bytes_per_core=10**9)
