import math
import struct
import zlib

from tests.brute_force import ASSEMBLIES, intervals

SIGNATURES = {"bigBed": 0x8789F2EB, "bigInteract": 0x8789F2EB, "bigWig": 0x888FFC26}


def _leaves(file_bytes, offset, key, value):
    is_leaf, count = struct.unpack_from("<BxH", file_bytes, offset)
    item_format = f"<{key}{value if is_leaf else 'Q'}"
    for i in range(count):
        item = struct.unpack_from(
            item_format, file_bytes, offset + 4 + i * struct.calcsize(item_format)
        )
        yield from [item] if is_leaf else _leaves(file_bytes, item[-1], key, value)


def _parse_bed_records(block):
    while block:
        end = block.index(0, 12)
        fields = block[12:end].decode().split("\t") if end > 12 else []
        yield *struct.unpack_from("<III", block), fields, None
        block = block[end + 1 :]


def _parse_signal_records(block):
    chrom_id, block_start, _, step, span, section_type, count = struct.unpack_from(
        "<IIIIIBxH", block
    )
    item_format = {1: "<IIf", 2: "<If", 3: "<f"}[section_type]
    for i in range(count):
        *coords, value = struct.unpack_from(
            item_format, block, 24 + i * struct.calcsize(item_format)
        )
        start = coords[0] if coords else block_start + i * step
        end = coords[1] if section_type == 1 else start + span
        yield chrom_id, start, end, [], value if math.isfinite(value) else None


def read_chromosomes(file_bytes):
    (chrom_tree_offset,) = struct.unpack_from("<8xQ", file_bytes)
    (key_size,) = struct.unpack_from("<8xI", file_bytes, chrom_tree_offset)
    leaf_items = _leaves(file_bytes, chrom_tree_offset + 32, f"{key_size}s", "II")
    return [
        (name.rstrip(b"\0").decode(), chrom_id, size)
        for name, chrom_id, size in leaf_items
    ]


def records(file_bytes, file_format):
    if (
        not file_bytes[:4]
        == file_bytes[-4:]
        == struct.pack("<I", SIGNATURES[file_format])
    ):
        raise ValueError
    index_offset, is_compressed = struct.unpack_from("<24xQ20xI8x", file_bytes)
    chrom_names = {chrom_id: name for name, chrom_id, _ in read_chromosomes(file_bytes)}
    for offset, size in sorted(_leaves(file_bytes, index_offset + 48, "16x", "QQ")):
        block = struct.unpack_from(f"{size}s", file_bytes, offset)[0]
        parse_block = (
            _parse_signal_records if file_format == "bigWig" else _parse_bed_records
        )
        for chrom, *rest in parse_block(
            zlib.decompress(block) if is_compressed else block
        ):
            yield chrom_names[chrom], *rest


def binary_track_rows(data):
    for upload in data.binary_uploads:
        try:
            rows = list(records(upload.object_bytes, upload.file_format))
        except (ValueError, KeyError, struct.error, zlib.error):
            continue
        yield from (
            (upload.upload_id, row_no, *row) for row_no, row in enumerate(rows, 1)
        )


def _find_track_errors(data, upload):
    try:
        rows = list(records(upload.object_bytes, upload.file_format))
    except (ValueError, KeyError, struct.error, zlib.error):
        rows = None
    file_errors = {
        "assembly": upload.assembly not in ASSEMBLIES,
        "format_type": not intervals.is_allowed(upload),
        "structure": rows is None,
    }
    yield from (
        (None, None, None, name) for name in filter(file_errors.get, file_errors)
    )
    if any(file_errors.values()):
        return
    chrom_sizes = intervals.sizes(data, upload.assembly)
    for chrom, _, size in read_chromosomes(upload.object_bytes):
        if chrom_sizes.get(chrom) != size:
            yield chrom, None, None, (
                "chrom_size" if chrom in chrom_sizes else "unknown_chrom"
            )
    for row_no, (chrom, start, end, extra_fields, signal) in enumerate(rows, 1):
        extra_fields = [str(signal)] if upload.file_format == "bigWig" else extra_fields
        errors = intervals.row_errors(
            upload, [chrom, str(start), str(end), *extra_fields], chrom_sizes
        )
        yield from (
            (chrom, row_no, field, error_type) for field, error_type, _ in errors
        )


def binary_track_check(data):
    tracks = [
        upload for upload in data.binary_uploads if upload.file_format in SIGNATURES
    ]
    return [
        (track.upload_id, *error)
        for track in tracks
        for error in _find_track_errors(data, track)
    ]
