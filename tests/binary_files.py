"""Writers for small bigBed, bigWig and CRAM files, following the format specifications."""

import struct
import zlib

# The EOF container that ends every CRAM 3 file, as defined in the specification.
CRAM_EOF = bytes.fromhex(
    "0f000000ffffffff0fe0454f4600000000010005bdd94f0001000606010001000100ee63014b"
)


def build_bed_block(rows, byte_order="<"):
    return b"".join(
        struct.pack(f"{byte_order}III", *row[:3]) + row[3].encode() + b"\0"
        for row in rows
    )


def build_signal_block(section_type, items, first=0, step=0, span=0):
    item_format = {1: "<IIf", 2: "<If", 3: "<f"}[section_type]
    header = struct.pack("<IIIIIBxH", 0, first, 0, step, span, section_type, len(items))
    return header + b"".join(struct.pack(item_format, *item) for item in items)


def track(magic, chroms, blocks, byte_order="<", is_packed=True):
    """Build a bigBed or bigWig file with a two-level index and one leaf node per block."""

    def pack(fmt, *values):
        return struct.pack(byte_order + fmt, *values)

    tree = pack("IIIIQQBxH", 0x78CA8C91, 256, 8, 8, len(chroms), 0, 1, len(chroms))
    tree += b"".join(
        pack("8sII", name.encode(), i, size) for i, (name, size) in enumerate(chroms)
    )
    encoded_blocks = [zlib.compress(block) if is_packed else block for block in blocks]
    data_offset = 64 + len(tree)
    data, leaves = pack("Q", len(blocks)), []
    for block in encoded_blocks:
        leaves.append(pack("BxH16xQQ", 1, 1, data_offset + len(data), len(block)))
        data += block
    index_offset = data_offset + len(data)
    leaves_offset = index_offset + 52 + 24 * len(leaves)
    index = pack("I44xBxH", 0x2468ACE0, 0, len(leaves))
    index += b"".join(pack("16xQ", leaves_offset + 36 * i) for i in range(len(leaves)))
    buffer_size = max(map(len, blocks), default=1) if is_packed else 0
    header = pack(
        "IHHQQQHHQQIQ",
        magic,
        4,
        0,
        64,
        data_offset,
        index_offset,
        3,
        3,
        0,
        0,
        buffer_size,
        0,
    )
    return header + tree + data + index + b"".join(leaves) + pack("I", magic)


def _encode_itf8(*values):
    """Encode integers as ITF-8, using only the one-byte, two-byte and five-byte forms."""
    encoded = b""
    for value in values:
        value &= 0xFFFFFFFF
        if value < 1 << 7:
            encoded += bytes([value])
        elif value < 1 << 14:
            encoded += (0x8000 | value).to_bytes(2)
        else:
            encoded += (0xF0000000 | value >> 4).to_bytes(4) + bytes([value & 15])
    return encoded


def _append_crc32(content):
    return content + struct.pack("<I", zlib.crc32(content))


def _block(content_type, content, content_id=0, method=0):
    header_fields = _encode_itf8(content_id, len(content), len(content))
    return _append_crc32(bytes([method, content_type]) + header_fields + content)


def _build_container(ref_id, start, record_count, *blocks):
    body = b"".join(blocks)
    header_fields = _encode_itf8(
        ref_id, start, 1, record_count, 0, 0, len(blocks), 1, 0
    )
    return _append_crc32(struct.pack("<i", len(body)) + header_fields) + body


def cram(header, slices):
    """Build a CRAM file with one container of dummy records per (ref_id, start, record_count)."""
    content = b"CRAM\3\0" + bytes(20)
    content += _build_container(
        0, 0, 0, _block(0, struct.pack("<i", len(header)) + header.encode())
    )
    for ref_id, start, record_count in slices:
        slice_header = _encode_itf8(
            ref_id, start, 1, record_count, 0, 1, 0, -1
        ) + bytes(16)
        blocks = (_block(1, b"maps"), _block(2, slice_header), _block(5, b"records"))
        content += _build_container(ref_id, start, record_count, *blocks)
    return content + CRAM_EOF


def _encode_map(**entries):
    body = _encode_itf8(len(entries)) + b"".join(
        key.encode() + value for key, value in entries.items()
    )
    return _encode_itf8(len(body)) + body


def build_cram_from_records(header, slices, is_delta_encoded=True, method=1):
    """Build a CRAM file with one container per list of (ref_id, pos). Method 1 is gzip."""
    content = cram(header, [])[: -len(CRAM_EOF)]
    for records in slices:
        ref_ids, positions = zip(*records)
        ref_id, start = (
            (ref_ids[0], min(positions)) if len(set(ref_ids)) == 1 else (-2, 0)
        )
        if is_delta_encoded:
            positions = [
                pos - prev_pos for prev_pos, pos in zip([start, *positions], positions)
            ]
        encodings, blocks = {}, []
        for content_id, (key, values) in enumerate(
            {"AP": positions, "RI": ref_ids}.items(), 200
        ):
            codec_id, params = (
                (3, (1, values[0], 1, 0))
                if len(set(values)) == 1
                else (1, [content_id])
            )
            encodings[key] = _encode_itf8(codec_id, len(_encode_itf8(*params)), *params)
            blocks.append(
                _block(
                    4,
                    zlib.compress(_encode_itf8(*values), wbits=31),
                    content_id,
                    method,
                )
            )
        maps = (
            _encode_map(SM=bytes(5), TD=b"\1\0", AP=bytes([is_delta_encoded]))
            + _encode_map(**encodings)
            + _encode_map()
        )
        slice_header = _encode_itf8(
            ref_id, start, 1, len(records), 0, 2, 0, -1
        ) + bytes(16)
        blocks = _block(1, maps), _block(2, slice_header), *blocks
        content += _build_container(ref_id, start, len(records), *blocks)
    return content + CRAM_EOF
