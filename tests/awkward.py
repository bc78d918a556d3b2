"""A small set of input tables that is dense in edge cases.

All data is synthetic, including the deliberately corrupted text and bytes
and the upload credentials, which hold no secrets.
"""

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta

from strandgate.sources.builtin_schemas import DESCRIPTORS
from strandgate.sources.tracks import BIGBED_MAGIC, BIGWIG_MAGIC
from tests.binary_files import build_bed_block, build_signal_block, track
from tests.brute_force import intervals
from tests.support import bam, packed, schema_rows, write_tables

EDGE_CASE_CELLS = [
    *(
        "",
        " ",
        "NA",
        "NaN",
        ".",
        "0",
        "-0",
        "+0",
        "00",
        "-1",
        "+7",
        " 7",
        "7 ",
        "7\r",
        "1.0",
    ),
    *(
        ".5",
        "5.",
        "-.5e-3",
        "1e5",
        "1e",
        "1e999",
        "Inf",
        "1d",
        "0x1",
        "٣",
        "1_0",
        "1000",
        "1001",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "4294967296",
    ),
    *(
        "true",
        "TRUE",
        "tRue",
        "False",
        "yes",
        "1",
        "+",
        "-",
        "é𝄞",
        "a\\",
        "#x",
        "4294967295",
    ),
    *(
        "[]",
        " [ ] ",
        "[1]",
        "[-1, 0]",
        "[1.0]",
        "[1e2]",
        '["1"]',
        "[null]",
        "[true]",
        "[[1]]",
    ),
    *(
        '["SNV", "snv"]',
        '["\\u0053NV"]',
        '["a,b","c\\"d"]',
        '[{"b": 1, "a": [2, "é"]}]',
        "[-0]",
    ),
    *(
        "[1,]",
        "[01]",
        "[1]]",
        "[1] [2]",
        "[1],[2]",
        "['a']",
        "[NaN]",
        "[1",
        "{}",
        '["\t"]',
    ),
    *(
        "[99999999999999999999]",
        '["ref","alt"]',
        '"',
        '""',
        '"a',
        'a"b',
        '"a"b""c',
        '"a""',
    ),
]
LAYOUTS = [
    (name, kind)
    for name in intervals.FORMATS
    for kind in intervals.TYPES.get(name, [None])
]
EXPIRATIONS = [
    *("2025-06-20T00:00:00Z", "2025-06-28T12:00:00-07:00", "2025-06-29T04:20:00Z") * 6,
    *("2025-06-30T12:00:00.25+05:30", "2025-07-01T04:19:59.999999Z") * 3,
    *(
        "2025-07-01T04:20:00+00:00",
        "2025-07-02T00:00:00+23:00",
        "2025-06-30T23:00:00-06:00",
    ),
    *(
        "2025-02-30T00:00:00Z",
        "2025-06-01T24:00:00Z",
        "2025-06-01T23:59:60Z",
        "2025-06-20",
        "",
    ),
    *(
        "2025-06-01T00:00:00",
        "2025-06-01T00:00:00.1234567Z",
        "2025-06-01T00:00:00+24:00",
        None,
    ),
]
SPECS = [
    "",
    "- a list",
    "seqspec_version: 0.3.0",
    "seqspec_version: 0.3",
    "library_spec: []",
    "seqspec_version: 0.3.0\n---\nsecond: document",
    "seqspec_version: 0.3.0\nmodalities: [rna",
    "seqspec_version: 0.3.0\nlibrary_spec: text",
    "seqspec_version: 0.3.0\nlibrary_spec: [null]",
    "seqspec_version: 0.3.0\nlibrary_spec: [{region_id: 7}]",
    "seqspec_version: 0.3.0\nlibrary_spec: [{min_len: true}]",
    "seqspec_version: 0.3.0\nlibrary_spec: [{max_len: '3'}]",
    "seqspec_version: 0.3.0\nlibrary_spec: [{onlist: file1.txt}]",
    "seqspec_version: 0.3.0\nlibrary_spec: [*nowhere]",
    "seqspec_version: 0.2.0\nlibrary_spec: [{sequence: AC, min_len: 3, max_len: 3}]",
    "seqspec_version: 0.2.0\nseqspec_version: '0.3.0'\n"
    + "library_spec: [{}, {sequence: A, max_len: 0}]",
    "seqspec_version: 0.3.0\nhook: !!python/object/apply:os.getcwd []\nlibrary_spec: ~",
    """!Assay
seqspec_version: 0.3.0
library_spec:
- &shared !Region
  sequence: ÄC𝄞
  min_len: 0x4
  max_len: 1_0
  onlist: !Onlist {filename: absent.txt}
- region_id: "it's"
  regions:
  - *shared
  - {<<: *shared, region_id: merged, min_len: 3, onlist: {filename: list.txt}}
  - regions: [{regions: [{region_id: deep, sequence: '', min_len: 1, max_len: 0}]}]""",
]


def _build_schemas():
    strict_schema = json.loads(json.dumps(DESCRIPTORS["guide RNA sequences"]))
    strict_schema["fields"][0]["constraints"]["unique"] = True
    strict_schema["missingValues"].append("NA")
    constraints = {"enum": ["1", "2", "-1"], "minimum": 2, "unique": True}
    custom_fields = [
        {"name": "level", "type": "integer", "constraints": constraints},
        {
            "name": "share",
            "type": "number",
            "constraints": {"minimum": 0, "required": True},
        },
        {
            "name": "levels",
            "type": "array",
            "arrayItem": {"type": "integer", "constraints": constraints},
        },
        {"name": "pam", "type": "string"},
        {"name": "targeting", "type": "string"},
    ]
    return {
        **DESCRIPTORS,
        "guide_strict": strict_schema,
        "own": {"fields": custom_fields, "missingValues": ["."]},
    }


class _DataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.schemas = _build_schemas()
        self.genomes = {
            assembly: {
                "chr1": self.bases(1500),
                "chr2": self.bases(600),
                "chrM": "",
                "2": "ACGT",
            }
            for assembly in ("GRCh38", "GRCm39")
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def chance(self, probability):
        return self.random.random() < probability

    def bases(self, length):
        return "".join(self.random.choices("ACGTACGTacgtN", k=length))

    def spoiled(self, cells, error_rate):
        cells = [
            self.pick(*EDGE_CASE_CELLS) if self.chance(error_rate) else cell
            for cell in cells
        ]
        if self.chance(error_rate):
            cells = self.pick(
                cells[:-1], cells[:3], [*cells, "x"], [*cells, "", ""], [""] * 3, [""]
            )
        return cells

    def table(self, file, error_rate):
        name = self.pick(
            None, *self.schemas, *("guide RNA sequences", "MPRA sequence designs") * 4
        )
        file["content_type"] = self.pick(
            name, name, name, "fragments", "guide RNA sequences"
        )
        file["schema_name"] = self.pick(
            None, None, name, name, "unknown" if error_rate else name
        )
        file["max_errors"] = self.pick(None, None, 0, -1, 1, 7, 5000)
        fields = self.schemas.get(name, self.schemas["own"])["fields"]
        fields = fields + [
            {"name": f"more{i}", "type": "integer"} for i in range(self.pick(0, 0, 2))
        ]
        header = [field["name"] for field in fields]
        rows = [
            (
                self.spoiled(header, error_rate / 3)
                if self.chance(0.9)
                else [*header, header[0]]
            )
        ]
        for _ in range(self.pick(0, 3, 12, 30)):
            values = self.guide(file)
            rows.append(
                self.spoiled(
                    [values.get(f["name"]) or self.cell(f) for f in fields], error_rate
                )
            )
        delimiter = "," if file["file_format"] == "csv" else "\t"
        lines = [
            delimiter.join(self.written(cell, delimiter) for cell in row)
            for row in rows
        ]
        for _ in range(self.pick(0, 2)):
            lines.insert(self.pick(0, 0, len(lines) // 2), "# remark")
        return lines

    def guide(self, file):
        start = self.random.randrange(1, 1490)
        length = self.pick(20, 20, 20, 600)
        spacer = self.genomes.get(file["assembly"], self.genomes["GRCh38"])["chr1"][
            start:
        ][:length]
        strand = self.pick("+", "-")
        if strand == "-":
            spacer = spacer[::-1].translate(str.maketrans("ACGTacgt", "TGCAtgca"))
        return {
            "spacer": self.pick(
                spacer, spacer, spacer.upper(), spacer[1:], "A" * length
            ),
            "guide_chr": self.pick("chr1", "chr1", "1", "chr9"),
            "guide_start": str(start),
            "guide_end": str(start + length),
            "strand": strand,
        }

    def cell(self, field):
        constraints = field.get("constraints", {})
        item_schema = field.get("arrayItem", {})
        if "enum" in constraints:
            return self.pick(*constraints["enum"])
        if item_schema.get("type") == "integer":
            return self.pick("[2]", "[2, 9]")
        if field["type"] == "array":
            return json.dumps(
                item_schema.get("constraints", {}).get("enum", ["x", "y"])[
                    : self.pick(1, 2)
                ]
            )
        samples_by_type = {
            "integer": ("3", "40"),
            "number": ("0.5", "2"),
            "boolean": ("True", "1", "false"),
        }
        return self.pick(
            *samples_by_type.get(field["type"], ("ACGT", "ACGTN", "GGA", "TTACG"))
        )

    def written(self, cell, delimiter):
        if (delimiter in cell and self.chance(0.95)) or self.chance(0.1):
            return '"{}"'.format(cell.replace('"', '""'))
        return cell

    def interval(self, file, error_rate):
        layout_name = file["file_format_type"] or file["file_format"]
        field_count = intervals.WIDTHS.get(layout_name) or int(
            layout_name.strip("bedigB+") or 3
        )
        lines = self.pick(
            [], ["#remark", " \t", ""], ["track name=x"] if error_rate else []
        )
        for _ in range(self.pick(0, 5, 25)):
            ends = ("10", "600", "601", "0601", "5") if error_rate else ("10", "600")
            cells = [
                self.pick("chr1", "chr2"),
                "5",
                self.pick(*ends),
                "7",
                "1000",
                "+",
                *"1" * 12,
            ]
            if layout_name == "bigInteract":
                cells[5] = "0.5"
            delimiter = self.pick("\t", "\t", " ", " \t ") if error_rate else "\t"
            lines = [
                *lines,
                delimiter.join(self.spoiled(cells[:field_count], error_rate)),
            ]
        return lines

    def fasta(self, file, error_rate):
        edge_cases = (
            ">",
            ">a",
            ">a remark",
            ">a\tb",
            ">A",
            "> a",
            "",
            "AC GT",
            "AC-",
            "ÄC",
            "AC\r",
            " >a",
        )
        lines = [
            f">s{n}" if n % 4 == 0 else self.bases(9)
            for n in range(self.pick(0, 1, 30))
        ]
        return [
            self.pick(*edge_cases) if self.chance(error_rate * 3) else line
            for line in lines
        ]

    def fastq(self, file, error_rate):
        lines = []
        for _ in range(self.pick(0, 1, 8, 8)):
            length = self.pick(3, 4, 4, 9)
            lines += [
                "@read",
                self.bases(length),
                "+",
                self.pick("@", "+", "é") * length,
            ]
        edge_cases = ("", "AC.N", "ACXT", "@", "+x", "𝄞𝄞𝄞𝄞")
        lines = [
            self.pick(*edge_cases) if self.chance(error_rate) else line
            for line in lines
        ]
        return lines[: -self.pick(1, 2, 3)] if self.chance(error_rate * 2) else lines

    def vcf(self, file, error_rate):
        lines = ["##fileformat=VCFv4.2", "#CHROM", ""]
        chr1 = self.genomes.get(file["assembly"], self.genomes["GRCm39"])["chr1"]
        for _ in range(self.pick(0, 4, 25)):
            pos = self.pick(
                1, 511, 512, 513, 1499, 1500, self.random.randrange(1, 1500)
            )
            ref = chr1[pos - 1 :][: self.pick(1, 1, 2, 30, 1100)]
            chroms = ["chr1", "1", "GB1.1", "RS1.1", "both"]
            if error_rate:
                chroms += ["2", "chrM", "na", "lost", "CHR1"]
                ref = self.pick(
                    ref, ref, ref.upper(), ref + "A", ref[:-1] + "ß", "N" + ref[1:]
                )
            cells = [
                self.pick(*chroms),
                f"{pos:03}",
                ".",
                ref,
                self.pick("A,,T", ".", ""),
                "9.5",
            ]
            cells += ["PASS", ".", *self.pick((), ("GT", "0/1"))]
            lines.append("\t".join(self.spoiled(cells, error_rate / 2)))
        return lines

    def text_file(self, index):
        file = {"assembly": self.pick(*("GRCh38", "GRCm39") * 5, None, "hg19")}
        kind = (
            "table",
            "table",
            "table",
            "interval",
            "interval",
            "fasta",
            "fastq",
            "vcf",
            "spec",
        )[index % 9]
        file["file_format"] = self.pick("tsv", "csv") if kind == "table" else kind
        if kind == "interval":
            format_pairs = [
                *LAYOUTS,
                ("bed", None),
                ("bed", "bed4"),
                ("bigWig", "bed3"),
            ]
            file["file_format"], file["file_format_type"] = self.pick(*format_pairs)
        if kind == "spec":
            file["file_format"] = self.pick("yaml", "yaml", "yaml", "txt", "TSV", "tsv")
            file["content_type"] = "seqspec"
            file["validate_onlist_files"] = self.pick(None, True, False)
            lines = SPECS[min(index // 9, len(SPECS) - 1)].splitlines()
        else:
            lines = getattr(self, kind)(file, self.pick(0, 0, 0.03, 0.2))
        return file, [f"{line}\r" for line in lines] if self.chance(0.2) else lines

    def places(self):
        positions = sorted(
            (self.pick(0, 1), self.random.randrange(9)) for _ in range(self.pick(0, 30))
        )
        positions += [(-1, self.pick(-1, 5)), (-2, -1)] * self.pick(0, 1)
        for _ in range(self.pick(0, 0, 1, 9) if positions else 0):
            source_index = self.random.randrange(len(positions))
            positions.insert(
                self.random.randrange(len(positions)), positions.pop(source_index)
            )
        return positions

    def stored(self, content):
        gzipped = packed(content)
        midpoint = len(content) // 2
        multi_member = (
            packed(content[:midpoint]) + packed(b"") + packed(content[midpoint:])
        )
        corrupted = (
            gzipped[:-3],
            gzipped[:2],
            gzipped + b"junk",
            gzipped + b"\0" + gzipped,
            gzipped[:-5] + bytes(5),
        )
        return self.pick(
            *[gzipped] * 18,
            multi_member,
            gzipped + bytes(9),
            content,
            content,
            b"",
            *corrupted,
        )


def _build_genome_tables(gen):
    lines, sizes, report = [], [], []
    for assembly, sequences in gen.genomes.items():
        fasta_lines, width = ["stray"], 60 if assembly == "GRCh38" else 1300
        for name, bases in [*sequences.items(), ("chr1", "TTTT"), ("naïve", "AßC")]:
            fasta_lines += [
                f">{name} remark",
                *(bases[i : i + width] for i in range(0, len(bases), width)),
            ]
        lines += [
            dict(assembly=assembly, line_no=2 * n, line_text=t)
            for n, t in enumerate(fasta_lines, 1)
        ]
        declared_sizes = {
            "chr1": 1500,
            "chr2": 600 if assembly == "GRCh38" else 601,
            "chrUn": 50,
        }
        sizes += [
            dict(assembly=assembly, chrom=c, chrom_size=n)
            for c, n in declared_sizes.items()
        ]
        for aliases in (
            ("1", "GB1.1", "RS1.1", "chr1"),
            ("2", "both", "na", "chr2"),
            ("alt", "na", "both", "chr1"),
            ("lost", "na", "na", "chrUn"),
        ):
            columns = ("sequence_name", "genbank_accn", "refseq_accn", "ucsc_name")
            report.append(
                dict(zip(columns, aliases), assembly=assembly, sequence_role="scaffold")
            )
    return {"genome_lines": lines, "chrom_sizes": sizes, "assembly_report": report}


def _build_staged_tables(gen):
    files = [dict(file_id=-5, file_path="/é/list.txt", file_format="txt")]
    lines = [dict(file_id=10**12, line_no=1, line_text="unlisted")]
    records = []
    for file_id in range(270):
        file, texts = gen.text_file(file_id)
        files.append(dict(file, file_id=file_id, file_path=f"/in/file{file_id}"))
        start, drop_rate = gen.pick(1, 1, 1, 2**32 + 1), gen.pick(0, 0, 0, 0.1)
        sampled = [
            (n, text)
            for n, text in enumerate(texts, start)
            if not gen.chance(drop_rate)
        ]
        lines += [
            dict(file_id=file_id, line_no=n, line_text=text) for n, text in sampled
        ]
    for file_id in range(300, 320):
        file_format = gen.pick("bam", "bam", "cram", "bai")
        files.append(
            dict(
                file_id=file_id, file_path=f"/in/{file_id}.bam", file_format=file_format
            )
        )
        step = gen.pick(1, 1, 3, 11)
        for n, (ref_id, pos) in enumerate(gen.places(), 1):
            records.append(
                dict(
                    file_id=file_id,
                    record_no=n * step,
                    flag_bits=0,
                    ref_id=ref_id,
                    pos=pos,
                )
            )
    gen.random.shuffle(lines)
    gen.random.shuffle(records)
    return {"staged_files": files, "staged_lines": lines, "staged_alignments": records}


def _generate_uploads(gen):
    for index in range(220):
        file, lines = gen.text_file(index)
        content = "\n".join(lines).encode() + gen.pick(
            b"\n", b"\n", b"\n", b"", b"\xff\xe2\x82"
        )
        yield file, gen.pick(b"", b"", b"", b"\xef\xbb\xbf") + content
    for _ in range(30):
        valid = bam(gen.places())
        invalid = (
            valid[:-1],
            valid + b"\0",
            b"BAN" + valid[3:],
            bam([], targets=0),
            b"",
            valid + bytes(36),
        )
        yield {"file_format": "bam"}, gen.pick(*[valid] * 8, *invalid)
    for file_format in ("cram", "crai", "bai", "txt", "", None) * 4:
        yield {"file_format": file_format}, gen.pick(b"opaque", b"")


def _build_catalog_tables(gen):
    def random_timestamp():
        return datetime(2025, 6, 29, 4, 20, tzinfo=UTC) - timedelta(
            hours=gen.random.randrange(-9, 99)
        )

    def random_link():
        link = f"/reference-files/ACC{gen.random.randrange(320)}/"
        return gen.pick(link, link, link, link.rstrip("/"), None)

    entries, credentials, edits = [], [], []
    objects = [
        dict(
            object_path="/b/_hidden/list.txt",
            modified_at=random_timestamp(),
            object_bytes=b"A\n",
        )
    ]
    for index, (file, content) in enumerate(_generate_uploads(gen)):
        name = (
            gen.pick("f", "f", ".f", "a b+é%20#", "_f")
            + f"{index}.{file['file_format']}"
        )
        path = f"b/{index % 7}/{name}{gen.pick('.gz', '.gz', '', '.gz.gz')}"
        stored_bytes = gen.stored(content)
        if gen.chance(0.95):
            objects.append(
                dict(
                    object_path=f"/{path}",
                    modified_at=random_timestamp(),
                    object_bytes=stored_bytes,
                )
            )
        object_md5 = hashlib.md5(stored_bytes).hexdigest()
        content_md5 = hashlib.md5(content).hexdigest()
        for copy_index in range(gen.pick(1, 1, 1, 1, 1, 3)):
            entry_index = len(entries)
            previous_entry_links = [f"/reference-files/ACC{entry_index - 1}/"]
            entry = {
                key: value
                for key, value in file.items()
                if not copy_index or gen.chance(0.9)
            }
            entry.update(
                uuid=f"uuid-{entry_index}",
                accession=f"ACC{entry_index}",
                etag="v1",
                created_at=random_timestamp(),
                lab=gen.pick("north", "South", None),
                status=gen.pick(*["released"] * 18, "replaced", "deleted"),
                upload_status=gen.pick(
                    *["pending"] * 20, "Pending", "validated", "invalidated"
                ),
                s3_uri=gen.pick(*[f"s3://{path}"] * 30, None, ""),
                md5sum=gen.pick(*[object_md5] * 12, object_md5.upper(), None, ""),
                content_md5sum=gen.pick(
                    None, None, content_md5, "", f"stale{entry_index // 9}"
                ),
                reference_files=gen.pick(
                    None,
                    [],
                    [random_link()],
                    [random_link(), random_link()],
                    *[previous_entry_links] * 6,
                ),
            )
            entries.append(entry)
    for entry_index in range(len(entries) + 10):
        uuid = f"uuid-{entry_index}"
        for _ in range(gen.pick(0, 1, 1, 1, 1, 2)):
            credentials.append(
                dict(
                    uuid=uuid,
                    issued_at=random_timestamp(),
                    expiration=gen.pick(*EXPIRATIONS),
                )
            )
        tied_timestamp = random_timestamp()
        for _ in range(gen.pick(0, 0, 0, 1, 4)):
            edit = dict(
                edit_id=gen.random.getrandbits(60),
                uuid=uuid,
                edited_at=gen.pick(tied_timestamp, random_timestamp()),
                received_at=random_timestamp(),
                etag=gen.pick("v1", "v2", "V1"),
                status=gen.pick(None, None, "deleted", "archived"),
                upload_status=gen.pick(None, None, "pending", "validated"),
                md5sum=gen.pick(
                    None, "", entries[entry_index % len(entries)]["md5sum"]
                ),
            )
            edits += [edit] * gen.pick(1, 1, 2)
    gen.random.shuffle(edits)
    return {
        "file_catalog": entries,
        "stored_objects": objects,
        "upload_credentials": credentials,
        "catalog_edits": edits,
    }


def _build_whole_file_tables():
    chroms = [("chr1", 1500), ("chr2", 600)]
    records = [(0, 5, 2, ""), (1, 0, 2**32 - 1, "a b\t\té"), (1, 0, 2**32 - 1, "\t")]
    signals = [
        build_signal_block(3, [(0.1,), (float("nan"),), (float("-inf"),)], 2**31, 7, 3)
    ] * 7
    bed = track(
        BIGBED_MAGIC, chroms, [build_bed_block(records), b"", build_bed_block(records)]
    )
    binaries = [
        ("bigBed", bed),
        ("bigInteract", bed),
        ("bigWig", bed),
        ("bigBed", bed[:-4]),
        ("bigBed", b""),
        ("bigBed", track(BIGBED_MAGIC, chroms[:1], [build_bed_block(records)])),
        (
            "bigBed",
            track(
                BIGBED_MAGIC,
                chroms,
                [build_bed_block(records), bytes(5)],
                is_packed=False,
            ),
        ),
        (
            "bigWig",
            track(
                BIGWIG_MAGIC,
                chroms,
                [*signals, build_signal_block(2, [(4, 1.0)], span=2)],
            ),
        ),
    ]
    spec_prefix = "seqspec_version: 0.3.0\nlibrary_spec: [{region_id: rna, regions: [{region_id: p}]}]\n"
    read = (
        "{read_id: r, modality: rna, primer_id: p, strand: pos, min_len: 2, max_len: 1}"
    )
    spec_suffixes = [
        "",
        "modalities: [rna, 7]",
        "sequence_spec: [{files: [list.txt]}]",
        f"modalities: [rna, p, rna]\nsequence_spec: [&r {read}, *r, {{}}, {{<<: *r, strand: up}}]",
        f"sequence_spec: [&r {read}, {{<<: *r, modality: p, files: [{{filename: list.txt}}]}}]",
        "modalities: [rna]\nsequence_spec: [{files: [{filename: absent}, {filename: gone}]}]",
    ]
    texts = [*SPECS, *(spec_prefix + suffix for suffix in spec_suffixes)]
    return {
        "binary_uploads": [
            dict(
                upload_id=n,
                accession=f"B{n}",
                file_format=file_format,
                object_bytes=content,
            )
            for n, (file_format, content) in enumerate(binaries)
        ],
        "spec_documents": [
            dict(document_id=n, document_text=text) for n, text in enumerate(texts)
        ],
    }


def write_edge_case_tables(output_dir, seed=1):
    gen = _DataGenerator(seed)
    tables = {
        **_build_genome_tables(gen),
        **_build_staged_tables(gen),
        **_build_catalog_tables(gen),
    }
    return write_tables(
        output_dir,
        table_schemas=schema_rows(gen.schemas),
        **tables | _build_whole_file_tables(),
    )
