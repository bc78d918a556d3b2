"""File formats, layouts, assemblies and statuses accepted by the archive."""

from dataclasses import dataclass

ASSEMBLIES = ("GRCh38", "GRCm39")

# Catalog statuses of entries that are no longer considered part of the archive.
WITHDRAWN_STATUSES = ("replaced", "deleted")

# Formats that must be submitted gzipped.
GZIPPED_FORMATS = tuple(
    """bam bed bedpe csfasta csqual csv dat fasta fastq gaf gds gff gtf mtx obo owl
    tagAlign tar tbi tsv txt vcf wig xml yaml""".split()
)
# Formats for which gzip is optional. Any format in neither list must not be gzipped.
GZIP_OPTIONAL_FORMATS = ("cram", "crai")
GZIP_POLICY = dict.fromkeys(GZIPPED_FORMATS, True) | dict.fromkeys(
    GZIP_OPTIONAL_FORMATS
)

ALIGNMENT_FORMATS = ("bam", "cram")
TABULAR_FORMATS = ("tsv", "csv")
BINARY_TRACK_FORMATS = ("bigBed", "bigWig", "bigInteract")
INTERVAL_FORMATS = ("bed", "bedpe", *BINARY_TRACK_FORMATS)
# Interval formats whose layout must be specified in file_format_type.
TYPED_INTERVAL_FORMATS = ("bed", "bigBed")

# Characters allowed in a read sequence.
READ_ALPHABET = "ACGTNacgtn."

# Content types that need special handling.
HEADERLESS_CONTENT_TYPES = ("fragments",)
GUIDE_CONTENT_TYPES = ("guide RNA sequences", "prime editing guide RNA sequences")
SPEC_CONTENT_TYPE = "seqspec"

# Required fields for a targeting guide.
TARGETING_FIELDS = ("guide_chr", "guide_start", "guide_end", "strand", "pam")


@dataclass(frozen=True)
class IntervalLayout:
    """Field layout of an interval file type. Field positions are 1-based.

    The first ``standard`` fields are BED fields, followed by ``extra`` additional fields (any
    number if None). ``numbers`` and ``uints`` list the numeric and unsigned integer positions.
    """

    standard: int
    extra: int | None = 0
    tabs_only: bool = False
    numbers: tuple[int, ...] = ()
    uints: tuple[int, ...] = ()


# Layout for each allowed (file_format, file_format_type) pair.
INTERVAL_LAYOUTS = {
    **{("bed", f"bed{n}"): IntervalLayout(n) for n in (3, 5, 6, 9, 12)},
    **{("bed", f"bed{n}+"): IntervalLayout(n, None, tabs_only=True) for n in (3, 6, 9)},
    ("bed", "bedGraph"): IntervalLayout(3, 1, numbers=(4,)),
    ("bed", "mpra_starr"): IntervalLayout(6, 5, numbers=(7, 8, 9, 10, 11)),
    ("bedpe", None): IntervalLayout(3, None),
    ("bigBed", "bed3"): IntervalLayout(3),
    ("bigBed", "bed3+"): IntervalLayout(3, None, tabs_only=True),
    ("bigWig", None): IntervalLayout(3, 1, numbers=(4,)),
    ("bigInteract", None): IntervalLayout(5, 13, numbers=(6,), uints=(10, 11, 15, 16)),
}
