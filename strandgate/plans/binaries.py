"""Validate binary uploads from their raw bytes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from strandgate import formats
from strandgate.functions.sql import is_in
from strandgate.operators import alignments, cram, tracks
from strandgate.operators.integrity import IS_READABLE
from strandgate.operators.intervals import IntervalConfig
from strandgate.operators.relations import with_first_reference
from strandgate.runtime import materialize, scratch_table, with_row_ids
from strandgate.scaling.joins import Lookup, salted_join
from strandgate.sources.cram import cram_parts
from strandgate.sources.objects import explode_alignment_runs, unpack_as
from strandgate.sources.requested import (
    prefilter_requested_objects,
    with_candidate_purposes,
)
from strandgate.sources.tracks import track_parts

Transform = Callable[[DataFrame], DataFrame]


def _check_distinct_objects(
    entries: DataFrame, objects: DataFrame, decode: Transform, check: Transform
) -> DataFrame:
    """Check each stored object once per distinct argument set and join the results to the entries.

    ``entries`` has uuid, object_path, file_format and any other argument columns. ``decode`` splits
    objects, tagged with their file_format, into parts. ``check`` receives the parts with a file_id
    and the arguments, and returns one row per file_id.
    """
    request_key = f"struct({', '.join(entries.drop('uuid').columns)}) AS request"
    distinct_requests = with_row_ids(entries.drop("uuid").distinct(), "file_id")
    files = Lookup.computed(distinct_requests, "object_path", "file_format")
    requested_objects = files.table.selectExpr("object_path", "file_format AS purpose")
    candidate_objects = with_candidate_purposes(
        objects, requested_objects, ["cram", *formats.BINARY_TRACK_FORMATS]
    )
    parts = decode(
        candidate_objects.selectExpr("*", "explode(purposes) AS file_format").drop(
            "purposes"
        )
    )
    file_results = check(files.join(scratch_table(parts), "object_path"))
    results = (
        files.table.selectExpr("file_id", request_key)
        .join(file_results, "file_id")
        .drop("file_id")
    )
    results_by_request = Lookup.computed(results, "request")
    return results_by_request.join(
        entries.selectExpr("uuid", request_key), "uuid"
    ).drop("request")


def check_bams(entries: DataFrame, objects: DataFrame) -> DataFrame:
    """Classify each readable BAM upload as 'invalid', 'not sorted' or 'sorted' and count reads."""
    bams = entries.where("file_format = 'bam'").select("uuid", "object_path")
    unpacked = unpack_as(prefilter_requested_objects(objects, bams), "bam")
    file_exprs = ("*", "object_path AS file_id", "'bam' AS file_format")
    readable_files = unpacked.summaries.table.where(IS_READABLE).selectExpr(*file_exprs)
    sort_results = alignments.check_files(
        readable_files, explode_alignment_runs(unpacked.runs.selectExpr(*file_exprs))
    )
    outcomes = readable_files.join(sort_results, "file_id").selectExpr(
        "object_path",
        """CASE WHEN decode_error IS NOT NULL THEN 'invalid'
            WHEN valid THEN 'sorted' ELSE 'not sorted' END AS outcome""",
        "IF(decode_error IS NULL, read_count, NULL) AS read_count",
    )
    return (
        Lookup.computed(outcomes, "object_path").join(bams, "uuid").drop("object_path")
    )


def check_tracks(
    entries: DataFrame,
    objects: DataFrame,
    chrom_sizes: DataFrame,
    config: IntervalConfig = IntervalConfig(),
) -> DataFrame:
    """Validate each stored bigBed, bigWig and bigInteract upload and count its rows."""
    track_entries = entries.where(
        is_in("file_format", formats.BINARY_TRACK_FORMATS)
    ).selectExpr(
        "uuid",
        "object_path",
        "object_path AS file_path",
        "file_format",
        "file_format_type",
        "assembly",
    )

    def check_parts(parts: DataFrame) -> DataFrame:
        return tracks.check_files(tracks.Tracks(parts), chrom_sizes, config)

    return _check_distinct_objects(track_entries, objects, track_parts, check_parts)


def check_crams(
    entries: DataFrame, objects: DataFrame, catalog: DataFrame | None
) -> DataFrame:
    """Run ``cram.check_containers`` on each stored CRAM upload.

    The first item of reference_files identifies a ``catalog`` entry, or an object_path if there is
    no catalog. The outcome is 'no reference' unless it resolves to a stored object.
    """
    crams = entries.where("file_format = 'cram'").select(
        "uuid", "object_path", "reference_files"
    )
    if catalog is None:
        crams = crams.selectExpr("*", "get(reference_files, 0) AS reference_path")
    else:
        crams = with_first_reference(crams, catalog)
    stored_paths = objects.selectExpr(
        "object_path AS reference_path", "true AS has_reference"
    )
    crams = materialize(
        salted_join(crams, stored_paths, ["reference_path"], "uuid", "left")
    )
    results = _check_distinct_objects(
        crams.selectExpr(
            "uuid", "object_path", "'cram' AS file_format", "reference_path"
        ),
        objects,
        cram_parts,
        lambda parts: cram.check_containers(parts, objects),
    )
    return results.join(crams, "uuid").selectExpr(
        "uuid",
        "IF(has_reference, outcome, 'no reference') AS outcome",
        "IF(has_reference, declared_reads, NULL) AS declared_reads",
        f"IF(has_reference, message, '{cram.NO_REFERENCE}') AS message",
    )
