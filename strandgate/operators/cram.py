"""CRAM validation: container integrity, reference matching and record sort order."""

from pyspark.sql import DataFrame

from strandgate.functions.sql import exprs, let, eval_once
from strandgate.functions.text import strip_trailing_cr
from strandgate.operators import alignments
from strandgate.operators.genome import Genome
from strandgate.runtime import materialize, scratch_table
from strandgate.scaling.joins import Lookup, union_all
from strandgate.sources.objects import UnpackResult, unpack_as
from strandgate.sources.requested import prefilter_requested_objects

NO_REFERENCE = "the cram file is missing reference files."

_MULTI_REF_ID = -2
# ITF-8: leading 1 bits give the number of following bytes; a fifth byte uses only its low nibble.
_ITF8 = "[0-7].|[89AB].{3}|[CD].{5}|E.{7}|F.{9}"
_ITF8_VALUE = """IF(length(digits) < 10,
    bigint(conv(digits, 16, 10)) % shiftleft(1L, int(7 * length(digits) DIV 2)),
    shiftright(shiftleft(
        bigint(conv(substring(digits, 2, 7) || right(digits, 1), 16, 10)), 32), 32))"""
_SLICE_COLUMNS = ("file_id", "record_no", "ref_id", "pos", "records")
_HAS_UNREAD_SLICE = "count(last) < count(records) AS has_unread_slice"
_INVALID = "file is not a valid cram file: "
_DIFFERS = " differs from the reference file"


def _read_references(requests: DataFrame, objects: DataFrame) -> UnpackResult:
    """Read the object at each distinct reference_path once."""
    paths = requests.selectExpr("reference_path AS object_path")
    return unpack_as(prefilter_requested_objects(objects, paths), "text")


def _build_reference_lookup(references: UnpackResult) -> Lookup:
    """Build a lookup of the length and MD5 of each sequence in the reference files."""
    lines = references.whole_lines().withColumnRenamed("object_path", "assembly")
    genome = Genome.from_lines(
        lines.withColumn("line_text", *exprs(strip_trailing_cr("line_text")))
    )
    sequences = genome.with_checksums().selectExpr(
        "assembly AS reference_path", "chrom", "sequence_length", "sequence_md5"
    )
    return Lookup.computed(sequences, "reference_path", "chrom")


def _find_unmatched_targets(
    targets: DataFrame, slices: DataFrame, objects: DataFrame
) -> DataFrame:
    """Flag targets that conflict with the reference (``foreign``) or are missing (``absent``).

    A target conflicts if its MD5 or length differs, or if it is missing but used by a slice.
    """
    used_targets = slices.selectExpr("file_id", "ref_id", "true AS is_used").distinct()
    is_mismatch = """(is_used AND sequence_length IS NULL) OR lower(target_md5) <> sequence_md5
        OR try_cast(target_length AS BIGINT) <> sequence_length"""
    return (
        _build_reference_lookup(_read_references(targets, objects))
        .join(
            targets.join(used_targets, ["file_id", "ref_id"], "left"), "file_id", "left"
        )
        .selectExpr(
            "file_id",
            f"IF({is_mismatch}, chrom, NULL) AS foreign",
            "IF(sequence_length IS NULL, chrom, NULL) AS absent",
        )
    )


def _scan_slices(slices: DataFrame) -> DataFrame:
    """Return each non-empty slice with its ``first`` and ``last`` record.

    In an unsorted slice, ``last`` is the first out-of-order record instead. Both are null unless
    the record coordinates are stored as plain integers.
    """
    positions, ref_ids = (
        f"transform(regexp_extract_all(hex({name}), '{_ITF8}', 0), digits -> {_ITF8_VALUE})"
        for name in ("positions", "ref_ids")
    )
    ref_ids = f"IF(ref_id = {_MULTI_REF_ID}, {ref_ids}, array(bigint(ref_id)))"
    next_state = f"""IF(previous.is_misplaced, previous,
        struct(ref_id AS ref_id, pos AS pos, {alignments.IS_OUT_OF_ORDER} AS is_misplaced))"""
    next_state = let(
        "pos", "IF(has_steps, previous.pos, 0) + values[n % size(values)]", next_state
    )
    merge_expr = let("ref_id", "targets[n % size(targets)]", next_state)
    is_plain = " AND ".join(
        f"array_size({name}) IN (1, records)" for name in ("values", "targets")
    )
    first_record = """struct(targets[0] AS ref_id, IF(has_steps, pos, 0) + values[0] AS pos,
        false AS is_misplaced)"""
    scan_expr = f"""aggregate(sequence(0, int(records) - 1), first,
        (previous, n) -> IF(n = 0, previous, {merge_expr}))"""
    return materialize(
        slices.where("records > 0")
        .selectExpr("*", f"{eval_once(positions)} AS values")
        .selectExpr("*", f"{eval_once(ref_ids)} AS targets")
        .selectExpr("*", f"IF({is_plain}, {first_record}, NULL) AS first")
        .selectExpr(*_SLICE_COLUMNS, "first", f"nvl2(first, {scan_expr}, NULL) AS last")
    )


def _get_slice_boundary_records(scanned: DataFrame) -> DataFrame:
    """Reduce slices to boundary records that are unsorted iff the slices are known to be unsorted."""
    unsorted_pair = (
        "array(struct(-1L AS ref_id, 0L AS pos), struct(0L AS ref_id, 0L AS pos))"
    )
    bounds = f"""CASE
        WHEN last.is_misplaced THEN {unsorted_pair}
        WHEN last IS NOT NULL
            THEN array(struct(first.ref_id, first.pos), struct(last.ref_id, last.pos))
        WHEN ref_id <> {_MULTI_REF_ID} THEN array(struct(bigint(ref_id) AS ref_id, pos))
    END"""
    records = scanned.selectExpr(
        "file_id", "record_no", f"posexplode({bounds}) AS (side, record)"
    )
    return records.selectExpr(
        "file_id", "2 * record_no + side AS record_no", "record.*"
    )


def check_files(parts: DataFrame, references: DataFrame) -> DataFrame:
    """Validate each file, given ``cram_parts`` with file_id, lacks_reference and reference_path.

    The outcome is the first of these that applies:

    - 'no reference': the file declares no reference files.
    - 'bad reference': ``references`` has no readable object at reference_path.
    - 'invalid': a container is corrupt.
    - 'wrong reference': a target matches no reference sequence by name and MD5.
    - 'not sorted': the records are not in coordinate order.
    - 'order unknown': some record coordinates are entropy-coded.
    - 'sorted': all checks passed. Only this outcome has a read_count.
    """
    parts = scratch_table(parts, "part")
    files, slices, targets = (
        parts.where(f"part = '{p}'") for p in ("file", "slice", "target")
    )
    unpacked = _read_references(files, references)
    scanned = _scan_slices(slices)
    readable_refs = unpacked.summaries.table.where("gzip_state <> 'broken'")
    readable_refs = readable_refs.selectExpr(
        "object_path AS reference_path", "true AS is_sound"
    )
    unmatched_targets = (
        _build_reference_lookup(unpacked)
        .join(targets, "file_id", "left")
        .where("(target_md5 = sequence_md5) IS NOT TRUE")
    )
    file_stats = (
        union_all(unmatched_targets.select("file_id", "chrom"), scanned)
        .groupBy("file_id")
        .agg(
            *exprs("min(chrom) AS foreign", "sum(records) AS reads", _HAS_UNREAD_SLICE)
        )
    )
    outcome_expr = f"""CASE
        WHEN lacks_reference THEN array('no reference', '{NO_REFERENCE}')
        WHEN is_sound IS NULL THEN array('bad reference', 'the reference file cannot be read')
        WHEN problem IS NOT NULL THEN array('invalid', concat('{_INVALID}', problem))
        WHEN foreign IS NOT NULL THEN array('wrong reference', concat(foreign, '{_DIFFERS}'))
        WHEN NOT valid THEN array('not sorted', message)
        WHEN has_unread_slice THEN array('order unknown', 'its records are entropy-coded')
        ELSE array('sorted', NULL)
    END"""
    return (
        unpacked.summaries.derived(readable_refs, "reference_path")
        .join(files, "file_id", "left")
        .join(
            alignments.check_files(files, _get_slice_boundary_records(scanned)),
            "file_id",
        )
        .join(file_stats, "file_id", "left")
        .selectExpr("*", f"{outcome_expr} AS verdict")
        .selectExpr(
            "file_id",
            "verdict[0] AS outcome",
            "IF(verdict[0] = 'sorted', nvl(reads, 0), NULL) AS read_count",
            "verdict[1] AS message",
        )
    )


def check_containers(parts: DataFrame, objects: DataFrame) -> DataFrame:
    """Validate each file's containers, given ``cram_parts`` with file_id and reference_path.

    'invalid', 'wrong reference' and 'not sorted' are confirmed errors and include a message. Sort
    order is checked on record coordinates where readable, falling back to slice start positions.
    'reference unproven' means the reference is missing a target that a multi-reference slice may
    use. Otherwise the outcome is 'sound container'. ``declared_reads`` is the total record count
    declared in the slice headers.
    """
    parts = scratch_table(parts, "part")
    files, slices, targets = (
        parts.where(f"part = '{p}'") for p in ("file", "slice", "target")
    )
    sort_results = alignments.check_files(
        files, _get_slice_boundary_records(_scan_slices(slices))
    )
    findings = [
        files.selectExpr("file_id", "problem", "chrom AS foreign", "chrom AS absent"),
        slices.selectExpr(
            "file_id", "records", f"ref_id = {_MULTI_REF_ID} AS is_mixed"
        ),
        sort_results.select("file_id", "message"),
    ]
    if not targets.isEmpty():
        findings.append(_find_unmatched_targets(targets, slices, objects))
    outcome_expr = f"""CASE
        WHEN min(problem) IS NOT NULL
            THEN array('invalid', concat('{_INVALID}', min(problem)))
        WHEN min(foreign) IS NOT NULL
            THEN array('wrong reference', concat(min(foreign), '{_DIFFERS}'))
        WHEN min(message) IS NOT NULL THEN array('not sorted', min(message))
        WHEN any(is_mixed) AND min(absent) IS NOT NULL THEN array('reference unproven', NULL)
        ELSE array('sound container', NULL)
    END"""
    return (
        union_all(*findings)
        .groupBy("file_id")
        .agg(*exprs(f"{outcome_expr} AS first", "nvl(sum(records), 0) AS records"))
        .selectExpr(
            "file_id",
            "first[0] AS outcome",
            "IF(first[0] = 'invalid', NULL, records) AS declared_reads",
            "first[1] AS message",
        )
    )
