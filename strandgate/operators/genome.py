"""Reference genomes as tables that can be joined by position.

The sequences of an assembly are concatenated and split into fixed-size chunks. Looking up a
range of bases is then an equi-join on the chunk number, for a genome of any size. Stored chunks
are bucketed and sorted by the join key, so a lookup never shuffles the genome and reads only the
requested ranges.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from strandgate.functions.sql import any_of, case_when, exprs, literal
from strandgate.functions.text import ascii_upper, sequence_name
from strandgate.runtime import (
    get_block_rows,
    run_concurrently,
    materialize,
    materialize_with_metrics,
)
from strandgate.scaling.joins import Lookup, union_all
from strandgate.scaling.ordering import with_running_totals

CHUNK_BASES = 512
CHUNK_KEY = ("assembly", "chunk_no")


def _split_into_chunks(df: DataFrame) -> DataFrame:
    """Explode ``bases``, starting at ``offset``, into one row per overlapping chunk.

    A row with null bases is preserved as a single row with a null piece.
    """
    capacity = f"({CHUNK_BASES} - int(offset % {CHUNK_BASES}))"
    tail = f"regexp_extract_all(substring(bases, {capacity} + 1), '(?s).{{1,{CHUNK_BASES}}}', 0)"
    pieces = f"IF(is_cut, concat(array(left(bases, {capacity})), {tail}), array(bases))"
    other_cols = [name for name in df.columns if name not in ("bases", "offset")]
    return (
        df.selectExpr("*", f"(length(bases) > {capacity}) IS TRUE AS is_cut")
        .selectExpr(
            *other_cols,
            "offset",
            "is_cut",
            f"posexplode({pieces}) AS (piece_no, piece)",
        )
        .selectExpr(
            *other_cols,
            "is_cut",
            "piece_no",
            "piece",
            f"offset DIV {CHUNK_BASES} + piece_no AS chunk_no",
            f"IF(piece_no = 0, int(offset % {CHUNK_BASES}), 0) AS piece_offset",
        )
    )


def _chunk_range_predicate(
    regions: Iterable[tuple[str, int]], chunks_per_region: int
) -> str:
    """Build a SQL predicate for chunks in the regions, merging adjacent regions into one range."""
    ranges = ["false"]
    runs = groupby(
        enumerate(sorted(regions)), lambda item: (item[1][0], item[1][1] - item[0])
    )
    for (assembly, _), run in runs:
        region_ids = [region_id for _, (_, region_id) in run]
        start = region_ids[0] * chunks_per_region
        end = (region_ids[-1] + 1) * chunks_per_region
        in_range = f"chunk_no >= {start} AND chunk_no < {end}"
        ranges.append(f"assembly = {literal(assembly)} AND {in_range}")
    return any_of(ranges)


def concat_in_order(order_by: str, text: str) -> str:
    """Build a SQL aggregate that concatenates the pieces of a chunk or allele in order."""
    return f"array_join(sort_array(collect_list(struct({order_by}, {text} AS text))).text, '')"


@dataclass(frozen=True)
class Genome:
    """Indexed and chunked reference genomes for one or more assemblies.

    ``sequences`` has assembly, chrom, sequence_start (its offset in the assembly),
    sequence_length, byte_offset and line_bases. Each table in ``chunks`` has assembly, chunk_no
    and the upper-cased chunk. ``assembly_report`` provides sequence aliases. ``stored_names``
    maps each assembly that reuses another's chunks to the name they are stored under.
    """

    sequences: DataFrame
    chunks: Sequence[DataFrame]
    assembly_report: DataFrame | None = None
    stored_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_lines(
        cls, genome_lines: DataFrame, assembly_report: DataFrame | None = None
    ) -> "Genome":
        """Build a Genome from FASTA lines (assembly, line_no, line_text).

        Sequences are deduplicated by name within each assembly, keeping the first.
        """
        is_header = "startswith(line_text, '>')"
        totals = {
            "headers_so_far": f"IF({is_header}, 1, 0)",
            "bases_so_far": f"IF({is_header}, 0, length(line_text))",
            "bytes_so_far": "octet_length(line_text) + 1",
        }
        indexed = materialize(
            with_running_totals(genome_lines, "assembly", "line_no", totals)
        )
        sequence_expr = f"""struct(
            min(bases_so_far) AS sequence_start,
            max(bases_so_far) - min(bases_so_far) AS sequence_length,
            min(bytes_so_far) AS byte_offset,
            nvl(min(bases_so_far) FILTER (WHERE NOT {is_header}) - min(bases_so_far), 0)
                AS line_bases) AS sequence"""
        chrom_expr = (
            f"max(IF({is_header}, {sequence_name('line_text')}, NULL)) AS chrom"
        )
        sequences = (
            indexed.where("headers_so_far > 0")
            .groupBy("assembly", "headers_so_far")
            .agg(*exprs(chrom_expr, sequence_expr))
            .groupBy("assembly", "chrom")
            .agg(*exprs("min_by(sequence, headers_so_far) AS first"))
            .select("assembly", "chrom", "first.*")
        )
        bases = indexed.where(f"NOT {is_header} AND line_text <> ''").selectExpr(
            "assembly",
            "bases_so_far - length(line_text) AS offset",
            f"{ascii_upper('line_text')} AS bases",
        )
        chunks = (
            _split_into_chunks(bases)
            .groupBy("assembly", "chunk_no")
            .agg(*exprs(f"{concat_in_order('piece_offset', 'piece')} AS chunk"))
        )
        sequences, chunks = run_concurrently(
            genome_lines.sparkSession,
            lambda: materialize(sequences),
            lambda: materialize(chunks),
        )
        return cls(sequences, [chunks], assembly_report)

    @cached_property
    def contigs(self) -> Lookup:
        """Lookup keyed by (assembly, chrom) that resolves contig names and aliases to sequences.

        A sequence's own name takes precedence over aliases, and an ambiguous alias resolves to
        the smallest sequence name. 'na' in the assembly report is treated as missing.
        """
        sequences = self.sequences.selectExpr(
            "assembly", "chrom AS resolved_chrom", "sequence_start", "sequence_length"
        )
        names = sequences.selectExpr("*", "resolved_chrom AS chrom")
        if self.assembly_report is not None:
            aliases = self.assembly_report.selectExpr(
                "assembly",
                "ucsc_name AS resolved_chrom",
                "explode(array(sequence_name, genbank_accn, refseq_accn)) AS chrom",
            ).where("chrom <> 'na' AND resolved_chrom <> 'na'")
            names = union_all(
                names, aliases.join(sequences, ["assembly", "resolved_chrom"])
            )
        best_match = """min_by(struct(resolved_chrom, sequence_start, sequence_length),
            struct(chrom <> resolved_chrom, resolved_chrom)) AS best"""
        resolved = names.groupBy("assembly", "chrom").agg(*exprs(best_match))
        return Lookup.computed(
            resolved.select("assembly", "chrom", "best.*"), "assembly", "chrom"
        )

    def lay_over(self, queries: DataFrame, salt_by: str) -> DataFrame:
        """Join each query's ``bases`` to its assembly's reference bases at ``offset``, by chunk.

        Returns one row per query and piece_no, with the query's ``piece``, the corresponding
        ``genome_piece``, and ``is_cut`` if the query spans multiple chunks. A query with a null
        offset yields one row with a null genome_piece.

        Sites are deduplicated before the join, so a position shared by many files does not skew
        a bucket. The set of regions to read stays small, since each is a block of chunks.
        """
        chunks_per_region = get_block_rows(queries.sparkSession)
        aliases = {
            name: literal(stored_name)
            for name, stored_name in self.stored_names.items()
        }
        stored = (
            f"nvl({case_when('assembly', aliases)}, assembly)"
            if aliases
            else "assembly"
        )
        pieces, metrics = materialize_with_metrics(
            _split_into_chunks(queries).selectExpr(
                "*", f"{stored} AS stored", "length(piece) AS span"
            ),
            regions=f"collect_set(nvl2(chunk_no, (stored, chunk_no DIV {chunks_per_region}), NULL))",
        )
        site_key = ("stored", "chunk_no", "piece_offset", "span")
        sites = (
            pieces.select(*site_key).distinct().selectExpr("*", "stored AS assembly")
        )
        in_regions = _chunk_range_predicate(metrics["regions"], chunks_per_region)
        joined = (
            sites.join(chunks.where(in_regions), list(CHUNK_KEY))
            for chunks in self.chunks
        )
        ref_bases = "substring(chunk, piece_offset + 1, span) AS genome_piece"
        lookup = Lookup.computed(
            union_all(*joined).selectExpr(*site_key, ref_bases), *site_key
        )
        return lookup.join(pieces, salt_by, "left").drop(*site_key)

    def with_checksums(self) -> DataFrame:
        """Return the sequences with sequence_md5, the MD5 of their upper-cased bases.

        Partial MD5 digests cannot be merged, so each sequence's chunks are hashed in order, in
        constant memory. Different sequences are processed in parallel across tasks.
        """
        end = "(sequence_start + sequence_length)"
        chunk_start = f"chunk_no * {CHUNK_BASES}"
        chunk_range = (
            f"sequence(sequence_start DIV {CHUNK_BASES}, ({end} - 1) DIV {CHUNK_BASES})"
        )
        overlap = f"""substring(left(chunk, int(least({end} - {chunk_start}, {CHUNK_BASES}))),
            int(greatest(sequence_start - {chunk_start}, 0)) + 1)"""
        digests = (
            self.sequences.where("sequence_length > 0")
            .selectExpr("*", f"explode({chunk_range}) AS chunk_no")
            .join(union_all(*self.chunks).hint("merge"), list(CHUNK_KEY))
            .selectExpr("assembly", "chrom", "chunk_no", f"binary({overlap}) AS part")
            .repartition("assembly", "chrom")
            .sortWithinPartitions("assembly", "chrom", "chunk_no")
            .mapInArrow(
                _digest_sequences, "assembly STRING, chrom STRING, digest STRING"
            )
        )
        return self.sequences.join(digests, ["assembly", "chrom"], "left").selectExpr(
            *self.sequences.columns, "nvl(digest, md5('')) AS sequence_md5"
        )


def _digest_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (assembly, chrom), parts in groupby(
        rows, lambda row: (row["assembly"], row["chrom"])
    ):
        md5 = hashlib.md5(usedforsecurity=False)
        for row in parts:
            md5.update(row["part"])
        yield pa.record_batch(
            {"assembly": [assembly], "chrom": [chrom], "digest": [md5.hexdigest()]}
        )
