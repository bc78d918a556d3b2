"""Reference data for content validation: table schemas, chromosome sizes and genomes."""

from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager, suppress
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from strandgate.operators.genome import CHUNK_KEY, Genome
from strandgate.operators.intervals import IntervalConfig, build_chrom_size_lookup
from strandgate.operators.tabular.schemas import Schemas
from strandgate.rules import RuleProfile
from strandgate.runtime import get_bucket_count, meanwhile, get_shared_folder
from strandgate.scaling.joins import Lookup
from strandgate.sources.bucketed import BucketSpec
from strandgate.sources.builtin_schemas import DESCRIPTORS
from strandgate.sources.output import Output, TableSpec
from strandgate.sources.resource_files import build_schema_table
from strandgate.sources.tables import Inputs


class Resources:
    """Lookup tables from an input folder, each loaded lazily on first use.

    Genomes are prepared once and cached in ``genome_store`` for later runs. The default store is
    in the shared folder and is reused until the genome table changes. ``own_schemas`` adds custom
    schema descriptors by name, and ``profile`` holds custom rules. With ``decode_binaries``, runs
    also validate the content of CRAM, bigBed, bigWig and bigInteract uploads; otherwise only their
    metadata is checked.
    """

    def __init__(
        self,
        inputs: Inputs,
        genome_store: Output | None = None,
        own_schemas: Mapping[str, dict] | None = None,
        decode_binaries: bool = False,
        profile: RuleProfile = RuleProfile(),
    ):
        self._inputs = inputs
        self._genome_store = genome_store
        self._genomes: dict[frozenset[str], Genome] = {}
        self._genome_lock = Lock()
        self._own_schemas = own_schemas or {}
        self.decode_binaries = decode_binaries
        self.profile = profile
        self.accepted_intervals = IntervalConfig(
            profile.assembly_names, profile.interval_layouts
        )

    @cached_property
    def table_schemas(self) -> DataFrame:
        """Schema descriptors by name: the folder's (built-in if absent), plus custom overrides."""
        spark = self._inputs.spark
        custom = self._own_schemas
        if "table_schemas" not in self._inputs:
            return build_schema_table(spark, {**DESCRIPTORS, **custom})
        stored = self._inputs["table_schemas"]
        if not custom:
            return stored
        return stored.where(~col("schema_name").isin(list(custom))).union(
            build_schema_table(spark, custom)
        )

    @cached_property
    def schemas(self) -> Schemas:
        """The parsed ``table_schemas``."""
        return Schemas.of(self.table_schemas)

    @cached_property
    def chrom_lookup(self) -> Lookup:
        """``chrom_sizes`` as a join lookup with a known table size."""
        return build_chrom_size_lookup(self.chrom_sizes)

    @cached_property
    def chrom_sizes(self) -> DataFrame:
        """Chromosome lengths for each assembly."""
        return self.profile.with_own_assemblies(self._inputs["chrom_sizes"])

    @property
    def genome(self) -> Genome:
        """The genomes of all accepted assemblies, indexed for lookup by position."""
        return self.genome_of(self.profile.assembly_names)

    def genome_of(self, assemblies: Collection[str]) -> Genome:
        """Return genomes for the ``assemblies`` that the profile accepts, cached across threads."""
        accepted = frozenset(assemblies) & frozenset(self.profile.assembly_names)
        with self._genome_lock:
            if accepted not in self._genomes:
                self._genomes[accepted] = self._open_genome(sorted(accepted))
            return self._genomes[accepted]

    def preparing(
        self, families: Collection[str], assemblies: Collection[str]
    ) -> AbstractContextManager:
        """Return a context manager that preloads the required resources in the background."""
        loaders = {
            "vcf": lambda: self.genome_of(assemblies).contigs,
            "tabular": lambda: self.schemas,
            "interval": lambda: self.chrom_lookup,
        }
        return meanwhile(
            self._inputs.spark, *(loaders[name] for name in families if name in loaders)
        )

    def _open_genome(self, assemblies: list[str]) -> Genome:
        inputs, spark = self._inputs, self._inputs.spark
        store = self._genome_store or Output(
            spark,
            f"{get_shared_folder(spark)}/genomes-{inputs.fingerprint('genome_lines')}",
        )
        stored_names = {
            assembly: self.profile.stored_name(assembly) for assembly in assemblies
        }
        _publish_missing_assemblies(
            store, inputs["genome_lines"], set(stored_names.values())
        )
        index, assembly_report = (
            self.profile.with_own_assemblies(df).where(col("assembly").isin(assemblies))
            for df in (store.read_all("index"), inputs["assembly_report"])
        )
        chunks = [
            store.load("chunks", dict([item])) for item in store.paths("chunks").items()
        ]
        return Genome(index, chunks, assembly_report, stored_names)


def prepare_genomes(
    genome_lines: DataFrame, chrom_sizes: DataFrame, store: Output
) -> DataFrame:
    """Add any missing assemblies to ``store`` and return its full sequence index.

    ``size_agrees`` indicates whether the sequence length matches ``chrom_sizes``.
    """
    _publish_missing_assemblies(store, genome_lines, _collect_assemblies(genome_lines))
    index = store.read_all("index")
    joined = index.join(chrom_sizes, ["assembly", "chrom"], "left")
    return joined.selectExpr(
        *index.columns, "chrom_size <=> sequence_length AS size_agrees"
    )


def _publish_missing_assemblies(
    store: Output, genome_lines: DataFrame, assemblies: set[str]
) -> None:
    """Publish chunks and index for missing assemblies, retrying if another run commits first."""
    while True:
        version = store.next_version()
        missing = assemblies - (
            _collect_assemblies(store.read_all("index")) if version > 1 else set()
        )
        lines = genome_lines.where(col("assembly").isin(sorted(missing)))
        if version > 1 and (
            not missing or lines.where("startswith(line_text, '>')").isEmpty()
        ):
            return
        genome = Genome.from_lines(lines)
        chunks = TableSpec(
            *genome.chunks, buckets=BucketSpec(get_bucket_count(store.spark), CHUNK_KEY)
        )
        with suppress(FileExistsError):
            store.publish({"chunks": chunks, "index": genome.with_checksums()}, version)


def _collect_assemblies(df: DataFrame) -> set[str]:
    return set(df.agg(collect_set("assembly")).first()[0])
