"""Custom rules for a validation run, defined as overrides of the archive's defaults."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from strandgate import formats
from strandgate.formats import IntervalLayout
from strandgate.operators.tabular.row_rules import RowRule
from strandgate.scaling.joins import union_all


@dataclass(frozen=True)
class Assembly:
    """A custom assembly, defined in the input tables or based on the one named by ``like``."""

    name: str
    like: str | None = None
    without_chroms: Sequence[str] = ()


@dataclass(frozen=True)
class RuleProfile:
    """Rule overrides for a validation run; an empty profile keeps the defaults.

    ``gzip`` maps each file format to whether gzip is required (True), forbidden (False) or
    optional (None). ``layouts`` allows additional (file_format, file_format_type) pairs, and
    ``fasta_messages`` overrides the messages for FASTA result codes.
    """

    gzip: Mapping[str, bool | None] = field(default_factory=dict)
    assemblies: Sequence[Assembly] = ()
    layouts: Mapping[tuple[str, str | None], IntervalLayout] = field(
        default_factory=dict
    )
    fasta_messages: Mapping[int, str] = field(default_factory=dict)
    allow_extra_columns: bool = True
    row_rules: Sequence[RowRule] = ()

    @classmethod
    def from_json(cls, config: Mapping) -> "RuleProfile":
        """Build a profile from parsed JSON, where each layout specifies its format and type."""
        layouts = {}
        for layout in map(dict, config.get("layouts", ())):
            format_key = layout.pop("file_format"), layout.pop("file_format_type", None)
            layouts[format_key] = IntervalLayout(**layout)
        converted = {
            "assemblies": [Assembly(**spec) for spec in config.get("assemblies", ())],
            "layouts": layouts,
            "fasta_messages": {
                int(n): msg for n, msg in config.get("fasta_messages", {}).items()
            },
            "row_rules": [RowRule(**spec) for spec in config.get("row_rules", ())],
        }
        return cls(**{**config, **converted})

    @property
    def gzip_policy(self) -> dict[str, bool | None]:
        """The archive's gzip policy with this profile's overrides applied."""
        return {**formats.GZIP_POLICY, **self.gzip}

    @property
    def assembly_names(self) -> tuple[str, ...]:
        """The assemblies that a file may declare."""
        return tuple(
            dict.fromkeys([*formats.ASSEMBLIES, *(asm.name for asm in self.assemblies)])
        )

    @property
    def interval_layouts(self) -> dict[tuple[str, str | None], IntervalLayout]:
        """The layouts that a file may declare."""
        return {**formats.INTERVAL_LAYOUTS, **self.layouts}

    def stored_name(self, assembly: str) -> str:
        """Resolve an assembly to the name used for it in the input tables."""
        return {asm.name: asm.like for asm in self.assemblies}.get(assembly) or assembly

    def with_own_assemblies(self, table: DataFrame) -> DataFrame:
        """Add or replace the rows for each custom assembly in a table keyed by ``assembly``."""
        if not self.assemblies:
            return table
        parts = [
            table.where(~col("assembly").isin([asm.name for asm in self.assemblies]))
        ]
        for asm in self.assemblies:
            rows = table.where(col("assembly") == self.stored_name(asm.name))
            if "chrom" in table.columns:
                rows = rows.where(~col("chrom").isin(list(asm.without_chroms)))
            parts.append(rows.withColumn("assembly", lit(asm.name)))
        return union_all(*parts)
