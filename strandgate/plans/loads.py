"""Load the valid rows of submitted files into typed tables and quarantine the rest."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from strandgate import formats
from strandgate.functions.sql import exprs, is_in
from strandgate.operators import intervals
from strandgate.operators.tabular import typed
from strandgate.operators.tabular.row_rules import MPRA_DESIGNS
from strandgate.runtime import materialize
from strandgate.scaling.joins import Lookup
from strandgate.sources.filesets import FileSet
from strandgate.sources.output import Output

GUIDE_LIBRARIES = "guide RNA sequences"

# Aliases for schema field names that would be awkward or ambiguous as column names.
COLUMN_NAMES = {
    GUIDE_LIBRARIES: {"type": "guide_type"},
    MPRA_DESIGNS: {
        "name": "design_name",
        "sequence": "bases",
        "class": "design_class",
        "ref": "ref_assembly",
        "chr": "chrom",
        "start": "chrom_start",
        "end": "chrom_end",
        "SPDI": "spdi",
    },
}


class LoadedTable:
    """A typed table and its quarantine, where a file's latest load supersedes earlier ones.

    Each load appends only its own rows and a file manifest; superseded rows are filtered out at
    read time.
    """

    def __init__(self, output: Output):
        self._output = output

    def add(self, files: DataFrame, rows: DataFrame) -> None:
        """Load the ``rows`` of ``files``, quarantining those with rejection ``reasons``."""
        load_no = self._output.next_version()
        rows = materialize(
            rows.withColumn(
                "line_text", *exprs("IF(size(reasons) > 0, line_text, NULL)")
            )
        ).selectExpr("*", f"{load_no} AS load_no")
        key_columns = rows.columns[:2]
        self._output.publish(
            {
                "rows": rows.where("size(reasons) = 0").drop("line_text", "reasons"),
                "quarantine": rows.where("size(reasons) > 0").select(
                    *key_columns, "line_text", "reasons", "load_no"
                ),
                "files": files.selectExpr("file_id", f"{load_no} AS load_no"),
            },
            load_no,
        )

    def rows(self) -> DataFrame:
        """Return the valid, typed rows."""
        return self._current("rows")

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their raw line and rejection reasons."""
        return self._current("quarantine")

    def _current(self, table_name: str) -> DataFrame:
        rows = self._output.read_all(table_name)
        if len(self._output.versions()) > 1:
            loads = self._output.read_all("files")
            latest_loads = loads.groupBy("file_id").agg(
                *exprs("max(load_no) AS load_no")
            )
            rows = Lookup(latest_loads, "file_id", "load_no").join(
                rows, rows.columns[1]
            )
        return rows.drop("load_no")


def load_tables(
    files: FileSet,
    table_schemas: DataFrame,
    schema_name: str,
    output: Output,
    column_names: Mapping[str, str] | None = None,
) -> LoadedTable:
    """Load the rows of all tables that use ``schema_name``, cast to its declared types."""
    if column_names is None:
        column_names = COLUMN_NAMES.get(schema_name, {})
    tables = typed.filter_tables_by_schema(files, table_schemas, schema_name)
    target_table = LoadedTable(output)
    target_table.add(tables.files, typed.typed_rows(tables, schema_name, column_names))
    return target_table


def load_intervals(
    files: FileSet, chrom_sizes: DataFrame, output: Output
) -> LoadedTable:
    """Load interval files of every layout into a single table."""
    files = files.where(is_in("file_format", formats.INTERVAL_FORMATS))
    target_table = LoadedTable(output)
    target_table.add(files.files, intervals.parse_typed_rows(files, chrom_sizes))
    return target_table
