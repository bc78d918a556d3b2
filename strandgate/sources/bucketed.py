"""Bucketed Parquet tables, which can be joined on their bucket keys without a shuffle.

Spark supports bucketing only for catalog tables, so a table is registered temporarily while the
folder is written or opened. The table is external, so dropping it does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strandgate.functions.sql import literal

# Each bucket is sorted, so small pages let readers skip data outside the requested key ranges.
_SMALL_PAGE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.row.count.limit": 64,
    "parquet.page.size.row.check.min": 64,
}


class BucketSpec(NamedTuple):
    """The bucket count and keys for hash bucketing. Each bucket is one file sorted by the keys."""

    count: int
    keys: Sequence[str]

    def write(self, df: DataFrame, location: str) -> None:
        """Write ``df`` as a bucketed table to a location that doesn't exist yet."""
        writer = df.repartition(self.count, *self.keys).write.options(
            **_SMALL_PAGE_OPTIONS
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer = writer.bucketBy(self.count, *self.keys).sortBy(*self.keys)
            writer.saveAsTable(table_name, "parquet", path=location)

    def read(self, spark: SparkSession, schema: StructType, location: str) -> DataFrame:
        """Read a bucketed table created by ``write``."""
        with _temp_table_name(spark) as table_name:
            spark.sql(f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
                CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS
                LOCATION {literal(location)}""")
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"strandgate_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
