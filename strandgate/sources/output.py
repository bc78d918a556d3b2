"""Versioned output folders that publish a run's tables atomically.

A run writes its tables to a new subfolder and then commits it with a numbered marker under
``_versions``. Partial writes from an interrupted run are never visible, and nothing is ever
overwritten or deleted.
"""

import json
import uuid
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strandgate.runtime import run_concurrently, make_temp_path
from strandgate.sources.bucketed import BucketSpec
from strandgate.sources.filesystem import Folder


@dataclass(frozen=True)
class TableSpec:
    """A table to publish with a custom format, partitioning or bucketing."""

    rows: DataFrame
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    buckets: BucketSpec | None = None

    def write(self, location: str) -> None:
        """Write the rows to a location that doesn't exist yet."""
        if self.buckets:
            self.buckets.write(self.rows, location)
        else:
            self.rows.write.format(self.format).partitionBy(*self.partition_by).save(
                location
            )


class Output:
    """Versioned storage for a job's tables. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._markers = Folder(spark, f"{self.location}/_versions")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Output":
        """Create an empty output in the session's shared folder."""
        return cls(spark, make_temp_path(spark, purpose))

    def versions(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        names = (name.removesuffix(".json") for name in self._markers.names())
        return sorted(int(name) for name in names if name.isdigit())

    def has(self, version: int) -> bool:
        """Return whether the given version has been published."""
        return self._markers.has(f"{version}.json")

    def next_version(self) -> int:
        """Return the next version number."""
        return max(self.versions(), default=0) + 1

    def publish(
        self, tables: Mapping[str, DataFrame | TableSpec], version: int | None = None
    ) -> None:
        """Write the tables and commit them as a single version, by default the next one."""
        version = self.next_version() if version is None else version
        folder = f"v{version}-{uuid.uuid4().hex[:12]}"
        tables = {
            name: t if isinstance(t, TableSpec) else TableSpec(t)
            for name, t in tables.items()
        }
        run_concurrently(
            self.spark,
            *(
                partial(t.write, f"{self.location}/{folder}/{name}")
                for name, t in tables.items()
            ),
        )
        metadata = {
            name: {
                "format": t.format,
                "schema": t.rows.schema.jsonValue(),
                "buckets": t.buckets,
            }
            for name, t in tables.items()
        }
        self._markers.create(
            f"{version}.json", json.dumps({"folder": folder, "tables": metadata})
        )

    def paths(self, name: str) -> dict[int, str]:
        """Return a table's path in each published version that contains it, oldest first."""
        root = Folder(self.spark, self.location)
        published_versions = set(self.versions())
        attempt_counts = Counter(folder.partition("-")[0] for folder in root.names())
        paths_by_version = {}
        for folder in root.holding(name, among="v[0-9]*-*"):
            version = int(folder.partition("-")[0][1:])
            if version not in published_versions:
                continue
            if (
                attempt_counts[f"v{version}"] == 1
                or self._marker(version)["folder"] == folder
            ):
                paths_by_version[version] = f"{self.location}/{folder}/{name}"
        return dict(sorted(paths_by_version.items()))

    def path(self, name: str) -> str:
        """Return the path of the latest version of a table."""
        return max(self._existing(name).items())[1]

    def read(self, name: str, default: DataFrame | None = None) -> DataFrame:
        """Read the latest version of a table, falling back to ``default`` if one is given."""
        paths = self._existing(name) if default is None else self.paths(name)
        return self.load(name, dict([max(paths.items())])) if paths else default

    def read_all(self, name: str) -> DataFrame:
        """Read all versions of an append-only table as one DataFrame."""
        return self.load(name, self._existing(name))

    def load(self, name: str, paths: Mapping[int, str]) -> DataFrame:
        """Load the given ``paths`` as one DataFrame. Bucketing is preserved only for a single path."""
        metadata = self._marker(max(paths))["tables"][name]
        schema = StructType.fromJson(metadata["schema"])
        locations = list(paths.values())
        if metadata["buckets"] and len(locations) == 1:
            return BucketSpec(*metadata["buckets"]).read(self.spark, schema, *locations)
        return self.spark.read.load(locations, metadata["format"], schema)

    def _existing(self, name: str) -> dict[int, str]:
        if not (paths := self.paths(name)):
            raise LookupError(f"no table '{name}' was published in {self.location}")
        return paths

    def _marker(self, version: int) -> dict:
        return json.loads(self._markers.read(f"{version}.json"))
