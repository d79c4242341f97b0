"""Named, versioned tables of fitted models in the shared folder.

Saving a model replaces it for everyone who loads it afterwards, while a result that was
declared on an earlier version can still be computed: every version has its own folder.
A version counts from the moment its row is in the list of versions, which is written
last, so a save that failed halfway is never loaded.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import shared_dir

VERSIONS = "version int, folder string, trained_on string"


class ModelStore:
    """Models under ``root``, by default a folder of the session's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self._spark = spark
        self._root = (root or f"{shared_dir(spark)}/models").rstrip("/")

    def versions(self, name: str) -> DataFrame:
        """``(version, folder, trained_on)`` of a model's finished versions; no rows if it was never saved."""
        try:
            return self._spark.read.schema(VERSIONS).parquet(f"{self._root}/{name}/versions")
        except AnalysisException:
            return self._spark.createDataFrame([], VERSIONS)

    def save(self, name: str, models: DataFrame, trained_on: str = "") -> int:
        """Store a table of models as the new version of ``name``.

        ``trained_on`` says what the models were fitted to, so that ``find`` can tell whether
        they still fit the data.
        """
        version = (self.versions(name).agg(F.max("version")).first()[0] or 0) + 1
        folder = f"{version}-{uuid.uuid4().hex[:12]}"
        models.write.parquet(f"{self._root}/{name}/{folder}")
        entry = self._spark.createDataFrame([(version, folder, trained_on)], VERSIONS)
        entry.coalesce(1).write.mode("append").parquet(f"{self._root}/{name}/versions")
        return version

    def _read_latest(self, name: str, versions: DataFrame) -> DataFrame | None:
        row = versions.orderBy(F.desc("version"), "folder").first()
        return None if row is None else self._spark.read.parquet(f"{self._root}/{name}/{row['folder']}")

    def load(self, name: str, version: int | None = None) -> DataFrame:
        """A stored version, by default the latest."""
        known = self.versions(name)
        found = self._read_latest(name, known if version is None else known.where(F.col("version") == version))
        if found is None:
            raise LookupError(f"no stored model {name!r}" + ("" if version is None else f" of version {version}"))
        return found

    def find(self, name: str, trained_on: str) -> DataFrame | None:
        """The latest version fitted to exactly this, or None."""
        return self._read_latest(name, self.versions(name).where(F.col("trained_on") == trained_on))
