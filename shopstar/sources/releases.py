"""Tables that are published together, in one step.

A run writes its tables to a new folder, where nobody reads them yet. When all are
complete, one small record names the folder of each. Readers go by the records, so
they find the tables of one run, also while another run writes or after it stopped
halfway. A record is a single file, which Spark moves into place once it is written.

Releases have names, such as their date, and the greatest name is the current one.
Publishing a name again replaces that release. Folders that no record names any more
are kept, since a reader may still be using them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.sources.warehouse import overwrite_table, path_exists

RECORD = "release string, number long, run string, tables map<string,string>"


class NothingPublishedError(LookupError):
    """No release of that name exists."""


@dataclass(frozen=True)
class Releases:
    """The releases stored under ``folder``."""

    spark: SparkSession
    folder: str

    def new_run(self) -> str:
        """A new name for a run; its tables belong in ``run_path`` of it."""
        return uuid.uuid4().hex

    def run_path(self, run: str, table: str) -> str:
        return f"{self.folder}/runs/{run}/{table}"

    def publish(self, release: str, run: str, tables: Mapping[str, str]) -> None:
        """Let readers of ``release`` see the tables of ``run``: for each name, the
        path that it was written to."""
        number = max((r["number"] for r in self._latest()), default=0) + 1
        inside = {name: path.removeprefix(f"{self.folder}/") for name, path in tables.items()}
        record = self.spark.createDataFrame([(release, number, run, inside)], RECORD)
        record.coalesce(1).write.mode("append").json(f"{self.folder}/releases")

    def _latest(self) -> list:
        """The valid record of each release, by name."""
        if not path_exists(self.spark, f"{self.folder}/releases"):
            return []
        records = self.spark.read.schema(RECORD).json(f"{self.folder}/releases")
        order = F.struct("number", "run")  # runs that end together are ordered alike for all readers
        newest = records.groupBy("release").agg(F.max_by(F.struct("number", "tables"), order).alias("record"))
        return newest.select("release", "record.*").orderBy("release").collect()

    def names(self) -> list[str]:
        """All releases, the current one last."""
        return [r["release"] for r in self._latest()]

    def paths(self, release: str | None = None) -> dict[str, str]:
        """Where the tables of a release are, by default those of the current one."""
        found = {r["release"]: r["tables"] for r in self._latest()}
        name = release or max(found, default=None)
        if name not in found:
            raise NothingPublishedError(f"{self.folder} has no release {name or 'yet'}")
        return {table: f"{self.folder}/{path}" for table, path in found[name].items()}


def replace_table(tables: Releases, name: str, rows: DataFrame) -> None:
    """Replace the named table with ``rows``, which may be computed from it."""
    run = tables.new_run()
    path = tables.run_path(run, name)
    overwrite_table(rows, path)
    tables.publish(name, run, {name: path})


def read_named_table(tables: Releases, name: str) -> DataFrame:
    return tables.spark.read.parquet(tables.paths(name)[name])
