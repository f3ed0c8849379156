"""Readers for the raw feed tables.

A feed folder holds one Parquet dataset per feed (as landed by the ingest job
or exported by an upstream system): daily staffing, the provider snapshot, the
health citations and the drive listing of incoming files. Reading is lazy;
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

STAFFING = "nurse_staffing_daily"
PROVIDERS = "provider_info"
CITATIONS = "health_citations"
LISTING = "drive_files"


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Feeds:
    """The raw feeds found in one folder."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(feed_path(self.folder, name))

    def staffing(self) -> DataFrame:
        return self.read(STAFFING)

    def providers(self) -> DataFrame:
        return self.read(PROVIDERS)

    def citations(self) -> DataFrame:
        return self.read(CITATIONS)

    def listing(self) -> DataFrame:
        return self.read(LISTING)
