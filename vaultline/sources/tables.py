"""Reading source tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.sources.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table with its explicit schema (no inference); filters and projections push down."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Sources:
    """Lazy accessor for the tables of one source folder: ``Sources(spark, d).taxpayer``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]
