"""Readers for the service's tables and recorded feeds in a folder of Parquet data."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyherald.schemas import SCHEMAS


class TableReader(Protocol):
    """An interface for reading tables by name, implemented by table folders, stores and transactions."""

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class TableFolder:
    """A folder with one `<name>.parquet` file or directory per table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, skipping schema inference."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so its size is known and it needs no scan tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
