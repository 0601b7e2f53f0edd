"""A file-based streaming source that receives feed deliveries atomically."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyherald.schemas import FEEDS
from skyherald.sources.files import FileSystem
from skyherald.sources.scratch import write_folder
from skyherald.sources.tables import literal_table


class Inbox:
    """The landing folder for one of the declared feeds.

    A delivery is a subfolder with any number of Parquet files. It is written to a hidden path and then
    atomically renamed into place, so a micro-batch never reads a partial delivery.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: str):
        self._spark = spark
        self._files = FileSystem(spark, folder)
        self.folder = self._files.root
        self.feed = feed
        self._files.make_folder(self.folder)

    def stream(self) -> DataFrame:
        """Return the feed as a streaming DataFrame with its declared schema."""
        reader = self._spark.readStream.schema(FEEDS[self.feed])
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def deliver(self, df: DataFrame) -> None:
        """Publish `df` as a single delivery."""
        temp_path = self._draft_folder()
        write_folder(df, temp_path)
        self.release(temp_path)

    def mark_end(self) -> None:
        """Publish an end marker so that jobs treat all batches delivered so far as complete."""
        self.deliver(with_end_marker(literal_table(self._spark, [], FEEDS[self.feed])))

    def pack(
        self, name: str, df: DataFrame, range_expr: str, upper_bounds: Sequence[int]
    ) -> list[str]:
        """Stage one partition per range of `range_expr`. `upper_bounds` are inclusive and nulls go last.

        The write takes a single pass and is idempotent per `name`, so an interrupted caller can resume.
        """
        staged_path = f"{self.folder}/_packed/{name}"
        temp_path = self._draft_folder()
        if not self._files.exists(staged_path):
            if upper_bounds:
                partition_expr = " + ".join(
                    f"int(nvl({range_expr} > {bound}, true))" for bound in upper_bounds
                )
                write_folder(
                    df.selectExpr("*", f"{partition_expr} AS parcel"),
                    temp_path,
                    "parcel",
                )
            else:
                write_folder(df, f"{temp_path}/parcel=0")
            self._files.move(temp_path, staged_path)
        return [
            f"{staged_path}/parcel={index}" for index in range(len(upper_bounds) + 1)
        ]

    def release(self, staged_path: str) -> bool:
        """Publish a staged folder. Return False if it was already published or never written (no rows)."""
        destination = f"{self.folder}/{uuid.uuid4().hex}"
        return self._files.exists(staged_path) and self._files.move(
            staged_path, destination
        )

    def _draft_folder(self) -> str:
        return f"{self.folder}/_drafts/{uuid.uuid4().hex}"


def with_end_marker(df: DataFrame) -> DataFrame:
    """Append the end marker, an all-null sentinel row, to `df`."""
    return df.union(
        df.sparkSession.range(0, 1, 1, 1).selectExpr(*["NULL"] * len(df.columns))
    )


def is_end_marker(df: DataFrame) -> str:
    """Return a SQL predicate that matches end marker rows in `df`."""
    return " AND ".join(f"{column} IS NULL" for column in df.columns)


def without_end_marker(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return `df` with end markers filtered out, and whether it contained any."""
    is_marker = is_end_marker(df)
    return df.filter(f"NOT ({is_marker})"), df.filter(is_marker).count() > 0
