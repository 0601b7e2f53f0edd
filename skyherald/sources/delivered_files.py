"""Layouts and I/O for the five headerless CSV inputs: countries, airlines, airports, planes and routes."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyherald.functions.literals import is_in, text
from skyherald.sources.files import FileSystem


@dataclass(frozen=True)
class FileLayout:
    """The schema and validation rules for one input file."""

    table: str
    schema: str
    null_marker: str = "\\N"
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"{self.table}.dat"

    @property
    def fields(self) -> dict[str, str]:
        """A mapping of field name to SQL type."""
        return dict(field_ddl.split() for field_ddl in self.schema.split(","))

    @property
    def brings_ids(self) -> bool:
        """Whether the file has an id field. If not, a row's id is its line number."""
        return "id" in self.fields


COUNTRIES = FileLayout(
    "countries",
    "name string, iso_code string, dafif_code string",
    null_marker="",
    required=("name",),
    max_lengths={"iso_code": 2, "dafif_code": 3},
)
AIRLINES = FileLayout(
    "airlines",
    "id bigint, name string, alias string, iata string, icao string, callsign string, "
    "country string, active string",
    required=("id",),
    max_lengths={"iata": 10, "icao": 10, "active": 1},
)
AIRPORTS = FileLayout(
    "airports",
    "id bigint, name string, city string, country string, iata string, icao string, "
    "latitude double, longitude double, altitude int, timezone double, dst string, "
    "tz_database_time_zone string, type string, source string",
    required=("id",),
    max_lengths={"iata": 3, "icao": 4, "dst": 1},
)
PLANES = FileLayout(
    "planes",
    "name string, iata string, icao string",
    max_lengths={"iata": 10, "icao": 10},
)
ROUTES = FileLayout(
    "routes",
    "airline string, airline_id bigint, source_airport string, source_airport_id bigint, "
    "destination_airport string, destination_airport_id bigint, codeshare string, stops int, "
    "equipment string",
)
LAYOUTS = (COUNTRIES, AIRLINES, AIRPORTS, PLANES, ROUTES)

# Sort key that restores each file's line order in the output of `read_lines`.
FILE_ORDER = ["part_path", "split_start", "split_row"]


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines of the five files, including blank ones, with `file_name` and `FILE_ORDER` columns.

    Each input is a single file or a folder of part files ordered by name, and is read in parallel. Both
    LF and CRLF line endings are supported.
    """
    input_dfs = (
        spark.read.text(f"{folder}/{layout.file_name}", lineSep="\n").selectExpr(
            f"{text(layout.file_name)} AS file_name",
            "IF(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line",
            "_metadata.file_path AS part_path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS split_row",
        )
        for layout in LAYOUTS
    )
    return reduce(DataFrame.union, input_dfs)


def write_files(lines: DataFrame, folder: str, line_sep: str = "\n") -> None:
    """Write `lines` to a new `folder` as the five inputs, each sorted by `line_id`."""
    file_names = [layout.file_name for layout in LAYOUTS]
    (
        lines.filter(is_in("file_name", file_names))
        .repartitionByRange("file_name", "line_id")
        .sortWithinPartitions("file_name", "line_id")
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .text(folder, lineSep=line_sep)
    )
    fs = FileSystem(lines.sparkSession, folder)
    for name in file_names:
        fs.make_folder(f"{folder}/file_name={name}")
        fs.move(f"{folder}/file_name={name}", f"{folder}/{name}")
