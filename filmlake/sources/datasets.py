"""Input schema definitions for the eight staged datasets and the ratings feed."""

import re
import zlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from filmlake.functions.text import NULL_MARKER
from filmlake.storage.columns import Columns, to_schema_ddl


@dataclass(frozen=True, eq=False)
class Dataset:
    """Schema and CSV parsing options for an input table.

    ``null_marker`` is parsed as null in all columns, and ``number_null_marker`` only in numeric columns.
    A line is rejected if any column in ``required_numbers`` or ``ids`` is null.
    """

    name: str
    columns: Columns
    null_marker: str | None = None
    allow_short_lines: bool = False
    required_numbers: tuple[str, ...] = ()
    number_null_marker: str | None = None
    ids: tuple[str, ...] = ()

    @property
    def table_name(self) -> str:
        """The dataset name if it is a valid table name, otherwise a sanitized name with a disambiguating hash."""
        if re.fullmatch("[a-z][a-z0-9_]*(?<!_rejects)", self.name):
            return self.name
        return f"dataset_{re.sub('[^a-z0-9]', '_', self.name.lower())}_{zlib.crc32(self.name.encode()):08x}"

    def parquet_path(self, staging_dir: str) -> str:
        """Return the path of this dataset's Parquet file or directory under ``staging_dir``."""
        return f"{staging_dir}/{self.name}.parquet"

    def read_parquet(self, spark: SparkSession, staging_dir: str) -> DataFrame:
        """Read the table from ``staging_dir`` using the declared schema."""
        return spark.read.schema(to_schema_ddl(self.columns)).parquet(
            self.parquet_path(staging_dir)
        )

    def positional(self) -> "Dataset":
        """Return a copy of the dataset with all columns typed as strings and named by position."""
        return replace(
            self,
            columns={f"string_field_{i}": "string" for i in range(len(self.columns))},
        )


NAME_BASICS = Dataset(
    "name_basics",
    {
        "nconst": "string",
        "primary_name": "string",
        "birth_year": "string",
        "death_year": "string",
        "primary_profession": "string",
        "known_for_titles": "string",
    },
)
TITLE_BASICS = Dataset(
    "title_basics",
    {
        "tconst": "string",
        "title_type": "string",
        "primary_title": "string",
        "original_title": "string",
        "is_adult": "bigint",
        "start_year": "bigint",
        "end_year": "string",
        "runtime_minutes": "string",
        "genres": "string",
    },
    null_marker=NULL_MARKER,
    allow_short_lines=True,
)
TITLE_CREW = Dataset(
    "title_crew", {"tconst": "string", "directors": "string", "writers": "string"}
)
TITLE_PRINCIPALS = Dataset(
    "title_principals",
    {
        "tconst": "string",
        "ordering": "bigint",
        "nconst": "string",
        "category": "string",
        "job": "string",
        "characters": "string",
    },
)
TITLE_RATINGS = Dataset(
    "title_ratings",
    {"tconst": "string", "average_rating": "double", "num_votes": "bigint"},
)

REGIONAL_FILMS = Dataset(
    "regional_films",
    {
        "release_year": "bigint",
        "title": "string",
        "director": "string",
        "cast_names": "string",
        "genre": "string",
        "release_month": "string",
        "release_day": "double",
        "gross_crores": "double",
    },
)
REGIONAL_ACTORS = Dataset(
    "regional_actors", {"performer_name": "string", "height_cm": "bigint"}
)
REGIONAL_ACTRESSES = Dataset(
    "regional_actresses",
    {"performer_name": "string", "height_cm": "bigint", "debut_role": "string"},
)

RATING_FEED = Dataset(
    "rating_feed",
    {
        "update_id": "bigint",
        "tconst": "string",
        "average_rating": "double",
        "num_votes": "bigint",
        "snapshot_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
)

MAIN_DATASETS = (NAME_BASICS, TITLE_BASICS, TITLE_CREW, TITLE_PRINCIPALS, TITLE_RATINGS)
REGIONAL_DATASETS = (REGIONAL_FILMS, REGIONAL_ACTORS, REGIONAL_ACTRESSES)
STAGED_DATASETS = MAIN_DATASETS + REGIONAL_DATASETS
