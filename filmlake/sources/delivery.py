"""Read delivered text files as lines with their source positions."""

import logging
import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from os import PathLike, fspath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.operators.joins import lookup_join, materialize_with_stats
from filmlake.operators.lists import union_tagged
from filmlake.session import rebind_to_session, clone_session
from filmlake.sources.datasets import STAGED_DATASETS, Dataset
from filmlake.storage.files import Folder
from filmlake.storage.scratch import new_run_id

log = logging.getLogger(__name__)

# Schema of a Parquet line archive.
LINE_COLUMNS = {
    "line_id": "bigint",
    "dataset": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
# A line's source position. Files are read in blocks by parallel tasks, and each task can only number its own lines.
POSITION_COLUMNS = ("file_name", "block_start", "line_in_block")

_DATASETS_BY_NAME = {dataset.name: dataset for dataset in STAGED_DATASETS}
_VERSION_PREFIX = "edition_"
_COMPLETE_FILE = "_COMPLETE"
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_TASK = 2**33


@dataclass(frozen=True)
class Delivery:
    """A folder of ``csv`` or ``tsv`` files, each with a header line and one record per line.

    A dataset such as ``title_basics`` matches ``title_basics.csv`` or ``title.basics.csv.gz`` (case-insensitive),
    files with a number or date suffix such as ``title_basics_part2.csv``, and any files under a folder named
    ``<name>`` or ``dataset=<name>``. Any other file raises an error unless ``skip_unrecognised`` is set.
    Alternatively, the folder may contain an archive with one row per line, ``<kind>_lines.parquet``. Lines end in
    LF, CR or CRLF unless ``line_ending`` is given.
    """

    spark: SparkSession
    folder: str
    kind: str = "csv"
    line_ending: str | None = None
    skip_unrecognised: bool = False

    def datasets(self) -> list[Dataset]:
        """Return the datasets present in the delivery. Undeclared datasets have an empty schema."""
        archive = self._archive()
        names = (
            self._paths()
            if archive is None
            else [row[0] for row in archive.select("dataset").distinct().collect()]
        )
        return [
            _DATASETS_BY_NAME.get(name) or Dataset(name, {}) for name in sorted(names)
        ]

    def lines(self, *datasets: Dataset) -> DataFrame:
        """Read the lines of the given datasets (all by default) with their ``POSITION_COLUMNS``.

        ``line_id`` is unique within a dataset.
        """
        names = [dataset.name for dataset in datasets]
        if (archive := self._archive()) is not None:
            lines = archive.withColumns(
                {
                    "block_start": F.lit(0).cast("bigint"),
                    "line_in_block": F.col("line_no"),
                }
            )
            lines = lines.filter(F.col("dataset").isin(names)) if names else lines
        else:
            paths = self._paths()
            missing = [name for name in names if name not in paths]
            if missing or not paths:
                raise FileNotFoundError(
                    f"{self.folder} has nothing for {', '.join(missing) or 'any dataset'}"
                )
            lines_by_dataset = {
                name: _read_lines(self.spark, paths[name], self.line_ending)
                for name in names or paths
            }
            lines = union_tagged(lines_by_dataset, "dataset")
        return lines.select("line_id", "dataset", *POSITION_COLUMNS, "line_text")

    def numbered(self, df: DataFrame, all_lines: DataFrame) -> DataFrame:
        """Add a 1-based ``line_no`` from ``POSITION_COLUMNS``. ``all_lines`` must hold the position of every line."""
        if self._archive() is not None:
            return df.withColumn("line_no", F.col("line_in_block"))
        block_key = ["file_name", "block_start"]
        running_total = F.sum("n_lines").over(
            Window.partitionBy("file_name").orderBy("block_start")
        )
        blocks = all_lines.groupBy(*block_key).agg(F.count("*").alias("n_lines"))
        blocks = materialize_with_stats(
            blocks.select(
                *block_key, (running_total - F.col("n_lines")).alias("line_no")
            )
        )
        return lookup_join(df, blocks, block_key).withColumn(
            "line_no", F.col("line_no") + F.col("line_in_block")
        )

    def left_out(self, loaded_datasets: Collection[Dataset]) -> dict[str, str]:
        """Return the skip reason for each path outside ``loaded_datasets``, keyed by dataset name for an archive."""
        names = {dataset.name for dataset in loaded_datasets}
        if self._archive() is not None:
            return {
                dataset.name: "other_dataset"
                for dataset in self.datasets()
                if dataset.name not in names
            }
        skipped = {
            path: name
            for path, name in self._dataset_by_path().items()
            if name not in names
        }
        return {
            path: "unrecognised" if name is None else "other_dataset"
            for path, name in skipped.items()
        }

    def _archive(self) -> DataFrame | None:
        archive = Dataset(f"{self.kind}_lines", LINE_COLUMNS)
        exists = Folder(self.spark, self.folder).holds(f"{archive.name}.parquet")
        return archive.read_parquet(self.spark, self.folder) if exists else None

    def _paths(self) -> dict[str, list[str]]:
        paths = {}
        for path, name in self._dataset_by_path().items():
            paths.setdefault(name, []).append(path)
        if unrecognised := paths.pop(None, None):
            message = (
                f"not the {self.kind} files of any dataset: {', '.join(unrecognised)}"
            )
            if not self.skip_unrecognised:
                raise ValueError(message)
            log.warning(message)
        return paths

    def _dataset_by_path(self) -> dict[str, str | None]:
        folder = get_latest_version(Folder(self.spark, self.folder))
        dataset_by_path = {}
        for name in folder.names():
            path = f"{folder.path}/{name}"
            if name.startswith(("_", ".")):
                # Spark ignores hidden files. That is fine for markers and checksums but would silently drop data files.
                if self._dataset_of_file(name):
                    dataset_by_path[path] = None
            elif not folder.holds_folder(name):
                dataset_by_path[path] = self._dataset_of_file(name)
            elif name.startswith("dataset="):
                dataset_by_path[path] = unquote(name.removeprefix("dataset="))
            elif not name.startswith(_VERSION_PREFIX):
                dataset_by_path[path] = name.lower().replace(".", "_")
        return dataset_by_path

    def _dataset_of_file(self, file_name: str) -> str | None:
        match = re.fullmatch(
            rf"(.+?)(?:[_.-](?:part[_-]?)?\d+)*\.{self.kind}(?:\.gz|\.bz2)?",
            file_name.lower(),
        )
        name = match[1].replace(".", "_") if match else None
        # A name like title_crew_old is ambiguous: it could be part of that dataset or a file to exclude.
        return (
            None
            if name
            and name.startswith(tuple(_DATASETS_BY_NAME))
            and name not in _DATASETS_BY_NAME
            else name
        )


DeliverySource = str | PathLike | Delivery


def open_delivery(
    spark: SparkSession, source: DeliverySource, file_format: str = "csv"
) -> Delivery:
    """Return a ``Delivery`` for a folder path, or ``source`` itself if it already is one."""
    return (
        source
        if isinstance(source, Delivery)
        else Delivery(spark, fspath(source), file_format)
    )


def is_header() -> Column:
    """Return a predicate that matches the first line of each file."""
    return (F.col("block_start") == 0) & (F.col("line_in_block") == 1)


def row_number_in_partition() -> Column:
    """Return the 1-based row number within each partition."""
    return F.monotonically_increasing_id() % _IDS_PER_TASK + 1


@contextmanager
def new_edition(folder: Folder) -> Iterator[Folder]:
    """Yield a new version folder that supersedes the delivery in ``folder`` if the block exits without error."""
    version = folder / f"{_VERSION_PREFIX}{new_run_id()}"
    yield version
    version.write_text(_COMPLETE_FILE, "")


def get_latest_version(folder: Folder) -> Folder:
    """Return the latest version committed by :func:`new_edition`, or ``folder`` itself if there is none."""
    versions = (
        folder / name
        for name in reversed(folder.names())
        if name.startswith(_VERSION_PREFIX)
    )
    return next(
        (version for version in versions if version.holds(_COMPLETE_FILE)), folder
    )


def _read_lines(
    spark: SparkSession, paths: list[str], line_ending: str | None
) -> DataFrame:
    # Setting the file open cost to the maximum partition size makes each task read one block of one file,
    # so a line's row number in its partition is also its line number in the block.
    one_block_per_task = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    raw_df = clone_session(spark, one_block_per_task).read.text(
        paths, lineSep=line_ending, recursiveFileLookup=True
    )
    lines = raw_df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        row_number_in_partition().alias("line_in_block"),
        F.col("value").alias("line_text"),
    )
    return rebind_to_session(spark, lines)
