"""Scratch storage for intermediate data, in a folder shared by all cluster nodes."""

import tempfile
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from filmlake.storage.files import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_run_id() -> str:
    """Generate a unique id prefixed with the current UTC timestamp, so ids sort chronologically."""
    return f"{datetime.now(UTC):%Y_%m_%d_%H_%M_%S_%f}_{uuid.uuid4().hex[:6]}"


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="filmlake-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


class Scratch:
    """Temporary storage for the intermediate tables of one computation.

    Materializing a step truncates its lineage, protects against executor loss and gives the next step
    accurate size statistics. When used as a context manager, it deletes all of its tables on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = ManagedFolder(shared_folder(spark), f"{prefix}_{new_run_id()}")
        self._tables: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        folder = ManagedFolder(self._folder, uuid.uuid4().hex)
        df.write.parquet(folder.path)
        saved_df = self._folder.spark.read.schema(df.schema).parquet(folder.path)
        self._tables[saved_df] = folder
        return saved_df

    def union(self, saved_dfs: list[DataFrame]) -> DataFrame:
        """Union DataFrames returned by :meth:`save` in a single scan to keep the query plan small."""
        paths = [self._tables[df].path for df in saved_dfs]
        return self._folder.spark.read.schema(saved_dfs[0].schema).parquet(*paths)

    def release(self, saved_df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by :meth:`save`. It must not be read again."""
        self._tables.pop(saved_df).remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so repeated or later reads do not recompute it."""
    return Scratch(df.sparkSession, prefix).save(df)
