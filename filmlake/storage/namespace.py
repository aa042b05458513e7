"""Manage external Parquet tables and views in a Spark catalog database."""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from filmlake.functions.quoting import sql_name, sql_text
from filmlake.storage.columns import Columns, conform_to_schema, to_schema_ddl
from filmlake.storage.files import Folder, ManagedFolder
from filmlake.storage.scratch import new_run_id, shared_folder

log = logging.getLogger(__name__)

Labels = dict[str, str | int]

_COMMIT_MARKER_FILE = "_FINISHED.json"
_VIEW_FILE = "_VIEW.sql"
_BELONGS = "in-table"
_VALID_NAME_PATTERN = re.compile("[a-z][a-z0-9_]*")


class Buckets(NamedTuple):
    """A bucketing layout that lets a table be joined or grouped on ``key`` without a shuffle."""

    key: Sequence[str]
    n_buckets: int


@dataclass(frozen=True)
class Receipt:
    """Commit metadata, written alongside a table's data files once they are complete."""

    path: str
    definition: str
    n_bytes: int
    labels: Labels
    buckets: Buckets | None = None

    @classmethod
    def parse(cls, text: str) -> "Receipt":
        """Deserialize commit metadata from JSON."""
        fields = json.loads(text)
        return cls(
            **{
                **fields,
                "buckets": (
                    Buckets(*fields["buckets"]) if fields.get("buckets") else None
                ),
            }
        )


class Namespace:
    """A catalog database whose tables are replaced without exposing partial writes.

    Spark's overwrite mode deletes a table before writing the new rows. Here each write goes to a
    new version folder, ``<location>/<table>/<run id>``, and the catalog is updated only once the
    write is complete. A failed write leaves the previous version in place, and a table can be
    rebuilt from itself. Assumes a single writer per table at a time.

    Opening a namespace creates the database if it is missing and registers the committed tables and
    the views found at its location, so consecutive jobs do not need a persistent metastore.

    With ``n_buckets``, tables that have one row per id are bucketed by that id, so joins between
    them need no shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        *,
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.name = _validate_name(name)
        self.n_buckets = n_buckets
        self.folder = self._create_database(location)
        self._written: dict[str, list[ManagedFolder]] = defaultdict(list)
        self._in_doubt: set[str] = set()
        self._restore()

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.name}`.`{_validate_name(table)}`"

    def has(self, table: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table or view."""
        if table in self._in_doubt:
            self._register_newest(table)
        return self.spark.table(self.qualified(table))

    def snapshot(self, table: str) -> DataFrame:
        """Read the table's latest committed version, preserving bucketing. Later writes do not affect the result."""
        # Bucketed reads require a catalog table. Once resolved, the DataFrame keeps its file listing.
        commit = self.receipt(table)
        temp_table = self.qualified(f"snapshot_{new_run_id()}")
        self.spark.sql(
            f"CREATE TABLE {temp_table} {commit.definition} LOCATION {sql_text(commit.path)}"
        )
        try:
            return self.spark.table(temp_table)
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")

    def receipt(self, table: str) -> Receipt | None:
        """Return the table's latest commit metadata, or None if no write has been committed."""
        text = self._newest(table, _COMMIT_MARKER_FILE)
        return Receipt.parse(text) if text else None

    def create(
        self,
        table: str,
        rows: DataFrame,
        columns: Columns | None = None,
        *,
        buckets: Buckets | None = None,
    ) -> DataFrame:
        """Write rows to a new table. Raise ``ValueError`` if the table already exists."""
        if self.has(table):
            raise ValueError(f"table {self.qualified(table)} already exists")
        return self.replace(table, rows, columns, buckets=buckets)

    def ensure(
        self, table: str, columns: Columns, *, buckets: Buckets | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            version = self._new_version(table)
            version.create()
            self._finish(table, version, version, columns, buckets=buckets)

    def link(self, table: str, path: str, columns: Columns) -> None:
        """Register existing Parquet files as a table without copying them."""
        self._finish(table, self._new_version(table), Folder(self.spark, path), columns)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        columns: Columns | None = None,
        *,
        bucket_by: str | None = None,
        buckets: Buckets | None = None,
        placed: bool = False,
        labels: Labels | None = None,
    ) -> DataFrame:
        """Create or replace a table, conforming it to ``columns`` if given, and return the stored table.

        ``bucket_by`` names the id to bucket on if the namespace uses bucketing, whereas ``buckets`` applies even
        if it does not. Rows are repartitioned by bucket key unless ``placed`` indicates that each partition already
        spans only a few buckets. ``labels`` are saved in the commit metadata (see :meth:`receipt`).
        """
        if columns is not None:
            rows = conform_to_schema(rows, columns)
        version = self._new_version(table)
        if bucket_by and self.n_buckets:
            buckets = Buckets([bucket_by], self.n_buckets)
        self._write(rows, version.path, buckets, placed=placed)
        self._finish(table, version, version, dict(rows.dtypes), labels, buckets)
        self._written[table].append(version)
        return self.read(table)

    @contextmanager
    def replace_with_part(
        self,
        table: str,
        rows: DataFrame,
        condition: Column,
        columns: Columns,
        *,
        labels: Labels | None = None,
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Write rows in one pass, partitioned by ``condition``, and yield the stored matching and non-matching rows.

        The matching rows replace the table if ``columns`` is not empty and the block exits without error.
        The table exposes only ``columns``.
        """
        version = self._new_version(table)
        rows.withColumn(_BELONGS, condition).write.partitionBy(_BELONGS).parquet(
            version.path
        )
        included, excluded = (
            version / f"{_BELONGS}={value}" for value in ("true", "false")
        )
        included.create()
        excluded.create()
        yield tuple(
            self.spark.read.schema(rows.schema).parquet(partition.path)
            for partition in (included, excluded)
        )
        if columns:
            self._finish(table, version, included, columns, labels)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table, matching columns by name and preserving its bucketing."""
        commit = self.receipt(table)
        if not commit or not commit.path.startswith(f"{self.folder.path}/"):
            raise ValueError(
                f"cannot append to {self.qualified(table)}: it is missing or linked"
            )
        columns = dict(self.read(table).dtypes)
        if commit.definition != _build_table_ddl(columns, commit.buckets):
            raise ValueError(
                f"cannot append to {self.qualified(table)}: its receipt does not give its buckets"
            )
        # Write by path, because a streaming query's session would keep using the table location it first cached.
        self._write(conform_to_schema(rows, columns), commit.path, commit.buckets)
        self.spark.catalog.refreshTable(self.qualified(table))

    def publish_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a persistent view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        if query != self._newest(view, _VIEW_FILE):
            self._new_version(view).write_text(_VIEW_FILE, query)
        return self.read(view)

    def discard_superseded(self, table: str, *, keep: int = 2) -> None:
        """Delete table versions written by this instance, retaining the current one and ``keep`` previous ones.

        Retaining previous versions lets in-flight reads finish. Versions written by other runs are never deleted.
        """
        versions = self._written[table]
        while len(versions) > keep + 1:
            versions.pop(0).remove()

    def _create_database(self, location: str | None) -> Folder:
        requested_path = Folder(self.spark, location).path if location else None
        location_clause = (
            f"LOCATION {sql_text(requested_path)}" if requested_path else ""
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}` {location_clause}")
        actual_path = self._location_of(f"DATABASE `{self.name}`")
        if requested_path and requested_path != actual_path:
            raise ValueError(
                f"namespace {self.name} is stored at {actual_path}, not at {requested_path}"
            )
        return Folder(self.spark, actual_path)

    def _location_of(self, catalog_object: str) -> str | None:
        """Return the storage location of a database or table, or None for a view."""
        metadata = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE {catalog_object}").collect()
        }
        return (
            Folder(self.spark, unquote(metadata["Location"])).path
            if "Location" in metadata
            else None
        )

    def _restore(self) -> None:
        names = list(filter(_VALID_NAME_PATTERN.fullmatch, self.folder.names()))
        for name in names:
            self._register_newest(name)
        for name in names:
            if not self.has(name) and (query := self._newest(name, _VIEW_FILE)):
                try:
                    self.publish_view(name, query)
                except AnalysisException:
                    log.warning(
                        "view %s needs tables of a namespace that is not open",
                        self.qualified(name),
                    )

    def _newest(self, table: str, file_name: str) -> str | None:
        table_folder = self.folder / _validate_name(table)
        versions = (table_folder / run_id for run_id in reversed(table_folder.names()))
        return next(
            (
                version.read_text(file_name)
                for version in versions
                if version.holds(file_name)
            ),
            None,
        )

    def _new_version(self, table: str) -> ManagedFolder:
        return ManagedFolder(self.folder, f"{_validate_name(table)}/{new_run_id()}")

    def _write(
        self,
        rows: DataFrame,
        path: str,
        buckets: Buckets | None,
        *,
        placed: bool = False,
    ) -> None:
        """Append rows to ``path`` as Parquet, bucketed if ``buckets`` is given."""
        if not buckets:
            rows.write.parquet(path, mode="append")
            return
        # Bucketed writes require a catalog table; dropping the external table leaves its files in place.
        temp_table = self.qualified(f"unfinished_{new_run_id()}")
        # Sorted ids compress much better with zstd than with the default codec.
        ddl = f"{_build_table_ddl(dict(rows.dtypes), buckets, in_order=True)} OPTIONS (compression 'zstd')"
        self.spark.sql(f"CREATE TABLE {temp_table} {ddl} LOCATION {sql_text(path)}")
        try:
            (
                rows if placed else rows.repartition(buckets.n_buckets, *buckets.key)
            ).write.insertInto(temp_table)
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")

    def _finish(
        self,
        table: str,
        version: Folder,
        data_folder: Folder,
        columns: Columns,
        labels: Labels | None = None,
        buckets: Buckets | None = None,
    ) -> None:
        registered_ddl = self._registered_definition(table)
        commit = Receipt(
            data_folder.path,
            _build_table_ddl(columns, buckets),
            data_folder.size(),
            labels or {},
            buckets,
        )
        # The commit marker is the source of truth. If the catalog update fails, the next read retries it.
        self._in_doubt.add(table)
        version.write_text(_COMMIT_MARKER_FILE, json.dumps(asdict(commit)))
        self._register(table, commit, registered_ddl)
        self._in_doubt.discard(table)

    def _register_newest(self, table: str) -> None:
        # Query the catalog before reading the commit marker, so a concurrent commit is never rolled back.
        registered_path = (
            self._location_of(f"TABLE EXTENDED {self.qualified(table)}")
            if self.has(table)
            else None
        )
        if (commit := self.receipt(table)) and commit.path != registered_path:
            self._register(table, commit, self._registered_definition(table))
        self._in_doubt.discard(table)

    def _registered_definition(self, table: str) -> str | None:
        """Return the table's registered DDL, if any. Reject tables created elsewhere, which may own their files."""
        if not self.has(table):
            return None
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )
        if "definition" not in properties:
            raise ValueError(
                f"{self.qualified(table)} is not an external table of this namespace"
            )
        return properties["definition"]

    def _register(
        self, table: str, commit: Receipt, registered_ddl: str | None
    ) -> None:
        name = self.qualified(table)
        location = sql_text(commit.path)
        if registered_ddl == commit.definition:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        if registered_ddl:
            self.spark.sql(f"DROP TABLE {name}")
        properties = f"TBLPROPERTIES (definition = {sql_text(commit.definition)})"
        self.spark.sql(
            f"CREATE TABLE {name} {commit.definition} LOCATION {location} {properties}"
        )


Target = Namespace | str | None
"""A namespace, a namespace name, or None to create a new one in the shared working folder."""


def open_namespace(spark: SparkSession, target: Target, prefix: str) -> Namespace:
    """Get or create the namespace for ``target``. If it is None, generate a unique name from ``prefix``."""
    if isinstance(target, Namespace):
        return target
    if target is not None:
        return Namespace(spark, target)
    name = f"{prefix}_{new_run_id()}"
    return Namespace(spark, name, f"{shared_folder(spark).path}/{name}")


def _build_table_ddl(
    columns: Columns, buckets: Buckets | None, *, in_order: bool = False
) -> str:
    ddl = f"({to_schema_ddl(columns)}) USING parquet"
    if buckets:
        key = ", ".join(map(sql_name, buckets.key))
        sort_clause = f" SORTED BY ({key})" if in_order else ""
        ddl += f" CLUSTERED BY ({key}){sort_clause} INTO {buckets.n_buckets} BUCKETS"
    return ddl


def _validate_name(name: str) -> str:
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )
    return name
