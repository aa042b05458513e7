"""Modeled table declarations and the catalogue that resolves them for reports and jobs."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cache
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from filmlake.sources.datasets import Dataset
from filmlake.storage.columns import Columns, conform_to_schema
from filmlake.storage.namespace import Buckets, Namespace


@dataclass(frozen=True, eq=False)
class Table:
    """A modeled table: its schema, its key constraints and the plan that builds it.

    Key constraints are informational. They are audited after the table is stored, not enforced on write.
    ``foreign_keys`` maps a column to the table it references, and ``unpacks`` is the
    table with multi-valued columns that this one normalizes.
    """

    name: str
    build: Callable[["Catalogue"], DataFrame]
    columns: Columns
    key: tuple[str, ...] = ()
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)
    unpacks: "Table | None" = None

    @property
    def row_id(self) -> str | None:
        """The title or person id column, if it is the entire primary key and so distributes rows evenly."""
        return self.key[0] if self.key in (("tconst",), ("nconst",)) else None

    @property
    def owner_id(self) -> str:
        """The title or person id column of the staged rows that this table is derived from."""
        return self.unpacks.owner_id if self.unpacks else self.row_id or "tconst"

    def __call__(self, catalogue: "Catalogue") -> DataFrame:
        """Read the table from storage if the catalogue has it, otherwise build its plan from staging."""
        df = (
            catalogue.stored[self.name].read(self.name)
            if catalogue.stores(self)
            else self.build(catalogue)
        )
        return conform_to_schema(df, self.columns)


def table(
    columns: Columns, **table_kwargs
) -> Callable[[Callable[["Catalogue"], DataFrame]], Table]:
    """Declare the decorated function as the plan of the :class:`Table` of the same name."""
    return lambda build: Table(build.__name__, build, columns, **table_kwargs)


@dataclass(frozen=True)
class Catalogue:
    """The staged inputs of both catalogues, and the modeled tables that are already stored.

    ``literal`` parses values without cleaning them, to reproduce or compare with tables that were
    built that way: list items are not trimmed, empty items and the missing-value marker are kept as
    data, a crew list is used only if the whole value is a single person id, and a character name is
    stripped of its brackets and truncated at the first comma instead of being decoded.

    With ``n_buckets``, tables are built and stored in that many buckets by :attr:`Table.owner_id`. Rows are
    shuffled once when read from staging, then exploded, joined on that id and compared without another shuffle.
    """

    staged: Callable[[Dataset], DataFrame]
    stored: Mapping[str, Namespace] = field(default_factory=dict)
    literal: bool = False
    n_buckets: int | None = None

    def placed(self, df: DataFrame, bucket_col: str) -> DataFrame:
        """Repartition ``df`` to match the bucket layout, if bucketing is enabled."""
        return df.repartition(self.n_buckets, bucket_col) if self.n_buckets else df

    def buckets(self, bucket_col: str) -> Buckets | None:
        """Return the bucket spec for writing rows partitioned by :meth:`placed`."""
        return Buckets([bucket_col], self.n_buckets) if self.n_buckets else None

    def stores(self, model: Table) -> bool:
        """Return whether the table is read from storage."""
        return model.name in self.stored

    def with_staged(self, dataset: Dataset, df: DataFrame) -> "Catalogue":
        """Return a catalogue that overrides one staged input with ``df``, such as a sample for a trial run."""
        return replace(
            self,
            staged=lambda requested: (
                df if requested.name == dataset.name else self.staged(requested)
            ),
        )

    def with_stored(self, namespace: Namespace, *tables: Table) -> "Catalogue":
        """Return a catalogue that reads these tables from the namespace instead of deriving them."""
        return replace(
            self, stored={**self.stored, **{model.name: namespace for model in tables}}
        )

    def with_held(self, namespace: Namespace, tables: Iterable[Table]) -> "Catalogue":
        """Return a catalogue that reuses any of these tables found in the namespace instead of deriving them."""
        existing_tables = (
            model
            for model in tables
            if not self.stores(model) and namespace.has(model.name)
        )
        return self.with_stored(namespace, *existing_tables)


Source = str | PathLike | Namespace | Catalogue
"""A directory of ``<dataset>.parquet`` tables, a staging namespace, or an existing catalogue."""


def open_catalogue(spark: SparkSession, source: Source) -> Catalogue:
    """Return a catalogue for the source. Every input is read with its declared schema."""
    if isinstance(source, Catalogue):
        return source
    if isinstance(source, Namespace):
        return Catalogue(
            lambda dataset: conform_to_schema(
                source.read(dataset.name), dataset.columns
            )
        )
    # Memoize each input to avoid listing its files every time a plan uses it.
    return Catalogue(cache(lambda dataset: dataset.read_parquet(spark, fspath(source))))
