"""Idempotent sinks for writing micro-batches to tables.

The tables are the streams' only state. Late data is never dropped, so a watermark could not bound
a state store; a table is limited only by storage, and is what consumers need anyway.
Tables used for lookups are bucketed, so only the micro-batch is ever shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.joins import Key, key_columns
from filmlake.operators.merging import get_new_rows
from filmlake.operators.ranking import latest_per_key
from filmlake.operators.skew import input_bytes
from filmlake.storage.namespace import Buckets, Labels, Namespace

# Compact an upsert table once it exceeds this multiple of its last compacted size.
_COMPACTION_GROWTH_FACTOR = 1.5


def get_bucket_spec(target: Namespace, key: Key) -> Buckets:
    """Return a new sink table's bucket spec, using the namespace's bucket count or else the shuffle partition count."""
    return Buckets(
        key_columns(key),
        target.n_buckets or int(target.spark.conf.get("spark.sql.shuffle.partitions")),
    )


def read_matching_rows(target: Namespace, table: str, batch: DataFrame) -> DataFrame:
    """Semi-join a bucketed table with the batch on the bucket key, which is assumed to be non-null.

    The batch's keys are repartitioned to match the buckets and form the build side of a hash join,
    so the table is neither shuffled nor sorted.
    """
    if not (buckets := target.receipt(table).buckets):
        raise ValueError(
            f"{target.qualified(table)} must be bucketed for a stream to look rows up in it"
        )
    batch_keys = (
        batch.select(*buckets.key)
        .distinct()
        .repartition(buckets.n_buckets, *buckets.key)
    )
    return target.read(table).join(
        batch_keys.hint("shuffle_hash"), list(buckets.key), "left_semi"
    )


def insert_unseen(target: Namespace, table: str, rows: DataFrame, key: Key) -> None:
    """Append the distinct rows whose key is not already in the table. ``key`` must include the bucket key."""
    target.append(
        table, get_new_rows(rows, read_matching_rows(target, table, rows), key)
    )


@dataclass(frozen=True)
class UpsertSink:
    """A merge-on-read sink that keeps the latest row per key, ranked by the ``order`` columns.

    Rewriting a large table for every micro-batch would cause heavy write amplification. Instead,
    batches are appended to ``<name>_store``, which is compacted once it has grown by 50%. This keeps
    the amortized cost per upserted row constant. The ``<name>`` view always has exactly one row per key.
    """

    target: Namespace
    name: str
    key: str
    order: Sequence[str]

    @property
    def store(self) -> str:
        """The name of the view's backing table."""
        return f"{self.name}_store"

    def publish(self) -> None:
        """Create or replace the view. The backing table must already exist."""
        value_columns = [
            name
            for name in self.target.read(self.store).columns
            if name not in (self.key, *self.order)
        ]
        latest_expr = (
            f"max(struct({', '.join([*self.order, *value_columns])})) AS latest"
        )
        subquery = f"SELECT {self.key}, {latest_expr} FROM {self.target.qualified(self.store)} GROUP BY {self.key}"
        self.target.publish_view(
            self.name, f"SELECT {self.key}, latest.* FROM ({subquery})"
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows. A row older than the existing row for its key has no effect."""
        existing = self.target.read(self.store)
        commit = self.target.receipt(self.store)
        if input_bytes(existing) > _COMPACTION_GROWTH_FACTOR * commit.n_bytes:
            compacted = latest_per_key(existing.unionByName(rows), self.key, self.order)
            self.target.replace(self.store, compacted, buckets=commit.buckets)
            self.target.discard_superseded(self.store)
        else:
            self.target.append(self.store, rows)


@dataclass(frozen=True)
class RunningTotalsSink:
    """A sink that maintains a small table of running totals per ``key``, applying each micro-batch exactly once.

    A key is dropped when its ``count`` column falls to 0. The ``derived`` columns are computed from the totals.
    """

    target: Namespace
    table: str
    key: str
    count: str
    derived: Mapping[str, Column]

    def start(self, rows: DataFrame) -> None:
        """Initialize the totals from ``rows``. All columns other than the key must be numeric."""
        self._store(rows, {})

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the totals, skipping it if ``batch_id`` matches the last committed batch."""
        labels = {"batch_id": batch_id}
        if self.target.receipt(self.table).labels != labels:
            self._store(
                self.target.read(self.table).drop(*self.derived).unionByName(rows),
                labels,
            )

    def _store(self, rows: DataFrame, labels: Labels) -> None:
        totals = rows.groupBy(self.key).agg(
            *(F.sum(name).alias(name) for name in rows.columns if name != self.key)
        )
        self.target.replace(
            self.table,
            totals.filter(F.col(self.count) > 0).withColumns(self.derived),
            labels=labels,
        )
        self.target.discard_superseded(self.table)
