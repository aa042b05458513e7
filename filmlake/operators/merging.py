"""Upsert and insert-only merges of incoming rows into existing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.joins import Key, key_columns


def upsert_rows(
    existing: DataFrame, updates: DataFrame, key: Key, *, tell_same: bool = False
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing whole rows. Both must have at most one row per key.

    ``outcome`` is ``kept``, ``inserted`` or ``updated``. With ``tell_same``, it is ``same`` for an
    update that equals the existing row.
    """
    key = key_columns(key)
    values = F.struct(*(name for name in updates.columns if name not in key))
    old, new = F.col("old"), F.col("new")
    joined = existing.select(*key, values.alias("old")).join(
        updates.select(*key, values.alias("new")), key, "full"
    )
    outcome = F.when(new.isNull(), "kept").when(old.isNull(), "inserted")
    if tell_same:
        outcome = outcome.when(old == new, "same")
    merged = joined.select(
        *key,
        F.coalesce(new, old).alias("row"),
        outcome.otherwise("updated").alias("outcome")
    )
    return merged.select(*key, "row.*", "outcome")


def get_new_rows(incoming: DataFrame, existing: DataFrame, key: Key) -> DataFrame:
    """Return one incoming row per key not in ``existing`` (null-safe). Rows sharing a key must be identical."""
    key = key_columns(key)
    existing_keys = existing.select(*key, F.lit(True).alias("_seen"))
    agg_exprs = [
        F.max(name).alias(name)
        for name in [*incoming.columns, "_seen"]
        if name not in key
    ]
    merged = (
        incoming.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*key)
        .agg(*agg_exprs)
    )
    return merged.filter(F.col("_seen").isNull()).select(*incoming.columns)
