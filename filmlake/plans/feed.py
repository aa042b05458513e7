"""The ratings feed: title rating readings, including late arrivals, duplicates and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.ranking import latest_per_key

# Order by snapshot time, then by update id, since a correction of the same snapshot has a higher id.
RECENCY_COLUMNS = ("snapshot_at", "update_id")


def filter_timestamped(readings: DataFrame) -> DataFrame:
    """Return the readings that have a snapshot timestamp."""
    return readings.filter(F.col("snapshot_at").isNotNull())


def untimed(readings: DataFrame) -> DataFrame:
    """Return the readings that have no snapshot timestamp and therefore cannot be ordered."""
    return readings.filter(F.col("snapshot_at").isNull())


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per title, regardless of arrival time. A null rating means it was withdrawn."""
    return latest_per_key(
        filter_timestamped(readings).drop("received_at"), "tconst", RECENCY_COLUMNS
    )
