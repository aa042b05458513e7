"""DuckDB reference query for the latest reading per title in the ratings feed, used by the tests."""

LATEST_READINGS = """
FROM rating_feed WHERE snapshot_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY snapshot_at DESC, update_id DESC) = 1
"""
