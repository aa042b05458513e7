"""DuckDB reference queries for testing the merge jobs."""

from filmlake.jobs.ingest_sql import LOAD_TITLE_FILE
from filmlake.plans.feed_sql import LATEST_READINGS
from filmlake.plans.model_sql import WITH_MODEL

MERGE_TITLE_DELIVERY = f"""
WITH delivered AS (
    SELECT t.* EXCLUDE (line_id, status) FROM ({LOAD_TITLE_FILE}) t JOIN csv_lines USING (line_id)
    WHERE tconst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT DISTINCT *, 'kept' AS outcome FROM title_basics ANTI JOIN delivered USING (tconst)
UNION ALL SELECT *, 'inserted' FROM delivered ANTI JOIN title_basics USING (tconst)
UNION ALL SELECT *, 'same' FROM (FROM delivered INTERSECT FROM title_basics)
UNION ALL SELECT *, 'updated' FROM (FROM delivered EXCEPT FROM title_basics) SEMI JOIN title_basics USING (tconst)
"""

UPSERT_RATINGS = f"""{WITH_MODEL}, latest AS (
    FROM ({LATEST_READINGS}) SEMI JOIN titles USING (tconst)
)
SELECT *, 'kept' AS outcome FROM ratings ANTI JOIN latest USING (tconst)
UNION ALL
SELECT tconst, average_rating, num_votes,
       CASE WHEN tconst IN (SELECT tconst FROM ratings) THEN 'updated' ELSE 'inserted' END
FROM latest WHERE average_rating IS NOT NULL
"""
