"""DuckDB reference query for testing fuzzy matching. Compares all pairs released at most one year apart."""

# DuckDB's levenshtein counts bytes, so it is only a prefilter; edit distance is verified by code point.
MATCH_CATALOGUES_FUZZY = r"""
WITH films AS (
    SELECT DISTINCT title, release_year, regexp_replace(lower(title), '[^\pL\p{Nd}]', '', 'g') AS a
    FROM regional_films WHERE title IS NOT NULL AND release_year IS NOT NULL
), movies AS (
    SELECT DISTINCT tconst, start_year, regexp_replace(lower(primary_title), '[^\pL\p{Nd}]', '', 'g') AS b
    FROM title_basics WHERE title_type = 'movie'
), similar_pairs AS MATERIALIZED (
    FROM films JOIN movies ON start_year BETWEEN release_year - 1 AND release_year + 1
    WHERE a <> '' AND b <> '' AND CASE WHEN abs(length(a) - length(b)) <= 1 THEN levenshtein(a, b) <= 4 END
), chosen AS (
    SELECT title, release_year, tconst, (a <> b)::BIGINT AS n_edits, abs(start_year - release_year) AS year_gap
    FROM similar_pairs
    WHERE list_bool_or(list_transform(range(length(a) + 1), lambda i: left(a, i) = left(b, i) AND (
        substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2)) OR substr(a, i + 1) = substr(b, i + 2))))
    QUALIFY row_number() OVER (PARTITION BY title, release_year ORDER BY n_edits, year_gap, tconst) = 1
)
SELECT title, release_year, tconst, n_edits, year_gap FROM films LEFT JOIN chosen USING (title, release_year)
"""
