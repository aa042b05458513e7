"""DuckDB common table expressions for the modeled tables, used as a prefix for the reference queries."""

from filmlake.functions.expressions_sql import (
    entries,
    first_json_string,
    integer,
    trim_whitespace,
)

WITH_MODEL = rf"""
WITH people AS (
    SELECT DISTINCT nconst, primary_name,
           {integer("birth_year", padded=True)} AS birth_year,
           {integer("death_year", padded=True)} AS death_year,
           primary_profession, known_for_titles
    FROM name_basics
), titles AS (
    SELECT DISTINCT tconst, title_type, primary_title, start_year,
           {integer("end_year", padded=True)} AS end_year,
           {integer("runtime_minutes", padded=True)} AS runtime_minutes,
           genres, split_part(coalesce(genres, ''), ',', 1) AS genre
    FROM title_basics
), ratings AS (
    SELECT DISTINCT * FROM title_ratings SEMI JOIN titles USING (tconst)
), crew AS (
    SELECT DISTINCT * FROM title_crew SEMI JOIN titles USING (tconst)
), roles_packed AS (
    SELECT DISTINCT tconst, nconst, job, characters FROM title_principals SEMI JOIN people USING (nconst)
), roles AS (
    SELECT tconst, nconst, nullif(job, '\N') AS job, {first_json_string("characters")} AS character_name
    FROM roles_packed
), title_characters AS (
    SELECT DISTINCT nconst, tconst, character_name FROM roles
), acting AS (
    SELECT tconst, nconst, min(ordering) AS ordering
    FROM title_principals WHERE category IN ('actor', 'actress') GROUP BY ALL
), directs AS (
    FROM (SELECT unnest({entries("directors")}) AS nconst, tconst FROM (SELECT DISTINCT tconst, directors FROM crew))
    SEMI JOIN people USING (nconst)
), writes AS (
    FROM (SELECT unnest({entries("writers")}) AS nconst, tconst FROM (SELECT DISTINCT tconst, writers FROM crew))
    SEMI JOIN people USING (nconst)
), known_for AS (
    FROM (SELECT nconst, unnest({entries("known_for_titles")}) AS tconst FROM people) WHERE tconst <> '\N'
), professions AS (
    FROM (SELECT nconst, unnest({entries("primary_profession")}) AS profession FROM people)
    WHERE profession <> '\N'
), regional_performers AS (
    SELECT performer_name, height_cm, 'actor' AS job FROM regional_actors
    UNION ALL
    SELECT performer_name, height_cm, 'actress' FROM regional_actresses
), regional_titles AS (
    SELECT DISTINCT title, release_year, release_month, release_day, gross_crores FROM regional_films
), regional_directors AS (
    SELECT title, unnest({entries("director")}) AS director
    FROM (SELECT DISTINCT title, director FROM regional_films)
), regional_genres AS (
    SELECT title, regexp_extract({trim_whitespace("genre")}, '^[^,/]*') AS genre
    FROM (SELECT DISTINCT title, genre FROM regional_films WHERE genre NOT IN ('None', 'unknown'))
), regional_cast AS (
    SELECT title, unnest({entries("cast_names")}) AS cast_name FROM regional_films WHERE cast_names <> 'unknown'
), matches AS (
    SELECT f.*, t.tconst, t.genre AS main_genre
    FROM regional_titles f JOIN titles t ON t.primary_title = f.title AND t.start_year = f.release_year
)"""
