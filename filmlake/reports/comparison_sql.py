"""DuckDB reference queries used to test the catalogue comparison reports."""

from filmlake.functions.expressions_sql import entries, to_money
from filmlake.plans.model_sql import WITH_MODEL

WITH_OBSERVATIONS = f"""{WITH_MODEL}, observations AS (
    SELECT DISTINCT title, release_year, gross_crores AS gross, average_rating AS rating
    FROM matches JOIN ratings USING (tconst) WHERE gross_crores > 0 AND average_rating IS NOT NULL
)"""

CATALOGUE_OVERLAP = f"""{WITH_MODEL}
SELECT tconst, title AS primary_title, release_year AS start_year FROM matches
"""

REGIONAL_ONLY_TITLES = """
SELECT title, count(DISTINCT release_year) AS n_years, min(release_year) AS first_year
FROM regional_films ANTI JOIN title_basics ON title = primary_title
WHERE title IS NOT NULL GROUP BY ALL
"""

COMPARE_DIRECTORS = f"""{WITH_MODEL}
SELECT title, release_year, director AS regional_director, primary_name AS main_director
FROM matches JOIN directs USING (tconst) JOIN people USING (nconst) LEFT JOIN regional_directors USING (title)
"""

COMPARE_GENRES = f"""{WITH_MODEL}
SELECT title, genre AS regional_genre, main_genre FROM matches JOIN regional_genres USING (title)
"""

GENRE_AGREEMENT = f"""
SELECT lower(c.regional_genre) AS regional_genre, main_genre, count(*) AS n_pairs,
       lower(c.regional_genre) = lower(main_genre) AS agrees
FROM ({COMPARE_GENRES}) c GROUP BY ALL
"""

SHARED_FILMS_BY_YEAR = f"""{WITH_MODEL}
SELECT release_year, count(DISTINCT title) AS n_films FROM matches SEMI JOIN directs USING (tconst)
GROUP BY ALL ORDER BY release_year
"""

GROSS_VS_RATING = f"""{WITH_MODEL}
SELECT DISTINCT title, {to_money("m.gross_crores")} AS gross_crores, average_rating
FROM matches m JOIN ratings USING (tconst) WHERE m.gross_crores > 0
ORDER BY average_rating NULLS FIRST, 1, 2
"""

GROSS_RATING_BY_YEAR = f"""{WITH_OBSERVATIONS}
SELECT release_year, count(*) AS n_films, avg(gross) AS average_gross, avg(rating) AS average_rating,
       CASE WHEN count(DISTINCT gross) > 1 AND count(DISTINCT rating) > 1 THEN corr(gross, rating) END AS correlation
FROM observations GROUP BY release_year
"""

DIRECTOR_NAME_AGREEMENT = rf"""{WITH_MODEL}, mentions AS (
    SELECT title, release_year, unnest({entries("director")}) AS regional_director FROM regional_films
), pairs AS (
    SELECT DISTINCT tconst, regional_director, primary_name AS main_director,
           regexp_extract_all(lower(regional_director), '[\pL\pM\p{{Nd}}]+') AS ours,
           regexp_extract_all(lower(primary_name), '[\pL\pM\p{{Nd}}]+') AS theirs
    FROM mentions JOIN matches USING (title, release_year) JOIN directs USING (tconst) JOIN people USING (nconst)
    WHERE primary_name IS NOT NULL
)
SELECT tconst, regional_director, main_director,
       CASE WHEN regional_director = main_director THEN 'exact'
            WHEN len(ours) > 0 AND list_sort(ours) = list_sort(theirs) THEN 'normalized'
            WHEN ours[-1] = theirs[-1] AND ours[1][1] = theirs[1][1] THEN 'initials'
            ELSE 'different' END AS agreement
FROM pairs
"""
