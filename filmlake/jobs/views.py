"""Spark SQL templates for the published views. All placeholders except ``n_partitions`` refer to stored tables.

Persistent views are stored as SQL text and replanned on each read, so they reflect refreshed tables
without being republished.
"""

RATED_GENRES = """
SELECT t.genre, avg(r.average_rating) AS average_rating
FROM {titles} t JOIN {ratings} r USING (tconst)
WHERE t.genre <> '' AND r.average_rating IS NOT NULL
GROUP BY t.genre
ORDER BY round(average_rating, 9) DESC, genre
LIMIT 20
"""

MOST_DIRECTINGS = """
WITH busiest AS (
    SELECT director AS nconst, count(*) AS n_credits FROM {directs} GROUP BY director HAVING count(*) > 2000
)
SELECT nconst, p.primary_name, b.n_credits
FROM busiest b JOIN {people} p USING (nconst)
ORDER BY n_credits DESC, nconst
LIMIT 30
"""

# Round the mean to two decimal places with integer arithmetic to avoid floating-point errors on ties.
RUNTIME_BY_RATING = """
WITH buckets AS (
    SELECT ceil(r.average_rating) AS rating,
           sum(CAST(t.runtime_minutes AS DECIMAL(20, 0))) AS minutes,
           count(*) AS n_titles
    FROM {titles} t JOIN {ratings} r USING (tconst)
    WHERE t.runtime_minutes IS NOT NULL AND r.average_rating IS NOT NULL
    GROUP BY ceil(r.average_rating)
), scaled AS (
    SELECT *, abs(minutes) * 200 + n_titles AS numerator, 2 * n_titles AS denominator FROM buckets
)
SELECT rating,
       sign(minutes) * CAST((numerator - numerator % denominator) / denominator / 100 AS DOUBLE) AS average_runtime,
       n_titles
FROM scaled
ORDER BY rating DESC
"""

SHARED_FILMS_BY_YEAR = """
WITH films AS (
    SELECT DISTINCT title, release_year FROM {regional_titles}
), directed AS (
    SELECT DISTINCT primary_title AS title, start_year AS release_year
    FROM {titles} LEFT SEMI JOIN {directs} USING (tconst)
)
SELECT release_year, count(*) AS n_films
FROM films LEFT SEMI JOIN directed USING (title, release_year)
GROUP BY release_year
ORDER BY release_year
"""

# Pre-aggregate duplicate rows into counts, join, then explode them in chunks spread across partitions,
# so a hot title in either catalogue does not cause task skew.
SHARED_FILM_GENRES = """
WITH films AS (
    SELECT title, release_year, count(*) AS n_films FROM {regional_titles} GROUP BY ALL
), main_genres AS (
    SELECT primary_title AS title, start_year AS release_year, genre AS main_genre, count(*) AS n_titles
    FROM {titles} GROUP BY ALL
), listed_genres AS (
    SELECT title, genre AS regional_genre, count(*) AS n_lists FROM {regional_genres} GROUP BY ALL
), chunks AS (
    SELECT /*+ REPARTITION({n_partitions}, title, regional_genre, main_genre, first_copy) */
           title, regional_genre, main_genre, n_films * n_titles * n_lists AS n_copies,
           explode(sequence(1L, n_films * n_titles * n_lists, 10000L)) AS first_copy
    FROM films JOIN main_genres USING (title, release_year) JOIN listed_genres USING (title)
)
SELECT title, regional_genre, main_genre
FROM chunks LATERAL VIEW explode(sequence(first_copy, least(first_copy + 9999, n_copies))) AS copy_no
"""

# Salt both sides: hash each film's grosses and ratings into blocks of about 32 rows and join each pair
# of blocks separately, so a film with many of both does not cause task skew.
GROSS_VS_RATING = """
WITH grosses AS (
    SELECT DISTINCT title, release_year, gross_crores FROM {regional_titles} WHERE gross_crores > 0
), rated AS (
    SELECT DISTINCT t.primary_title AS title, t.start_year AS release_year, r.average_rating
    FROM {titles} t JOIN {ratings} r USING (tconst)
), grids AS (
    SELECT *
    FROM (SELECT title, release_year, ceil(count(*) / 32) AS n_gross_blocks FROM grosses GROUP BY ALL)
    JOIN (SELECT title, release_year, ceil(count(*) / 32) AS n_rating_blocks FROM rated GROUP BY ALL)
    USING (title, release_year)
), gross_cells AS (
    SELECT /*+ REPARTITION({n_partitions}, title, release_year, gross_block, rating_block) */
           title, release_year, gross_crores, pmod(xxhash64(gross_crores), n_gross_blocks) AS gross_block,
           explode(sequence(0L, n_rating_blocks - 1)) AS rating_block
    FROM grosses JOIN grids USING (title, release_year)
), rating_cells AS (
    SELECT /*+ REPARTITION({n_partitions}, title, release_year, gross_block, rating_block) */
           title, release_year, average_rating, pmod(xxhash64(average_rating), n_rating_blocks) AS rating_block,
           explode(sequence(0L, n_gross_blocks - 1)) AS gross_block
    FROM rated JOIN grids USING (title, release_year)
)
SELECT DISTINCT title, gross_crores, average_rating
FROM gross_cells JOIN rating_cells USING (title, release_year, gross_block, rating_block)
ORDER BY average_rating, title, gross_crores
"""

# A delivery may contain multiple versions of a title or rating; each distinct version is counted.
DELIVERED_GENRE_RATINGS = """
WITH genres AS (
    SELECT DISTINCT tconst, genre FROM {titles} WHERE genre NOT IN ('', r'\\N')
), rated AS (
    SELECT DISTINCT tconst, average_rating FROM {ratings}
)
SELECT genre, count(*) AS n_titles, avg(average_rating) AS average_rating
FROM genres JOIN rated USING (tconst)
GROUP BY genre
"""
