"""DuckDB reference query for testing the regression of gross on rating and year."""

from filmlake.reports.comparison_sql import WITH_OBSERVATIONS

FIT_GROSS_MODEL = f"""{WITH_OBSERVATIONS}, points AS (
    SELECT gross AS y, rating AS a, release_year - 2000 AS b FROM observations
), slopes AS (
    SELECT count(*) AS n_films, avg(y) AS mean_y, avg(a) AS mean_a, avg(b) AS mean_b,
           CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 AND 1 - corr(a, b) ^ 2 > 1e-10
                THEN var_pop(a) * var_pop(b) - covar_pop(a, b) ^ 2 END AS determinant,
           (covar_pop(y, a) * var_pop(b) - covar_pop(y, b) * covar_pop(a, b)) / determinant AS per_rating,
           (covar_pop(y, b) * var_pop(a) - covar_pop(y, a) * covar_pop(a, b)) / determinant AS per_year
    FROM points
)
SELECT n_films, mean_y - per_rating * mean_a - per_year * mean_b AS intercept, per_rating, per_year,
       (SELECT 1 - sum((y - mean_y - per_rating * (a - mean_a) - per_year * (b - mean_b)) ^ 2) / sum((y - mean_y) ^ 2)
        FROM points HAVING count(DISTINCT y) > 1) AS r_squared
FROM slopes
"""
