"""Linear regression of regional box office gross on audience rating and release year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.plans import shared
from filmlake.plans.catalogue import Source, open_catalogue

BASE_YEAR = 2000

# Rating and year are treated as collinear unless 1 - corr(rating, year)^2 exceeds this threshold.
_COLLINEARITY_THRESHOLD = 1e-10


def fit_gross_model(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the least-squares fit ``intercept + per_rating * rating + per_year * (year - 2000)``.

    The closed-form solution for two predictors needs only means and covariances, computed in one aggregation.
    The estimates are null if there is no unique solution; ``r_squared`` is also null if gross is constant.
    """
    observations = shared.grosses_and_ratings(open_catalogue(spark, source)).filter(
        F.col("average_rating").isNotNull()
    )
    gross = F.col("gross_crores")
    rating = F.col("average_rating")
    year = F.col("release_year").cast("double") - BASE_YEAR

    var_rating = F.var_pop(rating)
    var_year = F.var_pop(year)
    cov_rating_year = F.covar_pop(rating, year)
    cov_gross_rating = F.covar_pop(gross, rating)
    cov_gross_year = F.covar_pop(gross, year)
    determinant = var_rating * var_year - cov_rating_year * cov_rating_year
    predictors_vary = (F.min(rating) < F.max(rating)) & (F.min(year) < F.max(year))
    divisor = F.when(
        predictors_vary
        & (determinant > _COLLINEARITY_THRESHOLD * var_rating * var_year),
        determinant,
    )

    rating_coef = (
        cov_gross_rating * var_year - cov_gross_year * cov_rating_year
    ) / divisor
    year_coef = (
        cov_gross_year * var_rating - cov_gross_rating * cov_rating_year
    ) / divisor
    explained_variance = rating_coef * cov_gross_rating + year_coef * cov_gross_year
    return observations.agg(
        F.count("*").alias("n_films"),
        (F.avg(gross) - rating_coef * F.avg(rating) - year_coef * F.avg(year)).alias(
            "intercept"
        ),
        rating_coef.alias("per_rating"),
        year_coef.alias("per_year"),
        F.when(
            F.min(gross) < F.max(gross),
            F.try_divide(explained_variance, F.var_pop(gross)),
        ).alias("r_squared"),
    )
