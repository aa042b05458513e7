"""Predict a title's audience rating from its metadata, cast and crew.

A ridge regression is first fitted on type, genres, decade and runtime. Its residuals are then
attributed to the credited people, using each person's smoothed leave-one-out mean residual.
Features outside the most frequent are encoded the same way as people. This keeps the regression
small regardless of the number of people and features.
"""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.dates import decade_label
from filmlake.functions.text import split_distinct
from filmlake.operators.joins import lookup_join, distinct_lookup_join
from filmlake.plans import selections
from filmlake.plans.catalogue import Catalogue, Source, open_catalogue
from filmlake.sources.datasets import TITLE_PRINCIPALS
from filmlake.storage.scratch import Scratch, materialize

log = logging.getLogger(__name__)

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0

# Titles whose id ends in one of these digits form the holdout set and are excluded from training.
HOLDOUT_DIGITS = ("0", "5")

_REGRESSION_TRAITS = 1000
_RIDGE_PENALTY = 0.01
# Pseudo-count of zero-residual titles used to shrink each person's mean residual towards zero.
_PRIOR_TITLES = 3


def predict_title_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return the actual and predicted rating of each holdout title, and log the model and baseline RMSE."""
    predictions = _predict_holdout(spark, open_catalogue(spark, source))
    log.info(
        "%s held-out titles: RMSE %s, against %s for the training mean",
        *_compute_error_metrics(predictions).first()
    )
    return predictions.drop("training_mean")


def rating_model_error(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the holdout RMSE of the model and of a baseline that predicts the training mean."""
    return _compute_error_metrics(
        _predict_holdout(spark, open_catalogue(spark, source))
    )


def _compute_error_metrics(predictions: DataFrame) -> DataFrame:
    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_rating")) ** 2))

    return predictions.agg(
        F.count("*").alias("n_titles"),
        rmse("predicted_rating").alias("model_rmse"),
        rmse("training_mean").alias("baseline_rmse"),
    )


def _predict_holdout(spark: SparkSession, catalogue: Catalogue) -> DataFrame:
    actual_rating = F.col("average_rating")
    is_holdout = F.right("tconst", F.lit(1)).isin(*HOLDOUT_DIGITS)
    with Scratch(spark, "rating_model") as scratch:
        # ``label`` is the only training target, and is null for holdout titles to prevent leakage.
        titles = scratch.save(
            selections.rated_titles(catalogue).select(
                "tconst",
                actual_rating.alias("actual_rating"),
                F.when(~is_holdout, actual_rating).alias("label"),
                _categorical_features().alias("traits"),
            )
        )
        base_predictions = scratch.save(_predict_from_features(titles))
        scored_df = scratch.save(
            base_predictions.join(
                _compute_residual_scores(catalogue, base_predictions, scratch),
                "tconst",
                "left",
            )
        )

        score = F.coalesce("people_score", F.lit(0.0))
        residual = F.col("label") - F.col("expected")
        slope = F.try_divide(F.sum(score * residual), F.sum(score * score))
        weight, training_mean = (
            scored_df.filter(F.col("label").isNotNull())
            .agg(slope, F.avg("label"))
            .first()
        )
        predicted_rating = F.col("expected") + max(weight or 0.0, 0.0) * score
        predictions = scored_df.filter(is_holdout).select(
            "tconst",
            "actual_rating",
            F.round(
                F.least(
                    F.greatest(predicted_rating, F.lit(LOWEST_RATING)),
                    F.lit(HIGHEST_RATING),
                ),
                4,
            ).alias("predicted_rating"),
            F.lit(training_mean).cast("double").alias("training_mean"),
        )
        return materialize(predictions, "predicted_ratings")


def _categorical_features() -> Column:
    runtime_bin = F.floor(2 * F.log("runtime_minutes"))
    scalar_features = {
        "type": F.col("title_type"),
        "decade": decade_label(F.col("start_year")),
        "length": runtime_bin,
    }
    genres = F.transform(
        split_distinct(F.coalesce("genres", F.lit(""))),
        lambda g: F.concat(F.lit("genre="), g),
    )
    return F.concat(
        F.array(
            *(
                F.concat_ws("=", F.lit(name), value)
                for name, value in scalar_features.items()
            )
        ),
        genres,
    )


def _predict_from_features(titles: DataFrame) -> DataFrame:
    """Fit the regression, add its prediction as ``expected``, and keep only out-of-vocabulary ``traits``."""
    train_df = titles.filter(F.col("label").isNotNull())
    if train_df.isEmpty():
        return titles.withColumn(
            "expected", F.lit((LOWEST_RATING + HIGHEST_RATING) / 2)
        )
    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_REGRESSION_TRAITS
        ),
        LinearRegression(
            predictionCol="expected",
            solver="normal",
            regParam=_RIDGE_PENALTY,
            standardization=False,
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    rare_features = F.array_except("traits", F.lit(model.stages[0].vocabulary))
    return model.transform(titles).withColumn("traits", rare_features).drop("features")


def _compute_residual_scores(
    catalogue: Catalogue, titles: DataFrame, scratch: Scratch
) -> DataFrame:
    """Score each title by averaging the smoothed leave-one-out training residuals of its people and rare features."""
    principals = catalogue.staged(TITLE_PRINCIPALS).select("tconst", "nconst")
    residual = (F.col("label") - F.col("expected")).alias("error")
    rare_features = titles.select(
        "tconst", F.explode("traits").alias("nconst"), residual
    )
    credits = scratch.save(
        distinct_lookup_join(
            principals, titles.select("tconst", residual), "tconst"
        ).unionByName(rare_features)
    )
    residual_totals = credits.groupBy("nconst").agg(
        F.sum("error").alias("total"), F.count("error").alias("n_titles")
    )
    title_residual = F.col("error")
    leave_one_out_sum = F.col("total") - F.coalesce(title_residual, F.lit(0.0))
    leave_one_out_count = F.col("n_titles") - title_residual.isNotNull().cast("int")
    effect = F.coalesce(
        leave_one_out_sum / (leave_one_out_count + _PRIOR_TITLES), F.lit(0.0)
    )
    return (
        lookup_join(credits, residual_totals, "nconst")
        .groupBy("tconst")
        .agg(F.avg(effect).alias("people_score"))
    )
