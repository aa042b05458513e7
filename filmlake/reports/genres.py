"""Reports on ratings and people by genre."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.dates import decade_label
from filmlake.functions.text import split_distinct
from filmlake.operators.integrity import total
from filmlake.operators.profiling import SKETCH_PRECISION
from filmlake.operators.ranking import top_per_group
from filmlake.plans import selections
from filmlake.plans.catalogue import Source, open_catalogue
from filmlake.sources.datasets import TITLE_PRINCIPALS


def genre_ratings(
    spark: SparkSession, source: Source, *, all_genres: bool = False
) -> DataFrame:
    """Return the unweighted mean title rating per genre, highest first.

    Each title counts toward its first genre, or toward all of its genres if ``all_genres`` is set.
    """
    catalogue = open_catalogue(spark, source)
    if all_genres:
        rated_titles = _explode_genres(
            selections.rated_titles(catalogue, F.col("genres").isNotNull())
        )
    else:
        rated_titles = selections.rated_titles(catalogue, F.col("genre") != "")
    avg_ratings = rated_titles.groupBy("genre").agg(
        F.avg("average_rating").alias("average_rating")
    )
    return avg_ratings.orderBy(F.desc("average_rating"), "genre")


def genre_decade_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return unweighted and vote-weighted mean ratings per genre and decade, plus an ``all`` decades rollup."""
    rated_titles = selections.rated_titles(
        open_catalogue(spark, source), F.col("genres").isNotNull()
    )
    rating = F.col("average_rating")
    votes = F.col("num_votes")
    aggs = {
        "n_titles": F.count("*"),
        "n_votes": total(votes),
        "ratings": F.sum(rating),
        "voted_ratings": F.sum(rating * votes),
    }
    return _aggregate_by_genre_and_decade(
        rated_titles, aggs, {name: F.sum(name) for name in aggs}
    ).select(
        "genre",
        "decade",
        "n_titles",
        "n_votes",
        (F.col("ratings") / F.col("n_titles")).alias("average_rating"),
        F.try_divide("voted_ratings", "n_votes").alias("weighted_rating"),
    )


def approx_people_by_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of credited people per genre and decade, plus an ``all`` decades rollup.

    Credits are pre-aggregated into one HyperLogLog sketch per title before the join to titles.
    Merging sketches does not double-count people, so no deduplication step is needed.
    """
    catalogue = open_catalogue(spark, source)
    credits = catalogue.staged(TITLE_PRINCIPALS)
    sketches = credits.groupBy("tconst").agg(
        F.hll_sketch_agg("nconst", SKETCH_PRECISION).alias("people")
    )
    titles_with_sketches = selections.titles(
        catalogue, F.col("genres").isNotNull()
    ).join(sketches, "tconst")
    return _aggregate_by_genre_and_decade(
        titles_with_sketches,
        {"n_titles": F.count("*"), "people": F.hll_union_agg("people")},
        {
            "n_titles": F.sum("n_titles"),
            "approx_people": F.hll_sketch_estimate(F.hll_union_agg("people")),
        },
    )


def best_movies_per_genre(
    spark: SparkSession, source: Source, *, votes_above: int = 100, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-rated movies per genre. A movie is ranked in each of its genres."""
    is_movie = F.col("title_type") == "movie"
    movies = selections.rated_titles(
        open_catalogue(spark, source), is_movie, votes_above=votes_above
    )
    output_cols = ["tconst", "primary_title", "average_rating", "num_votes"]
    order_by = [F.desc("average_rating"), F.desc("num_votes"), "tconst"]
    top_movies = top_per_group(
        _explode_genres(movies).select("genre", *output_cols), "genre", order_by, k
    )
    return top_movies.select("genre", "place", *output_cols)


def _explode_genres(rows: DataFrame) -> DataFrame:
    return rows.withColumn("genre", F.explode(split_distinct(F.col("genres"))))


def _aggregate_by_genre_and_decade(
    titles: DataFrame, partial_aggs: dict[str, Column], final_aggs: dict[str, Column]
) -> DataFrame:
    """Pre-aggregate by unsplit genre list and decade, so only the few distinct lists are exploded."""
    grouped = titles.groupBy(
        "genres", decade_label(F.col("start_year")).alias("decade")
    )
    pre_aggregated = grouped.agg(
        *(expr.alias(name) for name, expr in partial_aggs.items())
    )
    grouping_sets = _explode_genres(pre_aggregated).groupingSets(
        [["genre", "decade"], ["genre"]], "genre", "decade"
    )
    return grouping_sets.agg(
        *(expr.alias(name) for name, expr in final_aggs.items())
    ).fillna({"decade": "all"})
