"""Reports comparing the two catalogues, with films matched on title and year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.numbers import MONEY_TYPE
from filmlake.functions.text import name_words
from filmlake.operators.integrity import count_by
from filmlake.operators.joins import with_join_hint, pair_up
from filmlake.plans import regional, shared
from filmlake.plans.catalogue import Catalogue, Source, open_catalogue
from filmlake.plans.shared import FILM_KEY
from filmlake.sources.datasets import REGIONAL_FILMS, TITLE_BASICS


def catalogue_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per pair of a regional film and a main title with the same title and year."""
    catalogue = open_catalogue(spark, source)
    matched_df = _join_regional_films(
        catalogue, shared.main_films(catalogue).select("tconst", *FILM_KEY)
    )
    return matched_df.select("tconst", *FILM_KEY).toDF(
        "tconst", "primary_title", "start_year"
    )


def regional_only_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Return regional titles that do not appear in the main catalogue for any year."""
    catalogue = open_catalogue(spark, source)
    regional_titles_df = (
        catalogue.staged(REGIONAL_FILMS)
        .filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.count_distinct("release_year").alias("n_years"),
            F.min("release_year").alias("first_year"),
        )
    )
    main_titles_df = (
        shared.rename_to_film_columns(catalogue.staged(TITLE_BASICS))
        .select("title")
        .distinct()
    )
    return regional_titles_df.join(with_join_hint(main_titles_df), "title", "left_anti")


def compare_directors(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each regional director of a matched film with each of its main catalogue directors.

    Regional directors are joined on title alone, ignoring the year. A title without any gets a single null director.
    """
    catalogue = open_catalogue(spark, source)
    directors_df = regional.regional_directors(catalogue)
    titles_df = regional.regional_director_lists(catalogue).select("title").distinct()
    missing_director_df = titles_df.join(
        with_join_hint(directors_df.select("title").distinct()), "title", "left_anti"
    )
    title_directors_df = directors_df.unionByName(
        missing_director_df, allowMissingColumns=True
    )
    matched_df = _join_regional_films(
        catalogue, shared.main_directors(catalogue).select(*FILM_KEY, "main_director")
    )
    pairs_df = pair_up(matched_df, title_directors_df, "title")
    return pairs_df.select(
        *FILM_KEY, F.col("director").alias("regional_director"), "main_director"
    )


def compare_genres(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each first-listed regional genre of a matched film with its first main catalogue genre."""
    catalogue = open_catalogue(spark, source)
    titles_df = shared.main_films(catalogue).select(
        *FILM_KEY, F.col("genre").alias("main_genre")
    )
    pairs_df = pair_up(
        _join_regional_films(catalogue, titles_df),
        regional.regional_genres(catalogue),
        "title",
    )
    return pairs_df.select(
        "title", F.col("genre").alias("regional_genre"), "main_genre"
    )


def genre_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Count the :func:`compare_genres` pairs by lowercased regional genre and main genre.

    Each side is pre-aggregated per film and the counts are multiplied, to avoid materializing the pairs.
    """
    catalogue = open_catalogue(spark, source)
    film_counts_df = count_by(
        regional.regional_titles_packed(catalogue), FILM_KEY, "n_films"
    )
    title_counts_df = count_by(
        shared.main_films(catalogue), [*FILM_KEY, "genre"], "n_titles"
    )
    matched_df = shared.match_films(
        film_counts_df, title_counts_df.withColumnRenamed("genre", "main_genre")
    )
    genres_df = regional.regional_genres(catalogue).select(
        "title", F.lower("genre").alias("regional_genre")
    )
    return (
        pair_up(matched_df, count_by(genres_df, genres_df.columns, "n_lists"), "title")
        .groupBy("regional_genre", "main_genre")
        .agg(
            F.sum(F.col("n_films") * F.col("n_titles") * F.col("n_lists")).alias(
                "n_pairs"
            )
        )
        .withColumn("agrees", F.col("regional_genre") == F.lower("main_genre"))
    )


def shared_films_by_year(
    spark: SparkSession, source: Source, *, count_pairs: bool = False
) -> DataFrame:
    """Count the regional films per year that match a main title with a known director.

    Each film is counted once, or once per :func:`compare_directors` row if ``count_pairs`` is true.
    """
    catalogue = open_catalogue(spark, source)
    if count_pairs:
        matched_df = compare_directors(spark, catalogue)
    else:
        matched_df = shared.main_directors(catalogue).select(*FILM_KEY).distinct()
    return count_by(matched_df, "release_year", "n_films").orderBy("release_year")


def gross_vs_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reported gross and audience rating of matched films, lowest rating first."""
    observations_df = shared.grosses_and_ratings(open_catalogue(spark, source))
    result_df = observations_df.select(
        "title", F.col("gross_crores").cast(MONEY_TYPE), "average_rating"
    ).distinct()
    return result_df.orderBy("average_rating", "title", "gross_crores")


def gross_rating_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean gross, mean rating and gross-rating correlation of matched films per year.

    The correlation is null for years in which either column is constant.
    """
    gross = F.col("gross_crores")
    rating = F.col("average_rating")
    observations_df = shared.grosses_and_ratings(open_catalogue(spark, source)).filter(
        rating.isNotNull()
    )
    both_vary = (F.min(gross) < F.max(gross)) & (F.min(rating) < F.max(rating))
    # Spark's built-in ``corr`` fails the query on a constant column when ANSI mode is enabled.
    pearson = F.try_divide(
        F.covar_pop(gross, rating), F.stddev_pop(gross) * F.stddev_pop(rating)
    )
    return observations_df.groupBy("release_year").agg(
        F.count("*").alias("n_films"),
        F.avg(gross).alias("average_gross"),
        F.avg(rating).alias("average_rating"),
        F.when(both_vary, pearson).alias("correlation"),
    )


def director_name_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Classify how closely the director names of matched films agree between the catalogues.

    ``exact`` means identical strings, ``normalized`` means the same words ignoring case and order, and
    ``initials`` means the same first initial and last word. All other pairs are ``different``.
    """
    catalogue = open_catalogue(spark, source)
    regional_name = F.col("regional_director")
    main_name = F.col("main_director")
    main_names_df = (
        shared.main_directors(catalogue)
        .filter(main_name.isNotNull())
        .drop("nconst")
        .distinct()
    )
    pairs_df = shared.match_films(shared.film_directors(catalogue), main_names_df)
    tokenized_df = pairs_df.withColumns(
        {
            "regional_words": name_words(regional_name),
            "main_words": name_words(main_name),
        }
    )
    token_agreement = _classify_name_match(F.col("regional_words"), F.col("main_words"))
    agreement = F.when(regional_name == main_name, "exact").otherwise(token_agreement)
    return tokenized_df.select(
        "tconst", regional_name, main_name, agreement.alias("agreement")
    )


def _classify_name_match(left: Column, right: Column) -> Column:
    def get_initial_and_surname(tokens: Column) -> Column:
        return F.struct(
            F.substring(F.get(tokens, 0), 1, 1), F.try_element_at(tokens, F.lit(-1))
        )

    return (
        F.when(F.size(left) == 0, "different")
        .when(F.sort_array(left) == F.sort_array(right), "normalized")
        .when(
            get_initial_and_surname(left) == get_initial_and_surname(right), "initials"
        )
        .otherwise("different")
    )


def _join_regional_films(catalogue: Catalogue, main_df: DataFrame) -> DataFrame:
    return shared.match_films(
        regional.regional_titles_packed(catalogue).select(*FILM_KEY), main_df
    )
