"""Publish the dashboard layer: views over stored tables and the wide title profiles table."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.jobs import views
from filmlake.jobs.ingest import load_datasets
from filmlake.jobs.parallel import run_concurrently
from filmlake.jobs.storing import store_missing_tables, store_tables
from filmlake.operators.integrity import total
from filmlake.operators.lists import union_all, union_tagged
from filmlake.plans import main, profiles, regional
from filmlake.plans.catalogue import Catalogue, Source, Table, open_catalogue
from filmlake.sources.datasets import TITLE_BASICS, TITLE_RATINGS
from filmlake.sources.delivery import DeliverySource, open_delivery
from filmlake.storage.namespace import Namespace, Target, open_namespace

MAIN_VIEWS = {
    "v_rated_genres": views.RATED_GENRES,
    "v_most_directings": views.MOST_DIRECTINGS,
    "v_runtime_by_rating": views.RUNTIME_BY_RATING,
}
CROSS_VIEWS = {
    "v_shared_films_by_year": views.SHARED_FILMS_BY_YEAR,
    "v_shared_film_genres": views.SHARED_FILM_GENRES,
    "v_gross_vs_rating": views.GROSS_VS_RATING,
}

_MAIN_LAYERS = ((main.people, main.titles), (main.ratings, main.directs))
_REGIONAL_LAYERS = ((regional.regional_titles, regional.regional_genres),)


def publish_views(
    catalogue: Catalogue, namespace: Namespace, queries: dict[str, str]
) -> dict[str, DataFrame]:
    """Create or replace views over the stored tables of a catalogue, and return them by name."""
    params = {
        name: table_namespace.qualified(name)
        for name, table_namespace in catalogue.stored.items()
    }
    params["n_partitions"] = namespace.spark.conf.get("spark.sql.shuffle.partitions")
    return {
        name: namespace.publish_view(name, query.format(**params))
        for name, query in queries.items()
    }


def publish_main_reports(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the three main catalogue views, storing any missing upstream tables first.

    Returns every row read back from the views as a ``label`` and ``measure``, with its rank in ``place``.
    """
    target = open_namespace(spark, target, "main")
    catalogue = _ensure_tables_stored(
        open_catalogue(spark, source), target, _MAIN_LAYERS
    )
    published_views = publish_views(catalogue, target, MAIN_VIEWS)

    def project_view(
        view_name: str, *, label: str, measure: str, rank_by: Column, tiebreaker: str
    ) -> DataFrame:
        return published_views[view_name].select(
            F.lit(view_name).alias("view_name"),
            F.col(label).cast("string").alias("label"),
            F.col(measure).cast("double").alias("measure"),
            rank_by.cast("double").alias("score"),
            F.col(tiebreaker).cast("string").alias("tie_break"),
        )

    avg_rating = F.round("average_rating", 9)
    n_credits = F.col("n_credits")
    rating = F.col("rating")
    report_dfs = [
        project_view(
            "v_rated_genres",
            label="genre",
            measure="average_rating",
            rank_by=avg_rating,
            tiebreaker="genre",
        ),
        project_view(
            "v_most_directings",
            label="primary_name",
            measure="n_credits",
            rank_by=n_credits,
            tiebreaker="nconst",
        ),
        project_view(
            "v_runtime_by_rating",
            label="rating",
            measure="average_runtime",
            rank_by=rating,
            tiebreaker="rating",
        ),
    ]
    rank = F.row_number().over(
        Window.partitionBy("view_name").orderBy(F.desc("score"), "tie_break")
    )
    return union_all(report_dfs).select(
        "view_name", rank.cast("bigint").alias("place"), "label", "measure"
    )


def publish_cross_reports(
    spark: SparkSession,
    source: Source,
    reporting: Target = None,
    *,
    main_target: Target = None,
    regional_target: Target = None,
) -> DataFrame:
    """Publish the three catalogue comparison views in a separate reporting namespace.

    Missing tables are written to ``main_target`` and ``regional_target``. Returns the row count and
    title count read back from each view.
    """
    catalogue = open_catalogue(spark, source)
    main_catalogue, regional_catalogue = run_concurrently(
        spark,
        [
            partial(
                _ensure_tables_stored,
                catalogue,
                open_namespace(spark, main_target, "main"),
                _MAIN_LAYERS,
            ),
            partial(
                _ensure_tables_stored,
                catalogue,
                open_namespace(spark, regional_target, "regional"),
                _REGIONAL_LAYERS,
            ),
        ],
    )
    catalogue = replace(
        catalogue, stored={**main_catalogue.stored, **regional_catalogue.stored}
    )
    published_views = publish_views(
        catalogue, open_namespace(spark, reporting, "reporting"), CROSS_VIEWS
    )

    def count_rows_and_titles(view_df: DataFrame) -> DataFrame:
        n_titles = (
            F.count_distinct("title")
            if "title" in view_df.columns
            else total("n_films")
        )
        return view_df.agg(F.count("*").alias("n_rows"), n_titles.alias("n_titles"))

    return union_tagged(
        {
            name: count_rows_and_titles(view_df)
            for name, view_df in published_views.items()
        },
        "view_name",
    )


def files_to_genre_report(
    spark: SparkSession,
    source: DeliverySource,
    target: Target = None,
    *,
    staging: Target = None,
) -> DataFrame:
    """Stage and model delivered title and rating files, and publish the average rating by primary genre.

    Rating lines with a missing ``average_rating`` are rejected. Returns the rows of the ``v_genre_ratings`` view.
    """
    staging = open_namespace(spark, staging, "staging")
    target = open_namespace(spark, target, "main")
    datasets = [
        TITLE_BASICS,
        replace(TITLE_RATINGS, required_numbers=("average_rating",)),
    ]
    load_datasets(open_delivery(spark, source), datasets, staging)
    catalogue = store_missing_tables(
        open_catalogue(spark, staging), target, ((main.titles,), (main.ratings,))
    )
    return publish_views(
        catalogue, target, {"v_genre_ratings": views.DELIVERED_GENRE_RATINGS}
    )["v_genre_ratings"]


def title_profiles(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Overwrite ``title_profiles`` with one row per title, including its rating, directors, writers and cast."""
    target = open_namespace(spark, target, profiles.title_profiles.name)
    return profiles.title_profiles(
        store_tables(open_catalogue(spark, source), target, [profiles.title_profiles])
    )


def _ensure_tables_stored(
    catalogue: Catalogue, target: Namespace, layers: Sequence[Sequence[Table]]
) -> Catalogue:
    """Store only missing tables, since existing target tables may contain merged data newer than staging."""
    return store_missing_tables(
        catalogue.with_held(target, chain(*layers)), target, layers
    )
