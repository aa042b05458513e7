"""Jobs that each rebuild one part of the modeled layer from staging and audit its keys.

Every job returns the table as stored in ``target`` and writes its audit results to ``<table>_audit``.
"""

from pyspark.sql import DataFrame, SparkSession

from filmlake.jobs.storing import store_audit, store_tables
from filmlake.plans import main, regional
from filmlake.plans.catalogue import Source, Table, open_catalogue
from filmlake.storage.namespace import Target, open_namespace


def model_people(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store one row per person with numeric years, plus a second table without the two list columns."""
    return _rebuild_table(spark, source, target, main.people_packed, main.people)


def model_titles(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store one row per title with numeric years and runtime and a single primary genre."""
    return _rebuild_table(spark, source, target, main.titles)


def model_crew_lists(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store the crew lists of known titles and derive separate director and writer tables from them."""
    return _rebuild_table(
        spark, source, target, main.crew_lists, main.director_lists, main.writer_lists
    )


def model_ratings(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store deduplicated ratings, excluding those that reference unknown titles."""
    return _rebuild_table(spark, source, target, main.ratings)


def model_roles(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store deduplicated roles, excluding those that reference unknown people."""
    return _rebuild_table(spark, source, target, main.roles_packed)


def model_title_characters(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store the distinct combinations of person, character and title."""
    return _rebuild_table(spark, source, target, main.title_characters)


def model_regional_performers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store the regional actors and actresses as one table labelled by job."""
    return _rebuild_table(spark, source, target, regional.regional_performers)


def model_regional_titles(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store the distinct regional films with an integer release day and an exact decimal gross."""
    return _rebuild_table(spark, source, target, regional.regional_titles_packed)


def model_regional_director_lists(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store the distinct director lists of each regional title."""
    return _rebuild_table(spark, source, target, regional.regional_director_lists)


def model_regional_genre_lists(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store the distinct genre lists of each regional title, excluding titles with no genres."""
    return _rebuild_table(spark, source, target, regional.regional_genre_lists)


def model_regional_cast_lists(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store the cast list of every regional film row with a known cast."""
    return _rebuild_table(spark, source, target, regional.regional_cast_lists)


def _rebuild_table(
    spark: SparkSession,
    source: Source,
    target: Target,
    table: Table,
    *cut_from_it: Table
) -> DataFrame:
    target = open_namespace(spark, target, table.name)
    catalogue = store_tables(open_catalogue(spark, source), target, [table])
    catalogue = store_tables(catalogue, target, cut_from_it)
    store_audit(catalogue, target, [table, *cut_from_it], table.name)
    return table(catalogue)
