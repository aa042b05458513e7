"""Key and functional dependency audits for the data model. Violations are reported as results, not raised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.text import NULL_MARKER, list_entries
from filmlake.operators.integrity import (
    check_dependency,
    check_key,
    count_by,
    find_orphan_keys,
    find_duplicate_keys,
    total,
)
from filmlake.operators.joins import distinct_partitioned_by, materialize_with_stats
from filmlake.operators.lists import explode_list, union_all, union_tagged
from filmlake.plans import main, regional
from filmlake.plans.catalogue import Catalogue, Source, open_catalogue
from filmlake.sources.datasets import (
    NAME_BASICS,
    REGIONAL_FILMS,
    TITLE_BASICS,
    TITLE_CREW,
    TITLE_PRINCIPALS,
    TITLE_RATINGS,
    Dataset,
)

# The (table, determinant, dependent) triples that determine how the tables are normalized.
FUNCTIONAL_DEPENDENCIES = (
    (TITLE_CREW, "tconst", "directors"),
    (TITLE_CREW, "directors", "tconst"),
    (TITLE_CREW, "tconst", "writers"),
    (TITLE_CREW, "writers", "tconst"),
    (TITLE_PRINCIPALS, "nconst", "characters"),
    (TITLE_BASICS, "tconst", "primary_title"),
    (TITLE_BASICS, "primary_title", "tconst"),
    (NAME_BASICS, "primary_name", "nconst"),
    (REGIONAL_FILMS, "title", "release_year"),
)


def audit_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the single-column candidate keys of the modeled tables in both catalogues."""
    catalogue = open_catalogue(spark, source)
    candidates = {
        "people": (main.people_packed, "nconst"),
        "titles": (main.titles, "tconst"),
        "crew": (main.crew_lists, "tconst"),
        "ratings": (main.ratings, "tconst"),
        "roles": (main.roles_packed, "tconst"),
        "regional_titles": (regional.regional_titles_packed, "title"),
        "regional_performers": (regional.regional_performers, "performer_name"),
    }
    checks = {
        name: check_key(table(catalogue), key)
        for name, (table, key) in candidates.items()
    }
    key_ok = F.col("n_distinct") == F.col("n_rows")
    return (
        union_tagged(checks, "table_name").drop("n_keys").withColumn("key_ok", key_ok)
    )


def audit_composite_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate (owner_key, entry) pairs that violate a link table's composite key.

    In the main catalogue, each title or person has one list of each kind, so only lists containing
    duplicates need to be exploded. A regional title can have several lists, so all of them are exploded.
    """
    catalogue = open_catalogue(spark, source)

    def filter_lists_with_duplicates(dataset: Dataset, column: str) -> Catalogue:
        entries = list_entries(F.col(column))
        with_duplicates = catalogue.staged(dataset).filter(
            F.size(F.array_distinct(entries)) < F.size(entries)
        )
        return catalogue.with_staged(dataset, materialize_with_stats(with_duplicates))

    links = {
        "directs": main.directs(
            filter_lists_with_duplicates(TITLE_CREW, "directors")
        ).select("tconst", "director"),
        "writes": main.writes(
            filter_lists_with_duplicates(TITLE_CREW, "writers")
        ).select("tconst", "writer"),
        "known_for": main.known_for(
            filter_lists_with_duplicates(NAME_BASICS, "known_for_titles")
        ),
        "professions": main.professions(
            filter_lists_with_duplicates(NAME_BASICS, "primary_profession")
        ),
        "regional_directors": regional.regional_directors(catalogue),
        "regional_cast": regional.regional_cast(catalogue),
    }
    pairs = union_tagged(
        {name: df.toDF("owner_key", "entry") for name, df in links.items()},
        "table_name",
    )
    return find_duplicate_keys(
        pairs.filter(F.col("owner_key").isNotNull()), pairs.columns
    )


def find_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphan title and person keys in staging and count the distinct rows that reference each."""
    read_staged = open_catalogue(spark, source).staged
    titles = read_staged(TITLE_BASICS)
    people = read_staged(NAME_BASICS)
    crew = read_staged(TITLE_CREW)
    credits = _distinct_credits(read_staged(TITLE_PRINCIPALS))

    def explode_keys(
        df: DataFrame, owner_col: str, list_col: str, key_col: str
    ) -> DataFrame:
        distinct_lists = distinct_partitioned_by(
            df.select(owner_col, list_col), owner_col
        )
        return explode_list(
            distinct_lists, list_col, key_col, missing=[NULL_MARKER], once=True
        )

    title_refs = {
        "crew_title": distinct_partitioned_by(crew.select("tconst"), "tconst"),
        "rating_title": distinct_partitioned_by(
            read_staged(TITLE_RATINGS).select("tconst"), "tconst"
        ),
        "credit_title": credits,
        "known_for_title": explode_keys(people, "nconst", "known_for_titles", "tconst"),
    }
    person_refs = {
        "credit_person": credits,
        "director_person": explode_keys(crew, "tconst", "directors", "nconst"),
        "writer_person": explode_keys(crew, "tconst", "writers", "nconst"),
    }
    orphans = union_all(
        find_orphan_keys(refs, parent, key).unpivot(
            F.col(key).alias("missing_key"), list(refs), "link_name", "n_rows"
        )
        for refs, parent, key in (
            (title_refs, titles, "tconst"),
            (person_refs, people, "nconst"),
        )
    )
    return orphans.filter(F.col("n_rows") > 0).select(
        "link_name", "missing_key", "n_rows"
    )


def credit_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return presence flags and credit counts for every title ID in the four title-keyed inputs.

    The inputs are unioned and aggregated once, since chained full outer joins would shuffle at every join.
    """
    read_staged = open_catalogue(spark, source).staged
    inputs = {
        "in_titles": TITLE_BASICS,
        "in_crew": TITLE_CREW,
        "in_ratings": TITLE_RATINGS,
    }
    title_ids = union_tagged(
        {
            flag: read_staged(dataset).select("tconst")
            for flag, dataset in inputs.items()
        },
        "input",
    )
    credit_counts = count_by(
        _distinct_credits(read_staged(TITLE_PRINCIPALS)),
        ["tconst", "nconst"],
        "n_credits",
    )
    return (
        title_ids.unionByName(credit_counts.drop("nconst"), allowMissingColumns=True)
        .groupBy("tconst")
        .agg(
            *(
                F.bool_or(F.col("input").eqNullSafe(flag)).alias(flag)
                for flag in inputs
            ),
            total("n_credits").alias("n_credits"),
            F.count("n_credits").alias("n_people"),
        )
    )


def check_dependencies(spark: SparkSession, source: Source) -> DataFrame:
    """Check the functional dependencies behind the normalized schema against the raw staged values."""
    catalogue = open_catalogue(spark, source)
    return union_all(
        check_dependency(catalogue.staged(dataset), determinant, dependent).select(
            F.lit(dataset.name).alias("table_name"),
            F.lit(determinant).alias("determinant"),
            F.lit(dependent).alias("dependent"),
            "*",
        )
        for dataset, determinant, dependent in FUNCTIONAL_DEPENDENCIES
    )


def _distinct_credits(credits: DataFrame) -> DataFrame:
    # Filter nulls from both IDs up front so that consumers needing only one can still reuse the same shuffle.
    valid_credits = credits.filter(
        F.col("tconst").isNotNull() & F.col("nconst").isNotNull()
    )
    return distinct_partitioned_by(
        valid_credits.select("tconst", "ordering", "nconst"), "tconst"
    )
