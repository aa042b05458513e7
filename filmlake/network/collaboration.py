"""Connected components, shortest paths, PageRank and communities for people who share titles.

Every credited person is included, even if they are missing from the people table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.network.links import CreditNetwork
from filmlake.operators.graph.components import connected_components
from filmlake.operators.graph.propagation import page_rank, propagate_labels
from filmlake.operators.graph.search import shortest_path_lengths
from filmlake.operators.integrity import count_by
from filmlake.operators.joins import lookup_join
from filmlake.plans import selections
from filmlake.plans.catalogue import Source, open_catalogue
from filmlake.sources.datasets import TITLE_PRINCIPALS
from filmlake.storage.scratch import Scratch, materialize


def collaboration_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's connected component in the shared-title network, identified by its smallest id."""
    network = CreditNetwork.of(open_catalogue(spark, source).staged(TITLE_PRINCIPALS))
    return _assign_group_ids(network, connected_components(network.links), "component")


def degrees_of_separation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's distance in shared-title hops from the person with the most titles; null if unreachable."""
    network = CreditNetwork.of(open_catalogue(spark, source).staged(TITLE_PRINCIPALS))
    with Scratch(spark, "credits") as scratch:
        links = scratch.save(network.links)
        people = count_by(links, "member", "n_titles").select("*", network.nconst)
        start_person = scratch.save(
            people.orderBy(F.desc("n_titles"), "nconst").limit(1)
        )
        distances = people.join(
            shortest_path_lengths(links, start_person), "member", "left"
        )
        return materialize(distances.select("nconst", "n_steps"), "degrees")


def person_influence(
    spark: SparkSession, source: Source, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each person's PageRank in the shared-title network. The ranks sum to the number of people."""
    network = CreditNetwork.of(open_catalogue(spark, source).staged(TITLE_PRINCIPALS))
    ranks = page_rank(network.links, iterations=iterations, damping=damping)
    return ranks.select(network.nconst, F.col("rank").alias("influence"))


def collaboration_communities(
    spark: SparkSession, source: Source, *, regular_credits: int = 20
) -> DataFrame:
    """Return the community of each actor, director and writer, identified by its smallest id.

    People with far more than ``regular_credits`` titles, such as a studio's shared pseudonym, are hubs
    that carry little information about any one community, so their links are down-weighted.
    """
    catalogue = open_catalogue(spark, source)
    categories = (*selections.ACTING_CATEGORIES, *selections.CREW_ROLES)
    principals = catalogue.staged(TITLE_PRINCIPALS).filter(
        F.col("category").isin(*categories)
    )
    crew = selections.staged_crew_ids(catalogue, *selections.CREW_ROLES)
    network = CreditNetwork.of(
        principals.select("tconst", "nconst").union(crew.select("tconst", "nconst"))
    )
    labels = propagate_labels(network.links, regular_degree=regular_credits)
    return _assign_group_ids(network, labels, "community")


def _assign_group_ids(
    network: CreditNetwork, labels: DataFrame, name: str
) -> DataFrame:
    people = labels.select(network.nconst, "label")
    groups = people.groupBy("label").agg(
        F.min("nconst").alias(name), F.count("*").alias("n_people")
    )
    return lookup_join(people, groups, "label").drop("label")
