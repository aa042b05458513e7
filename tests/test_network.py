"""Test the network analyses against brute-force reference implementations in plain Python."""

import random
from collections import Counter, defaultdict

import pytest

from filmlake.network import collaboration
from filmlake.operators.graph import propagation, search
from filmlake.operators.graph.components import connected_components
from filmlake.storage.scratch import materialize
from tests.support import assert_same_rows, collect_sorted, write_inputs


def credits_table(pairs, category="actor"):
    return [
        {"tconst": title, "ordering": ordering, "nconst": person, "category": category}
        for ordering, (title, person) in enumerate(pairs)
    ]


def build_mixed_network():
    """Build a graph with a hub on half of all edges, its neighbours, a chain, a separate group and an isolated person."""
    rng = random.Random(3)
    pairs = [
        (f"tt{i}", person)
        for i in range(3000)
        for person in ("nm50", f"nm{rng.randrange(1000, 1400)}")
    ]
    chain = ["nm1000", *(f"nm{2000 + i}" for i in range(7))]
    pairs += [
        (f"tt{5000 + i}", person) for i in range(7) for person in chain[i : i + 2]
    ]
    pairs += [
        ("tt07", "nm9"),
        ("tt07", "nm10"),
        ("tt07", "nm010"),
        ("tt07", "nm10"),
        ("tt9000", "nm3"),
    ]
    return pairs


# The last two IDs are too long or too irregular to encode as integers; nm10 and nm9 tie for the most titles.
EDGE_CASE_IDS = [
    ("tt1", "nm9"),
    ("tt2", "nm9"),
    ("tt3", "nm10"),
    ("tt4", "nm10"),
    ("tt4", "nm" + "9" * 30),
    ("tt1", "x"),
]


@pytest.fixture(
    scope="module",
    params=[build_mixed_network(), EDGE_CASE_IDS, []],
    ids=["mixed", "odd_ids", "empty"],
)
def network(request, tmp_path_factory):
    rows = credits_table(request.param)
    input_dir = write_inputs(
        tmp_path_factory.mktemp("network"), title_principals=rows + rows[:3]
    )
    titles_by_person = defaultdict(set)
    people_by_title = defaultdict(set)
    for title, person in request.param:
        titles_by_person[person].add(title)
        people_by_title[title].add(person)
    return input_dir, titles_by_person, people_by_title


def shortest_distances(source, titles_by_person, people_by_title):
    distances, queue = {source: 0}, [source]
    for person in queue:
        for neighbour in {
            neighbour
            for title in titles_by_person[person]
            for neighbour in people_by_title[title]
        } - distances.keys():
            distances[neighbour] = distances[person] + 1
            queue.append(neighbour)
    return distances


def test_components_match_reference(spark, network, any_size):
    input_dir, titles_by_person, people_by_title = network
    expected = {}
    for person in titles_by_person:
        if person not in expected:
            component = shortest_distances(person, titles_by_person, people_by_title)
            expected.update(dict.fromkeys(component, (min(component), len(component))))
    result_df = collaboration.collaboration_components(spark, input_dir)
    assert result_df.dtypes == [
        ("nconst", "string"),
        ("component", "string"),
        ("n_people", "bigint"),
    ]
    assert_same_rows(
        result_df, [(person, *component) for person, component in expected.items()]
    )


def test_connected_components_handles_long_chains_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups_df = spark.range(2000).filter("id != 1200")
    edges_df = groups_df.selectExpr(
        "explode(array(id, id + 1)) AS member", "id AS group"
    )
    labels = dict(collect_sorted(connected_components(edges_df)))
    assert labels == {
        member: labels[0 if member <= 1200 else 2000] for member in range(2001)
    }
    assert labels[0] != labels[2000]


def test_degrees_of_separation_match_reference(spark, network, any_size):
    input_dir, titles_by_person, people_by_title = network
    source = min(
        titles_by_person,
        key=lambda person: (-len(titles_by_person[person]), person),
        default=None,
    )
    distances = (
        shortest_distances(source, titles_by_person, people_by_title) if source else {}
    )
    result_df = collaboration.degrees_of_separation(spark, input_dir)
    assert result_df.dtypes == [("nconst", "string"), ("n_steps", "bigint")]
    assert_same_rows(
        result_df, [(person, distances.get(person)) for person in titles_by_person]
    )


def test_shortest_paths_on_long_chain_avoid_one_iteration_per_hop(spark):
    edges_df = materialize(
        spark.range(20_000).selectExpr(
            "explode(array(id, id + 1)) AS member", "id AS group"
        ),
        "chain",
    )
    distances_df = search.shortest_path_lengths(edges_df, edges_df.filter("member = 0"))
    assert collect_sorted(distances_df) == [
        (member, member) for member in range(20_001)
    ]


def test_shortest_paths_on_chains_with_leaves_parallel_paths_and_cycles(
    spark, tmp_path
):
    def build_chain(chain_id, *people):
        return [
            (f"tt{chain_id}{i:02}", person)
            for i in range(len(people) - 1)
            for person in people[i : i + 2]
        ]

    def make_ids(start, n):
        return [f"nm{start + i}" for i in range(n)]

    pairs = (
        build_chain(1, "nm1", *make_ids(100, 30), "nm2")
        + build_chain(2, "nm1", *make_ids(200, 4), "nm2")
        + build_chain(3, "nm2", "nm3")
    )
    pairs += (
        build_chain(4, "nm3", *make_ids(400, 9), "nm3")
        + build_chain(5, *make_ids(500, 5), "nm500")
        + build_chain(6, "nm100", "nm101")
    )
    pairs += [(f"tt1{i:02}", f"nm{700 + i}") for i in range(20)] + [
        (f"tt9{i}", "nm1") for i in range(5)
    ]
    titles_by_person = defaultdict(set)
    people_by_title = defaultdict(set)
    for title, person in pairs:
        titles_by_person[person].add(title)
        people_by_title[title].add(person)
    distances = shortest_distances("nm1", titles_by_person, people_by_title)
    result_df = collaboration.degrees_of_separation(
        spark, write_inputs(tmp_path, title_principals=credits_table(pairs))
    )
    assert_same_rows(
        result_df, [(person, distances.get(person)) for person in titles_by_person]
    )


def test_influence_matches_reference_pagerank(spark, network):
    input_dir, titles_by_person, people_by_title = network
    ranks = dict.fromkeys(titles_by_person, 1.0)
    for _ in range(20):
        contributions = {
            title: sum(ranks[p] / len(titles_by_person[p]) for p in cast) / len(cast)
            for title, cast in people_by_title.items()
        }
        ranks = {
            person: 0.15
            + 0.85 * sum(contributions[title] for title in titles_by_person[person])
            for person in titles_by_person
        }
    original_conf = spark.conf.getAll
    assert_same_rows(collaboration.person_influence(spark, input_dir), ranks.items())
    assert spark.conf.getAll == original_conf


def test_detects_synthetic_communities_despite_hub_nodes(spark, tmp_path):
    rng = random.Random(5)
    clusters = [
        [f"nm{cluster_id}{member_id:02}" for member_id in range(12)]
        for cluster_id in range(1, 9)
    ]
    pairs, crews = [], []
    for title in range(320):
        *cast, writer = rng.sample(clusters[title % 8], 6)
        guest_cast = [rng.choice(rng.choice(clusters))] if title % 5 == 0 else []
        pairs += [(f"tt{title}", person) for person in cast + guest_cast]
        crews.append((f"tt{title}", "nm1, nm2,,\\N", writer))
    composer_credits = credits_table([("tt999", "nm5")], "composer")
    input_dir = write_inputs(
        tmp_path,
        title_principals=credits_table(pairs) + composer_credits,
        title_crew=crews + crews[:9],
    )

    rows = collect_sorted(collaboration.collaboration_communities(spark, input_dir))
    community_by_person = {person: label for person, label, _ in rows}
    assert set(community_by_person) == {
        "nm1",
        "nm2",
        *(person for cluster in clusters for person in cluster),
    }
    assert [
        len({community_by_person[person] for person in cluster}) for cluster in clusters
    ] == [1] * 8
    assert len({community_by_person[cluster[0]] for cluster in clusters}) == 8
    assert {label: size for _, label, size in rows} == Counter(
        community_by_person.values()
    )


def test_label_propagation_is_stable_after_convergence(spark, monkeypatch):
    edges_df = (
        spark.range(1500)
        .selectExpr("pmod(xxhash64(id), 300) AS member", "id DIV 3 AS group")
        .distinct()
    )
    edges_df = materialize(edges_df, "links")
    converged_df = propagation.propagate_labels(edges_df, regular_degree=20)
    monkeypatch.setattr(propagation, "_ITERATIONS_PER_SAVE", 5)
    assert_same_rows(
        propagation.propagate_labels(edges_df, regular_degree=20), converged_df
    )


def test_community_detection_handles_empty_input(spark, empty):
    assert collaboration.collaboration_communities(spark, empty).count() == 0
