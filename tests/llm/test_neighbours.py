import numpy as np
import pytest

from filmlake.llm import queries
from filmlake.llm.neighbours import LSHForest, measure_recall, nearest_neighbours
from tests.llm.corpus import documents

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(neighbours, matrix, k):
    """Compute recall@k and assert that scores and ranks are correct. Vector IDs are matrix row indices."""
    n_correct = 0
    for query_id in range(0, len(matrix), 20):
        scores = matrix @ matrix[query_id]
        rows = sorted(row for row in neighbours if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        exact_top_k = [
            i for i in np.argsort(-scores.round(9), kind="stable") if i != query_id
        ][:k]
        n_correct += len({row.vec_id for row in rows}.intersection(exact_top_k))
    return n_correct / len(neighbours)


def test_sample_embeddings_meet_recall_target(spark, sample, sample_rows):
    matrix = np.array(
        [
            row["embedding"]
            for row in sorted(sample_rows("embeddings"), key=lambda row: row["vec_id"])
        ]
    )
    assert (
        compute_recall(queries.nearest_embeddings(spark, sample).collect(), matrix, 20)
        >= 0.9
    )


def test_lsh_prunes_candidates_and_meets_recall_target_on_full_random_shard():
    matrix = np.random.default_rng(0).standard_normal((8192, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    candidates = list(LSHForest().candidates(matrix, matrix[:100], at_least=21))
    exact_top_k = np.argsort(-matrix[:100] @ matrix.T)[:, 1:21]
    assert (
        np.mean(
            [np.isin(exact_ids, ids) for exact_ids, ids in zip(exact_top_k, candidates)]
        )
        >= 0.9
    )
    assert np.mean([len(ids) for ids in candidates]) < len(matrix) / 2


def test_sharded_search_handles_duplicates_and_varying_norms(spark, as_if_large):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((3000, 16)) * rng.lognormal(0, 0.4, (3000, 1))
    matrix[::3] = matrix[0]
    vectors_df = documents(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = nearest_neighbours(
        vectors_df,
        queries_df,
        5,
        forest=LSHForest(48, 300),
        shard_rows=500,
        block_rows=100,
    )
    recall = compute_recall(result_df.collect(), matrix, 5)
    assert recall >= 0.9 and measure_recall(
        result_df, vectors_df, queries_df, 5
    ) == pytest.approx(recall)


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1e300, 0.0]),
        (1, None),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (4, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, start=5),
    ]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3"), 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1e300),
    ]
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_empty_table_has_no_neighbours(spark):
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df, 20).collect() == []
