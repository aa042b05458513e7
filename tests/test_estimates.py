"""Tests that approximate reports match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from filmlake.audits.profiles import approx_column_cardinality
from filmlake.audits.profiles_sql import DISCOVER_STAGING_KEYS, PROFILE_MISSING_VALUES
from filmlake.plans.model_sql import WITH_MODEL
from filmlake.reports.genres import approx_people_by_genre
from filmlake.reports.genres_sql import EXACT_PEOPLE_BY_GENRE
from filmlake.reports.ratings import approx_vote_quantiles
from tests.support import collect_sorted, run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def test_column_cardinality(spark, folder):
    null_counts = {
        row[:2]: row[3] for row in run_sql(folder, PROFILE_MISSING_VALUES)[1]
    }
    exact_rows = sorted(run_sql(folder, DISCOVER_STAGING_KEYS)[1])
    expected = [
        (table, column, n, null_counts[table, column], approx_count(n_distinct))
        for table, column, n, n_distinct, _ in exact_rows
    ]
    assert len(expected) == 27
    assert collect_sorted(approx_column_cardinality(spark, folder)) == expected


def test_people_by_genre(spark, folder):
    expected = [
        (*group, approx_count(n_people))
        for *group, n_people in sorted(run_sql(folder, EXACT_PEOPLE_BY_GENRE)[1])
    ]
    assert collect_sorted(approx_people_by_genre(spark, folder)) == expected


def test_vote_quantiles(spark, folder):
    query = f"""{WITH_MODEL}
    SELECT title_type, list(num_votes ORDER BY num_votes) FROM titles JOIN ratings USING (tconst)
    WHERE title_type IS NOT NULL AND num_votes IS NOT NULL GROUP BY ALL
    """
    votes_by_type = dict(run_sql(folder, query)[1])
    rows = collect_sorted(approx_vote_quantiles(spark, folder))
    assert [row[:3] for row in rows] == [
        (title_type, pct, len(votes_by_type[title_type]))
        for title_type in sorted(votes_by_type)
        for pct in (25, 50, 75, 90, 99)
    ]
    for title_type, pct, n, estimate in rows:
        assert estimate in votes_by_type[title_type]
        assert (
            bisect_left(votes_by_type[title_type], estimate)
            <= (pct / 100 + 0.001) * n + 1
        )
        assert (
            bisect_right(votes_by_type[title_type], estimate)
            >= (pct / 100 - 0.001) * n - 1
        )
