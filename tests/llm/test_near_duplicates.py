import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from filmlake.llm import queries
from filmlake.llm.near_duplicates import (
    build_covering_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import assert_extra_columns_preserved, documents, random_text
from tests.support import assert_same_rows

LONG_TEXT = random_text("long", 70_000)
EDGE_CASES = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "oNE"),
    (6, "É é"),
    (7, "é\vé"),
    (8, "é\N{NO-BREAK SPACE}é"),
    (9, "a b c d"),
    (9, "a b c d"),
    (9, "another text under a used id"),
    (None, "a b c d"),
    (None, "no id at all"),
    (None, "no id at all"),
    (11, LONG_TEXT),
    (10, LONG_TEXT + " more"),
]


def fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints, radius=2):
    groups = []
    for value in set(fingerprints):
        adjacent = [
            group
            for group in groups
            if any(((value ^ x) % 2**64).bit_count() <= radius for x in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            frozenset([value]).union(*adjacent)
        ]
    return groups


def brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    for group in components(value for _, value in fingerprints):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, value, component_id) for doc_id, value in members)


def test_sample_corpus_matches_brute_force(spark, sample, sample_rows):
    expected = list(
        brute_force((row["doc_id"], row["text"]) for row in sample_rows("documents"))
    )
    assert_same_rows(
        queries.near_duplicates(spark, sample),
        [
            (doc_id, f"{value:016x}", component_id)
            for doc_id, value, component_id in expected
        ],
    )
    assert len(expected) > len({component_id for _, _, component_id in expected})


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    rows = EDGE_CASES + [(100 + i, random_text("growing", 900 + i)) for i in range(20)]
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert_same_rows(
        [
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in actual
        ],
        brute_force(rows),
    )
    assert len({row.fingerprint for row in actual}) > len(
        {row.component_id for row in actual}
    )


def test_deduplicates_to_one_row_per_group(spark, as_if_large):
    docs_df = documents(spark, EDGE_CASES)
    result_df = drop_near_duplicates(docs_df)
    actual = result_df.collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [EDGE_CASES[i] for i in (0, 3, 5, 6, 7, 8, 10, 12, 15)],
    )
    assert result_df.dtypes == docs_df.dtypes
    assert_extra_columns_preserved(actual)


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    for fixed_bits in (0, build_covering_masks(radius)[-1]):
        masks = build_covering_masks(radius, fixed_bits)
        free_bits = [
            1 << position for position in range(64) if not fixed_bits >> position & 1
        ]
        assert all(mask & fixed_bits == fixed_bits for mask in masks)
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(0)
    variable_bits = [1 << position for position in rng.sample(range(63), 16)]
    fingerprints = {
        -12345 ^ sum(rng.sample(variable_bits, rng.randint(0, 7))) for _ in range(500)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    clusters = {}
    for value, label in cluster_fingerprints(
        fingerprints_df, 2, max_bucket=4
    ).collect():
        clusters.setdefault(label, set()).add(value)
    assert set(map(frozenset, clusters.values())) == {
        group for group in components(fingerprints) if len(group) > 1
    }
    assert len(clusters) > 1
