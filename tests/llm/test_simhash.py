import random
from itertools import combinations

import pytest
import xxhash

from dueline.llm import queries
from dueline.llm.components import connected_components
from dueline.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_texts,
    with_clashing_columns,
    words_of,
)


def reference_fingerprint(text):
    words = words_of((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_groups(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    roots = reference_roots(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    return [
        (doc_id, fingerprint, roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, fingerprint in fingerprints.items()
    ]


@pytest.mark.parametrize(
    ("max_distance", "crowded"), [(0, 1024), (1, 2), (2, 1024), (2, 2), (3, 2)]
)
def test_index_yields_same_components_as_pairwise_comparison(
    spark, max_distance, crowded
):
    rng, fingerprints = random.Random(max_distance), set()
    for cluster in range(250):
        centre = rng.getrandbits(64)
        bit_flips = [
            rng.sample(range(64), rng.randint(1, 4))
            for _ in range(1 if cluster else 300)
        ]
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63
            for bits in [[], *bit_flips]
        }
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = collect_rows(link_fingerprints(fingerprints_df, max_distance, crowded))
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert reference_roots(fingerprints, edges) == reference_roots(
        fingerprints, expected_edges
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(-12, 12), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    roots = reference_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(spark):
    original = random_text(0, 1500).split()
    near_duplicates = [" ".join(original[: 1500 - 3 * i]).upper() for i in range(12)]
    rows = list(enumerate(EDGE_CASE_TEXTS + near_duplicates + EDGE_CASE_TEXTS))
    actual = collect_rows(find_near_duplicate_groups(documents(spark, rows)))
    assert_same_rows(
        [(doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in actual],
        reference_groups(rows),
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [(5, "a b c"), (5, "a b c"), (None, "A b c"), (None, "no id at all")]
    rows += [(5, "other words"), (7, "other  words")]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(5, "a b c"), (5, "other words"), (None, "no id at all")],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_reference(spark, small):
    expected = [
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in reference_groups(read_texts(small))
    ]
    assert_same_rows(queries.simhash_groups(spark, small), expected)
