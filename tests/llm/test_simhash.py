"""Tests that SimHash fingerprints, near-duplicate pairs and clusters match a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from landfall.llm.components import connected_components
from landfall.llm.pigeonring import chain_is_viable, find_hamming_pairs, free_masks
from landfall.llm.queries import near_duplicate_components
from landfall.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_prose, words
from tests.support import get_physical_plan, normalize_rows, run_sql, collect_sorted


def reference_simhash(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [
        xxh64_intdigest(b" ".join(tokens[i : i + 3]), 42)
        for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


def reference_simhash_clusters(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    cluster_ids = reference_connected_components(fingerprints, edges)
    return sorted(
        (doc_id, fingerprints[doc_id], cluster_ids[doc_id]) for doc_id in fingerprints
    )


def test_near_duplicate_groups_match_brute_force(docs, hostile):
    rng = random.Random(0)
    tokens = words(600, 0)
    versions = []
    for i in range(80):
        tokens[rng.randrange(600)] = f"edit{i}"
        versions.append(" ".join(tokens))
    texts = [
        *versions,
        *EDGE_CASE_TEXTS,
        "a  B\nc",
        *[generate_prose(50, 1)] * 60,
        generate_prose(100_000, 2),
    ]
    expected = [
        (doc_id, signed(value), cluster_id)
        for doc_id, value, cluster_id in reference_simhash_clusters(enumerate(texts))
    ]
    assert len({cluster_id for _, _, cluster_id in expected[:80]}) < len(
        {value for _, value, _ in expected[:80]}
    )
    assert collect_sorted(near_duplicate_groups(docs(texts))) == expected


def test_near_duplicate_components_match_brute_force_on_sample_data(spark, sample_dir):
    expected = reference_simhash_clusters(
        normalize_rows(run_sql(sample_dir, "SELECT doc_id, text FROM documents"))
    )
    components_df = near_duplicate_components(spark, sample_dir)
    assert collect_sorted(components_df) == [
        (doc_id, f"{value:016x}", cluster_id) for doc_id, value, cluster_id in expected
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_finds_all_hamming_pairs_in_skewed_buckets(frame, hostile, max_distance):
    rng = random.Random(max_distance)

    def generate_similar_fingerprints(bit_positions, count):
        base = rng.getrandbits(64)
        return {
            base ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
            for _ in range(count)
        }

    fingerprints = (
        generate_similar_fingerprints(range(52, 64), 900)
        | generate_similar_fingerprints(range(64), 400)
        | {0, 1, 2**63, 2**64 - 1, 2**64 - 4}
    )
    expected = [
        sorted(map(signed, (a, b)))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    fingerprints_df = frame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    assert collect_sorted(
        find_hamming_pairs(fingerprints_df, max_distance, 2 ** (max_distance + 3))
    ) == sorted(map(tuple, expected))


def test_chain_filter_prunes_most_candidates_before_verification(spark):
    start, free_mask = free_masks(-1, 2)[0]
    assert (
        spark.range(10_000)
        .filter(
            chain_is_viable(F.xxhash64("id").bitwiseAND(free_mask), F.lit(start), 2)
        )
        .count()
        < 100
    )


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = random.Random(0)
    path = rng.sample(range(-150, 150), 300)
    edges = {*zip(path, path[1:]), *((2000, leaf) for leaf in range(1000, 1200))}
    edges |= {tuple(rng.sample(range(3000, 3300), 2)) for _ in range(200)}
    root_by_node = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        frame([sorted(edge) for edge in edges], "low long, high long")
    )
    assert collect_sorted(components_df) == sorted(
        (node, root) for node, root in root_by_node.items() if node != root
    )


def test_deduplication_keeps_one_row_per_cluster_and_shuffles_texts_once(
    frame, hostile
):
    text_a, text_b, text_c = (generate_prose(40, seed) for seed in range(3))
    rows = [(4, text_a), (None, text_c)] * 2 + [
        (4, text_a + " "),
        (9, text_a),
        (None, text_a),
        (4, text_b),
    ]
    deduped_df = drop_near_duplicates(frame([*rows, (7, None), (8, "")], DOCS_SCHEMA))
    actual = {(doc_id, text and text.strip()) for doc_id, text in deduped_df.collect()}
    assert actual == {(4, text_a), (4, text_b), (None, text_c), (7, None)}
    assert (
        deduped_df.count() == 4
        and get_physical_plan(deduped_df.select("*")).count("Exchange") == 2
    )


def test_prunes_duplicates_before_shuffle_and_skips_window_for_unique_rows(
    frame, hostile
):
    rows = [(doc_id, generate_prose(40, doc_id)) for doc_id in range(3)]
    from_unique_df, from_duplicates_df = (
        drop_near_duplicates(frame(rows * num_copies, DOCS_SCHEMA))
        for num_copies in (1, 50)
    )
    assert "Window" not in get_physical_plan(from_unique_df)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(from_duplicates_df),
    )
    assert collect_sorted(from_unique_df) == collect_sorted(from_duplicates_df) == rows
