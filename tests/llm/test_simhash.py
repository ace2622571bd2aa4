import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import evaluate, rows
from tidemill.llm import simhash
from tidemill.llm.bit_planes import find_close_pairs
from tidemill.llm.components import connected_components
from tidemill.sources.formats import from_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def clustered_fingerprints(count):
    """Generate fingerprints by flipping 1-5 bits of earlier ones, so many Hamming distances are near the radius."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, 0x0123456789ABCDEF]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return list(dict.fromkeys(fingerprints))


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ÄB c",
        "a b\x0bc\x1cd e f",
        "x y " * 9,
        generate_text(0, 35_000),
    ]
    assert evaluate(spark, simhash.simhash, texts) == {
        t: to_signed_int64(reference_simhash(t)) for t in texts
    }


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_sliced_comparison_matches_brute_force_per_bucket(radius):
    fingerprints = clustered_fingerprints(400)[:330] + [5, 5]
    bucket_bounds = [0, 1, 64, 65, 300, len(fingerprints)]
    bucket_ends = np.repeat(bucket_bounds[1:], np.diff(bucket_bounds))
    batches = find_close_pairs(np.array(fingerprints, np.uint64), bucket_ends, radius)
    actual = [pair for batch in batches for pair in zip(*batch, strict=True)]
    pairs = (
        pair
        for bucket in pairwise(bucket_bounds)
        for pair in combinations(range(*bucket), 2)
    )
    assert actual == [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("bucket_limit", [4_096, 12], ids=["roomy", "crowded"])
def test_bucket_splitting_preserves_connected_components(spark, bucket_limit):
    fingerprints = clustered_fingerprints(600)
    close_pairs = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 3
    ]
    fingerprints_df = from_rows(
        spark,
        [[to_signed_int64(value)] for value in fingerprints],
        "fingerprint bigint",
    )
    components_df = connected_components(
        simhash.link_fingerprints(fingerprints_df, 3, bucket_limit)
    )
    roots = reference_connected_components(close_pairs)
    assert rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_dense_cluster_produces_few_edges(spark):
    dense_cluster_df = spark.range(2**11).toDF("fingerprint")
    assert simhash.link_fingerprints(dense_cluster_df).count() < 4 * 2**11


def test_connected_components_on_long_shuffled_path(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges_df = from_rows(
        spark, [*pairwise(nodes), (70, 70), (81, 80)], "node bigint, other bigint"
    )
    assert rows(connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 60)),
        (81, 80),
    ]


@pytest.mark.usefixtures("either_path")
def test_deduplicates_exact_and_near_duplicates_with_edge_case_rows(spark):
    long_text = generate_text(0, 3_000)
    unrelated_text = generate_text(1, 40)
    texts = [
        (5, long_text),
        (3, f"{long_text} end"),
        (3, f"{long_text} end"),
        (None, long_text.replace(" ", "\n")),
    ]
    texts += [
        (8, None),
        (7, ""),
        (9, " "),
        (3, unrelated_text),
        (None, generate_text(2, 40)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "fingerprint", "component_id"
    )
    assert rows(simhash.near_duplicate_groups(docs_df), "doc_id", "component_id") == [
        *[(3, 3)] * 3,
        (5, 3),
        (7, 7),
        (8, 7),
        (9, 7),
        (None, 3),
        (None, None),
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert set(rows(deduplicated_df, "doc_id", "text")) == {
        texts[1],
        texts[5],
        texts[7],
        texts[8],
    }
    assert deduplicated_df.count() == 4 and deduplicated_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert not rows(simhash.near_duplicate_groups(create_documents_df(spark, [])))
