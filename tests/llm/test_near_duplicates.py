"""Tests for near-duplicate document detection, checked against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spokeflow.llm import queries
from spokeflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from spokeflow.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    weighted_shingles,
)
from spokeflow.llm.recipe import read_table
from spokeflow.llm.texts import Texts
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_random_strings,
    generate_words,
    reference_connected_components,
)


def reference_shingles(text, shingle_size=5):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    return Counter(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    )


def reference_similarity(x, y):
    union = x.keys() | y.keys()
    weights = Counter((x[shingle], y[shingle]) for shingle in x.keys() & y.keys())
    return sum(
        n / sum(max(x[other] / a, y[other] / b) for other in union)
        for (a, b), n in weights.items()
    )


def reference_clusters(rows):
    bags = {doc_id: reference_shingles(text) for doc_id, text in rows}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(bags, 2)
        if not bags[a].keys().isdisjoint(bags[b])
    )
    edges = (
        (a, b)
        for a, b in candidate_pairs
        if reference_similarity(bags[a], bags[b]) >= 0.8 - 1e-9
    )
    return reference_connected_components(bags, edges)


def test_exact_similarity_estimate_and_upper_bound_agree_with_reference():
    texts = [
        f"a {text}"
        for text in generate_random_strings(
            1, ["a ", "a ", "a ", "b ", "c "], 20, longest=60
        )
    ]
    bags = weighted_shingles(Texts.of(texts), 2)
    signatures = compute_signatures(bags, 4096)
    bag_list = [bags[index] for index in range(len(bags))]
    upper_bounds = similarity_upper_bounds(bag_list, bag_list)
    for i, j in combinations(range(len(texts)), 2):
        expected = reference_similarity(
            reference_shingles(texts[i], 2), reference_shingles(texts[j], 2)
        )
        assert probability_jaccard(bags[i], bags[j]) == pytest.approx(expected)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.04
        )
        assert upper_bounds[i, j] >= expected


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        " ".join(generate_words(seed, num_words))
        for seed, num_words in enumerate([1, 0, 3000, 7, 40])
    ]
    batch_signatures = compute_signatures(weighted_shingles(Texts.of(texts), 5), 160)
    individual_signatures = [
        compute_signatures(weighted_shingles(Texts.of([text]), 5), 160)[0]
        for text in texts
    ]
    np.testing.assert_array_equal(batch_signatures, individual_signatures)


def test_report_matches_brute_force(spark, small):
    expected = reference_clusters(
        read_table(spark, small, "documents").select("doc_id", "text").collect()
    )
    report = queries.near_duplicate_documents(spark, small).collect()
    assert sorted(report) == sorted(
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    )
    assert not all(row.kept for row in report)


@pytest.mark.parametrize("block_documents", [512, 8])
def test_oversized_buckets_do_not_miss_similar_pairs(spark, block_documents):
    """Variants of one text collide in its LSH buckets, but each matches only its own near-duplicate, not a pivot."""
    base = generate_words(1, 120)
    edit_chain = [generate_words(2, 150)]
    variants = [replace_random_words(base, seed, 2) for seed in range(60)]
    variant_matches = [
        replace_random_words(variant, 100 + seed, 1)
        for seed, variant in enumerate(variants)
    ]
    for seed in range(30):
        edit_chain.append(replace_random_words(edit_chain[-1], 200 + seed, 2))
    near_duplicates = [
        replace_random_words(generate_words(4, 200), seed, 1) for seed in range(60)
    ]
    texts = [
        *variants,
        *variant_matches,
        *edit_chain,
        *[generate_words(3, 80)] * 50,
        *near_duplicates,
    ]
    rows = [(index * 7919 % 1009, " ".join(words)) for index, words in enumerate(texts)]
    clusters_df = find_near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_documents=block_documents)
    )
    assert dict(clusters_df.collect()) == reference_clusters(rows)


def test_handles_edge_case_rows(spark):
    long_words = generate_words(5, 200_000)
    threshold_words = generate_words(6, 14)
    expected_rows = [
        (1, None),
        (3, "?!"),
        (5, "..."),
        (6, "Été, two"),
        (8, "été two three"),
        (9, " ".join(long_words)),
        (None, "?!"),
    ]
    expected_rows += [
        (11, " ".join(threshold_words)),
        (13, " ".join(threshold_words[3:])),
    ]
    duplicate_rows = [
        (2, ""),
        (4, "?!"),
        (6, "Été, two"),
        (7, "éTÉ TWO!"),
        (10, " ".join(replace_random_words(long_words, 1, 500))),
    ]
    duplicate_rows += [(12, " ".join(threshold_words[:12]))]
    extra_columns = {name: lit(name) for name in ("id", "class_id", "version")}
    result = drop_near_duplicates(
        documents(spark, expected_rows + duplicate_rows).withColumns(extra_columns)
    ).collect()
    assert Counter(result) == Counter((*row, *extra_columns) for row in expected_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
