import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from battedball.llm import queries
from battedball.llm.alignment import is_similar
from battedball.llm.components import connected_components
from battedball.llm.near_duplicates import (
    TilingConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from battedball.llm.order_minhash import OrderMinHash
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    rows,
)


def lcs_similarity(left, right):
    """Compute longest common subsequence similarity using unbanded dynamic programming."""
    prev_row = [0] * (len(right) + 1)
    for left_item in left:
        row = [0]
        for i, right_item in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(row[-1], prev_row[i + 1])
            )
        prev_row = row
    return prev_row[-1] / (len(left) + len(right) - prev_row[-1])


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_duplicate_classes(texts):
    words = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: [tuple(doc_words[i : i + 5]) for i in range(max(len(doc_words) - 4, 1))]
        for doc_id, doc_words in words.items()
    }
    hash_sets = {
        doc_id: set(map(hash, doc_shingles))
        for doc_id, doc_shingles in shingles.items()
    }
    edges = (
        (a, b)
        for a, b in itertools.combinations(texts, 2)
        if 4 * len(hash_sets[a] & hash_sets[b]) > len(hash_sets[a])
        and (words[a] == words[b] or lcs_similarity(shingles[a], shingles[b]) >= 0.8)
    )
    return find_connected_components(texts, edges)


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [rng.choice(["the", "of", f"new{seed}"])]
    return " ".join(words)


_SEQUENCES = strategies.lists(strategies.integers(0, 4), min_size=1, max_size=70)


@settings(max_examples=500, deadline=None)
@given(_SEQUENCES, _SEQUENCES)
def test_banded_alignment_matches_full_lcs(left, right):
    similarity = lcs_similarity(left, right)
    arrays = (np.array(left), np.array(right))
    assert is_similar(*arrays, similarity) and not is_similar(
        *arrays, similarity + 1e-6
    )


def test_alignment_widens_band_for_large_shifts():
    left = np.arange(2000)
    assert is_similar(left, np.roll(left, 200), 0.81)
    assert not is_similar(left, np.roll(left, 200), 0.82)


def test_signatures_are_sensitive_to_content_repetition_and_order():
    minhash = OrderMinHash(signatures=3000)
    words = np.arange(2000, dtype=np.uint32)

    def collision_rate(left, right):
        return np.mean(
            np.equal(*(minhash.sign(minhash.shingles(seq)) for seq in (left, right)))
        )

    assert collision_rate(words[:1800], words[200:]) == pytest.approx(0.8**4, abs=0.04)
    assert collision_rate(words, np.tile(words, 2)) == pytest.approx(0.5**4, abs=0.03)
    assert collision_rate(words, np.roll(words, 1000)) == pytest.approx(
        2 * 0.5**4, abs=0.03
    )


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(texts=2)], ids=["whole", "in parts"]
)
def test_duplicate_classes_match_brute_force(spark, tiling):
    base = generate_prose(100, 1)
    passage = generate_prose(60, 2)
    variants = [apply_random_edits(base, seed % 6, seed) for seed in range(50)]
    edit_chain = list(
        itertools.accumulate(
            range(8),
            lambda text, seed: apply_random_edits(text, 1, seed),
            initial=generate_prose(70, 3),
        )
    )
    shared_prefix_texts = [
        f"{passage} {generate_prose(seed, seed, 'south')}" for seed in range(1, 40)
    ]
    swapped = " ".join(base.split()[50:] + base.split()[:50])
    texts = [
        *variants,
        *edit_chain,
        *shared_prefix_texts,
        swapped,
        base.upper().replace(" ", "\n "),
    ]
    expected = brute_force_duplicate_classes(dict(enumerate(texts)))
    classes_df = near_duplicate_classes(make_documents_df(spark, texts), tiling=tiling)

    assert 20 < len(set(expected.values())) < len(texts) - 20
    assert collect_by_doc_id(classes_df, "class_id") == expected


def test_tiling_a_bucket_preserves_duplicate_classes(spark):
    """With a single low-selectivity signature, most texts collide in exactly one bucket."""
    passage = generate_prose(100, 1)
    minhash = OrderMinHash(picks=1, signatures=1)
    texts = [
        f"{passage} {generate_prose(20, n // 2, 'south')} end{n}" for n in range(60)
    ]
    untiled, tiled = (
        collect_by_doc_id(
            near_duplicate_classes(
                make_documents_df(spark, texts), 0.8, minhash, tiling
            ),
            "class_id",
        )
        for tiling in (TilingConfig(), TilingConfig(texts=4))
    )
    assert untiled == tiled and len(set(untiled.values())) < 35


def test_deduplication_keeps_one_row_per_class_for_edge_cases(spark):
    long_text = generate_prose(100_000)
    extra_records = [
        (3, "word"),
        (20, long_text),
        (21, apply_random_edits(long_text, 500, 0)),
        *[(None, "no id")] * 2,
    ]
    docs = rows(spark, *enumerate(EDGE_CASE_TEXTS), *extra_records).selectExpr(
        "*", "1 AS key", "2 AS row"
    )
    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert [doc_id for doc_id, in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        0,
        3,
        5,
        6,
        7,
        8,
        20,
        None,
    ]


def test_connected_components_when_edges_exceed_per_task_limit(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((99, leaf) for leaf in range(60, 80)),
        (50, 50),
    ]
    expected = find_connected_components(set(itertools.chain(*edges)), edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "a LONG, b LONG"), links_per_task=25
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_corpus_duplicate_classes_match_brute_force(spark, data_dir, corpus):
    actual = collect_by_doc_id(queries.near_duplicates(spark, data_dir))

    assert {
        doc_id: row.class_id for doc_id, row in actual.items()
    } == brute_force_duplicate_classes(dict(corpus.text))
    assert set(
        Counter(row.class_id for row in actual.values() if row.kept).values()
    ) == {1}
