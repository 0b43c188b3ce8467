import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from battedball.llm.fingerprints import (
    Anchors,
    SyncmerFingerprinter,
    fingerprint_documents,
    match_fingerprints,
)
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
)

SHORT_SYNCMERS = SyncmerFingerprinter(k=7, s=2)


def anchors(*texts, syncmers=SyncmerFingerprinter()):
    return syncmers.anchors(pa.array(texts))


def likeness(left, right):
    return anchors(left).likeness(anchors(right))[0]


def test_anchor_selection_is_context_independent():
    hash_by_kmer = {}
    for text in (generate_prose(500, seed) for seed in range(5)):
        text_anchors = anchors(text, syncmers=SHORT_SYNCMERS)
        hash_by_position = dict(zip(text_anchors.positions, text_anchors.hashes))
        for i in range(len(text) - 6):
            assert hash_by_kmer.setdefault(
                text[i : i + 7], hash_by_position.get(i)
            ) == hash_by_position.get(i)


def test_anchors_are_kmers_with_minimum_character_at_either_end():
    """With ``s=1``, one ordering of the alphabet must account for every anchor."""
    text = "".join(np.random.default_rng(0).choice(list("ab"), 300))
    kmers = [text[i : i + 4] for i in range(len(text) - 3)]
    positions_per_ordering = [
        [i for i, kmer in enumerate(kmers) if min_fn(kmer) in (kmer[0], kmer[-1])]
        for min_fn in (min, max)
    ]
    assert (
        anchors(text, syncmers=SyncmerFingerprinter(k=4, s=1)).positions.tolist()
        in positions_per_ordering
    )


def test_anchors_are_sparse_with_bounded_gaps():
    text = generate_prose(5000) + "ab" * 200 + " " * 100
    assert np.diff(anchors(text).positions, prepend=-1).max() <= 20
    assert len(anchors(generate_prose(5000)).positions) / len(
        generate_prose(5000)
    ) == pytest.approx(2 / 21, rel=0.15)


@settings(deadline=None)
@given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=4))
def test_fingerprints_are_batch_independent_and_round_trip_positions(texts):
    batch_anchors = anchors(*texts, syncmers=SHORT_SYNCMERS)
    parsed = Anchors.parse(batch_anchors.fingerprints())

    assert batch_anchors.fingerprints() == [
        anchors(t, syncmers=SHORT_SYNCMERS).fingerprints()[0] for t in texts
    ]
    assert parsed.positions.tolist() == batch_anchors.positions.tolist()
    assert parsed.likeness(batch_anchors).tolist() == [1] * len(texts)


def test_similarity_measures_overlap_regardless_of_position():
    first, second, third = (generate_prose(1000, seed) for seed in range(3))

    assert likeness(first + second, third + first) == pytest.approx(0.5, abs=0.05)
    assert likeness(first * 4, first * 2) == pytest.approx(2 / 3, abs=0.05)
    assert likeness(first, second) < 0.05


def test_text_of_any_length_stays_similar_when_last_quarter_is_replaced():
    for size in range(4, 130):
        text = generate_prose(40, size)[:size]
        unrelated = generate_prose(40, size, "east")[:size]
        edited = text[: size - size // 4] + unrelated[: size // 4]

        assert likeness(text, edited) > likeness(text, unrelated) == 0
        assert size >= 86 or 0.5 <= likeness(text, edited) <= 0.8


def test_short_text_is_similar_to_slightly_longer_text_without_fine_grained_anchors():
    text = generate_prose(40)
    assert likeness(text[:85], text[:87]) > 0.8


def test_stored_fingerprints_preserve_similarity_for_short_and_long_texts(spark):
    texts = [generate_prose(100, size)[:size] for size in (300, 8, 200, 20, 85, 86)]
    docs = make_documents_df(spark, texts).selectExpr(
        "*", "left(text, length(text) - 2) || '##' AS edited"
    )
    fingerprints_df = fingerprint_documents(docs, ["edited"])
    matches = collect_by_doc_id(
        match_fingerprints(
            fingerprints_df,
            "fingerprint",
            "edited_fingerprint",
            fingerprints_df.columns,
        )
    )

    assert all(row.likeness == row.near_edited > 0.6 for row in matches.values())
    assert matches[1].left_positions == matches[1].right_positions == [0, 1, 2, 3]


def test_edge_case_texts_match_themselves_but_not_other_texts(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "text AS same", "'different' AS other"
    )
    rows_by_id = collect_by_doc_id(fingerprint_documents(docs, ["same", "other"]))

    assert {(row.near_same, row.near_other) for row in rows_by_id.values()} == {(1, 0)}
    assert rows_by_id[0].fingerprint == rows_by_id[1].fingerprint
    assert (
        len({row.fingerprint for row in rows_by_id.values()})
        == len(EDGE_CASE_TEXTS) - 2
    )


def test_stored_fingerprints_locate_shifted_passage(spark):
    passage = generate_prose(100, 1)
    prefix = generate_prose(50, 2, "east")
    left, right = (
        fingerprint.decode()
        for fingerprint in anchors(passage, prefix + passage).fingerprints()
    )
    records = [(1, left, right), (2, left, None), (3, None, None)]
    pairs_df = spark.createDataFrame(records, ["n", "a", "b"])
    (_, _, left_positions, right_positions), *other_rows = collect_sorted_rows(
        match_fingerprints(pairs_df, "a", "b", ["n"])
    )

    assert left_positions == anchors(passage).positions.tolist()
    assert right_positions == [position + len(prefix) for position in left_positions]
    assert other_rows == [(2, 0, [], []), (3, 0, [], [])]
