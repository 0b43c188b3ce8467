import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from battedball.llm import queries
from battedball.llm.best_fit import best_fit_decreasing
from battedball.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from battedball.llm.tables import PACKING_VOCABULARY
from battedball.llm.tokenizing import vocabulary_path
from tests.builders import collect_sorted_rows
from tests.llm.test_tokenizing import encode_whole_text
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, rows


def reference_packing_loads(lengths, window):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= window]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_loads(placements):
    """Return sorted token counts per sequence from contiguous (sequence, offset, length) tuples."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def cut(docs, window=1024):
    return chunk_documents(docs, vocabulary_path(PACKING_VOCABULARY), 0, window)


@settings(deadline=None)
@given(
    strategies.lists(strategies.integers(1, 16), max_size=80),
    strategies.integers(16, 33),
)
def test_bulk_packing_matches_sequential_best_fit(lengths, window):
    placements = [
        (sequence + rank // per_sequence, offset + rank % per_sequence * length, length)
        for length, first, end, sequence, per_sequence, offset in best_fit_decreasing(
            Counter(lengths), window
        )
        for rank in range(end - first)
    ]
    assert get_contiguous_loads(placements) == reference_packing_loads(lengths, window)


def test_packing_plan_stays_small_for_large_piece_counts():
    counts = {length: 10**12 // length for length in range(1, 1025)}
    assert len(list(best_fit_decreasing(counts, 1024))) < 5000


def test_corpus_is_packed_losslessly_with_high_utilization(spark, data_dir, corpus):
    pieces = queries.packed_pieces(spark, data_dir).orderBy("doc_id", "start").collect()
    ids = {
        doc_id: [*encode_whole_text(PACKING_VOCABULARY, text), 0]
        for doc_id, text in corpus.text.items()
    }

    packed_counts = Counter()
    for piece in pieces:
        piece_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(piece_ids)
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }

    loads = get_contiguous_loads(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert loads == reference_packing_loads([piece.length for piece in pieces], 1024)
    assert sum(loads) > 0.99 * 1024 * len(loads)


def test_sequences_preserve_edge_case_texts_and_are_right_padded(spark):
    packed_df = pack_pieces(cut(make_documents_df(spark, EDGE_CASE_TEXTS), 500), 500)
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df, pad_id=70_000, window=500).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [70_000] * (500 - sequence.n_tokens)
        for offset, doc_id, start, length in sequence.pieces:
            pieces_by_doc[doc_id][start] = ids[offset : offset + length]

    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        reassembled = [
            token
            for _, piece in sorted(pieces_by_doc[doc_id].items())
            for token in piece
        ]
        assert reassembled == [*encode_whole_text(PACKING_VOCABULARY, text), 0]


def test_duplicate_and_null_id_rows_are_all_packed(spark):
    packed_df = pack_pieces(cut(rows(spark, (1, "a"), (1, "a"), (None, "a"))))
    assert collect_sorted_rows(packed_df, "sequence_id", "offset") == [
        (0, 0),
        (0, 2),
        (0, 4),
    ]


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 1 + id % 64, 7) AS length"
    )
    columns = ("sequence_id", "offset", "length", "id")
    placements = collect_sorted_rows(pack_pieces(pieces, 64), *columns)
    repartitioned = collect_sorted_rows(
        pack_pieces(pieces.repartition(5), 64), *columns
    )

    assert placements == repartitioned
    assert max(get_contiguous_loads(placement[:3] for placement in placements)) == 64


def test_piece_longer_than_window_raises(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.range(1, 10).toDF("length"), 8)
