import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from battedball.llm import queries, token_files
from battedball.llm.seekable import (
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from battedball.llm.tables import FILE_VOCABULARY
from battedball.llm.token_files import read_token_files, write_token_files
from battedball.llm.tokenizing import vocabulary_path
from tests.builders import collect_sorted_rows
from tests.llm.test_tokenizing import encode_whole_text
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_prose, rows

TOKEN_IDS = np.random.default_rng(0).integers(0, 2**16, 10_000)


class CountingStream(io.BytesIO):
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return super().read(size)


@pytest.fixture
def content():
    """Return the bytes of a token file with 100 documents of 100 IDs each, in 256-ID frames."""
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, 2, 256)
    writer.add(pa.array(range(100)), TOKEN_IDS, np.arange(0, 10_001, 100))
    writer.finish()
    return stream.getvalue()


@pytest.fixture(autouse=True)
def several_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def write(docs, output_dir, end_id=2):
    return write_token_files(
        docs, output_dir.uri, vocabulary_path(FILE_VOCABULARY), end_id, 64
    )


def test_standard_zstd_reader_returns_raw_token_ids(content):
    reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    assert reader.read() == TOKEN_IDS.astype("<u2").tobytes()


def test_document_lookup_reads_only_required_frames(content):
    stream = CountingStream(content)
    assert (
        TokenFileReader(stream).document(51).tolist() == TOKEN_IDS[5100:5200].tolist()
    )
    assert stream.bytes_read < len(content) / 8


@pytest.mark.parametrize("place", [20, -9 - 41 * 12 + 8], ids=["ids", "seek table"])
def test_corruption_is_detected_and_other_frames_stay_readable(content, place):
    # Deliberately flip one bit in the first frame, or in its checksum in the seek table.
    corrupted = bytearray(content)
    corrupted[place] ^= 1
    reader = TokenFileReader(io.BytesIO(corrupted))

    assert reader.document(99).tolist() == TOKEN_IDS[9900:].tolist()
    with pytest.raises(CorruptTokenFileError):
        reader.document(0)


@pytest.mark.parametrize("size", [0, 5, -1])
def test_truncated_file_raises(content, size):
    with pytest.raises(CorruptTokenFileError):
        TokenFileReader(io.BytesIO(content[:size]))


def test_corpus_round_trips_in_order(spark, data_dir, corpus):
    start, expected = 0, []
    for doc_id, text in corpus.text.items():
        ids = np.array([*encode_whole_text(FILE_VOCABULARY, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.token_file_contents(spark, data_dir)) == expected


def test_edge_case_rows_and_32_bit_token_ids_round_trip(spark, folder):
    records = [
        (None, "no id"),
        (-5, "a"),
        (-5, "b"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    write(rows(spark, *reversed(records)), folder / "a 100% odd name", end_id=2**20)
    actual = (
        read_token_files(spark, (folder / "a 100% odd name").uri)
        .orderBy("start")
        .collect()
    )

    assert [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (doc_id, [*encode_whole_text(FILE_VOCABULARY, text), 2**20])
        for doc_id, text in records
    ]


def test_read_filters_by_doc_id_and_ignores_orphaned_files(spark, folder):
    docs = make_documents_df(spark, [generate_prose(40, seed) for seed in range(30)])
    assert write(docs, folder).count() > 1
    (folder / "tokens-000000-lost-attempt.zst").write_bytes(b"half a file")
    all_docs_df = read_token_files(spark, folder.uri)
    requested_ids_df = rows(spark, (0,), (17,), (17,), (29,), (99,), (None,))

    assert all_docs_df.count() == 30
    assert collect_sorted_rows(
        read_token_files(spark, folder.uri, requested_ids_df)
    ) == collect_sorted_rows(all_docs_df.filter("doc_id IN (0, 17, 29)"))
    with pytest.raises(AnalysisException):
        write(docs, folder)


def test_splitting_a_partition_across_files_preserves_contents(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(token_files, "ENCODING_SLICE_BYTES", 1)
    docs = rows(spark, *((i // 2, generate_prose(100, i)) for i in range(8)))
    unsplit_uri = (folder / "whole").uri
    split_uri = (folder / "cut").uri
    vocabulary = vocabulary_path(FILE_VOCABULARY)
    requested_ids_df = rows(spark, (2,))

    def read_checksums(*args):
        stored_df = read_token_files(spark, *args)
        return collect_sorted_rows(
            stored_df.selectExpr("doc_id", "start", "n_tokens", "crc32(ids)")
        )

    assert write_token_files(docs, unsplit_uri, vocabulary, 2).count() <= 3
    assert (
        write_token_files(docs, split_uri, vocabulary, 2, file_tokens=100).count() == 8
    )
    assert read_checksums(split_uri) == (expected := read_checksums(unsplit_uri))
    assert read_checksums(split_uri, requested_ids_df) == expected[4:6]
