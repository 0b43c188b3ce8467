from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from battedball.llm import tables, tokenizing
from battedball.llm.tokenizing import WordEncoder, library_encoder, vocabulary_path
from tests.llm.texts import EDGE_CASE_TEXTS, edge_case_text_strategy, generate_prose


@cache
def _load_tokenizer(vocabulary_name):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_whole_text(vocabulary_name, text):
    return (
        _load_tokenizer(vocabulary_name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def encoded(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [tables.PACKING_VOCABULARY, tables.FILE_VOCABULARY])
def test_per_word_encoding_matches_whole_text_encoding(name):
    encoder = library_encoder(Path(vocabulary_path(name)).read_text(encoding="utf-8"))

    def assert_matches_reference(texts):
        assert encoded(encoder, texts) == [
            encode_whole_text(name, text) for text in texts
        ]

    assert_matches_reference([text or "" for text in EDGE_CASE_TEXTS])
    assert_matches_reference(
        [
            f"a{chr(codepoint)}, {chr(codepoint)} \n{chr(codepoint)}  b"
            for codepoint in range(0x3100)
        ]
    )
    texts_strategy = strategies.lists(edge_case_text_strategy, min_size=1, max_size=5)
    settings(deadline=None, max_examples=300)(
        given(texts_strategy)(assert_matches_reference)
    )()


def test_falls_back_to_whole_texts_when_tokens_cross_word_boundaries():
    encoder = WordEncoder(lambda strings: [[len(string)] for string in strings])
    assert encoded(encoder, ["one two", "three"]) == [[7], [5]]


def test_cache_reset_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 2000)
    encoder = WordEncoder(lambda strings: [list(string.encode()) for string in strings])
    for seed in range(5):
        text = generate_prose(30, seed)
        assert encoded(encoder, [text]) == [list(text.encode())]
