"""Test that chunking and caching do not change tokenizer output."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, edge_case_documents, generate_text
from wickwork.llm import encoding
from wickwork.llm.encoding import Encoder, tokenizer_file
from wickwork.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    token_count_report,
)
from wickwork.llm.token_counts import count_tokens

FRAGMENTS = [
    *"  \n\n\t\r\0\x1c\x85\u00a0\u1680\u2003\u2028\u3000..,,!'1aZéßΣİ漢😀\u0301",
    *("'s", "'ll", "the", "word", "x" * 22, "<|endoftext|>", "<|startoftext|>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(
    max_size=20
)


def definition(name):
    return Path(tokenizer_file(name)).read_text(encoding="utf-8")


@cache
def encoder_and_library(name):
    return Encoder(definition(name)), Tokenizer.from_str(definition(name))


def assert_matches_reference_tokenizer(encoder, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [
        ids[offsets[n] : offsets[n + 1]].tolist() for n in range(len(texts))
    ] == expected
    assert encoder.count(pa.array(texts), batch_bytes=16).tolist() == list(
        map(len, expected)
    )


def reference_token_counts(docs):
    _, reference_tokenizer = encoder_and_library(COUNTING_TOKENIZER)
    for doc_id, text in docs:
        n_tokens = len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        yield doc_id, len((text or "").encode()), n_tokens


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    assert_matches_reference_tokenizer(*encoder_and_library(name), texts)


def test_cache_overflow_does_not_change_tokens(monkeypatch):
    _, reference_tokenizer = encoder_and_library(TRAINING_TOKENIZER)
    monkeypatch.setattr(encoding, "_CACHE_BITS", 3)
    monkeypatch.setattr(encoding, "_MAX_POOLED_IDS", 40)
    encoder = Encoder(definition(TRAINING_TOKENIZER))
    for seed in (1, 1, 2):
        assert_matches_reference_tokenizer(
            encoder,
            reference_tokenizer,
            [generate_text(seed, 200), generate_text(3, 5)],
        )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(definition(TRAINING_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    assert_matches_reference_tokenizer(
        Encoder(config_json),
        Tokenizer.from_str(config_json),
        ["a.\nb, c", "", generate_text(1, 50)],
    )


@pytest.mark.parametrize("docs", [edge_case_documents(), []], ids=["odd", "empty"])
def test_edge_cases_and_empty_input(spark, docs):
    path = tokenizer_file(COUNTING_TOKENIZER)
    counts = count_tokens(documents(spark, docs), path, batch_bytes=50_000)
    assert_rows_equal(counts, reference_token_counts(docs))


def test_sample_report_matches_reference(spark, sample_dir, sample_docs):
    expected = ((*row, row[2] > 2048) for row in reference_token_counts(sample_docs))
    assert_rows_equal(token_count_report(spark, sample_dir), expected)
