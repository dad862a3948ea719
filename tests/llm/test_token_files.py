"""Tests for length-limited Huffman code optimality and lossless token file round trips."""

import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, edge_case_documents, generate_text
from wickwork.llm.encoding import tokenizer_file
from wickwork.llm.huffman import HuffmanCode, limited_code_lengths
from wickwork.llm.queries import TRAINING_TOKENIZER, token_file_report
from wickwork.llm.token_files import read_token_files, write_token_files


def reference_token_stream(docs, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(TRAINING_TOKENIZER))
    start = 0
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=6), st.integers(3, 4))
def test_limited_code_lengths_are_optimal(counts, max_bits):
    lengths = limited_code_lengths(np.array(counts), max_bits).astype(int)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    feasible = candidates[(0.5**candidates).sum(axis=1) <= 1]
    assert lengths.tolist() in feasible.tolist()
    assert lengths @ counts == (feasible @ counts).min()


def test_codes_are_canonical_and_too_many_ids_are_rejected():
    bits, checkpoints = HuffmanCode(np.array([3, 0, 1, 3, 2])).encode(
        np.array([2, 4, 0, 3]), 2
    )
    assert (bits, checkpoints.tolist()) == (bytes([0b0_10_110_11, 0b1_0000000]), [0, 3])
    with pytest.raises(ValueError, match="9 ids"):
        limited_code_lengths(np.ones(9, int), 3)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(1, 50),
    st.booleans(),
)
def test_blocks_decode_independently(ids, block_tokens, skewed):
    counts = 2 ** np.arange(40) if skewed else np.bincount(ids)
    code = HuffmanCode(limited_code_lengths(counts, 18))
    bits, checkpoints = code.encode(np.array(ids), block_tokens)
    for n in range(len(checkpoints)):
        expected = ids[n * block_tokens : (n + 1) * block_tokens]
        [block] = code.decode(bits, checkpoints[n : n + 1], block_tokens)
        assert block[: len(expected)].tolist() == expected


@pytest.mark.parametrize(
    "docs", [edge_case_documents(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_round_trip(spark, separate_tasks, workspace, docs):
    folder = workspace.path("tokens")
    tokenizer = tokenizer_file(TRAINING_TOKENIZER)
    write_token_files(documents(spark, docs), folder, tokenizer, end_id=2)
    sorted_docs = sorted(docs, key=lambda doc: doc[0] or 0)
    assert_rows_equal(
        read_token_files(spark, folder), reference_token_stream(sorted_docs, 2)
    )


def test_duplicate_rows_are_split_across_shards(spark, separate_tasks, workspace):
    folder = workspace.path("tokens")
    docs = [(7, generate_text(7, 10))] * 800
    write_token_files(
        documents(spark, docs), folder, tokenizer_file(TRAINING_TOKENIZER), end_id=2
    )
    assert_rows_equal(read_token_files(spark, folder), reference_token_stream(docs, 2))
    shards = (
        spark.read.parquet(f"{folder}/segments")
        .groupBy("shard")
        .agg(F.sum(F.size("doc_ids")))
    )
    assert max(n_docs for _, n_docs in shards.collect()) < len(docs) / 4


def test_output_with_custom_order_and_large_end_id_is_compact_and_not_overwritten(
    spark, workspace
):
    folder = workspace.path("tokens")
    tokenizer = tokenizer_file(TRAINING_TOKENIZER)
    docs = [(n, generate_text(n, 400)) for n in range(200)]
    options = {"end_id": 70_000, "order": [-F.col("doc_id")], "max_code_bits": 14}
    write_token_files(documents(spark, docs), folder, tokenizer, **options)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, docs[:1]), folder, tokenizer, **options)
    stream = list(reference_token_stream(docs[::-1], 70_000))
    assert_rows_equal(read_token_files(spark, folder), stream)
    n_bytes = sum(
        path.stat().st_size for path in Path(folder).glob("segments/*.parquet")
    )
    assert 8 * n_bytes < 12 * sum(n_tokens for _, _, n_tokens, _ in stream)


def test_token_file_report_on_sample_data(spark, sample_dir, sample_docs):
    expected = (
        (*row[:3], zlib.crc32(row[3]))
        for row in reference_token_stream(sorted(sample_docs), 2)
    )
    assert_rows_equal(token_file_report(spark, sample_dir), expected)
