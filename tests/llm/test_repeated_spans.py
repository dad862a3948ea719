"""Test that span removal by suffix sorting exactly matches a brute-force sliding-window count."""

import hashlib
import re
from collections import Counter
from itertools import compress
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, edge_case_documents, generate_text
from wickwork.llm.frames import in_blocks
from wickwork.llm.prefix_free import ParseParams, find_triggers
from wickwork.llm.queries import repeated_span_report
from wickwork.llm.repeated_spans import remove_repeated_spans


def reference_span_removal(docs, min_bytes):
    texts = [(text or "").encode() for _, text in docs]
    hashes_per_doc = [
        [hash(text[n : n + min_bytes]) for n in range(len(text) - min_bytes + 1)]
        for text in texts
    ]
    counts = Counter(window_hash for hashes in hashes_per_doc for window_hash in hashes)
    for (doc_id, _), text, hashes in zip(docs, texts, hashes_per_doc, strict=True):
        keep_mask = bytearray(b"\1" * len(text))
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                keep_mask[start : start + min_bytes] = bytes(min_bytes)
        spans = [run.span() for run in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(text), spans, bytes(compress(text, keep_mask))


@given(st.text("ab", min_size=40, max_size=400), st.integers(13, 40))
def test_every_depth_length_substring_contains_complete_phrase(text, depth):
    params = ParseParams(depth)
    triggers = find_triggers(text.encode(), params)
    for start in range(len(text) - depth + 1):
        triggers_in_range = triggers[
            (triggers >= start) & (triggers + params.window <= start + depth)
        ]
        substring_triggers = find_triggers(text[start : start + depth].encode(), params)
        assert len(triggers_in_range) >= 2 and np.array_equal(
            triggers_in_range - start, substring_triggers
        )


@pytest.mark.parametrize("crowd", [100_000, 3])
def test_edge_cases_and_repeats_near_length_threshold(spark, crowd):
    passages = [generate_text(n, 60)[:n] for n in range(195, 206)]
    paired_texts = [
        f"{generate_text(n, n)}{sep}{passages[n]}{sep}"
        for sep in "<>"
        for n in range(11)
    ]
    shared_span_texts = [
        f"{generate_text(n, 20)} é{generate_text(7, 50)}é {generate_text(n + 1, 9)}"
        for n in range(100, 160, 2)
    ]
    split_span_texts = [
        generate_text(8, 90)[:150],
        generate_text(8, 90)[150:300],
        generate_text(8, 90),
    ]
    docs = [
        *enumerate(
            [
                *paired_texts,
                *shared_span_texts,
                *split_span_texts,
                *[generate_text(9, 50), "short"] * 3,
            ]
        ),
        *edge_case_documents(),
    ]
    result = remove_repeated_spans(documents(spark, docs), crowd=crowd)
    assert_rows_equal(result, reference_span_removal(docs, 200))


@pytest.mark.parametrize(
    ("depth", "crowd"), [(13, 100_000), (19, 4), (31, 100_000), (260, 9)]
)
def test_spliced_texts_over_binary_alphabet(spark, depth, crowd):
    rng = Random(depth)
    texts = ["".join(rng.choices("a\0", k=6 * depth)) for _ in range(8)]
    for _ in range(40):
        splice_points = [
            (rng.choice(texts), rng.randrange(4 * depth)) for _ in range(5)
        ]
        fragments = (
            text[start : start + rng.randint(depth - 3, depth + 3)]
            for text, start in splice_points
        )
        texts.append(
            "".join(
                fragment + "".join(rng.choices("a\0", k=9)) for fragment in fragments
            )
        )
    docs = list(enumerate(texts))
    result = remove_repeated_spans(documents(spark, docs), min_bytes=depth, crowd=crowd)
    assert_rows_equal(result, reference_span_removal(docs, depth))


def test_deduplicates_rows_before_partitioning_into_blocks(spark):
    first = generate_text(1, 50)
    second = generate_text(2, 50)
    combined_doc = (3, f"<{first}|{second}>")
    docs = [
        *[(1, first), (None, second), (2, "short"), (None, None)] * 300,
        combined_doc,
    ]
    with patch(
        "wickwork.llm.repeated_spans.in_blocks", wraps=in_blocks
    ) as in_blocks_spy:
        result = remove_repeated_spans(documents(spark, docs))
    assert_rows_equal(result, reference_span_removal(docs, 200))
    block_input_df = in_blocks_spy.call_args.args[0].select("doc_id", "text")
    assert_rows_equal(block_input_df, [(1, first), (None, second), combined_doc])


def test_empty_input_and_null_text(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
    assert_rows_equal(
        remove_repeated_spans(documents(spark, [(1, None)])), [(1, 0, [], b"")]
    )


def test_sample_report_matches_reference(spark, sample_dir, sample_docs):
    assert_rows_equal(
        repeated_span_report(spark, sample_dir),
        (
            (
                doc_id,
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
            for doc_id, size, spans, retained_bytes in reference_span_removal(
                sample_docs, 200
            )
        ),
    )
