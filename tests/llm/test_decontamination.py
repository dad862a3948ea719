"""Test that winnowing finds exactly the same matches as a brute-force n-gram search."""

import hashlib
import re
from collections import defaultdict
from random import Random

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import ascii_lower, documents, edge_case_documents, generate_text
from wickwork.llm import decontamination
from wickwork.llm.decontamination import drop_contaminated, find_contamination
from wickwork.llm.queries import contamination_report
from wickwork.llm.queries_sql import CONTAMINATION_REPORT

BENCHMARK_ITEM = generate_text(1, 40)
BENCHMARK_ITEMS = [
    *(
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (3, "one, two"),
        (4, "ab " * 30),
        (5, "É é\u00a0É"),
    ),
    *((6, None), (7, "?!"), (None, generate_text(2, 20))),
]


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in docs:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        item_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(matched_positions), item_ids, bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("filter_cells", [decontamination.MAX_FILTER_CELLS, 1])
def test_edge_cases_with_default_and_saturated_filter(spark, monkeypatch, filter_cells):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng, words = Random(0), BENCHMARK_ITEM.split()
    random_texts = [
        " ".join(rng.choices("ht", k=rng.randint(1, 60))) for _ in range(60)
    ]
    excerpts = [
        " ".join(words[start : start + n]) for start in range(27) for n in (6, 12, 13)
    ]
    docs = [
        *enumerate([BENCHMARK_ITEM.upper(), *excerpts, *random_texts[:40]]),
        *edge_case_documents(),
    ]
    items = [*BENCHMARK_ITEMS, *enumerate(random_texts[40:], start=100)]
    result = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert_rows_equal(result.drop("spans"), reference_contamination(docs, items))


def test_matches_extend_to_maximal_spans(spark):
    text = f"{generate_text(3, 5)} {BENCHMARK_ITEM} {generate_text(4, 7)} {' '.join(BENCHMARK_ITEM.split()[3:18])}"
    [row] = find_contamination(
        documents(spark, [(1, text)]), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    assert row.spans == [(5, 45), (52, 67)]


def test_drops_documents_at_five_percent_overlap(spark):
    docs = documents(
        spark,
        [(n, f"{BENCHMARK_ITEM} {generate_text(5, n)}") for n in (760, 761)]
        + [(None, BENCHMARK_ITEM)],
    )
    result = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert result.collect() == docs.filter("doc_id = 761").collect()


def test_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result = find_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert_rows_equal(result, [(1, 40, 0, [], [], False)])


def test_sample_report_matches_reference(spark, sample_dir, sample_docs, sample_items):
    report = contamination_report(spark, sample_dir)
    assert_matches_sql(report, sample_dir, CONTAMINATION_REPORT)
    assert_rows_equal(
        report,
        (
            (
                *counts,
                len(ids),
                hashlib.sha256(",".join(ids).encode()).hexdigest(),
                is_contaminated,
            )
            for *counts, ids, is_contaminated in reference_contamination(
                sample_docs, sample_items
            )
        ),
    )
