"""Test set sketch properties and check near-duplicate groups against an all-pairs comparison."""

from random import Random

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    ascii_lower,
    documents,
    replace_words,
    edge_case_documents,
    generate_text,
    split_words,
)
from wickwork.llm.arrays import lengths_to_offsets
from wickwork.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wickwork.llm.queries import near_duplicate_report
from wickwork.llm.queries_sql import NEAR_DUPLICATE_REPORT
from wickwork.llm.set_sketch import JointLikelihood, merge, sketch


def reference_duplicate_groups(docs, shingle_words):
    shingle_sets = []
    for _, text in docs:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    groups = list(range(len(docs)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            is_similar_size = (
                0 < 4 * max(len(left), len(right)) <= 5 * min(len(left), len(right))
            )
            if is_similar_size and 9 * len(left & right) >= 4 * (
                len(left) + len(right)
            ):
                groups = [
                    groups[j] if group == groups[i] else group for group in groups
                ]
    for (doc_id, _), shingles, group in zip(docs, shingle_sets, groups, strict=True):
        min_doc_id = min(
            doc[0]
            for doc, doc_group in zip(docs, groups, strict=True)
            if doc_group == group
        )
        yield doc_id, len(shingles), min_doc_id, min_doc_id == doc_id


def sketches(sets):
    return sketch(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))), 200)


def test_sketches_are_mergeable_and_batch_independent():
    elements = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    small, large, union, empty = sketches(
        [elements[:2], elements[1:], elements, elements[:0]]
    )
    assert np.array_equal(merge(small, large), union) and np.array_equal(
        merge(small, empty), small
    )
    assert np.array_equal(merge(*sketches([elements[:1], elements[1:2]])), small)


@pytest.mark.parametrize(
    "n_left, n_common, n_right", [(1, 8, 1), (0, 400, 100), (70, 60, 70)]
)
def test_jaccard_estimate_is_accurate_and_filter_has_no_false_negatives(
    n_left, n_common, n_right
):
    n_union = n_left + n_common + n_right
    elements = np.random.default_rng(1).integers(0, 2**64, (300, n_union), np.uint64)
    left = sketches(elements[:, : n_union - n_right])
    right = sketches(elements[:, n_left:])
    sizes = np.full(300, n_union - n_right), np.full(300, n_union - n_left)
    likelihood = JointLikelihood(left, right, *sizes)
    jaccard = n_common / n_union
    assert np.mean(left == right) == pytest.approx(jaccard, abs=0.01)
    assert np.sqrt(np.mean((likelihood.estimate() - jaccard) ** 2)) < 0.036
    assert set(likelihood.may_reach(0.8)) == {jaccard >= 0.8}


def test_edge_cases_transitive_matches_and_threshold_pairs(spark):
    chain = [
        replace_words(generate_text(1, 100), range(5, 5 + 10 * n, 10), "new")
        for n in range(9)
    ]
    threshold_texts = [
        generate_text(2, 104),
        generate_text(2, 84),
        generate_text(3, 104),
        generate_text(3, 83),
    ]
    texts = [
        *chain[::-2],
        *chain[1::2],
        *threshold_texts,
        "ONE two three",
        "one two",
        "",
        "ab " * 9,
    ]
    docs = [*enumerate(texts), *edge_case_documents()]
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, docs)),
        reference_duplicate_groups(docs, 5),
    )


@pytest.mark.parametrize("cell_members", [512, 16])
def test_finds_pairs_between_non_representatives_in_large_buckets(spark, cell_members):
    # Each text samples nine of the same twelve passages, so it almost always shares its buckets.
    rng = Random(2)
    passages = [generate_text(n, 40) for n in range(12)]
    texts = [" ".join(rng.sample(passages, 9)) for _ in range(120)]
    docs = list(
        enumerate([*texts, *(replace_words(texts[0], [n], "copy") for n in range(60))])
    )
    config = SimilarityConfig(
        2, n_bands=12, band_registers=1, cell_members=cell_members
    )
    expected = list(reference_duplicate_groups(docs, 2))
    assert 60 < sum(is_kept for *_, is_kept in expected) < 110
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, docs), config), expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    docs = documents(
        spark,
        [(2, text), (2, text), (3, replace_words(text, [9], "new")), (None, None)],
    )
    docs = docs.selectExpr("*", "map('cannot be', 'ordered') AS tags")
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows_equal(
        result.select("doc_id", "text", "key"),
        [(2, text, "clash"), (None, None, "clash")],
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_report_matches_reference(spark, sample_dir, sample_docs):
    report = near_duplicate_report(spark, sample_dir)
    assert_matches_sql(report, sample_dir, NEAR_DUPLICATE_REPORT)
    assert_rows_equal(report, reference_duplicate_groups(sample_docs, 4))
