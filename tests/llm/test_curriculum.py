"""Test that source mixing meets its targets, follows its schedules and is deterministic."""

from collections import defaultdict

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, edge_case_documents, split_words
from tests.sessions import session_settings
from wickwork.llm.curriculum import (
    apply_training_order,
    plan_curriculum,
    assign_schedules_round_robin,
)
from wickwork.llm.queries import SOURCE_SCHEDULES, source_mix
from wickwork.sources.dataset import read_table


def reference_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_source_targets_met(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_source_targets(sizes).items():
        source_rows = by_source[source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken in [row.size * n_epochs for n_epochs in range(4)]


def corpus(spark, docs_per_source):
    sources = [source for source, n in docs_per_source.items() for _ in range(n)]
    docs = [(n, "word " * (5 + n % 11)) for n in range(len(sources))]
    return documents(spark, docs, source=sources)


def test_plan_caps_small_sources_and_is_deterministic(spark):
    docs = corpus(
        spark, {"hot": 600, "Z": 2, "": 30, "é": 55, "😀": 1, "\uffff": 90, None: 40}
    )
    plan = plan_curriculum(
        docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES)
    ).collect()
    assert_source_targets_met(plan)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_plan = plan_curriculum(
            docs.coalesce(1), assign_schedules_round_robin(docs, SOURCE_SCHEDULES)
        )
        assert_rows_equal(rerun_plan.drop("positions"), (row[:-1] for row in plan))


def test_training_order_follows_schedules(spark):
    docs = corpus(spark, {"early": 700, "middle": 700, "late": 700, "unplanned": 50})
    weights = {
        "early": [2.0, 0.0, 0.0],
        "middle": [0.0, 2.0, 0.0],
        "late": [0.0, 0.0, 2.0],
    }
    plan = plan_curriculum(
        docs, spark.createDataFrame(weights.items(), ["source", "weights"])
    )
    ordered_df = apply_training_order(docs, plan)
    word_sources = [
        row.source for row in ordered_df.collect() for _ in row.text.split()
    ]
    assert ordered_df.columns == docs.columns and set(word_sources) == set(weights)
    for n, decile in enumerate(np.array_split(np.array(word_sources), 10)):
        for source, schedule in weights.items():
            expected_share = np.interp((n + 0.5) / 10, [0, 0.5, 1], schedule) / 2
            assert np.mean(decile == source) == pytest.approx(expected_share, abs=0.02)


def test_edge_case_documents(spark):
    edge_cases = edge_case_documents()
    docs = documents(
        spark,
        edge_cases,
        source=["blank"] * 3 + [None] * (len(edge_cases) - 6) + ["few"] * 3,
    )
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, [[1], [2], [3]]))
    assert_rows_equal(
        plan.select("doc_id", "size"),
        ((doc_id, len(split_words(text))) for doc_id, text in edge_cases),
    )
    assert_source_targets_met(plan.collect())
    small_source_df = apply_training_order(docs, plan).filter("source = 'few'")
    assert_rows_equal(small_source_df.select("doc_id"), [(950,)] * 6 + [(None,)] * 3)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    docs = documents(spark, rows, source=[None] * len(rows))
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES))
    assert_rows_equal(plan.drop("text_hash"), [(1, None, 0, 0, 0, 0, [])] * len(rows))


def test_sample_report_meets_source_targets(spark, sample_dir):
    sources = read_table(spark, sample_dir, "documents").select("doc_id", "source")
    assert_source_targets_met(
        sources.join(source_mix(spark, sample_dir), "doc_id", "left").collect()
    )
