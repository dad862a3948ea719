"""Test the output of each pipeline stage and that the token stream preserves curriculum order."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    replace_words,
    edge_case_documents,
    generate_text,
)
from tests.llm.test_token_files import reference_token_stream
from wickwork.llm.queries import EOS_TOKEN_ID
from wickwork.llm.token_files import read_token_files

BENCHMARK_ITEM = generate_text(500, 40)
CLEAN_DOCS = [(n, generate_text(n, 100 + n)) for n in range(90)]
# Synthetic documents that are deliberately corrupted, duplicated or contaminated.
LOW_QUALITY_DOCS = [
    (100 + n, generate_text(100 + n, 80).replace(" ", "### ")) for n in range(10)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, replace_words(CLEAN_DOCS[1][1], [50], "new")),
]
CONTAMINATED_DOCS = [(300, f"{generate_text(300, 200)} {BENCHMARK_ITEM}")]


@pytest.fixture
def write_inputs(spark, workspace):
    def write(docs):
        sources = [("a", "b", None)[n % 3] for n in range(len(docs))]
        documents(spark, docs, source=sources).write.parquet(
            workspace.path("documents.parquet")
        )
        benchmark_df = spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
        )
        benchmark_df.write.parquet(workspace.path("benchmark.parquet"))
        return spark.read.parquet(workspace.path("documents.parquet"))

    return write


def test_each_stage_produces_expected_output(
    spark, separate_tasks, workspace, write_inputs
):
    docs = input_df = write_inputs(
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            *edge_case_documents(),
        ]
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        stage(spark, docs, workspace.folder).write.parquet(workspace.path(name))
        docs = spark.read.parquet(workspace.path(name))
        results.append(pq.read_table(workspace.path(name)).to_pylist())

    filtered, deduplicated, decontaminated, mixed, _ = (
        Counter(row["doc_id"] for row in rows) for rows in results
    )
    assert decontaminated == Counter([*range(90), 909, 950, None])
    assert deduplicated == decontaminated + Counter([300])
    assert filtered == deduplicated + Counter([200, 201, 950])
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 3
    ordered_docs = [(row["doc_id"], row["text"]) for row in results[3]]
    stored_tokens = read_token_files(spark, results[4][0]["folder"])
    assert_rows_equal(stored_tokens, reference_token_stream(ordered_docs, EOS_TOKEN_ID))


@pytest.mark.parametrize(
    ("name", "unwanted"),
    [
        ("quality_rules", LOW_QUALITY_DOCS[0][1]),
        ("near_dedup", CLEAN_DOCS[0][1]),
        ("decontamination", CONTAMINATED_DOCS[0][1]),
    ],
    ids=["junk", "copy", "contaminated"],
)
def test_keeps_clean_documents_sharing_id_with_dropped_document(
    spark, workspace, write_inputs, name, unwanted
):
    same_id_docs = [
        (doc_id, generate_text(400 + n, 100))
        for n, doc_id in enumerate([400, 400, None, None])
    ]
    docs = write_inputs([*CLEAN_DOCS, *same_id_docs, (400, unwanted), (None, unwanted)])
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, workspace.folder)
    assert_rows_equal(result.select("doc_id", "text"), [*CLEAN_DOCS, *same_id_docs])


def test_mix_sources_keeps_null_id_documents_distinct(spark, workspace, write_inputs):
    docs = write_inputs([(None, generate_text(n, 100)) for n in range(60)])
    mixed = corpus_pipeline.mix_sources(spark, docs, workspace.folder).collect()
    assert Counter(row.source for row in mixed) == {"a": 10, "b": 20, None: 30}
    assert len(set(mixed)) == 50 and set(mixed) <= set(docs.collect())


def test_empty_corpus(spark, workspace, write_inputs):
    write_inputs([])
    assert corpus_pipeline.run(spark, workspace.folder).collect() == []
