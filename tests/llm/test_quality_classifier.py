"""Test classifier accuracy on held-out labels and the weighting of site priors by sample size."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, edge_case_documents, generate_text
from wickwork.llm.quality_classifier import classify_quality, add_hierarchical_priors
from wickwork.sources.dataset import read_table

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
SCORED_SCHEMA = "host STRING, path STRING, log_odds DOUBLE"


def site(rng, host, path, n_docs, high_quality_rate):
    """Generate ``n_docs`` confidently scored rows, plus one neutral row with zero log-odds."""
    confident_rows = [
        (host, path, 4.0 if rng.random() < high_quality_rate else -4.0)
        for _ in range(n_docs)
    ]
    return [*confident_rows, (host, path, 0.0)]


def posteriors_by_url(spark, rows):
    neutral_df = add_hierarchical_priors(
        spark.createDataFrame(rows, SCORED_SCHEMA)
    ).filter("log_odds = 0")
    return {f"{row.host}/{row.path}": row.posterior for row in neutral_df.collect()}


def test_accuracy_on_held_out_labels(spark, sample_dir):
    # Use sf0.1 because sf0.01 has only a few toxic examples per non-English language.
    sf_dir = Path(sample_dir).with_name("sf0.1")
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    is_held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    predictions = classify_quality(
        docs, labels.filter(~is_held_out), "source", "lang"
    ).collect()
    predictions_by_id = {row.doc_id: row for row in predictions}
    test_labels = labels.filter(is_held_out).collect()
    assert len(predictions) == docs.count()
    for label_col, prediction_col in [("quality", "high_quality"), ("toxic", "toxic")]:
        confusion_matrix = Counter(
            (row[label_col], predictions_by_id[row.doc_id][prediction_col])
            for row in test_labels
        )
        assert confusion_matrix[0, False] > 6 * confusion_matrix[0, True]
        assert confusion_matrix[1, True] > 6 * confusion_matrix[1, False]
        assert confusion_matrix[0, False] + confusion_matrix[1, True] > 0.98 * len(
            test_labels
        )


def test_host_and_path_priors_determine_posterior_for_neutral_text(spark):
    rng = Random(0)
    rows = [row for n in range(30) for row in site(rng, f"h{n}", "", 40, rng.random())]
    for case in [
        ("mixed", "news", 200, 0.95),
        ("mixed", "ads", 200, 0.05),
        ("mixed", "new", 0, 0),
    ]:
        rows += site(rng, *case)
    rows += site(rng, "junk", "", 200, 0) + site(rng, "sparse", "", 1, 0)
    posteriors = posteriors_by_url(
        spark, [*rows, ("unseen", "", 0.0), ("junk", "new", 0.0)]
    )
    assert (
        posteriors["mixed/ads"]
        < 0.15
        < 0.4
        < posteriors["mixed/new"]
        < 0.6
        < 0.85
        < posteriors["mixed/news"]
    )
    assert (
        posteriors["junk/"]
        < posteriors["junk/new"]
        < 0.05
        < posteriors["sparse/"]
        < posteriors["unseen/"]
    )
    assert posteriors["unseen/"] == pytest.approx(0.5)


def test_host_priors_shrink_to_corpus_mean_when_differences_are_noise(spark):
    rng = Random(1)
    rows = [row for n in range(200) for row in site(rng, f"h{n}", "", 6, 0.6)]
    assert all(
        abs(posterior - 0.5) < 0.1
        for posterior in posteriors_by_url(spark, rows).values()
    )


def test_edge_case_documents_and_labels(spark):
    low_quality_docs = [
        (n, generate_text(n, 80).replace(" ", "### ")) for n in range(20)
    ]
    docs = [
        *low_quality_docs,
        *((n, generate_text(n, 80)) for n in range(20, 60)),
        *edge_case_documents(),
    ]
    sites = [None if n % 3 else "a" for n in range(len(docs))]
    labels = [(n, int(n >= 20), None) for n in range(0, 60, 2)] * 2
    labels += [(None, 1, 1), (1, None, None)]
    docs_df = documents(spark, docs, site=sites, folder=sites[::-1])
    predictions = classify_quality(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), "site", "folder"
    )
    rows = predictions.collect()
    assert_rows_equal((row[:1] for row in rows), (doc[:1] for doc in docs))
    assert all(0 <= row.p_quality <= 1 and not row.toxic for row in rows)
    assert {row.doc_id for row in rows if row.kept} & set(range(60)) == set(
        range(20, 60)
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_keeps_all_documents_when_labels_are_empty(spark, docs):
    empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
    predictions = classify_quality(
        documents(spark, docs), empty_labels, "host", F.lit(None)
    )
    assert_rows_equal(
        predictions.select("p_quality", "kept"), [(0.5, True)] * len(docs)
    )
