"""Test that text statistics are exact and the label model learns rule accuracies without labels."""

import re
from collections import Counter
from random import Random

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, edge_case_documents, generate_text, split_words
from wickwork.llm.quality_rules import (
    ABSTAIN,
    AGAINST,
    drop_low_quality,
    fit_label_model,
    evaluate_quality_rules,
    text_statistics,
)
from wickwork.llm.queries import quality_rule_verdicts
from wickwork.sources.dataset import read_table

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_text_statistics(docs):
    for doc_id, text in docs:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        repeated_positions = {
            n + k
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(5)
        }
        yield (
            *(
                doc_id,
                len(words),
                sum(map(len, words)),
                len(re.findall("[#*$%&|<>]", text or "")),
            ),
            *(len(lines) - len(set(lines)), len(repeated_positions)),
            len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
        )


def test_text_statistics_on_edge_cases(spark):
    rng, fragments = Random(0), ["a ", "b ", "a\n", "#| ", "\n", " \r\n", "😀 "]
    random_texts = ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    docs = [*enumerate([*random_texts, "a " * 5, "a " * 6]), *edge_case_documents()]
    result = evaluate_quality_rules(documents(spark, docs))
    assert_rows_equal(
        result.select(*BASE_COLUMNS, "base_failed"), reference_text_statistics(docs)
    )
    assert result.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_label_model_recovers_rule_accuracies_from_agreement():
    rng = Random(1)
    accuracies = [0.95, 0.85, 0.75, 0.7, 0.5]
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(vote if rng.random() < 0.7 else ABSTAIN for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, two_sided=[True] * len(accuracies))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_drops_low_quality_but_keeps_document_failing_one_rule(spark):
    clean_texts = [generate_text(n, 30 + n) for n in range(200)]
    # Synthetic texts that are deliberately corrupted.
    corrupted_texts = [
        generate_text(n, 80).replace(" ", sep)
        for n in range(15)
        for sep in ("### ", " | ")
    ]
    no_function_words = re.sub(r"\b(the|of|and|to) ", "", generate_text(300, 200))
    docs = documents(
        spark, enumerate([no_function_words, *clean_texts, *corrupted_texts])
    )
    assert (
        evaluate_quality_rules(docs).where("doc_id = 0").first().votes.function_words
        == AGAINST
    )
    assert_rows_equal(drop_low_quality(docs), docs.where("doc_id <= 200").collect())


def test_keeps_all_clean_documents_and_handles_empty_input(spark):
    docs = documents(spark, ((n, generate_text(n, 10 + n)) for n in range(300)))
    assert drop_low_quality(docs).count() == 300
    assert evaluate_quality_rules(documents(spark, [])).collect() == []


def test_text_statistics_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    text_statistics(read_table(spark, sample_dir, "documents")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_sample_report_agrees_with_unseen_labels(spark, sample_dir, sample_docs):
    report = quality_rule_verdicts(spark, sample_dir)
    assert_rows_equal(
        report.select(*BASE_COLUMNS, "base_failed"),
        reference_text_statistics(sample_docs),
    )
    labeled_df = report.where("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    by_label = labeled_df.selectExpr("quality", "int(kept)").groupBy("quality")
    retention_rate = dict(by_label.avg("kept").collect())
    assert retention_rate[0] < 0.1 and retention_rate[1] > 0.99
