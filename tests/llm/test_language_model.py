"""Test that the GRU is numerically correct and beats the unigram baseline on held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    ascii_lower,
    documents,
    edge_case_documents,
    generate_text,
    split_words,
)
from wickwork.llm import gru
from wickwork.llm.gru import END, Network
from wickwork.llm.language_model import TrainingConfig, score_documents
from wickwork.llm.queries import language_model_scores

NETWORK = Network(class_bounds=(0, 1, 3, 7), n_units=3)
WEIGHTS = np.random.default_rng(0).normal(
    0, 0.7, len(NETWORK.initial_weights(np.ones(7)))
)


def reference_log_probability(flat_weights, token_ids):
    """Compute a sequence's log probability token by token using the standard GRU equations."""

    def log_softmax(output_weights):
        logits = output_weights @ np.append(state, 1)
        return logits - np.logaddexp.reduce(logits)

    weights = NETWORK.layers(flat_weights)
    bounds = NETWORK.class_bounds
    log_prob = 0.0
    prev_token = END
    for token in token_ids:
        if prev_token == END:
            state = np.zeros(NETWORK.n_units)
        input_proj = (
            weights.embedding[prev_token] @ weights.input_gates
            + weights.gate_bias[:, 0]
        )
        state_proj = state @ weights.state_gates
        update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + state_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id = np.searchsorted(bounds, token, side="right") - 1
        token_log_probs = log_softmax(
            weights.token_output[bounds[class_id] : bounds[class_id + 1]]
        )
        log_prob += (
            log_softmax(weights.class_output)[class_id]
            + token_log_probs[token - bounds[class_id]]
        )
        prev_token = token
    return log_prob


def reference_unigram_scores(docs, is_held_out):
    tokenized_docs = [[*split_words(ascii_lower(text)), None] for _, text in docs]
    train_docs = (
        tokens
        for doc, tokens in zip(docs, tokenized_docs, strict=True)
        if not is_held_out(doc[0])
    )
    counts = Counter(token for tokens in train_docs for token in tokens)
    n_train_tokens = counts.total()
    smoothed_total = n_train_tokens + 0.5 * (len(counts) + 1)
    for (doc_id, _), tokens in zip(docs, tokenized_docs, strict=True):
        base_score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            t in counts for t in tokens
        ), n_train_tokens, base_score


def test_hidden_state_persists_across_windows_and_resets_between_texts(monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 10)
    rng = np.random.default_rng(1)
    texts = [
        np.append(rng.integers(1, 7, n), END) for n in (0, 40, 3, 25, 0, 31, 12, 9)
    ]
    result = NETWORK.log_likelihoods(
        WEIGHTS, np.concatenate(texts), np.array(list(map(len, texts)))
    )
    assert result == pytest.approx(
        [reference_log_probability(WEIGHTS, text) for text in texts]
    )


def test_backpropagation_matches_finite_differences():
    targets = np.array([[3, 1, END, 6, 2, 2], [4, 4, 5, 1, END, 3]])
    inputs = np.pad(targets[:, :-1], [(0, 0), (1, 0)], constant_values=END)
    gradient, _ = NETWORK.gradient(
        WEIGHTS, inputs.T, targets.T, np.zeros((2, NETWORK.n_units))
    )

    def loss(flat_weights):
        return (
            -sum(
                reference_log_probability(flat_weights, sequence)
                for sequence in targets
            )
            / targets.size
        )

    perturbations = 1e-6 * np.eye(len(WEIGHTS))
    numerical_gradient = [
        (loss(WEIGHTS + delta) - loss(WEIGHTS - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_learns_word_order_and_long_range_dependency(spark):
    train_texts = ["if a b c d then", "either a b c d or"] * 12_000
    eval_texts = ["if a b c d then", "if a b c d or", "then d c b a if"]
    docs = documents(spark, enumerate([*eval_texts, *train_texts]))
    scores = (
        score_documents(docs, F.col("doc_id") < 3).filter("held_out").orderBy("doc_id")
    )
    correct, mismatched, backwards = scores.collect()
    assert correct.base_score == pytest.approx(backwards.base_score)
    assert (
        -0.6 < correct.score < 0
        and backwards.score < mismatched.score < correct.score - 1
    )


def test_edge_cases_across_multiple_blocks(spark):
    docs = [
        *((n, generate_text(n % 20, 50).title()) for n in range(60)),
        *edge_case_documents(),
    ]
    config = TrainingConfig(n_words=50, n_waves=2, block_bytes=2000)
    scores = score_documents(
        documents(spark, docs), F.col("doc_id") % 3 == 0, config
    ).collect()
    expected = reference_unigram_scores(
        docs, lambda doc_id: doc_id is not None and doc_id % 3 == 0
    )
    assert_rows_equal((row[:-1] for row in scores), expected)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_empty_training_set(spark):
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []
    scores = score_documents(documents(spark, [(1, "a b")]), F.lit(True))
    assert_rows_equal(scores.drop("score"), [(1, True, 3, 0, 0, 0.0)])


def test_sample_scores_beat_unigram_baseline(spark, sample_dir, sample_docs):
    scores = language_model_scores(spark, sample_dir).collect()
    expected = reference_unigram_scores(
        sample_docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    assert_rows_equal((row[:-1] for row in scores), expected)
    held_out_rows = [row for row in scores if row.held_out]
    gain_per_token = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain_per_token > 0.15
