"""Logistic regression document classifiers using text statistics and discriminative terms."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.arrays import (
    rebatch_by_bytes,
    flatten_bytes,
    listed,
    parent_indices,
    run_start_mask,
)
from wickwork.llm.frames import select_id_and_text
from wickwork.llm.shingles import ShingleSets
from wickwork.llm.words import TokenizedBatch, hash_ngrams, tokenize_batch
from wickwork.session import truncate_lineage, prepare_join_side

LEXICON_WORDS = 4096
# Words are also counted by a prefix stem of this many bytes, which pools rare inflections.
STEM_BYTES = 6
# Minimum G statistic for a term to be selected. About one term in 100,000 reaches it by chance.
MIN_EVIDENCE = 20.0

_FAMILY_SHINGLE_WORDS = 3
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    b"0123456789",
    b"#*$%&|<>",
    b"!?",
    b".,",
    b"\n",
)
_BYTE_TO_CLASS = bytes(
    next((i + 1 for i, members in enumerate(_BYTE_CLASSES) if byte in members), 0)
    for byte in range(256)
)


class Lexicon(NamedTuple):
    """Sorted term hashes and the log ratio of each term's frequency between the two classes."""

    hashes: np.ndarray
    weights: np.ndarray

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the weight of each term hash, returning 0 for terms not in the lexicon."""
        indices = np.searchsorted(self.hashes, hashes)
        in_lexicon = np.append(self.hashes, 0)[indices] == hashes
        return np.append(self.weights, 0.0)[indices] * in_lexicon


def predict_log_odds(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    *,
    carry: Sequence[Column] = (),
    max_examples: int = 50_000,
) -> DataFrame:
    """Train a binary classifier per target and score every document.

    Args:
        docs: Rows of ``doc_id`` and ``text``. Every row is scored on its full text.
        labels: Rows of ``doc_id`` and the targets as 0, 1 or null. Duplicate ids use the maximum.
        targets: The label columns to train on. A target with no labels gets log odds of 0.
        carry: Named expressions over ``docs`` to pass through.
        max_examples: Maximum number of labelled training documents, sampled by a hash of their id.

    Returns:
        ``doc_id``, the ``carry`` columns and the positive-class log odds for each target.
    """
    sampled_labels = prepare_join_side(
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(*(F.max(F.col(name).cast("int")).alias(name) for name in targets))
        .dropna(how="all", subset=list(targets))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = truncate_lineage(select_id_and_text(docs).join(sampled_labels, "doc_id"))
    labelled = labelled.join(
        prepare_join_side(_deduplicate_by_minhash(labelled)), "doc_id", "left_semi"
    )
    frequencies = truncate_lineage(_document_frequencies(labelled, targets))
    lexicons = [_build_lexicon(frequencies, labelled, name) for name in targets]

    train_df = (
        _with_features(labelled, lexicons)
        .orderBy("doc_id", "features")
        .limit(max_examples)
    )
    train_table = train_df.toArrow()
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *carry,
    )
    features_df = _with_features(texts, lexicons)
    return features_df.withColumns(
        {name: _fit_log_odds_expr(train_table, name) for name in targets}
    ).drop("features")


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit weights and intercept by Newton's method, with an L2 penalty on standardised weights."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-2
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    penalty = np.append(np.ones(features.shape[1]), 0.01)

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds).sum()
            - labels @ log_odds
            + penalty @ weights**2 / 2
        )

    weights, step = np.zeros(len(penalty)), np.ones(len(penalty))
    while np.abs(step).max() > 1e-6:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - penalty * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights[:-1] / scale, weights[-1] - (weights[:-1] / scale) @ mean


def _fit_log_odds_expr(sample: pa.Table, target: str) -> Column:
    sample = sample.filter(sample[target].is_valid())
    if len(sample) == 0:
        return F.lit(0.0)
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    weights, intercept = fit_logistic(
        features, (sample[target].to_numpy() > 0).astype(float)
    )
    terms = (F.col("features")[i] * weight for i, weight in enumerate(weights.tolist()))
    return sum(terms, F.lit(float(intercept)))


class _Terms(NamedTuple):
    """Sparse document-term counts, with one entry per distinct (text index, term code) pair."""

    texts: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of_words(cls, words: TokenizedBatch) -> "_Terms":
        pairs, counts = np.unique(
            parent_indices(words.lengths) << 32 | words.codes, return_counts=True
        )
        hashes = words.vocabulary_hashes().view(np.int64)
        return cls(pairs >> 32, pairs & 0xFFFFFFFF, counts, hashes)

    @classmethod
    def of_stems(cls, words: TokenizedBatch) -> "_Terms":
        stems = pc.dictionary_encode(pc.binary_slice(words.vocabulary, 0, STEM_BYTES))
        codes = stems.indices.to_numpy()[words.codes]
        terms = cls.of_words(TokenizedBatch(codes, stems.dictionary, words.offsets))
        return terms._replace(hashes=~terms.hashes)


def _deduplicate_by_minhash(labelled: DataFrame) -> DataFrame:
    """Keep one id per MinHash value, so near-duplicates don't inflate their terms' significance."""

    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            shingles = ShingleSets.of(batch["text"], _FAMILY_SHINGLE_WORDS)
            minhashes = np.append(shingles.hashes.view(np.int64), 0)[
                shingles.offsets[:-1]
            ] * (shingles.sizes > 0)
            yield pa.record_batch({"doc_id": batch["doc_id"], "family": minhashes})

    minhash_df = labelled.mapInArrow(compute_minhashes, "doc_id BIGINT, family BIGINT")
    return minhash_df.groupBy("family").agg(F.min("doc_id").alias("doc_id"))


def _document_frequencies(labelled: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Count documents containing each ``word`` or stem, in a ``<target>_<label>`` column per class."""
    classes = {f"{name}_{label}": (name, label) for name in targets for label in (0, 1)}

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, budget=4 << 20):
            words = tokenize_batch(batch["text"])
            for terms in (_Terms.of_words(words), _Terms.of_stems(words)):
                columns = {"word": terms.hashes}
                n_terms = len(terms.hashes)
                for column, (name, label) in classes.items():
                    in_class = (
                        batch[name].fill_null(-1).to_numpy()[terms.texts] == label
                    )
                    columns[column] = np.bincount(
                        terms.codes[in_class], minlength=n_terms
                    )
                yield pa.record_batch(columns)

    partial_counts = labelled.mapInArrow(
        count_documents, ", ".join(f"{name} BIGINT" for name in ["word", *classes])
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in classes)
    )


def _build_lexicon(frequencies: DataFrame, labelled: DataFrame, target: str) -> Lexicon:
    n_docs = dict(labelled.groupBy(target).count().collect())
    class_sizes = [n_docs.get(label, 0) + 1 for label in (0, 1)]
    priors = [size / sum(class_sizes) for size in class_sizes]
    counts = [F.col(f"{target}_{label}") for label in (0, 1)]
    # Log ratio of observed to expected count per class, smoothed with a pseudocount of one document.
    log_ratios = [
        F.log((count + prior) / ((counts[0] + counts[1] + 1) * prior))
        for count, prior in zip(counts, priors, strict=True)
    ]
    g_statistic = 2 * (counts[0] * log_ratios[0] + counts[1] * log_ratios[1])
    top_terms = (
        frequencies.filter(g_statistic >= MIN_EVIDENCE)
        .orderBy(g_statistic.desc(), "word")
        .limit(LEXICON_WORDS)
        .select("word", (log_ratios[1] - log_ratios[0]).alias("weight"))
        .toArrow()
        .sort_by("word")
    )
    return Lexicon(top_terms["word"].to_numpy(), top_terms["weight"].to_numpy())


def _with_features(texts: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            features = _extract_features(batch["text"], lexicons)
            vectors = listed(
                features.ravel(), features.shape[1] * np.arange(len(batch) + 1)
            )
            yield batch.drop_columns("text").append_column("features", vectors)

    schema = f"{texts.drop('text').schema.toDDL()}, features ARRAY<DOUBLE>"
    return texts.mapInArrow(featurize, schema)


def _extract_features(texts: pa.Array, lexicons: Sequence[Lexicon]) -> np.ndarray:
    """Return one row per text of length, repetition, byte class and lexicon features."""
    words, n_texts = tokenize_batch(texts), len(texts)
    n_words = np.maximum(words.lengths, 1)
    word_to_text = parent_indices(words.lengths)
    word_terms = _Terms.of_words(words)
    stem_terms = _Terms.of_stems(words)

    def max_per_text(terms: _Terms, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(n_texts)
        np.maximum.at(maxima, terms.texts, values.astype(float))
        return maxima

    def rate_per_word(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=n_texts) / n_words

    trigrams = (
        hash_ngrams(word_terms.hashes.view(np.uint64)[words.codes], 3) >> 32
    ).view(np.int64)
    trigrams = np.sort(
        (word_to_text[2:] << 32 | trigrams)[word_to_text[2:] == word_to_text[:-2]]
    )
    repeats_previous = ~(run_start_mask(words.codes) | run_start_mask(word_to_text))
    columns = [
        np.log(n_words),
        1 / np.sqrt(n_words),
        rate_per_word(word_terms.texts),
        max_per_text(word_terms, word_terms.counts - 1) / n_words,
        rate_per_word(word_to_text[repeats_previous]),
        rate_per_word(trigrams[~run_start_mask(trigrams)] >> 32),
        *_byte_class_features(texts).T,
    ]
    for lexicon in lexicons:
        word_weights, stem_weights = (
            lexicon.weigh(terms.hashes)[terms.codes]
            for terms in (word_terms, stem_terms)
        )
        for sign in (1, -1):
            max_weights = max_per_text(word_terms, sign * word_weights), max_per_text(
                stem_terms, sign * stem_weights
            )
            columns.append(np.maximum(*max_weights))
        columns.append(
            np.log1p(np.bincount(word_terms.texts, word_weights > 0, n_texts))
        )
        columns.append(
            np.log1p(
                np.bincount(
                    stem_terms.texts, stem_terms.counts * (stem_weights > 0), n_texts
                )
            )
        )
    return np.column_stack(columns)


def _byte_class_features(texts: pa.Array) -> np.ndarray:
    """Return the square root of the fraction of each text's bytes in each byte class."""
    data, offsets = flatten_bytes(texts)
    class_ids = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    positions = np.flatnonzero(class_ids > 0)
    bins = (
        parent_indices(np.diff(np.searchsorted(positions, offsets)))
        * len(_BYTE_CLASSES)
        + class_ids[positions]
        - 1
    )
    counts = np.bincount(bins, minlength=len(texts) * len(_BYTE_CLASSES)).reshape(
        len(texts), -1
    )
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])
