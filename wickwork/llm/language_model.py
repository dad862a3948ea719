"""Score documents with a recurrent language model trained on the same corpus.

The network in ``gru`` has a vocabulary of the most frequent words and maps all others to
``UNK_ID``. That token's probability is split among the rare words by their exact corpus counts, so
the model is a distribution over all known words, the end-of-text token, and one unknown word.

Texts are tokenized once, into blocks that each have a small local vocabulary. Training runs for one
epoch, split into a few rounds (the ``wave`` column): all tasks in a round start from the same
weights, and their results are averaged. Only the fixed-size network is collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.arrays import (
    rebatch_by_bytes,
    listed,
    parent_indices,
    pack_arrays,
    unpack_arrays,
)
from wickwork.llm.frames import get_shuffle_partitions, materialize
from wickwork.llm.gru import END, Network
from wickwork.llm.tallies import (
    PARTIAL_COUNTS_SCHEMA,
    sum_counts_by_key,
    replies,
    tally,
    totals_in_key_order,
)
from wickwork.llm.words import tokenize_batch
from wickwork.session import truncate_lineage

UNK_ID = 1
SMOOTHING = 0.5

_FIRST_WORD_ID = 2
_KEYS_PER_BUCKET = 1 << 19
_MIN_UPDATES = 1000
_BLOCK_SCHEMA = (
    "doc_ids ARRAY<BIGINT>, held_out ARRAY<BOOLEAN>, lengths ARRAY<BIGINT>, n_keys BIGINT, "
    "n_training_docs BIGINT, codes BINARY, keys BINARY, counts BINARY"
)
_SCORE_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
    "base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    Attributes:
        n_words: Number of most frequent words in the network's vocabulary.
        n_classes: Number of frequency classes in the class-based softmax.
        n_units: Size of the hidden state.
        window: Number of steps for truncated backpropagation through time.
        max_lanes: Maximum batch size in sequences. Small corpora use fewer, to get more updates.
        n_waves: Number of training rounds. Task weights are averaged after each one.
        learning_rate: Initial Adam learning rate. It decays by a third after each round.
        block_bytes: Approximate bytes of text a task holds in memory at once.
    """

    n_words: int = 2048
    n_classes: int = 30
    n_units: int = 16
    window: int = 16
    max_lanes: int = 384
    n_waves: int = 4
    learning_rate: float = 0.02
    block_bytes: int = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A network, its vocabulary hashes in descending frequency order, and corpus statistics."""

    network: Network
    weights: np.ndarray
    word_keys: np.ndarray
    n_docs: int
    n_tokens: int
    n_distinct: int
    rare_mass: float

    def token_ids(self, keys: np.ndarray) -> np.ndarray:
        """Map a block's word hashes, sorted ascending, to the network's token ids."""
        ids = np.full(len(keys), UNK_ID, np.int32)
        positions = np.searchsorted(keys, self.word_keys)
        found = np.flatnonzero(
            positions < np.searchsorted(keys, self.word_keys, side="right")
        )
        ids[positions[found]] = _FIRST_WORD_ID + found
        return ids


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Words are identified by 64-bit hashes. A null or empty text has only the end-of-text token, and
    long texts are never truncated. Duplicate rows and rows with null ids are each counted and
    scored separately, and other columns are ignored. With no training rows the model stays
    untrained; empty input returns no rows.

    Returns:
        ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, and the log10 probability of the text under a smoothed unigram model
        (``base_score``) and under the recurrent model (``score``).
    """
    blocks = materialize(
        _encode_word_blocks(docs, held_out, config), "word_blocks", "wave"
    )
    round_stats = (
        blocks.groupBy("wave").agg(F.sum("n_keys"), F.sum("n_training_docs")).collect()
    )
    n_keys, n_docs = (sum(row[field] for row in round_stats) for field in (1, 2))
    n_buckets = max(
        n_keys // _KEYS_PER_BUCKET, get_shuffle_partitions(docs.sparkSession)
    )
    partial_counts = _partial_word_counts(blocks, n_buckets)

    model = _initialize_model(partial_counts, n_docs, config)
    for round_index, row in enumerate(sorted(row for row in round_stats if row[2])):
        round_blocks = blocks.filter(F.col("wave") == row["wave"])
        model = _train_round(
            model, round_blocks, config, config.learning_rate * (2 / 3) ** round_index
        )

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(model, block, totals_in_key_order(counts))

    by_block = blocks.drop("counts").groupBy("block")
    return by_block.cogroup(replies(partial_counts).groupBy("block")).applyInArrow(
        score, _SCORE_SCHEMA
    )


def _encode_word_blocks(
    docs: DataFrame, held_out: Column, config: TrainingConfig
) -> DataFrame:
    """Return one row per block: words as ``codes`` into sorted ``keys``, plus training counts."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, budget=config.block_bytes):
            words = tokenize_batch(batch["text"])
            keys, key_indices = np.unique(
                words.vocabulary_hashes(), return_inverse=True
            )
            codes = key_indices.astype(np.int32)[words.codes]
            is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
            counts = np.bincount(
                codes[np.repeat(is_train, words.lengths)], minlength=len(keys)
            )
            yield pa.record_batch(
                {
                    "doc_ids": listed(batch["doc_id"], [0, len(batch)]),
                    "held_out": listed(batch["held_out"], [0, len(batch)]),
                    "lengths": listed(words.lengths, [0, len(batch)]),
                    "n_keys": [len(keys)],
                    "n_training_docs": [int(is_train.sum())],
                    "codes": pack_arrays(codes, [0, len(codes)]),
                    "keys": pack_arrays(keys, [0, len(keys)]),
                    "counts": pack_arrays(counts.astype(np.uint32), [0, len(keys)]),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    blocks = texts.mapInArrow(encode_batches, _BLOCK_SCHEMA)
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    return blocks.withColumn("wave", F.pmod(F.xxhash64("block"), F.lit(config.n_waves)))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _partial_word_counts(blocks: DataFrame, n_buckets: int) -> DataFrame:
    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            keys, _ = unpack_arrays(block["keys"], np.uint64)
            counts, _ = unpack_arrays(block["counts"], np.uint32)
            yield from tally(
                block["block"][0].as_py(), keys, counts, n_buckets
            ).to_batches()

    return blocks.select("block", "keys", "counts").mapInArrow(
        partition_counts, PARTIAL_COUNTS_SCHEMA
    )


def _initialize_model(
    partial_counts: DataFrame, n_docs: int, config: TrainingConfig
) -> LanguageModel:
    """Initialize a model to the unigram distribution, with classes balanced by sqrt frequency."""
    word_counts = truncate_lineage(
        sum_counts_by_key(partial_counts).filter("total > 0")
    )
    n_known, n_words = word_counts.agg(
        F.count("*"), F.zeroifnull(F.sum("total"))
    ).first()
    top_words = (
        word_counts.orderBy(F.desc("total"), "key").limit(config.n_words).toArrow()
    )
    masses = top_words["total"].to_numpy() + SMOOTHING
    rare_mass = n_words + SMOOTHING * (n_known + 1) - masses.sum()

    cdf = np.cumsum(np.sqrt(masses)) / max(np.sqrt(masses).sum(), 1)
    class_starts = np.searchsorted(cdf, np.arange(config.n_classes) / config.n_classes)
    class_bounds = _FIRST_WORD_ID + np.unique(np.append(class_starts, len(masses)))
    network = Network((END, UNK_ID, *class_bounds.tolist()), config.n_units)
    return LanguageModel(
        network,
        network.initial_weights(
            np.concatenate([[n_docs + SMOOTHING, rare_mass], masses])
        ),
        top_words["key"].to_numpy().view(np.uint64),
        n_docs,
        n_tokens=n_words + n_docs,
        n_distinct=n_known + (n_docs > 0),
        rare_mass=rare_mass,
    )


def _token_stream(
    model: LanguageModel, block: pa.RecordBatch | pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's token ids, with ``END`` after each text, and the sequence lengths."""
    lengths = block["lengths"][0].values.to_numpy()
    ids = model.token_ids(unpack_arrays(block["keys"], np.uint64)[0])
    codes, _ = unpack_arrays(block["codes"], np.int32)
    return np.insert(ids[codes], np.cumsum(lengths), END), lengths + 1


def _train_round(
    model: LanguageModel,
    blocks: DataFrame,
    config: TrainingConfig,
    learning_rate: float,
) -> LanguageModel:
    """Train one model replica per task, then average the replicas weighted by token count."""
    batch_size = min(
        max(model.n_tokens // (config.window * _MIN_UPDATES), 8), config.max_lanes
    )

    def iter_training_streams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for block in _iter_blocks(batches):
            ids, lengths = _token_stream(model, block)
            held_out = block["held_out"][0].values.to_numpy(zero_copy_only=False)
            yield ids[np.repeat(~held_out, lengths)]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n_tokens = model.network.train(
            model.weights,
            iter_training_streams(batches),
            batch_size,
            config.window,
            learning_rate,
        )
        if n_tokens:
            indices = np.arange(len(weights))
            tokens_seen = np.full(len(weights), float(n_tokens))
            yield pa.record_batch(
                {"place": indices, "weight": weights, "seen": tokens_seen}
            )

    replicas = blocks.select("held_out", "lengths", "codes", "keys").mapInArrow(
        train_partition, "place BIGINT, weight FLOAT, seen DOUBLE"
    )
    means = replicas.groupBy("place").agg(
        F.expr("float(sum(weight * seen) / sum(seen)) AS weight")
    )
    return replace(model, weights=means.toArrow().sort_by("place")["weight"].to_numpy())


def _score_block(model: LanguageModel, block: pa.Table, counts: np.ndarray) -> pa.Table:
    ids, n_tokens = _token_stream(model, block)
    codes = unpack_arrays(block["codes"], np.int32)[0]
    doc_indices = parent_indices(n_tokens - 1)

    def sum_by_doc(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, word_values.take(codes), len(n_tokens))

    is_rare = model.token_ids(unpack_arrays(block["keys"], np.uint64)[0]) == UNK_ID
    rare_log_probs = sum_by_doc(
        is_rare * np.log10((counts + SMOOTHING) / model.rare_mass)
    )
    network_log_probs = model.network.log_likelihoods(
        model.weights, ids, n_tokens
    ) / math.log(10)
    total_mass = model.n_tokens + SMOOTHING * (model.n_distinct + 1)
    end_log_prob = math.log10((model.n_docs + SMOOTHING) / total_mass)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "held_out": block["held_out"][0].values,
            "n_tokens": n_tokens,
            "n_known": sum_by_doc(counts > 0).astype(np.int64) + (model.n_docs > 0),
            "train_tokens": np.full(len(n_tokens), model.n_tokens),
            "base_score": sum_by_doc(np.log10((counts + SMOOTHING) / total_mass))
            + end_log_prob,
            "score": network_log_probs + rare_log_probs,
        }
    )
