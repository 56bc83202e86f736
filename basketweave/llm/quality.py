"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Each word yields two tokens: its lowercase form and its word shape (`Aa.` for `House.`, flagged if
it repeats the previous word). Word shapes let the model generalise patterns such as all-caps text,
repeated words and symbol noise to unseen words. The n-grams of both token sequences are hashed into
a fixed number of features.

A null or empty text has only the n-grams of its start and end markers. Each row is scored
independently from its full text, so scoring requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from basketweave.llm.labels import labelled_sample
from basketweave.llm.shared_files import load_model, save_model
from basketweave.llm.texts import (
    WHITESPACE,
    Words,
    lengths_to_bounds,
    filter_by_text,
    from_bytes,
    map_texts,
    mix_hashes,
    run_starts,
    text_bytes,
    text_slices,
    xxh64,
)

KEEP_CASE = bytes(32 if byte in WHITESPACE else byte for byte in range(256))
LOWER_CASE = bytes(range(256)).lower()

EXAMPLES_PER_LEARNER = 4096
BYTES_PER_LEARNER = 16 << 20


def _shape_byte(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "9" if character.isdigit() else character
    )


SHAPES = bytes(map(_shape_byte, range(256)))


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes n-grams of up to `longest` words into 2^`bits` features (at most 2^24)."""

    longest: int = 2
    bits: int = 20

    def __post_init__(self):
        if not 1 <= self.bits <= 24:
            raise ValueError(
                "The weights go to every task, so there may be at most 2^24."
            )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature matrix in CSR form: (row offsets, feature indices, values).

        Each value is the square root of the n-gram's relative frequency, normalising for length.
        """
        words = Words.of(texts, KEEP_CASE)
        vocabulary, word_ids = words.coded()
        data, bounds = text_bytes(vocabulary)
        terms = xxh64(from_bytes(data.tobytes().translate(LOWER_CASE), bounds))[
            word_ids
        ]
        shapes = xxh64(_encode_shapes(data, bounds), seed=1)[word_ids]

        word_bounds = lengths_to_bounds(words.counts)
        text_edges = np.stack([word_bounds[:-1], word_bounds[1:]], axis=1).ravel()
        markers = np.tile(np.uint64([1, 2]), len(texts))
        terms = np.insert(terms, text_edges, markers)
        shapes = np.insert(shapes, text_edges, markers + 2)
        shapes[1:] += terms[1:] == terms[:-1]
        row_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts + 2)

        keys = []
        for tokens in (terms, shapes):
            ngrams = np.zeros(len(tokens) + 1, np.uint64)
            for offset in range(self.longest):
                ngrams = mix_hashes(ngrams[:-1] ^ tokens[offset:])
                same_text = row_ids[offset:] == row_ids[: len(ngrams)]
                keys.append(
                    (row_ids[offset:] << self.bits | ngrams >> (64 - self.bits))[
                        same_text
                    ]
                )
        keys = np.sort(np.concatenate(keys)).view(np.int64)
        starts = run_starts(keys)
        row_idx = keys[starts] >> self.bits
        feature_idx = keys[starts] & ((1 << self.bits) - 1)
        frequencies = np.diff(starts, append=len(keys)) / (words.counts + 2)[row_idx]
        row_bounds = np.searchsorted(row_idx, np.arange(len(texts) + 1))
        return (
            row_bounds,
            feature_idx.astype(np.int32),
            np.sqrt(frequencies, dtype=np.float32),
        )


def _encode_shapes(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    char_classes = np.frombuffer(data.tobytes().translate(SHAPES), np.uint8)
    is_run_start = char_classes != np.roll(char_classes, 1)
    is_run_start[bounds[:-1]] = True
    return from_bytes(
        char_classes[is_run_start], lengths_to_bounds(is_run_start)[bounds]
    )


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-feature learning rates (McMahan et al., 2013)."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 5

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulated adjusted gradients `z` and squared gradients `n`."""
        soft_thresholded = z - z.clip(-self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on each (indices, values, label) example once per epoch and return `z` and `n`."""
        z, n = np.zeros((2, size))
        for indices, values, label in examples * self.epochs:
            n_old = n[indices]
            weights = self.weights(z[indices], n_old)
            gradient = (0.5 + 0.5 * math.tanh(weights @ values / 2) - label) * values
            n[indices] = n_new = n_old + gradient**2
            z[indices] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )
        return z, n


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per feature, followed by the intercept."""

    features: FeatureHasher
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        hasher: FeatureHasher = FeatureHasher(),
        ftrl: Ftrl = Ftrl(),
        max_examples: int = 32_768,
    ) -> "QualityModel":
        """Train on at most `max_examples` documents with `labels` (doc_id, label; 1 is good).

        Examples are hash-partitioned across learners of bounded size, whose states Spark averages.
        With no training examples, every text scores 0.5.
        """
        sample = labelled_sample(docs, labels, max_examples)
        load_factor = max(
            sample.rows / EXAMPLES_PER_LEARNER, sample.size_bytes / BYTES_PER_LEARNER
        )
        num_learners = max(1, math.ceil(load_factor))
        intercept_idx = 1 << hasher.bits

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            examples = []
            for batch in text_slices(batches):
                bounds, feature_idx, values = hasher.of(batch["text"])
                for start, end, label in zip(
                    bounds, bounds[1:], batch["label"].to_pylist()
                ):
                    indices = np.append(feature_idx[start:end], np.int32(intercept_idx))
                    examples.append(
                        (indices, np.append(values[start:end], np.float32(1)), label)
                    )
            z, n = ftrl.learn(examples, intercept_idx + 1)
            active_idx = np.flatnonzero(n)
            yield pa.record_batch(
                {"feature": active_idx, "z": z[active_idx], "n": n[active_idx]}
            )

        row_hash = xxhash64("doc_id", "label")
        partitioned = sample.frame.repartitionById(
            num_learners, pmod(row_hash, lit(num_learners)).cast("int")
        )
        shuffled = partitioned.sortWithinPartitions(row_hash)
        states = shuffled.mapInArrow(
            train_partition, "feature bigint, z double, n double"
        )
        state_sums = states.groupBy("feature").sum("z", "n").toArrow()
        active_idx, z, n = (column.to_numpy() for column in state_sums.columns)
        weights = np.zeros(intercept_idx + 1, np.float32)
        weights[active_idx] = ftrl.weights(z / num_learners, n / num_learners)
        return cls(hasher, weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save` from `path`."""
        hasher_params, arrays = load_model(spark, path)
        return cls(FeatureHasher(**hasher_params), **arrays)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file."""
        save_model(spark, path, asdict(self.features), weights=self.weights)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1: the sigmoid of a sparse dot product."""
        bounds, indices, values = self.features.of(texts)
        dots = np.add.reduceat(
            self.weights[indices] * values, bounds[:-1], dtype=np.float64
        )
        return 0.5 + 0.5 * np.tanh((dots + self.weights[-1]) / 2)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score), where `score` is the probability of label 1."""
        return map_texts(
            docs, lambda texts: [self.probabilities(texts)], "score double"
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter `docs` to rows that score at least `threshold`."""
        return filter_by_text(
            docs, lambda texts: self.probabilities(texts) >= threshold
        )
