"""Document classification using logistic regression on style features and per-word log-odds features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.arrays import RaggedArray, distinct
from curbflow.llm.frames import digest, sample, stored
from curbflow.llm.shingles import shingles, split_words
from curbflow.llm.tasks import annotate, map_partitions, share

WORD_BUCKETS = 1 << 18

# Upper-case letters, digits, sentence punctuation, other symbols, and line breaks.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_NUM_STYLE_FEATURES = len(_BYTE_CLASSES) + 4
_NUM_WORD_FEATURES = 4
# Additive smoothing: each word gets this many pseudo-documents at the base rate.
_PSEUDO_DOCUMENTS = 10
# Noise threshold: the log-odds magnitude that a word can reach by chance.
_NOISE = 1.5
_L2_PENALTY = 1.0


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def extract_features(texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
    """Return the style features and the distinct word hash buckets of each text."""
    text_bytes = RaggedArray.of_bytes(texts)
    words = split_words(texts).hashes()
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(class_bytes)] = class_id
    class_counts = np.array(
        [
            np.bincount(byte_to_class[row], minlength=len(_BYTE_CLASSES) + 1)[1:]
            for row in text_bytes.rows()
        ]
    )
    buckets = words.with_values((words.values % WORD_BUCKETS).astype(np.int32))
    buckets, trigrams = RaggedArray.of_rows(
        [distinct(row) for row in buckets.rows()], np.int32
    ), shingles(words, 3)
    duplicate_counts = np.array(
        [len(row) - len(distinct(row)) for row in trigrams.rows()]
    )
    features = (
        np.sqrt(class_counts / np.maximum(text_bytes.sizes, 1)[:, None]),
        np.log1p(words.sizes),
        np.log1p(text_bytes.sizes / np.maximum(words.sizes, 1)),
        buckets.sizes / np.maximum(words.sizes, 1),
        duplicate_counts / np.maximum(trigrams.sizes, 1),
    )
    return np.column_stack(features), buckets


@dataclass(frozen=True)
class WordOdds:
    """Total and positive example counts per word hash bucket for one label."""

    examples: np.ndarray
    positives: np.ndarray
    base_rate: float

    def measures(
        self, buckets: RaggedArray, train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute features from the max and sum of each text's positive and negative word log odds.

        If ``train_labels`` is given, the texts are the training examples and leave-one-out counts are used.
        """
        examples = self.examples[buckets.values]
        positives = self.positives[buckets.values]
        if train_labels is not None:
            examples = examples - 1
            positives = positives - np.repeat(train_labels, buckets.sizes)
        rates = (positives + _PSEUDO_DOCUMENTS * self.base_rate) / (
            examples + _PSEUDO_DOCUMENTS
        )
        log_odds = _logit(rates) - _logit(self.base_rate)
        scores = [
            buckets.with_values(np.maximum(values - _NOISE, 0))
            for values in (log_odds, -log_odds)
        ]
        return np.log1p(
            [
                score.reduce(operation)
                for score in scores
                for operation in (np.maximum, np.add)
            ]
        ).T


@dataclass(frozen=True)
class RidgeLogisticRegression:
    """Ridge logistic regression. Features are clipped to the training range and standardized."""

    low: np.ndarray
    high: np.ndarray
    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        if not len(labels):
            return cls(*np.zeros((3, features.shape[1])), 0.0)
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.02
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        weights = np.zeros(design.shape[1])
        for _ in range(50):
            probs = logistic(design @ weights)
            hessian = (design.T * probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, design.T @ (labels - probs) - _L2_PENALTY * weights
            )
            weights += step
            if np.abs(step).max() < 1e-10:
                break
        slopes = weights[:-1] / scale
        return cls(
            features.min(axis=0),
            features.max(axis=0),
            slopes,
            weights[-1] - slopes @ mean,
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (np.clip(features, self.low, self.high) * self.slopes).sum(
            axis=1
        ) + self.intercept


@dataclass(frozen=True)
class Classifier:
    """Binary classifier for a single label."""

    words: WordOdds
    regression: RidgeLogisticRegression

    def logits(self, style: np.ndarray, buckets: RaggedArray) -> np.ndarray:
        """Predict the label's log odds from the output of ``extract_features``."""
        return self.regression.logits(np.hstack([style, self.words.measures(buckets)]))


def fit_classifiers(
    docs: DataFrame, labels: DataFrame, targets: Sequence[str], max_examples: int
) -> list[Classifier]:
    """Fit one classifier per target on a sample of up to ``max_examples`` labelled documents.

    ``labels`` has one row per ``doc_id``, with a ``labels`` array holding a value from 0 to 1, or null, per target.
    Examples are deduplicated by text. Only per-bucket word counts and a few values per example reach the driver.
    """
    sampled = sample(labels, max_examples, "doc_id")
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("digest", digest("text"))
    )

    def featurize_batch(texts: pa.Array) -> tuple[list[np.ndarray], pa.Array]:
        style, buckets = extract_features(texts)
        return list(style), buckets.to_arrow()

    featurized = annotate(
        labelled, featurize_batch, "style ARRAY<DOUBLE>, buckets ARRAY<INT>", "text"
    )
    label_means = [
        F.avg(F.col("labels")[index]).alias(f"label_{index}")
        for index in range(len(targets))
    ]
    examples = featurized.groupBy("digest").agg(
        F.first("style").alias("style"),
        F.first("buckets").alias("buckets"),
        *label_means,
    )
    examples = stored(examples)
    return [
        _fit_classifier(
            examples.withColumnRenamed(f"label_{index}", "label"), max_examples
        )
        for index in range(len(targets))
    ]


def _fit_classifier(examples: DataFrame, max_examples: int) -> Classifier:
    examples = examples.where(F.isnotnull("label"))
    aggs = F.count("*"), F.sum("label")
    num_examples, label_sum = examples.agg(*aggs).first()
    by_bucket = (
        examples.select(F.explode("buckets").alias("bucket"), "label")
        .groupBy("bucket")
        .agg(*aggs)
        .toArrow()
    )
    counts = np.zeros((2, WORD_BUCKETS))
    counts[:, by_bucket[0].to_numpy()] = (
        by_bucket[1].to_numpy(),
        by_bucket[2].to_numpy(),
    )
    word_odds = WordOdds(*counts, ((label_sum or 0) + 1) / (num_examples + 2))
    broadcast_odds = share(examples.sparkSession, word_odds)

    def build_training_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            style = RaggedArray.of_lists(batch["style"]).values
            word_features = broadcast_odds.value.measures(
                RaggedArray.of_lists(batch["buckets"]), labels
            )
            rows = np.column_stack(
                [labels, style.reshape(-1, _NUM_STYLE_FEATURES), word_features]
            )
            yield pa.record_batch({"order": batch["order"], "row": list(rows)})

    train_df = examples.selectExpr("digest.high AS order", "label", "style", "buckets")
    train_df = (
        map_partitions(train_df, build_training_rows, "order BIGINT, row ARRAY<DOUBLE>")
        .orderBy("order")
        .limit(max_examples)
    )
    train_data = RaggedArray.of_lists(train_df.toArrow()["row"].combine_chunks()).values
    train_data = train_data.reshape(-1, 1 + _NUM_STYLE_FEATURES + _NUM_WORD_FEATURES)
    return Classifier(
        word_odds, RidgeLogisticRegression.fit(train_data[:, 1:], train_data[:, 0])
    )
