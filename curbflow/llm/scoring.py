"""Text scoring with a causal self-attention model and a word unigram baseline.

Both models are trained on every token of the training texts. Text is split on ASCII whitespace, A-Z is lowercased,
and an end-of-text token is appended. For the attention model, each word is further tokenized into subwords using
BPE merge rules.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.arrays import RaggedArray
from curbflow.llm.attention import ModelConfig, AttentionModel, Weights
from curbflow.llm.frames import digest, shard_count, stored, sanitize_text
from curbflow.llm.merges import MergeRules
from curbflow.llm.shingles import Words, hash_strings, split_words
from curbflow.llm.tasks import annotate, map_partitions, share, iter_text_chunks
from curbflow.operators.joins import LookupTable

# Limits on the number and byte length of the most frequent words to broadcast. All others are looked up with a join.
COMMON_WORDS = 750_000
COMMON_WORD_BYTES = 24

TOKENS_PER_REPLICA = 2_000_000
MAX_REPLICAS = 10_000

# Counting needs little memory, and pre-aggregating more text at once means fewer rows are shuffled.
_CHUNKS_PER_WORD_COUNT = 4


@dataclass(frozen=True)
class WordCounts:
    """Training word frequencies.

    ``table`` holds each ``word`` and its ``count``. Words with a count of at least ``common_count`` fit in a broadcast.
    """

    table: DataFrame
    texts: int
    words: int
    distinct_words: int
    common_count: float

    @property
    def tokens(self) -> int:
        return self.words + self.texts

    @property
    def distinct_tokens(self) -> int:
        return self.distinct_words + (self.texts > 0)

    @property
    def is_common(self) -> Column:
        return (F.col("count") >= self.common_count) & (
            F.octet_length("word") <= COMMON_WORD_BYTES
        )


class Lexicon:
    """Flat-array lookup of counts and subwords for common words. Other words are tokenized with ``merges``."""

    def __init__(self, common: pa.Table, merges: MergeRules):
        hashes = hash_strings(common["word"].combine_chunks())
        order = np.argsort(hashes)
        words, counts, subwords = (
            common[name].take(order).combine_chunks()
            for name in ("word", "count", "subwords")
        )
        self._hashes = hashes[order]
        self._words = words
        self._merges = merges
        self._counts = np.append(counts.to_numpy(), 0)
        self._subwords = RaggedArray.of_lists(subwords)

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray, RaggedArray]:
        """Tokenize texts, returning their words, each distinct word's count (0 if not common) and their subword ids.

        The end-of-text token id is one past the last vocabulary id.
        """
        words = split_words(texts)
        positions = self._find(words.distinct)
        common_idx = np.flatnonzero(positions >= 0)
        rare_idx = np.flatnonzero(positions < 0)
        cached = self._subwords.take(positions[common_idx])
        computed = self._merges.merge_words(
            RaggedArray.of_bytes(words.distinct.take(rare_idx))
        )
        eos_id = len(self._merges.lengths)
        values = np.concatenate([cached.values, computed.values]).astype(
            np.min_scalar_type(eos_id)
        )
        row_idx = np.empty_like(positions)
        row_idx[np.concatenate([common_idx, rare_idx])] = np.arange(len(positions))

        tokens = RaggedArray.of_sizes(
            values, np.concatenate([cached.sizes, computed.sizes])
        ).take(row_idx[words.indexes.values])
        offsets = tokens.offsets[words.indexes.offsets]
        with_eos = np.insert(tokens.values, offsets[1:], eos_id)
        return (
            words,
            self._counts[positions],
            RaggedArray(with_eos, offsets + np.arange(len(offsets))),
        )

    def _find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or -1 if absent. Hash collisions are resolved by comparing text."""
        hashes = hash_strings(words)
        result = np.full(len(words), -1)
        pending = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[pending])
        while len(pending) and len(self._hashes):
            same_hash = (positions < len(self._hashes)) & (
                self._hashes.take(positions, mode="clip") == hashes[pending]
            )
            pending = pending[same_hash]
            positions = positions[same_hash]
            same_word = pc.equal(
                self._words.take(positions), words.take(pending)
            ).to_numpy(zero_copy_only=False)
            result[pending[same_word]] = positions[same_word]
            pending = pending[~same_word]
            positions = positions[~same_word] + 1
        return result


@dataclass(frozen=True)
class LanguageModel:
    """The result of ``fit_language_model``. ``corpus`` holds all input rows, already tokenized into subwords."""

    counts: WordCounts
    lexicon: Broadcast
    network: AttentionModel
    corpus: DataFrame


def fit_language_model(
    docs: DataFrame,
    merges: MergeRules,
    training: Column | None = None,
    config: ModelConfig = ModelConfig(),
) -> LanguageModel:
    """Train on the full ``text`` of every row, or only of the rows where ``training`` is true.

    Word counts use every training row. The network uses deduplicated texts, so that heavily duplicated text cannot
    dominate it. Texts are hash-partitioned into shards. The network trains on the first shard, one replica continues
    from those weights on each remaining shard, and the replicas' weights are averaged. The shared warm start keeps
    them close enough to average. Null text is treated as empty, and empty input produces a uniform model.
    """
    texts = docs.select(
        "doc_id",
        sanitize_text("text").alias("text"),
        F.lit(True if training is None else training).alias("learn"),
    )
    counts = count_words(texts.where("learn"))
    merges_bc = share(docs.sparkSession, merges)

    def tokenize(words: pa.Array) -> list[pa.Array]:
        return [merges_bc.value.merge_words(RaggedArray.of_bytes(words)).to_arrow()]

    common_words = annotate(
        counts.table.where(counts.is_common), tokenize, "subwords ARRAY<INT>", "word"
    )
    lexicon = share(docs.sparkSession, Lexicon(common_words.toArrow(), merges))
    corpus = _encode(texts, lexicon)
    training_texts = _deduplicate_texts(corpus.where("learn"))
    subword_counts = _count_subwords(training_texts, len(merges.lengths) + 1)
    network = AttentionModel(subword_counts, config)

    n_shards = min(shard_count(subword_counts.sum(), TOKENS_PER_REPLICA), MAX_REPLICAS)
    sharded = training_texts.withColumn(
        "shard", F.pmod(F.hash("digest"), F.lit(n_shards))
    )
    network.weights = _train(sharded.where("shard = 0"), 1, network)
    if n_shards > 1:
        network.weights = _train(sharded.where("shard > 0"), n_shards - 1, network)
    return LanguageModel(counts, lexicon, network, corpus)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row with the attention model and the unigram baseline.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``, ``n_subwords`` and ``perplexity``.

    ``score`` is the log10 probability of the full ``text`` under the attention model, which scores each subword
    once, and ``perplexity`` is per subword. ``base_score`` is the log10 unigram probability with add-one smoothing.
    ``n_tokens`` counts the words plus the end-of-text token, and ``n_known`` counts those seen in training.

    Null text is treated as empty and has only the end-of-text token. Rows with null or duplicate ids are scored
    independently, other columns are ignored, and empty input produces empty output.
    """
    return _score_encoded(
        _encode(docs.select("doc_id", "text"), model.lexicon),
        model.counts,
        model.network,
    )


def score_corpus(model: LanguageModel) -> DataFrame:
    """Score the model's whole corpus like ``score_texts``, including held-out rows, without tokenizing it again."""
    return _score_encoded(model.corpus, model.counts, model.network)


def _encode(texts: DataFrame, lexicon: Broadcast) -> DataFrame:
    """Replace ``text`` with its packed subword ids, common-word totals and out-of-lexicon words (``others``)."""

    def encode_chunk(chunk: pa.Array) -> tuple:
        (distinct, indexes), counts, subwords = lexicon.value.read(chunk)
        log_count_sums = indexes.with_values(
            np.log10(counts + 1.0).take(indexes.values)
        ).reduce(np.add)
        rare_idx = indexes.where((counts == 0).take(indexes.values))
        rare_words = pa.ListArray.from_arrays(
            rare_idx.offsets, distinct.take(rare_idx.values)
        )
        packed = [row.tobytes() for row in subwords.rows()]
        return (
            indexes.sizes,
            indexes.sizes - rare_idx.sizes,
            log_count_sums,
            rare_words,
            packed,
            subwords.sizes,
        )

    schema = "words BIGINT, known BIGINT, weight DOUBLE, others ARRAY<STRING>, subwords BINARY, n_subwords BIGINT"
    encoded = annotate(
        texts.withColumn("digest", digest("text")), encode_chunk, schema, "text"
    ).drop("text")
    return stored(encoded.withColumn("row", F.monotonically_increasing_id()))


def _deduplicate_texts(encoded: DataFrame) -> DataFrame:
    """Keep one row per distinct text. Only the digests are shuffled to find duplicates."""
    duplicates = (
        encoded.groupBy("digest")
        .agg(F.min("row").alias("first"), F.max("row").alias("last"))
        .where("first < last")
    )
    return (
        LookupTable(duplicates.drop("last"), ["digest"])
        .joined_to(encoded, "left")
        .where("first IS NULL OR row = first")
    )


def _unpack(packed: pa.Array, id_type: np.dtype) -> RaggedArray:
    raw_bytes = RaggedArray.of_bytes(packed)
    return RaggedArray(
        raw_bytes.values.view(id_type), raw_bytes.offsets // id_type.itemsize
    )


def _score_encoded(
    encoded: DataFrame, counts: WordCounts, network: AttentionModel
) -> DataFrame:
    @F.arrow_udf("double")
    def log10_probability(packed: pa.Array) -> pa.Array:
        sums = [
            network.log_probabilities(_unpack(chunk, network.id_type)).reduce(np.add)
            for chunk in iter_text_chunks(packed)
        ]
        return pa.array(np.concatenate(sums) / math.log(10))

    texts = _deduplicate_texts(encoded)
    scored = texts.select(
        "row",
        "digest",
        log10_probability.asNondeterministic()("subwords").alias("score"),
    )
    rare_words = texts.select("row", F.explode("others").alias("word")).join(
        counts.table.where(~counts.is_common), "word"
    )
    rare_aggs = F.count("*").alias("rare_known"), F.sum(
        F.log10(F.col("count") + 1)
    ).alias("rare_weight")
    scored = stored(
        scored.join(rare_words.groupBy("row").agg(*rare_aggs), "row", "left").drop(
            "row"
        )
    )
    n_tokens = F.col("words") + 1
    log_count_sum = (
        F.col("weight") + F.zeroifnull("rare_weight") + math.log10(counts.texts + 1)
    )
    return encoded.join(scored, "digest").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("known") + F.zeroifnull("rare_known") + int(counts.texts > 0)).alias(
            "n_known"
        ),
        (
            log_count_sum
            - n_tokens * math.log10(counts.tokens + counts.distinct_tokens + 1)
        ).alias("base_score"),
        "score",
        "n_subwords",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_subwords")).alias("perplexity"),
    )


def count_words(texts: DataFrame) -> WordCounts:
    """Compute exact word counts for ``text``, pre-aggregating within each task before the shuffle."""
    partial_counts = map_partitions(
        texts.select("text"), _count_partition_words, "word STRING, count BIGINT"
    )
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    aggs = (
        F.count("*").alias("distinct"),
        F.sum("count").alias("words"),
        F.min("count").alias("least"),
    )
    histogram = word_counts.groupBy(F.floor(4 * F.log2("count"))).agg(*aggs).collect()
    n_distinct, common_count = 0, math.inf
    for bucket in sorted(histogram, key=lambda bucket: -bucket.least):
        n_distinct += bucket.distinct
        if n_distinct <= COMMON_WORDS:
            common_count = bucket.least
    return WordCounts(
        word_counts,
        texts.count(),
        sum(bucket.words for bucket in histogram),
        n_distinct,
        common_count,
    )


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunks in batched(
        (chunk for batch in batches for chunk in iter_text_chunks(batch["text"])),
        _CHUNKS_PER_WORD_COUNT,
    ):
        words = split_words(pa.concat_arrays(chunks))
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.indexes.values)}
        )


def _count_subwords(encoded: DataFrame, size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            totals += np.bincount(
                _unpack(batch["subwords"], np.min_scalar_type(size - 1)).values,
                minlength=size,
            )
        yield pa.record_batch(
            {"token": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = map_partitions(
        encoded.select("subwords"), count_partition, "token BIGINT, count BIGINT"
    )
    token_counts = partial_counts.groupBy("token").agg(F.sum("count")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[token_counts[0].to_numpy()] = token_counts[1].to_numpy()
    return counts


def _train(texts: DataFrame, n_replicas: int, network: AttentionModel) -> Weights:
    """Train each replica by streaming its shard, and return the token-weighted average of their weights."""
    shards = (
        texts.repartitionById(n_replicas, "shard")
        .sortWithinPartitions("digest.high")
        .select("subwords")
    )
    trained = map_partitions(
        shards,
        partial(_train_replica, network),
        "name STRING, tokens BIGINT, values ARRAY<FLOAT>",
    )
    exploded = trained.where("tokens > 0").selectExpr(
        "name", "tokens", "posexplode(values) AS (place, value)"
    )
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    means = (
        exploded.groupBy("name", "place")
        .agg(weighted_mean.cast("float").alias("mean"))
        .toArrow()
        .sort_by("place")
    )
    if not len(means):
        return network.weights
    return {
        name: means.filter(pc.field("name") == name)["mean"]
        .to_numpy()
        .reshape(initial.shape)
        for name, initial in network.weights.items()
    }


def _train_replica(
    network: AttentionModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    corpus = (
        _unpack(chunk, network.id_type)
        for batch in batches
        for chunk in iter_text_chunks(batch["subwords"])
    )
    weights, n_tokens = network.trained(corpus)
    values = RaggedArray.of_rows(
        [value.ravel() for value in weights.values()], np.float32
    ).to_arrow()
    yield pa.record_batch(
        {"name": list(weights), "tokens": [n_tokens] * len(weights), "values": values}
    )
