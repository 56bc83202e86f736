"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Texts are split on ASCII whitespace, with A-Z lowercased, and terminated by one end token. Start
tokens pad each text so that its first words have a context. A null or empty text yields only the
end token, and duplicate rows are counted each time.

Training first runs a word count to assign token ids. It then counts the highest-order n-grams,
sharded by the hash of the whole n-gram so that frequent words or contexts cannot cause skew. Each
shard is stored as sorted hash arrays and propagates its contributions to the next lower order: a
continuation count for each suffix and follower counts for each prefix.

Scoring memory-maps the arrays and needs no shuffle. If the model is too large for one machine, each
task maps a few n-gram shards and serves lookups against them, which gives the same scores. Every
task maps the vocabulary, as it does during counting.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from basketweave.functions.arrays import weighted_sum
from basketweave.kernels.batches import row_slices
from basketweave.llm.hash_arrays import HELD_BYTES, HashArrays
from basketweave.llm.owners import ShardOwners
from basketweave.llm.rows import select_id_and_text
from basketweave.llm.shared_files import (
    is_mounted,
    load_model,
    qualify_path,
    save_model,
)
from basketweave.llm.tallies import BLOCK_COLUMNS, ShardedCounts, stack_tally
from basketweave.llm.texts import (
    Words,
    lengths_to_bounds,
    map_texts,
    mix_hashes,
    text_slices,
    xxh64,
)
from basketweave.llm.varints import packed, decode_varints
from basketweave.runtime.files import list_folder
from basketweave.runtime.staging import checkpointed, new_staging_path

START, END, UNKNOWN, FIRST_WORD = range(4)

COUNT_BATCH_BYTES = 8 << 20
SCORE_BATCH_BYTES = 4 << 20
PROPAGATION_BATCH_SIZE = 1 << 19

# Approximate bytes of text per distinct word in a batch.
BYTES_PER_NEW_WORD = 32

# Storage size of one n-gram, and the largest model assumed to fit in a machine's page cache.
BYTES_PER_GRAM = 8
MAPPED_MODEL_BYTES = 32 << 30

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Per context: the number of followers with a count of 1, 2 and 3+, and the sum of the 3+ counts.
CONTEXT_COUNTS = 4

UNIGRAM_COLUMNS = "n_tokens bigint, n_known bigint, unigram_score double"
SCORE_COLUMNS = f"{UNIGRAM_COLUMNS}, score double"


def _to_follower_counts(counts: np.ndarray) -> np.ndarray:
    return np.stack([counts == 1, counts == 2, counts > 2, counts * (counts > 2)])


def _estimate_discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with a count of 1, 2, 3 and 4."""
    n = [0, *counts_of_counts]
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _encode_texts(
    texts: pa.Array, vocabulary: HashArrays, order: int
) -> tuple[np.ndarray, ...]:
    """Return token ids (with start and end tokens), each word's frequency, and words per text."""
    words = Words.of(texts)
    unique_words, word_indices = words.coded()
    ids, counts = vocabulary.look_up(mix_hashes(xxh64(unique_words))).T
    ids = np.where(counts > 0, ids, UNKNOWN).astype(np.uint64)
    tokens = np.full(len(word_indices) + order * len(texts), START, np.uint64)
    tokens[np.arange(len(word_indices)) + order * words.rows + order - 1] = ids[
        word_indices
    ]
    tokens[np.cumsum(words.counts + order) - 1] = END
    return tokens, counts[word_indices], words.counts


def _ngram_hashes(tokens: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams for each n from 1 to `order`."""
    hashes = np.zeros(len(tokens) + 1, np.uint64)
    for offset in range(order):
        hashes = mix_hashes(hashes[:-1] ^ tokens[offset:])
        yield hashes


def _count_words(
    texts: DataFrame, table: HashArrays, fan_out: int
) -> tuple[HashArrays, int]:
    """Return the (id, count) vocabulary and the total word count. Frequent words get small ids."""
    word_counts = ShardedCounts(table, 1, fan_out)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 2 * COUNT_BATCH_BYTES):
            unique_words, word_indices = Words.of(rows["text"]).coded()
            yield word_counts.blocks(
                stack_tally([xxh64(unique_words), np.bincount(word_indices)])
            )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, hashes, (_, counts) in word_counts.total(batches):
            ids = np.empty(len(counts), np.uint64)
            ids[np.argsort(~counts, kind="stable")] = np.arange(len(ids)) * table.shards
            table.save_shard(
                shard, hashes, np.stack([ids + (shard + FIRST_WORD), counts])
            )
            yield pa.record_batch({"shard": [shard], "words": [int(counts.sum())]})

    shuffled_df = word_counts.deliver(texts.mapInArrow(count_partition, BLOCK_COLUMNS))
    shard_totals = dict(
        shuffled_df.mapInArrow(write_shards, "shard bigint, words bigint").collect()
    )
    return replace(table, filled=frozenset(shard_totals)), sum(shard_totals.values())


def _count_ngrams(
    texts: DataFrame, vocabulary: HashArrays, levels: list[ShardedCounts]
) -> None:
    """Populate the tables in `levels` (unigrams through the highest order) in a single job."""
    order = len(levels)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, COUNT_BATCH_BYTES):
            tokens = _encode_texts(rows["text"], vocabulary, order)[0]
            target_indices = np.flatnonzero(tokens != START)
            for chunk in row_slices(len(target_indices), 1, 4 * PROPAGATION_BATCH_SIZE):
                ngrams = [
                    tokens[target_indices[chunk] - lag]
                    for lag in reversed(range(order))
                ]
                yield levels[-1].blocks(stack_tally([*ngrams, np.ones_like(ngrams[0])]))

    def write_level(
        batches: Iterator[pa.RecordBatch], n: int
    ) -> Iterator[pa.RecordBatch]:
        for shard, hashes, totals in levels[n - 1].total(batches):
            levels[n - 1].table.save_shard(shard, hashes, totals[n:])
            observed = np.flatnonzero(totals[n]) if n > 1 else []
            for chunk in row_slices(len(observed), 1, PROPAGATION_BATCH_SIZE):
                ngrams = totals[: n + 1].take(observed[chunk], axis=1)
                lower_order = np.zeros(
                    (n + CONTEXT_COUNTS, 2, ngrams.shape[1]), ngrams.dtype
                )
                lower_order[: n - 1, 0], lower_order[n - 1, 0] = ngrams[1:n], 1
                lower_order[: n - 1, 1], lower_order[n:, 1] = ngrams[
                    : n - 1
                ], _to_follower_counts(ngrams[n])
                yield levels[n - 2].blocks(lower_order.reshape(len(lower_order), -1))

    blocks_df = texts.mapInArrow(count_partition, BLOCK_COLUMNS)
    for n in range(order, 0, -1):
        shuffled_df = levels[n - 1].deliver(blocks_df)
        blocks_df = shuffled_df.mapInArrow(
            lambda batches, n=n: write_level(batches, n), BLOCK_COLUMNS
        )
    blocks_df.write.format("noop").mode("overwrite").save()


def _summarize_counts(spark: SparkSession, tables: list[HashArrays]) -> list[list[int]]:
    """Return each table's counts of counts (1, 2, 3, 4 and 5+), followed by its total count."""

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for level, table in enumerate(tables):
                counts, num_ngrams = table.distribution(shard)
                histogram = [
                    num_ngrams[np.minimum(counts, 5) == k].sum() for k in range(1, 6)
                ]
                yield pa.record_batch(
                    {"level": [level], "figures": [[*histogram, counts @ num_ngrams]]}
                )

    stats_df = spark.range(tables[0].shards).mapInArrow(
        summarize_shards, "level long, figures array<long>"
    )
    sums = dict(
        stats_df.groupBy("level").agg(weighted_sum("figures", 6, "1")).collect()
    )
    return [sums[level] for level in range(len(tables))]


@dataclass(frozen=True)
class LanguageModel:
    """A persisted n-gram model: a vocabulary, plus a count table and summary for each order.

    The highest-order table stores raw counts. Lower-order tables store continuation counts (the
    number of distinct preceding tokens) and the `CONTEXT_COUNTS` follower statistics.
    """

    vocabulary: HashArrays
    tables: list[HashArrays]
    summaries: list[list[int]]
    documents: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_tokens: int = 1_500_000,
        fan_out: int = 1024,
    ) -> "LanguageModel":
        """Count all n-grams of up to `order` tokens in `docs` and store them in a new `folder`."""
        if order < 1:
            raise ValueError("The order must be at least 1.")
        spark = docs.sparkSession
        texts = select_id_and_text(docs).select("text")
        folder = qualify_path(
            spark, folder or new_staging_path(spark, "language-model")
        )
        if list_folder(spark, folder):
            raise FileExistsError(f"{folder} is not empty.")
        corpus_stats_df = texts.selectExpr(
            "count(*)", "zeroifnull(sum(octet_length(text)))"
        )
        num_docs, corpus_bytes = corpus_stats_df.first()
        word_shards = max(
            1, math.ceil(corpus_bytes / BYTES_PER_NEW_WORD / shard_tokens)
        )
        vocabulary, num_words = _count_words(
            texts, cls._vocabulary_in(folder, word_shards), fan_out
        )

        ngram_shards = max(1, math.ceil((num_words + num_docs) / shard_tokens))
        tables = cls._tables_in(folder, order, ngram_shards)
        _count_ngrams(
            texts,
            vocabulary,
            [ShardedCounts(t, n, fan_out) for n, t in enumerate(tables, 1)],
        )
        summaries = _summarize_counts(spark, [table.listed(spark) for table in tables])
        if summaries[-1][-1] != num_words + num_docs:
            raise RuntimeError(
                f"Counts are missing from {folder}. Do all executors share it?"
            )
        save_model(
            spark,
            f"{folder}/model.arrow",
            [word_shards, ngram_shards, summaries, num_docs],
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that `fit` saved to `folder`."""
        folder = qualify_path(spark, folder)
        word_shards, ngram_shards, summaries, num_docs = load_model(
            spark, f"{folder}/model.arrow"
        )[0]
        tables = [
            table.listed(spark)
            for table in cls._tables_in(folder, len(summaries), ngram_shards)
        ]
        vocabulary = cls._vocabulary_in(folder, word_shards).listed(spark)
        return cls(vocabulary, tables, summaries, num_docs)

    @staticmethod
    def _vocabulary_in(folder: str, num_shards: int) -> HashArrays:
        return HashArrays(f"{folder}/words", num_shards, 2, whole_hashes=True)

    @staticmethod
    def _tables_in(folder: str, order: int, num_shards: int) -> list[HashArrays]:
        return [
            HashArrays(
                f"{folder}/{n}-grams", num_shards, 1 + CONTEXT_COUNTS * (n < order)
            )
            for n in range(1, order + 1)
        ]

    @property
    def tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.summaries[-1][-1]

    @property
    def distinct_tokens(self) -> int:
        """The number of distinct tokens in the training corpus."""
        return sum(self.summaries[0][:-1])

    @property
    def size_bytes(self) -> int:
        """The approximate size of the stored arrays in bytes."""
        return BYTES_PER_GRAM * sum(sum(summary[:-1]) for summary in self.summaries)

    def token_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's probability given its context. Ignore the values for start tokens.

        Unigrams are interpolated with a uniform distribution over the known tokens plus `UNKNOWN`.
        """
        levels = enumerate(zip(self.tables, _ngram_hashes(tokens, len(self.tables))))
        stats_by_order = (
            (
                table.look_up(hashes)
                if context_length
                else _look_up_deduplicated(table, hashes)
            )
            for context_length, (table, hashes) in levels
        )
        return self._interpolated(len(tokens), stats_by_order)

    def _interpolated(
        self, num_tokens: int, stats_by_order: Iterable[np.ndarray]
    ) -> np.ndarray:
        """Compute interpolated token probabilities from the n-gram counts of each order."""
        probabilities = np.full(num_tokens, 1 / (self.distinct_tokens + 1))
        n1, n2, *n3_plus, total = self.summaries[0]
        context_counts = np.array([[n1, n2, sum(n3_plus), total - n1 - 2 * n2]])
        for context_length, (summary, stats) in enumerate(
            zip(self.summaries, stats_by_order)
        ):
            discounts = _estimate_discounts(summary[:4])
            counts = stats[:, 0]
            discounted = counts - np.array([0, *discounts]).take(counts, mode="clip")
            backoff_mass, total = (
                np.array([[*discounts, 0], [1, 2, 0, 1]]) @ context_counts.T
            )
            lower_order = probabilities[context_length:]
            np.divide(
                discounted + backoff_mass * lower_order,
                total,
                out=lower_order,
                where=total > 0,
            )
            context_counts = stats[:-1, 1:]
        return probabilities

    def _numbered(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Encode `texts` and compute their `UNIGRAM_COLUMNS`, using only the vocabulary."""
        tokens, counts, lengths = _encode_texts(
            texts, self.vocabulary, len(self.tables)
        )
        counts = np.insert(counts, np.cumsum(lengths), self.documents)
        smoothed_log_probs = np.log10(
            (counts + 1) / (self.tokens + self.distinct_tokens + 1)
        )
        starts = lengths_to_bounds(lengths + 1)[:-1]
        is_known = (counts > 0).astype(np.int64)
        sums = (
            np.add.reduceat(values, starts) for values in (is_known, smoothed_log_probs)
        )
        return tokens, [lengths + 1, *sums]

    def _scores(self, texts: pa.Array) -> list[np.ndarray]:
        tokens, columns = self._numbered(texts)
        return [*columns, _text_scores(tokens, self.token_probabilities(tokens))]

    def _scores_through(
        self, owners: ShardOwners, docs: DataFrame, slice_bytes: int
    ) -> DataFrame:
        """Score `docs` by checkpointing one row of token ids per slice and joining its lookups."""
        field_names = ["doc_id", *UNIGRAM_COLUMNS.split()[::2]]

        def encode_slices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in text_slices(batches, slice_bytes):
                tokens, columns = self._numbered(rows["text"])
                doc_stats = pa.StructArray.from_arrays(
                    [rows["doc_id"], *columns], field_names
                )
                doc_list = pa.ListArray.from_arrays([0, len(doc_stats)], doc_stats)
                yield pa.record_batch(
                    {"docs": doc_list, "tokens": packed(tokens, [0, len(tokens)])}
                )

        def score_slice(row: pa.Table, responses: pa.Table) -> pa.Table:
            tokens = decode_varints(row["tokens"].combine_chunks())[0]
            probabilities = self._interpolated(
                len(tokens), owners.counts(tokens, responses)
            )
            doc_stats = pa.Table.from_struct_array(pc.list_flatten(row["docs"]))
            return doc_stats.append_column(
                "score", [_text_scores(tokens, probabilities)]
            )

        schema = f"docs array<struct<doc_id bigint, {UNIGRAM_COLUMNS}>>, tokens binary"
        slices = select_id_and_text(docs).mapInArrow(encode_slices, schema)
        slices = checkpointed(slices.withColumn("slice", monotonically_increasing_id()))
        cogrouped = slices.groupBy("slice").cogroup(
            owners.answers(slices).groupBy("slice")
        )
        return cogrouped.applyInArrow(score_slice, f"doc_id bigint, {SCORE_COLUMNS}")

    def score(
        self,
        docs: DataFrame,
        mapped_bytes: int = MAPPED_MODEL_BYTES,
        slice_bytes: int = SCORE_BATCH_BYTES,
    ) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, unigram_score, score, perplexity) per row of `docs`.

        `score` is the log10 probability of the whole text. `unigram_score` is the same under a
        unigram baseline with add-one smoothing. `n_known` counts the in-vocabulary tokens.

        A model larger than `mapped_bytes` is partitioned across shard owner tasks. So is one that
        cannot be memory-mapped (e.g. on an object store), unless it fits in one task's memory.
        """
        bytes_per_owner = min(mapped_bytes, HELD_BYTES)
        if self.size_bytes <= (
            mapped_bytes if is_mounted(self.vocabulary.folder) else bytes_per_owner
        ):
            scores = map_texts(docs, self._scores, SCORE_COLUMNS, slice_bytes)
        else:
            owners = ShardOwners(
                self.tables, math.ceil(self.size_bytes / bytes_per_owner)
            )
            scores = self._scores_through(owners, docs, slice_bytes)
        return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _text_scores(tokens: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each text in `tokens`."""
    is_target = tokens != START
    ends = np.flatnonzero(tokens[is_target] == END) + 1
    return np.add.reduceat(np.log10(probabilities[is_target]), np.append(0, ends[:-1]))


def _look_up_deduplicated(table: HashArrays, hashes: np.ndarray) -> np.ndarray:
    encoded = pa.array(hashes).dictionary_encode()
    return table.look_up(encoded.dictionary.to_numpy()).take(
        encoded.indices.to_numpy(), axis=0
    )
