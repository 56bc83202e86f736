"""Apply NumPy operations to a DataFrame's text column in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from basketweave.llm.rows import (
    rename_by_position,
    select_id_and_text,
    get_column_index,
)

SLICE_BYTES = 2 << 20

WHITESPACE = b" \t\n\v\f\r"


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(content: np.ndarray | bytes, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from the slices of `content` between consecutive `bounds`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode `texts` to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [text.decode(errors="replace") for text in encoded]


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix uint64 values with the bijective SplitMix64 finalizer."""
    hashes = hashes + np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def xxh64(values: pa.LargeBinaryArray, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    hashes = map(
        xxhash.xxh64_intdigest, values.to_numpy(zero_copy_only=False), repeat(seed)
    )
    return np.fromiter(hashes, np.uint64, len(values))


def translate_characters(
    text: str, map_char: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each character to an integer, calling `map_char` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    table = np.zeros(int(code_points.max(initial=127)) + 1, dtype)
    charset = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    table[charset] = [map_char(chr(code_point)) for code_point in charset]
    return table[code_points]


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    return bytes(
        32 if byte in separators else byte for byte in bytes(range(256)).lower()
    )


SPLIT_AT_WHITESPACE = build_translation_table(WHITESPACE)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, with the word count of each text."""

    values: pa.LargeBinaryArray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = SPLIT_AT_WHITESPACE) -> "Words":
        """Translate the bytes of `texts` with `table`, then split on whitespace."""
        content, bounds = text_bytes(texts)
        translated = from_bytes(content.tobytes().translate(table), bounds)
        tokens = pc.ascii_split_whitespace(translated.view(pa.large_string()))
        values = tokens.flatten().view(pa.large_binary())
        is_word = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(is_word),
            np.diff(lengths_to_bounds(is_word)[tokens.offsets.to_numpy()]),
        )

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def coded(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words and return (distinct words, indices)."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def text_slices(
    batches: Iterable[pa.RecordBatch],
    size_bytes: int = SLICE_BYTES,
    column: str | int = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices with about `size_bytes` of text, never splitting a text."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        starts = run_starts(lengths_to_bounds(lengths)[:-1] // size_bytes).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_schema: str,
    size_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return `doc_id` and the columns `compute` derives from the texts, one row per input row."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size_bytes):
            arrays = [batch["doc_id"], *compute(batch["text"])]
            yield pa.record_batch(arrays, names=[f"_{i}" for i in range(len(arrays))])

    return select_id_and_text(docs).mapInArrow(
        map_partition, f"doc_id bigint, {output_schema}"
    )


def filter_by_text(
    docs: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    size_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the rows of `docs` whose text satisfies `predicate`, without a shuffle."""
    text_index = get_column_index(docs, "text")
    positional_df = rename_by_position(docs)

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size_bytes, text_index):
            yield batch.filter(predicate(batch.column(text_index)))

    return positional_df.mapInArrow(filter_partition, positional_df.schema).toDF(
        *docs.columns
    )


def rewrite_texts(
    docs: DataFrame, rewrite: Callable[[list[str]], Iterable[str]]
) -> DataFrame:
    """Apply `rewrite` to the text column, treating nulls as empty. Other columns are unchanged."""
    text_index = get_column_index(docs, "text")
    positional_df = rename_by_position(docs)

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, column=text_index):
            original = batch.column(text_index)
            rewritten = pa.array(rewrite(decode_texts(original)), original.type)
            yield batch.set_column(text_index, batch.field(text_index), rewritten)

    return positional_df.mapInArrow(rewrite_partition, positional_df.schema).toDF(
        *docs.columns
    )
