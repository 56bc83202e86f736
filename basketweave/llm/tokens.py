"""Encode texts as token ids with a `tokenizers` vocabulary."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from basketweave.llm.texts import (
    lengths_to_bounds,
    decode_texts,
    from_bytes,
    text_bytes,
)

WORDS_PER_CALL = 256
WORD_CACHE_SIZE = 1 << 20


def _starts_word(content: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position holds a space preceded by a known non-whitespace character.

    Only visible ASCII characters and those from U+00C0 to U+07FF qualify.
    """
    current, previous, lead_byte = (
        content.take(positions - lag, mode="clip") for lag in range(3)
    )
    return (current == 32) & (
        ((previous > 32) & (previous < 127))
        | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    )


def _splits_at_words(config: dict) -> bool:
    """Check for plain byte-level BPE, where no token crosses a `_starts_word` boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in model_options)
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Batch encoder with the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    With byte-level BPE, ids are cached per word and the tokenizer runs only on cache misses.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.large_binary())
        self.word_ids = pa.array([], pa.large_list(pa.uint32()))
        self.token_bytes = None
        if _splits_at_words(config := json.loads(tokenizer_json)):
            sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            sizes |= {
                added["id"]: len(added["content"].encode())
                for added in config["added_tokens"]
            }
            self.token_bytes = np.zeros(max(sizes) + 1, np.int32)
            self.token_bytes[list(sizes)] = list(sizes.values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text."""
        content, bounds = text_bytes(texts)
        if self.token_bytes is None or not len(content):
            return self._encode_each(texts)
        is_boundary = np.append(content == 32, False)
        is_boundary[is_boundary] = _starts_word(content, np.flatnonzero(is_boundary))
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = from_bytes(content, word_bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)],
        )

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        # Look up cached words in the smaller `words` array to avoid a hash table over the cache.
        matches = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        ids = (
            pa.concat_arrays([self.word_ids, self._encode_words(misses)])
            if misses
            else self.word_ids
        )
        self.words = pa.concat_arrays([self.words, misses])[:WORD_CACHE_SIZE]
        self.word_ids = ids[:WORD_CACHE_SIZE]
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Tokenize `words` in concatenated chunks, then split the ids per word by byte length."""
        content, bounds = text_bytes(words)
        is_chunk_boundary = ~_starts_word(content, bounds)
        is_chunk_boundary[::WORDS_PER_CALL] = is_chunk_boundary[-1] = True
        ids, _ = self._encode_each(from_bytes(content, bounds[is_chunk_boundary]))
        id_bounds = np.searchsorted(lengths_to_bounds(self.token_bytes[ids]), bounds)
        return pa.LargeListArray.from_arrays(id_bounds, ids)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths = []

        def encode_text(text: str) -> list[int]:
            ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
            lengths.append(len(ids))
            return ids

        ids = np.fromiter(
            chain.from_iterable(map(encode_text, decode_texts(texts))), np.uint32
        )
        return ids, lengths_to_bounds(lengths)
