"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts and terms are normalized the same way, so `1d10t`, or `idiot` in Cyrillic homoglyphs, still
matches. A term matches whole words, or a word prefix if it ends in `*`. The longest match starting
at each word counts, and matches inside an exception phrase are ignored. The weights of the hits
are summed, normalized by text length, and converted to a probability.

A null or empty text has no hits and gets the lowest score. Each row is scored independently from
its full text, without a shuffle.
"""

import math
import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, ln, zeroifnull

from basketweave.kernels.batches import sorted_distinct
from basketweave.llm.labels import labelled_sample, deduplicate_examples
from basketweave.llm.shared_files import load_model, save_model
from basketweave.llm.texts import (
    Words,
    lengths_to_bounds,
    decode_texts,
    filter_by_text,
    map_texts,
    text_slices,
    translate_characters,
)
from basketweave.runtime.staging import materialize, written

# Common English insults, and harmless phrases that contain one.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "clown",
    "cretin*",
    "disgusting",
    "dumbass*",
    "fuck*",
    "idiot*",
    "imbecile*",
    "jackass*",
    "loser*",
    "moron*",
    "pathetic",
    "scum",
    "scumbag*",
    "shit",
    "shithead*",
    "stupid",
    "trash",
    "worthless",
    "kill yourself",
    "shut up",
)
HARMLESS_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "keep it simple stupid",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can*",
)

# Substitutes for Latin letters: digits, symbols, and Cyrillic and Greek homoglyphs.
# Because 1 can replace either i or l, both letters are normalized to i.
HOMOGLYPHS = {
    "a": "4@аαɑ",
    "b": "8вβь",
    "c": "сϲ¢",
    "d": "ԁ",
    "e": "3€еεє",
    "g": "69ɡ",
    "h": "нһ",
    "i": "1lіιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "ηп",
    "o": "0оοσ",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υμ",
    "v": "ν",
    "w": "ωԝ",
    "x": "хχ",
    "y": "уγ",
    "z": "2",
}
HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Greek capitals that resemble a different Latin letter than their lowercase forms do.
HOMOGLYPH_TO_LETTER |= {"Ζ": "z", "Η": "h", "Μ": "m", "Ν": "n", "Υ": "y"}

SIGNS_AS_DECORATION = re.compile(r"[@$]{3,}|@(?<!\w@)(?=\w)")
MARK_INSIDE_WORD = re.compile(r"!(?<=\w!)(?=\w)")

INVISIBLE, SPACE, NEWLINE = 0, ord(" "), ord("\n")

# Hits have full weight in a very short text and half weight in a text of this many words.
HALVING_WORDS = 100

PRIOR_WEIGHT, PRIOR_BIAS = 5.0, -3.0
STEM_LENGTHS = range(4, 11)
MIN_LIFT = 8
COUNT_BATCH_BYTES = 8 << 20
FITTING_STEPS = 400


def _normalize_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return INVISIBLE
    lowercase = character.lower()[0]
    letter = HOMOGLYPH_TO_LETTER.get(character) or HOMOGLYPH_TO_LETTER.get(lowercase)
    return ord(letter or lowercase) if letter or category[0] in "LMN" else SPACE


def _deobfuscate(text: str) -> str:
    text = unicodedata.normalize("NFKC", text)
    if "@" in text or "$" in text:
        text = SIGNS_AS_DECORATION.sub(" ", text)
    return MARK_INSIDE_WORD.sub("i", text) if "!" in text else text


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Lowercase the texts, replace homoglyphs, and leave a single space around each word.

    Accented letters are preserved. Leftover combining accents and invisible characters are removed.
    """
    padded = [f" {_deobfuscate(text)} \n" for text in texts]
    code_points = translate_characters("".join(padded), _normalize_character, np.uint32)
    code_points[lengths_to_bounds([len(text) for text in padded])[1:] - 1] = NEWLINE
    if not code_points.all():
        code_points = code_points[code_points != INVISIBLE]
    is_space = code_points == SPACE
    is_space[1:] &= is_space[:-1]
    is_space[:1] = False
    return code_points[~is_space].tobytes().decode("utf-32-le").split("\n")[:-1]


@dataclass(frozen=True)
class Lexicon:
    """Term weights, harmless exception phrases, and the bias (the log-odds with no hits)."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, PRIOR_WEIGHT)
    )
    exceptions: Sequence[str] = HARMLESS_PHRASES
    bias: float = PRIOR_BIAS

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Lexicon":
        """Load the lexicon that `save` wrote to `path`."""
        weights, exceptions, bias = load_model(spark, path)[0]
        return cls(weights, tuple(exceptions), bias)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lexicon to a new file."""
        save_model(spark, path, [dict(self.weights), list(self.exceptions), self.bias])


class _Matcher:
    """Matches a lexicon's terms and exceptions in one automaton. Term ids follow lexicon order."""

    EXCEPTION = -1

    def __init__(self, lexicon: Lexicon):
        self.weights = np.array(list(lexicon.weights.values()))
        self.bias = lexicon.bias
        self.automaton = ahocorasick.Automaton()
        entries = [*lexicon.weights, *lexicon.exceptions]
        for index, (entry, normalized) in enumerate(
            zip(entries, normalize_texts(entries))
        ):
            if normalized.strip():
                key = normalized.rstrip() if entry.endswith("*") else normalized
                term = index if index < len(self.weights) else self.EXCEPTION
                self.automaton.add_word(key, (term, len(key), len(key.rstrip())))
        self.automaton.make_automaton()

    def _terms_in(self, normalized: str) -> Iterator[int]:
        matches = self.automaton.iter(normalized) if len(self.automaton) else ()
        last_start = exception_end = -1
        for start, neg_length, term in sorted(
            (end + 1 - n, -m, t) for end, (t, n, m) in matches
        ):
            if term == self.EXCEPTION:
                exception_end = max(exception_end, start - neg_length)
            elif start > last_start and start - neg_length > exception_end:
                last_start = start
                yield term

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each hit's row index and term id, and each text's length normalization factor."""
        normalized = normalize_texts(decode_texts(texts))
        hits = [
            (row, term)
            for row, text in enumerate(normalized)
            for term in self._terms_in(text)
        ]
        rows, terms = np.array(hits, np.int64).reshape(-1, 2).T
        word_counts = np.array([text.count(" ") - 1 for text in normalized])
        return rows, terms, HALVING_WORDS / (HALVING_WORDS + word_counts)

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity probability and hit count."""
        rows, terms, length_norm = self.hits(texts)
        log_odds = self.bias + length_norm * np.bincount(
            rows, self.weights[terms], len(texts)
        )
        return _sigmoid(log_odds), np.bincount(rows, minlength=len(texts))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems that are significantly overrepresented in toxic examples."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, COUNT_BATCH_BYTES):
            words = Words.of(
                pa.array(
                    normalize_texts(decode_texts(batch["text"])), pa.large_string()
                )
            )
            vocab, word_ids = words.coded()
            row, word_id = np.divmod(
                sorted_distinct((words.rows << 32) + word_ids), 1 << 32
            )
            is_toxic = batch["label"].to_numpy()[row] == 1
            toxic, clean = (
                np.bincount(word_id[mask], None, len(vocab))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"word": vocab.cast(pa.string()), "toxic": toxic, "clean": clean}
            )

    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts = examples.mapInArrow(
        count_doc_frequencies, "word string, toxic bigint, clean bigint"
    )
    words = materialize(
        counts.groupBy("word").agg(*sums), written, toxic=sums[0], clean=sums[1]
    )
    if not (words.totals["toxic"] and words.totals["clean"]):
        return []
    odds = words.totals["toxic"] / words.totals["clean"]
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    base_rate = odds / (1 + odds)
    log_likelihood_ratio = toxic * ln(toxic_rate / base_rate) + zeroifnull(
        clean * ln((1 - toxic_rate) / (1 - base_rate))
    )
    stems = [
        expr(f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)")
        for n in STEM_LENGTHS
    ]
    top_terms = (
        words.frame.withColumn("term", explode(F.array("word", *stems)))
        .where("term IS NOT NULL")
        .groupBy("term")
        .agg(*sums)
        .where(
            (toxic >= MIN_LIFT * odds * clean)
            & (log_likelihood_ratio >= math.log(words.rows))
        )
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _fit_weights(prior: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit logistic regression on the hits, with non-negative weights shrunk towards `prior`."""
    matcher = _Matcher(prior)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            row, term, length_norm = matcher.hits(batch["text"])
            pair_keys, counts = np.unique((row << 32) + term, return_counts=True)
            row, term = np.divmod(pair_keys, 1 << 32)
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(
                np.int32
            )
            features = [
                pa.ListArray.from_arrays(bounds, array)
                for array in (term, counts * length_norm[row])
            ]
            names = ["doc_id", "label", "terms", "amounts"]
            yield pa.record_batch(
                [batch["doc_id"], batch["label"], *features], names=names
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("doc_id")
        labels = table["label"].to_numpy()
        terms = table["terms"].combine_chunks()
        row = terms.value_parent_indices().to_numpy()
        term = terms.flatten().to_numpy()
        term_freq = table["amounts"].combine_chunks().flatten().to_numpy()
        prior_params = np.append(matcher.weights, prior.bias)
        params = prior_params.copy()
        grad_sq_sum = np.full(len(prior_params), 1e-9)
        for _ in range(FITTING_STEPS):
            log_odds = params[-1] + np.bincount(
                row, term_freq * params[term], len(labels)
            )
            error = _sigmoid(log_odds) - labels
            grad = np.append(
                np.bincount(term, term_freq * error[row], len(prior_params) - 1),
                error.sum(),
            )
            grad += (params - prior_params) / PRIOR_WEIGHT**2
            grad_sq_sum += grad**2
            params -= grad / np.sqrt(grad_sq_sum)
            params[:-1] = params[:-1].clip(min=0)
        yield pa.record_batch({"values": [params]})

    schema = "doc_id bigint, label int, terms array<bigint>, amounts array<double>"
    hits = examples.mapInArrow(extract_features, schema).repartition(1)
    *weights, bias = hits.mapInArrow(fit, "values array<double>").first()[0]
    return replace(prior, weights=dict(zip(prior.weights, weights)), bias=bias)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    prior: Lexicon = Lexicon(),
    max_examples: int = 32_768,
    max_terms: int = 10_000,
) -> Lexicon:
    """Extend `prior` with terms and weights learned from `labels` (doc_id, label; 1 is toxic).

    Trains on at most `max_examples` labelled documents and adds the `max_terms` most discriminative
    terms. Returns `prior` unchanged unless the sample contains both classes.
    """
    examples = labelled_sample(docs, labels, max_examples)
    if examples.totals["positives"] in (0, examples.rows):
        return prior
    added = dict.fromkeys(
        _select_discriminative_terms(deduplicate_examples(examples), max_terms),
        PRIOR_WEIGHT,
    )
    return _fit_weights(
        replace(prior, weights={**added, **prior.weights}), examples.frame
    )


def toxicity_scores(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return (doc_id, score, n_hits), where `score` is the probability that the text is toxic."""
    return map_texts(docs, _Matcher(lexicon).scores, "score double, n_hits bigint")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = 0.7
) -> DataFrame:
    """Return the rows of `docs` with a toxicity score below `threshold`."""
    matcher = _Matcher(lexicon)
    return filter_by_text(docs, lambda texts: matcher.scores(texts)[0] < threshold)
