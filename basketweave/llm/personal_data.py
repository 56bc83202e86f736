"""Detect personal data (PII) with regex patterns and a character-level BiLSTM-CRF.

The patterns match standard formats of email and IP addresses, card and phone numbers. The tagger is
trained on labelled spans (by default, the pattern matches), augmented with format variants. It then
scans every character of every text and adds what the patterns miss, such as a phone number without
its country code or `name [at] host [dot] org`.

Offsets are in code points and end-exclusive. A null or empty text has no spans. Rows are processed
independently, including those with duplicate or null ids, and detection needs no shuffle.
"""

import bisect
import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, xxhash64

from basketweave.llm.personal_patterns import (
    KINDS,
    Span,
    generate_hard_negative,
    is_plausible,
    pattern_spans,
    generate_variant,
)
from basketweave.llm.rows import (
    bounded_sample,
    select_id_and_text,
    text_or_empty,
    sample_by_hash,
)
from basketweave.llm.shared_files import load_model, save_model
from basketweave.llm.tagger import Tagger, encode_characters
from basketweave.llm.texts import decode_texts, map_texts, rewrite_texts, text_slices
from basketweave.runtime.staging import materialize, written

SPANS = "array<struct<kind: string, start: int, end: int>>"
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

EXAMPLE_LENGTH = 64
EXAMPLES_PER_STEP = 48
UNUSUAL_CHARACTER = re.compile(r"[^\w\s.,]|\d")
LATIN_OR_DIGIT = re.compile(r"[A-Za-z\d]")

# An example consists of the left context, span text, right context and span kind. Negative examples
# have an empty `spelling` and `kind`.
EXAMPLE_FIELDS = ("before", "spelling", "after", "kind")


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text, spans), using the pattern matches as labels."""

    def label_texts(texts: pa.Array) -> list[pa.Array]:
        return [texts, pa.array(map(pattern_spans, decode_texts(texts)), SPANS_TYPE)]

    return map_texts(docs, label_texts, f"text string, spans {SPANS}")


def _extract_examples(
    text: str, spans: list[dict]
) -> Iterator[tuple[str, str, str, str]]:
    """Yield each span with its unlabelled context, followed by one negative example."""
    spans = sorted((span["start"], span["end"], span["kind"]) for span in spans)
    bounds = [0, *(offset for span in spans for offset in span[:2]), len(text)]
    gaps = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    for (start, end, kind), before, after in zip(spans, gaps, gaps[1:]):
        span_text = text[start:end][:EXAMPLE_LENGTH]
        yield before[-EXAMPLE_LENGTH:], span_text, after[:EXAMPLE_LENGTH], kind
    longest_gap = max(gaps, key=len)
    split_at = xxhash.xxh64_intdigest(longest_gap) % (len(longest_gap) + 1)
    if match := UNUSUAL_CHARACTER.search(longest_gap, split_at):
        split_at = match.start()
    yield longest_gap[:split_at][-EXAMPLE_LENGTH:], "", longest_gap[split_at:][
        :EXAMPLE_LENGTH
    ], ""


def _sample_examples(
    labelled_df: DataFrame, kinds: Sequence[str], per_kind: int
) -> list[list[tuple]]:
    """Sample up to `per_kind` examples of each kind present, and up to `per_kind` negatives."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            labelled_texts = zip(decode_texts(rows["text"]), rows["spans"].to_pylist())
            examples = [
                ex
                for text, spans in labelled_texts
                for ex in _extract_examples(text, spans or [])
            ]
            yield pa.record_batch(list(zip(*examples)), names=EXAMPLE_FIELDS)

    valid_spans = F.filter(
        "spans", lambda s: s.kind.isin(*kinds) & (s.start >= 0) & (s.start < s.end)
    )
    schema = ", ".join(f"{name} string" for name in EXAMPLE_FIELDS)
    texts = labelled_df.select(
        text_or_empty().alias("text"), valid_spans.alias("spans")
    )
    counts = {
        f"kind_{k}": count_if(col("kind") == kind)
        for k, kind in enumerate([*kinds, ""])
    }
    examples = materialize(
        texts.mapInArrow(extract_batches, schema).distinct(), written, **counts
    )
    sample_key = xxhash64(*EXAMPLE_FIELDS)
    return [
        bounded_sample(
            examples.frame.where(col("kind") == kind), sample_key, num_rows, per_kind
        ).collect()
        for k, kind in enumerate([*kinds, ""])
        if (num_rows := examples.totals[f"kind_{k}"])
    ]


def _training_window(
    example: tuple, kinds: Sequence[str], rng: Random
) -> tuple[str, list[int]]:
    """Return a text window and its BIO tags, randomly augmented with a variant or hard negative."""
    before, span_text, after, kind = example
    if kind and rng.random() < 0.7:
        span_text = generate_variant(kind, span_text, rng)[:EXAMPLE_LENGTH]
        before += rng.choice(("", "", ":", "<"))
        after = rng.choice(("", ".", ",", ">")) + after
    elif not kind and rng.random() < 0.4:
        span_text = f" {generate_hard_negative(rng)}{rng.choice(' .,')} "
    start = rng.randint(0, EXAMPLE_LENGTH - len(span_text))
    text = (
        before.rjust(EXAMPLE_LENGTH + 1, "\n")[EXAMPLE_LENGTH + 1 - start :]
        + span_text
        + after
    )
    tags = [0] * EXAMPLE_LENGTH
    if kind and span_text:
        begin_tag = 2 * kinds.index(kind) + 1
        tags[start : start + len(span_text)] = [begin_tag] + [begin_tag + 1] * (
            len(span_text) - 1
        )
    return text.ljust(EXAMPLE_LENGTH, "\n")[:EXAMPLE_LENGTH], tags


def _non_overlapping_spans(
    spans: list[Span], other_spans: list[Span]
) -> Iterator[Span]:
    """Return the `spans` that do not overlap any of `other_spans`."""
    other_spans = sorted(other_spans, key=lambda span: span[1])
    starts = [start for _, start, _ in other_spans]
    max_ends = [0, *accumulate((end for _, _, end in other_spans), max)]
    return (
        span
        for span in spans
        if max_ends[bisect.bisect_left(starts, span[2])] <= span[1]
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


@dataclass(frozen=True)
class PersonalDataFinder:
    """A PII detector for `kinds`. Higher `caution` requires more tagger confidence to add a span."""

    tagger: Tagger
    kinds: Sequence[str] = KINDS
    caution: float = 3.0

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        kinds: Sequence[str] = KINDS,
        examples_per_kind: int = 4096,
        steps: int = 500,
        seed: int = 0,
    ) -> "PersonalDataFinder":
        """Train on (text, spans) rows, sampling up to `examples_per_kind` short excerpts per kind.

        Empty spans and spans of other kinds are ignored. If no spans remain, the tagger stays
        untrained and adds no detections.
        """
        pools = _sample_examples(labelled_df, kinds, examples_per_kind)
        tagger = Tagger.untrained(len(kinds), seed=seed)
        rng = Random(seed)

        def sample_batch() -> tuple[np.ndarray, np.ndarray]:
            batch_pools = rng.choices([*pools, pools[-1]], k=EXAMPLES_PER_STEP)
            texts, tags = zip(
                *(_training_window(rng.choice(p), kinds, rng) for p in batch_pools)
            )
            return (
                encode_characters("".join(texts)).reshape(len(texts), -1).T,
                np.array(tags).T,
            )

        tagger.train(sample_batch, steps if len(pools) > 1 else 0)
        return cls(tagger, tuple(kinds))

    @classmethod
    def from_patterns(
        cls, docs: DataFrame, sample_size: int = 50_000
    ) -> "PersonalDataFinder":
        """Train on the pattern matches in a hash-based sample of about `sample_size` documents."""
        fraction = sample_size / max(docs.count(), 1)
        return cls.fit(
            label_by_patterns(
                sample_by_hash(select_id_and_text(docs), xxhash64("text"), fraction)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PersonalDataFinder":
        """Load the finder that `save` wrote to `path`."""
        (kinds, caution), arrays = load_model(spark, path)
        return cls(Tagger(**arrays), tuple(kinds), caution)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the tagger's parameters to a new file. No training text is included."""
        save_model(spark, path, [list(self.kinds), self.caution], **asdict(self.tagger))

    def spans_in(
        self, texts: Sequence[str]
    ) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return the pattern spans per text, and the combined pattern and tagger spans per text.

        A tagger span is kept if it is plausible, splits no word and overlaps no pattern match.
        """
        regex_spans = [pattern_spans(text) for text in texts]
        tagger_spans = [[] for _ in texts]
        for row, kind, start, end in self.tagger.spans(texts, self.caution):
            text = texts[row]
            splits_word = LATIN_OR_DIGIT.search(
                text[max(start - 1, 0) : start] + text[end : end + 1]
            )
            if not splits_word and is_plausible(self.kinds[kind], text[start:end]):
                tagger_spans[row].append((self.kinds[kind], start, end))
        order = [*KINDS, *self.kinds]
        return regex_spans, [
            sorted(
                [*matched, *_non_overlapping_spans(tagged, matched)],
                key=lambda span: (order.index(span[0]), span[1]),
            )
            for matched, tagged in zip(regex_spans, tagger_spans)
        ]

    def find(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, pattern_spans, spans), with (kind, start, end) ordered by kind, start."""

        def detect_spans(texts: pa.Array) -> list[pa.Array]:
            return [
                pa.array(spans, SPANS_TYPE)
                for spans in self.spans_in(decode_texts(texts))
            ]

        return map_texts(docs, detect_spans, f"pattern_spans {SPANS}, spans {SPANS}")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span, or group of overlapping spans, in `docs` with a `<KIND>` placeholder.

        Null texts become empty strings. All other columns are unchanged.
        """
        return rewrite_texts(
            docs, lambda texts: map(_redact, texts, self.spans_in(texts)[1])
        )
