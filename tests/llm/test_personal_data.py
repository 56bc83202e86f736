"""Test PII patterns against reference regexes, and the tagger against brute force and unseen text.

All addresses and numbers are synthetic; the card numbers are standard test numbers.
"""

import hashlib
import itertools
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.llm.personal_data import SPANS, PersonalDataFinder
from basketweave.llm.personal_patterns import pattern_spans
from basketweave.llm.tagger import CORE, Tagger, viterbi_decode, find_candidate_ranges
from tests.compare import collect_sorted_rows
from tests.llm.corpora import make_dataframe, make_edge_case_documents, generate_text

PII_SAMPLES = (
    "jo.81@mail7.example.com",
    "192.0.2.155",
    "4111111111111111",
    "+1 (202) 555-0143",
)


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        weighted = (n * (1 + i % 2) for i, n in enumerate(reversed(digits)))
        return sum(n // 10 + n % 10 for n in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 16 <= len(extract_digits(s)) <= 19
            and is_luhn_valid(extract_digits(s)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 8 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*PII_SAMPLES, *"@.-_+ (a07é😀\n", "256", "b.c", "4111 "]),
        max_size=12,
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    assert pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_patterns_handle_long_character_runs():
    assert pattern_spans("a" * 500_000 + "@ " + "1" * 500_000 + ".2.3.4") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = Tagger.untrained(kinds=2, hidden=3, embedded=2).parameters
    tagger = Tagger(
        *(rng.normal(0, 0.5, parameter.shape) for parameter in initial_params)
    )
    symbols = rng.integers(0, 4, (6, 2))
    tags = rng.integers(0, 5, (6, 2))
    loss, gradients = tagger.gradients(symbols, tags)
    for parameter, gradient in zip(tagger.parameters, gradients):
        direction = rng.normal(size=parameter.shape)
        parameter += 1e-7 * direction
        slope = (tagger.gradients(symbols, tags)[0] - loss) / 1e-7
        parameter -= 1e-7 * direction
        assert slope == pytest.approx((gradient * direction).sum(), rel=1e-3)


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_on_candidate_ranges_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores, transitions = rng.normal(0, 3, (7, 3)), rng.normal(0, 1, (3, 3))
    scores[:, 0] += 4
    transitions -= transitions[0, 0]

    def score_path(path):
        return scores[range(7), path].sum() + transitions[(0, *path), (*path, 0)].sum()

    path = [0] * 7
    for start, end in find_candidate_ranges(
        scores[:, 1:].max(axis=1) - scores[:, 0], transitions
    ):
        path[start:end] = viterbi_decode(scores[start:end], transitions)
    assert tuple(path) == max(itertools.product(range(3), repeat=7), key=score_path)


@pytest.fixture(scope="module")
def finder(spark):
    rng = Random(2)
    rows = [
        (n, f"{generate_text(rng, 20)} {PII_SAMPLES[n % 4]} {generate_text(rng, 40)}.")
        for n in range(400)
    ]
    return PersonalDataFinder.from_patterns(make_dataframe(spark, rows))


def test_tagger_detects_nonstandard_formats_at_window_boundaries(finder):
    variants = [
        ("phone", "(202) 555-0143"),
        ("phone", "202-555-0143"),
        ("email", "ann.lee [at] example [dot] org"),
        ("ip", "198[.]51[.]100[.]7"),
        ("card", "4111.1111.1111.1111"),
    ]
    rng, texts, expected = Random(3), [], []
    for (kind, value), start in itertools.product(
        variants, range(CORE - 40, CORE + 8, 3)
    ):
        texts.append(
            f"{generate_text(rng, 200)[: start - 1]} {value} {generate_text(rng, 30)}"
        )
        expected.append([(kind, start, start + len(value))])
    regex_spans, all_spans = finder.spans_in(texts)
    assert not any(regex_spans)
    assert sum(
        actual == spans for actual, spans in zip(all_spans, expected)
    ) >= 0.9 * len(texts)


def test_tagger_alone_detects_standard_formats_in_unseen_text(finder):
    rng = Random(4)
    texts = [
        f"{generate_text(rng, 150)} {PII_SAMPLES[n % 4]} {generate_text(rng, 90)}"
        for n in range(100)
    ]
    actual = {
        (row, finder.kinds[kind], *bounds)
        for row, kind, *bounds in finder.tagger.spans(texts, 3)
    }
    expected = {
        (row, *span) for row, text in enumerate(texts) for span in reference_spans(text)
    }
    assert len(actual & expected) >= 0.95 * len(actual | expected)


def test_clean_and_edge_case_documents_have_no_spans(spark, finder):
    non_pii_text = "2024-05-17 at 10:30, version 2.10.3 cost 1,250.00; not 999.1.2.3 4111111111111112"
    checksums = " ".join(hashlib.sha1(bytes([i])).hexdigest() for i in range(200))
    rows = [*make_edge_case_documents(), (200, non_pii_text), (201, checksums)]
    actual = collect_sorted_rows(finder.find(make_dataframe(spark, rows)))
    assert [row[1:] for row in actual] == [([], [])] * len(rows)


def test_redaction_replaces_only_pii_spans(spark, finder):
    rows = [
        (1, f"😀 mail {PII_SAMPLES[0]} or call {PII_SAMPLES[3]} now"),
        (2, None),
        (3, "a@192.0.2.1"),
    ]
    assert collect_sorted_rows(finder.redact(make_dataframe(spark, rows))) == [
        (1, "😀 mail <EMAIL> or call <PHONE> now"),
        (2, ""),
        (3, "<EMAIL>"),
    ]


def test_finder_falls_back_to_patterns_without_valid_labels(spark):
    rows = [
        ("abc", None),
        (None, []),
        ("abc", [None, ("other", 0, 1), ("ip", 2, 2), ("ip", None, 1)]),
    ]
    untrained_finder = PersonalDataFinder.fit(
        spark.createDataFrame(rows, f"text string, spans {SPANS}")
    )
    assert untrained_finder.spans_in(["192.0.2.1 or 202-555-0143"])[1] == [
        [("ip", 0, 9)]
    ]
