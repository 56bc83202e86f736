"""Test the quality classifier against a reference FTRL update and on held-out documents."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from basketweave.llm import quality
from basketweave.llm.labels import labelled_sample
from basketweave.llm.quality import FeatureHasher, Ftrl, QualityModel
from tests.compare import collect_sorted_rows
from tests.llm.corpora import make_dataframe, make_edge_case_documents, generate_text

LABEL_SCHEMA = "doc_id bigint, label int"


def corrupt_text(text: str, mode: int) -> str:
    """Generate low-quality text by uppercasing, repeating or pipe-delimiting the words."""
    transforms = (
        lambda word: word.upper() + "!!",
        lambda word: f"{word} " * 6,
        lambda word: f"{word} |",
    )
    return " ".join(map(transforms[mode % 3], text.split()))


def test_ftrl_updates_match_per_coordinate_reference():
    rng = np.random.default_rng(0)
    ftrl = Ftrl(alpha=0.7, beta=1, l1=0.3, l2=0.2, epochs=2)
    examples = [(rng.permutation(8)[:3], rng.random(3), k % 2) for k in range(30)]
    z, n = [0.0] * 8, [0.0] * 8
    for features, values, label in examples * 2:
        thresholded_z = [
            z_i - math.copysign(0.3, z_i) if abs(z_i) > 0.3 else 0 for z_i in z
        ]
        w = {i: -thresholded_z[i] / ((1 + n[i] ** 0.5) / 0.7 + 0.2) for i in features}
        p = 1 / (1 + math.exp(-sum(w[i] * x for i, x in zip(features, values))))
        for i, g in zip(features, (p - label) * values):
            z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / 0.7 * w[i]
            n[i] += g * g
    assert np.allclose(ftrl.learn(examples, 8), [z, n])


def test_score_is_independent_of_other_texts_in_batch():
    model = QualityModel(
        FeatureHasher(3, 10), np.random.default_rng(0).normal(0, 0.2, 1025)
    )
    texts = [text for _, text in make_edge_case_documents()]
    individual_scores = [
        model.probabilities(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.probabilities(pa.array(texts)).tolist() == pytest.approx(
        individual_scores
    )
    assert (
        len(
            set(
                model.probabilities(pa.array(["a b c", "a c b", "a b c " * 9999 + "d"]))
            )
        )
        == 3
    )


@pytest.mark.parametrize("examples_per_learner", [4096, 80])
def test_classifies_held_out_clean_and_corrupted_text(
    spark, monkeypatch, examples_per_learner
):
    monkeypatch.setattr(quality, "EXAMPLES_PER_LEARNER", examples_per_learner)
    rng = Random(0)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(500)]
    docs_df = make_dataframe(
        spark,
        [(k, text if k % 5 else corrupt_text(text, k)) for k, text in enumerate(texts)],
    )
    labels_df = spark.createDataFrame(
        [(k, int(k % 5 > 0)) for k in range(300)], LABEL_SCHEMA
    )
    scores = collect_sorted_rows(QualityModel.fit(docs_df, labels_df).score(docs_df))[
        300:
    ]
    assert sum((score >= 0.7) == (k % 5 > 0) for k, score in scores) >= 196


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_dataframe(spark, make_edge_case_documents())
    model = QualityModel.fit(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert {score for _, score in collect_sorted_rows(model.score(docs_df))} == {0.5}


def test_sample_excludes_invalid_or_conflicting_labels_and_respects_limit(spark):
    docs_df = make_dataframe(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (5, "e"), (None, "f")],
    )
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (5, 7), (None, 1)]
    labels_df = spark.createDataFrame(rows, LABEL_SCHEMA)
    assert collect_sorted_rows(labelled_sample(docs_df, labels_df, 10).frame) == [
        (1, 1, "a"),
        (4, 0, ""),
    ]
    assert labelled_sample(docs_df, labels_df, 1).rows == 1
