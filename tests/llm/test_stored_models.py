"""Test saving and loading models, and applying them to tables with arbitrary extra columns."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from basketweave.llm.personal_data import PersonalDataFinder
from basketweave.llm.quality import FeatureHasher, QualityModel
from basketweave.llm.tagger import Tagger
from basketweave.llm.toxicity import Lexicon
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import make_dataframe, make_edge_case_documents


def test_lexicon_round_trips_and_rejects_overwrite(spark, tmp_path):
    lexicon = Lexicon({"grübel*": 0.1, "a b": 7.0}, ("a b c",), -1 / 3)
    path = str(tmp_path / "x")
    lexicon.save(spark, path)
    with pytest.raises(FileExistsError):
        Lexicon().save(spark, path)
    assert Lexicon.load(spark, path) == lexicon


def test_saved_quality_model_keeps_high_scoring_rows(spark, tmp_path):
    model = QualityModel(
        FeatureHasher(3, 8), np.random.default_rng(0).standard_normal(257, np.float32)
    )
    model.save(spark, path := str(tmp_path / "quality"))
    loaded = QualityModel.load(spark, path)
    docs_df = make_dataframe(spark, make_edge_case_documents())
    scores = collect_sorted_rows(model.score(docs_df))
    assert_rows_equal(loaded.score(docs_df), scores)
    expected = [(doc_id, "own") for doc_id, score in scores if score >= 0.7]
    assert 0 < len(expected) < len(scores)
    assert_rows_equal(
        loaded.keep_good(docs_df.withColumn("score", lit("own"))).drop("text"), expected
    )


def test_saved_finder_redacts_text_and_preserves_other_columns(spark, tmp_path):
    finder = PersonalDataFinder(Tagger.untrained(4, seed=3), caution=4.5)
    finder.save(spark, path := str(tmp_path / "finder"))
    loaded = PersonalDataFinder.load(spark, path)
    assert (loaded.kinds, loaded.caution) == (finder.kinds, 4.5)
    assert all(map(np.array_equal, loaded.tagger.parameters, finder.tagger.parameters))
    # Synthetic email address.
    docs_df = make_dataframe(
        spark, [(1, "é a@b.example!"), (1, "é a@b.example!"), (2, None), (None, "")]
    )
    redacted_df = loaded.redact(docs_df.select(lit(5).alias("spans"), "text", "doc_id"))
    assert redacted_df.columns == ["spans", "text", "doc_id"]
    assert_rows_equal(
        redacted_df, [*[(5, "é <EMAIL>!", 1)] * 2, (5, "", 2), (5, "", None)]
    )
