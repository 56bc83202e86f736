"""Test text normalization, term matching and lexicon learning. All insults are synthetic."""

from random import Random

import pytest

from basketweave.llm.toxicity import (
    Lexicon,
    drop_toxic,
    normalize_texts,
    learn_lexicon,
    toxicity_scores,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def score_texts(spark, texts, lexicon=Lexicon()):
    return collect_sorted_rows(
        toxicity_scores(make_dataframe(spark, list(enumerate(texts))), lexicon)
    )


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "іdіоt",
        "ΙDΙΟΤ",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "id\u0336iot",
        "id!ot",
        "@idiot$$$",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert normalize_texts([f"You, {disguise}!\n", ""]) == [" you idiot ", " "]


def test_terms_match_whole_words_or_stems_outside_exceptions(spark):
    expected_hits = {
        "scum scum, SCUM": 3,
        "viscum and scumble": 0,
        "idiots, l0sers, $cum": 3,
        "pond scum in the trash can": 0,
        "pond scum, you scum": 1,
        "trash\ncans and trash": 1,
        "just shut   up": 1,
    }
    assert [row[2] for row in score_texts(spark, expected_hits)] == list(
        expected_hits.values()
    )


def test_hit_counts_match_linear_scan(spark):
    lexicon = Lexicon(
        {"ka*": 1.0, "kami": 2.0, "ta ri": 4.0, "": 9.0}, ["on kami"], bias=0
    )
    texts = [generate_text(Random(seed), 400) for seed in range(30)]
    for text, (_, _, n_hits) in zip(texts, score_texts(spark, texts, lexicon)):
        bigrams = list(zip(["", *text.split()], text.split()))
        stem_hits = sum(word.startswith("ka") for _, word in bigrams) - bigrams.count(
            ("on", "kami")
        )
        assert n_hits == stem_hits + bigrams.count(("ta", "ri"))


def test_same_hits_score_lower_in_longer_text(spark):
    texts = [
        "stupid idiot",
        "word " * 500 + "stupid idiot",
        "word " * 200_000 + "stupid idiot",
        None,
    ]
    short, longer, longest, empty = (row[1] for row in score_texts(spark, texts))
    assert short > 0.7 > longer > longest > empty > 0


def test_lexicon_learns_new_terms_and_is_robust_to_near_duplicates(spark):
    rng = Random(0)
    insults = [f"grub{suffix}" for suffix in "abcdefghjk"] + ["fnord"]

    def make_text(is_toxic):
        words = generate_text(rng, rng.randint(40, 300)).split()
        return " ".join(
            words + rng.choices(insults, k=is_toxic * (2 + len(words) // 50))
        )

    rows = [(k, make_text(k % 8 == 0)) for k in range(1000)]
    near_duplicates = [
        (-8 * k, f"{rows[0][1]} {generate_text(rng, 1)}") for k in range(1, 200)
    ]
    docs_df = make_dataframe(spark, rows + near_duplicates)
    labels_df = spark.createDataFrame(
        [(k, int(k % 8 == 0)) for k, _ in rows[:600] + near_duplicates], LABEL_SCHEMA
    )
    held_out_df = spark.createDataFrame(rows[600:], docs_df.schema)
    lexicon = learn_lexicon(docs_df, labels_df)
    assert {term[:4] for term in lexicon.weights.keys() - Lexicon().weights} == {
        "grub",
        "fnor",
    }
    filtered_df = drop_toxic(held_out_df, lexicon)
    assert (
        len(
            set(collect_sorted_rows(filtered_df))
            ^ {row for row in rows[600:] if row[0] % 8}
        )
        <= 4
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_single_class_labels_leave_lexicon_unchanged(spark):
    docs_df = make_dataframe(spark, make_edge_case_documents())
    assert (
        learn_lexicon(docs_df, spark.createDataFrame([(1, 0), (2, 0)], LABEL_SCHEMA))
        == Lexicon()
    )
    assert (
        drop_toxic(docs_df).count()
        == drop_toxic(docs_df, Lexicon({}, ())).count()
        == docs_df.count()
    )
