"""Naive Bayes classifier that predicts a product's shelf from the words in its name.

The model is a (word, shelf) table applied through a join, so neither the vocabulary nor the set of
shelves has to fit on one machine.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log1p,
    struct,
)

from basketweave.functions.scores import descending_score_key
from basketweave.functions.text import name_words
from basketweave.operators.catalog import SHELF
from basketweave.operators.joins import skew_safe_join
from basketweave.runtime.staging import materialize

# Appended to every name so that names with only out-of-vocabulary words still get a prediction.
WILDCARD_WORD = ""


def predict_shelves(training: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Add the predicted class, subclass and confidence to rows with a distinct `product`.

    Per-shelf word frequencies are smoothed 50/50 with the overall frequencies, so a word adds
    log(1 + shelf frequency / overall frequency) to the shelves it occurs in and 0 to the rest.
    The confidence is the posterior probability of the predicted shelf. Returns no rows if
    `training` is empty.
    """
    shelves = materialize(
        training.groupBy(SHELF).agg(count("*").alias("size")), names=F.sum("size")
    )
    num_names = shelves.totals["names"] or 0
    word_total = F.sum("count").over(Window.partitionBy("word"))
    word_evidence = (
        training.select(*SHELF, explode(name_words(col("product"))).alias("word"))
        .groupBy("word", *SHELF)
        .count()
        .join(shelves.lookup, SHELF)
        .withColumn("evidence", log1p(expr("count / size") * num_names / word_total))
        .drop("count")
    )
    largest_shelf = shelves.frame.orderBy(desc("size"), *SHELF).limit(1)
    fallback = largest_shelf.withColumns(
        {"word": lit(WILDCARD_WORD), "evidence": lit(0.0)}
    )
    model = materialize(word_evidence.unionByName(fallback))

    words = explode(array_append(name_words(col("product")), WILDCARD_WORD))
    # The join fans each name out to many shelves, so use more partitions than the input size needs.
    num_partitions = unlabelled.sparkSession.sparkContext.defaultParallelism
    scores = (
        skew_safe_join(
            unlabelled.repartition(num_partitions, "product").withColumn("word", words),
            model,
            ["word"],
        )
        .groupBy(*unlabelled.columns, *SHELF, "size")
        .agg(expr("ln(size) + sum(evidence) AS score"))
        .withColumn("top", F.max("score").over(Window.partitionBy("product")))
    )
    # Shelves that share no word with the name still contribute their prior (the shelf size).
    normalizer = f"sum(exp(score - top)) + ({num_names} - sum(size)) * exp(-max(top))"
    return (
        scores.groupBy(unlabelled.columns)
        .agg(
            F.min(struct(descending_score_key("score"), *SHELF)).alias("best"),
            expr(f"1 / ({normalizer}) AS confidence"),
        )
        .select(*unlabelled.columns, "best.class", "best.subclass", "confidence")
    )
