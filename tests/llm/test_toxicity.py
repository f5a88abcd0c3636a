"""Tests for the toxicity classifier on held-out rows. All texts and slurs are synthetic."""

import random

import pytest
from pyspark.sql.functions import avg, col, lit

from ledgerflow.llm.toxicity import train_toxicity
from ledgerflow.llm.toxicity_features import FEATURE_NAMES, Lexicon, NormalisedText
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_dicts,
    words,
)
from tests.support import create_df, rows

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_sample_text(seed, is_toxic):
    rng = random.Random(seed)
    neutral_words = words(80, seed)
    slurs = [
        f"zorgl{rng.choice('aeiou')}{rng.choice('xyz')}" for _ in range(3 * is_toxic)
    ]
    return " ".join(rng.sample(neutral_words + slurs, len(neutral_words + slurs)))


def extract_features(text):
    return dict(
        zip(FEATURE_NAMES, Lexicon({}).features(NormalisedText(text)), strict=True)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [generate_sample_text(n, n % 5 == 0) for n in range(400)] + EDGE_CASE_TEXTS,
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
        (400, 0),
        (401, 0),
        (9999, 1),
    ]
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(n % 5 == 0)) for n in range(400)] + edge_case_labels,
    )
    return train_toxicity(
        docs.withColumn("toxic", lit("clashes")),
        labels_df.withColumn("text", lit(0)),
        trees=5,
    )


def test_learned_lexicon_detects_held_out_toxic_texts(spark, model):
    texts = [generate_sample_text(1000 + n, n % 2) for n in range(200)] + [
        f"{generate_text(60, seed=0)} zorglumph Z0RGLAX zorgliiiix"
    ]
    predicted = [
        row["predicted"]
        for row in collect_dicts(model.score(documents(spark, texts)), "doc_id")
    ]
    assert predicted == [n % 2 for n in range(200)] + [1]


def test_scores_are_calibrated_to_noisy_labels(spark):
    rng = random.Random(0)
    texts = [f"{generate_text(20, n)} {'YOU IDIOT!!!' * (n % 2)}" for n in range(3000)]
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(rng.random() < (0.1, 0.6)[n % 2])) for n in range(2400)],
    )
    docs = documents(spark, texts)
    held_out_df = train_toxicity(docs, labels_df, trees=3).score(
        docs.filter("doc_id >= 2400")
    )
    mean_scores = rows(held_out_df.groupBy(col("doc_id") % 2).agg(avg("score")))
    assert [mean for _, mean in mean_scores] == pytest.approx([0.1, 0.6], abs=0.07)


def test_features_capture_second_person_shouting_and_obfuscation():
    abusive_features = extract_features("YOU «1d10t», stuuupid!!")
    baseline_features = extract_features(f"you {generate_text(19, seed=0)} idiot")
    assert (
        abusive_features["insult_density"],
        baseline_features["insult_density"],
    ) == (2 / 3, 1 / 21)
    assert (
        abusive_features["second_person_proximity"],
        baseline_features["second_person_proximity"],
    ) == (1, 1 / 20)
    for name in FEATURE_NAMES[FEATURE_NAMES.index("terms_near_second_person") :]:
        assert abusive_features[name] > baseline_features[name] == 0
    assert set(extract_features("").values()) == {0}


def test_scores_edge_case_rows_and_preserves_colliding_columns(spark, model):
    long_text = generate_text(100_000, seed=0)
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            long_text,
            f"{long_text} {'zorglax zorglez zorgloy ' * 1300}",
        ],
    )
    colliding_df = docs.withColumns(
        {name: lit("own") for name in ("features", "probability", "row", "score")}
    )
    scored_rows = collect_dicts(model.score(colliding_df), "doc_id")
    assert [row["predicted"] for row in scored_rows] == [0] * 11 + [1]
    assert all(
        0 <= row["score"] <= 1 and row["features"] == "own" for row in scored_rows
    )
    assert rows(model.drop_toxic(colliding_df)) == rows(
        colliding_df.filter("doc_id < 11")
    )
    assert rows(model.score(docs.limit(0))) == []


@pytest.mark.parametrize(
    "labels, score",
    [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1), ([(0, 1), (1, 0)], 0.5)],
)
def test_score_falls_back_to_label_mean_with_too_few_examples(spark, labels, score):
    docs = documents(spark, ["one", "two", None])
    scored_df = train_toxicity(
        docs, create_df(spark, LABEL_SCHEMA, labels), trees=2
    ).score(docs)
    assert rows(scored_df, "score") == [(score,)] * 3
