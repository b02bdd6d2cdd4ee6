"""Held-out accuracy tests for the quality and toxicity classifiers. Insults and spam are synthetic."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedsieve.llm import queries, text_cnn, training
from feedsieve.llm.compression_quality import score_quality
from feedsieve.llm.toxicity import tune_language_thresholds, score_toxicity
from feedsieve.session import create_literal_df
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_prose
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

SMALL_NETWORK_SETTINGS = text_cnn.NetworkSettings(hash_buckets=1 << 14)


def create_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, label int")


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "recalls"),
    [
        (queries.compression_quality, "quality", 5, 0, (0.7, 0.95)),
        (queries.toxicity_scores, "toxic", 4, 2, (0.95, 0.6)),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, sample_rows, query, label, folds, fold, recalls
):
    result_df = query(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes[:4]] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows = result_df.collect()
    assert len(rows) == len(sample_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    true_labels = {row["doc_id"]: row[label] for row in read_rows(sample_dir, "labels")}
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    for cls, min_recall in enumerate(recalls):
        assert (
            confusion[cls, cls] / (confusion[cls, 0] + confusion[cls, 1]) >= min_recall
        )


@pytest.mark.parametrize(
    ("classify", "spoil", "spoilt_label"),
    [
        (score_quality, lambda text: text.upper().replace(" ", " BUY NOW!!! "), 0),
        (score_toxicity, lambda text: f"{text} you utter blockhead", 1),
    ],
    ids=["quality", "toxicity"],
)
def test_edge_case_scores_depend_only_on_full_text(
    spark, classify, spoil, spoilt_label
):
    train_rows = [
        (n, spoil(generate_prose(n)) if n % 3 == 0 else generate_prose(n))
        for n in range(150)
    ]
    labels = [(n, spoilt_label if n % 3 == 0 else 1 - spoilt_label) for n in range(150)]
    labels += [labels[0], (1, None), (None, 1), (2, 7), (5555, 1)]
    unseen_rows = [
        (500, generate_prose(500, 40_000)),
        (501, spoil(generate_prose(500, 40_000))),
        (502, generate_prose(907)),
    ]
    rows = [
        (*row, "en" if row[0] != 502 else None)
        for row in train_rows + unseen_rows + EDGE_CASE_ROWS
    ]
    result = classify(
        documents(spark, rows, ", lang string"), create_labels_df(spark, labels)
    ).collect()

    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    assert all(0 <= row.score <= 1 for row in result)
    scores = {row.doc_id: row.score for row in result}
    assert [round(scores[500]), round(scores[501])] == [1 - spoilt_label, spoilt_label]
    assert scores[900] == scores[901] and scores[2**63 - 1] == scores[-(2**63)]
    assert [row.score for row in result if row.doc_id == 907].count(scores[502]) >= 2


@pytest.mark.parametrize("classify", [score_quality, score_toxicity])
def test_handles_empty_inputs_and_single_class(spark, classify):
    docs_df = documents(
        spark, [(1, generate_prose(1), "en"), (2, None, None)], ", lang string"
    )
    assert classify(docs_df.limit(0), create_labels_df(spark, [(1, 1)])).isEmpty()
    assert_same_rows(
        classify(docs_df, create_labels_df(spark, [])).select("score"), [(0.5,), (0.5,)]
    )
    assert (
        classify(docs_df, create_labels_df(spark, [(1, 0), (2, 0)]))
        .filter("score > 0.3")
        .isEmpty()
    )


def test_sample_respects_bounds_without_truncating_texts(spark):
    rows = [(n, generate_prose(n, 5000 if n == 4 else 20)) for n in range(100)]
    docs_df = documents(spark, rows + rows)
    labels_df = training.clean_labels(
        create_labels_df(spark, [(n, int(n < 10)) for n in range(100)])
    )
    bounds = training.SampleBounds(documents=12, text_bytes=5000)
    sample = training.sample_texts(docs_df, labels_df, bounds)
    assert [len(texts) for texts in sample] == [12, 9]
    assert {text.decode() for text in sample[1]} == {
        text for n, text in rows[:10] if n != 4
    }
    assert sample == training.sample_texts(docs_df.coalesce(1), labels_df, bounds)


def test_calibration_recovers_true_probabilities(spark):
    df = spark.range(40_000).select(
        F.col("id").alias("doc_id"), (F.rand(1) - 0.5).alias("x")
    )
    df = df.withColumn("truth", 1 / (1 + F.exp(1 - 8 * F.col("x"))))
    labels_df = df.select(
        "doc_id", (F.rand(100) < F.col("truth")).cast("int").alias("label")
    )
    score = training.calibrated_score(df, training.clean_labels(labels_df), F.col("x"))
    assert df.agg(F.max(F.abs(score - F.col("truth")))).first()[0] < 0.02


def test_tunes_threshold_per_language(spark):
    scores = {"en": (0.1, 0.9), "de": (0.555, 0.8), "fr": (0.02, 0.125)}
    rows = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 5
    labelled_df = create_literal_df(
        spark, [*rows, ("es", 0.9, 1)], "lang string, score double, label int"
    )
    assert_same_rows(
        tune_language_thresholds(labelled_df, 0.3),
        [("en", 0.3), ("de", 0.56), ("fr", 0.12)],
    )


def test_wide_filters_learn_word_order():
    def make_texts(phrase: str, seeds: range) -> list[bytes]:
        return [
            f"{generate_prose(seed % 5, 3)} {phrase} {generate_prose(seed % 7, 3)}".encode()
            for seed in seeds
        ]

    settings = text_cnn.NetworkSettings(hash_buckets=1 << 14, epochs=25)
    network = text_cnn.train(
        make_texts("lost get", range(99)), make_texts("get lost", range(99)), settings
    )
    assert max(network.log_odds(make_texts("lost get", range(30)))) < 0
    assert min(network.log_odds(make_texts("get lost", range(30)))) > 0


@pytest.mark.parametrize("insult", ["blockhead", "töröpöl"])
def test_generalizes_to_unseen_word_forms_by_stem(insult):
    def make_texts(word: str, seeds: range) -> list[bytes]:
        return [
            f"{generate_prose(seed)} {word}{'e' * (seed % 9)}n{seed}".encode()
            for seed in seeds
        ]

    network = text_cnn.train(
        make_texts("friend", range(200)),
        make_texts(insult, range(200, 230)),
        SMALL_NETWORK_SETTINGS,
    )
    assert min(network.log_odds(make_texts(insult, range(300, 320)))) > 0
    assert max(network.log_odds(make_texts(insult[:4] + "z", range(300, 320)))) < 0


def test_word_encoding_is_independent_of_batch():
    texts = [b"", b"Abcdef, abcdeg!", b" \t", b"abcde \xff\xfe", b"ABCDEF"]
    batch = text_cnn.encode_words(texts, 1 << 20, 1)
    for text, encoded in zip(texts, batch, strict=True):
        assert np.array_equal(encoded, text_cnn.encode_words([text], 1 << 20, 1)[0])
    (word, stem), (other_word, other_stem) = batch[1]
    assert (
        word != other_word
        and stem == other_stem
        and batch[4].tolist() == [[word, stem]]
    )


def test_gradients_match_finite_differences():
    text = generate_prose(1, 12).encode()
    rng = np.random.default_rng(1)
    untrained = text_cnn.train([], [], SMALL_NETWORK_SETTINGS)
    network = text_cnn.Network(
        *[0.3 * rng.standard_normal(param.shape) for param in untrained]
    )
    [words] = text_cnn.encode_words(
        [text], SMALL_NETWORK_SETTINGS.hash_buckets, max(SMALL_NETWORK_SETTINGS.widths)
    )
    bucket_ids, (sparse_grad, *dense_grads) = network.gradients(words, label=1)
    embedding_grad = np.zeros_like(network.embeddings)
    np.add.at(embedding_grad, bucket_ids, sparse_grad)
    for weights, gradient in zip(network, [embedding_grad, *dense_grads], strict=True):
        step = 1e-7 * rng.standard_normal(weights.shape)
        loss_before = np.logaddexp(0, -network.log_odds([text])[0])
        weights += step
        loss_after = np.logaddexp(0, -network.log_odds([text])[0])
        assert loss_after - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
