"""Tests for toxicity classification. The texts use made-up words in place of real insults and threats."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from platbook.llm import queries, toxicity
from platbook.llm.stems import count_stems
from platbook.llm.tables import fit_labelled_chain, read_table
from platbook.llm.toxicity import TrainingConfig, fit_chain, score_toxicity
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows, supplied_data_dir

LABELS_SCHEMA = "doc_id long, insult int, threat int, spam int"


def make_labelled_post(seed: int) -> tuple[str, int, int]:
    """Return (text, insult label, threat label). A threat requires both an insult and a warning."""
    rng = random.Random(seed)
    has_insult = rng.random() < 0.3
    has_warning = rng.random() < 0.5
    stems = ["Quorx"] * has_insult + ["wyxth"] * has_warning
    marker_words = [
        stem + generate_text(seed + offset, 1) for offset in (1, 2) for stem in stems
    ]
    return (
        " ".join([generate_text(seed, 40), *marker_words]),
        int(has_insult),
        int(has_insult and has_warning),
    )


def test_inflections_share_stem_features():
    vocabulary, rows, features, counts = count_stems(
        pa.array(["“ÉTÉS”", "étés, été", None, "xyz"])
    )
    uppercase, lowercase, _, unrelated = ({*features[rows == row]} for row in range(4))
    assert len(uppercase & lowercase) == 5 and not unrelated & (uppercase | lowercase)
    assert (
        count_stems(pa.array(["étés, été"]), vocabulary)[3].tolist()
        == counts[rows == 1].tolist()
    )


def test_classifier_chain_learns_dependent_categories_and_scores_edge_case_rows(spark):
    posts = [make_labelled_post(seed) for seed in range(900)]
    labels = [
        (doc_id, insult, threat, 0)
        for doc_id, (_, insult, threat) in enumerate(posts[:600])
    ]
    labels += [
        (None, 1, 1, 1),
        (77_777, 1, 1, 1),
        (5, None, None, None),
        (9001, 0, None, 0),
        (9007, 0, 0, 0),
    ]
    docs = documents(
        spark,
        [
            *((doc_id, text) for doc_id, (text, *_) in enumerate(posts)),
            *make_edge_case_rows(),
        ],
    )
    chain = fit_chain(
        docs,
        documents(spark, labels, LABELS_SCHEMA),
        ["insult", "threat", "spam"],
        TrainingConfig(max_rows=500),
    )

    scored = collect_sorted_rows(
        score_toxicity(docs, chain), "doc_id", "is_insult", "is_threat", "is_spam"
    )
    held_out_correct = [
        row[1:] == (*posts[row[0]][1:], False)
        for row in scored
        if row[0] in range(600, 900)
    ]
    assert (
        len(scored) == len(posts) + len(make_edge_case_rows())
        and np.mean(held_out_correct) > 0.97
    )
    assert {row[1:] for row in scored if row[0] not in range(900)} == {
        (False, False, False)
    }
    assert chain.weights[1][-1] > 0.5


def test_downstream_models_are_trained_on_out_of_fold_probabilities(spark, monkeypatch):
    captured_features = []
    original_fit = toxicity.fit_logistic
    monkeypatch.setattr(
        toxicity,
        "fit_logistic",
        lambda features, *args: captured_features.append(features)
        or original_fit(features, *args),
    )
    # A model can memorize random labels but cannot predict them out of fold.
    random_labels = [random.Random(-seed).randrange(2) for seed in range(1, 301)]
    docs = documents(
        spark, [(doc_id, generate_text(1_000 + doc_id, 60)) for doc_id in range(300)]
    )
    labels = documents(
        spark,
        [(doc_id, label, label, 0) for doc_id, label in enumerate(random_labels)],
        LABELS_SCHEMA,
    )
    chain = fit_chain(docs, labels, ["insult", "threat"])
    assert (
        np.corrcoef(
            captured_features[0].probabilities(chain.weights[0]), random_labels
        )[0, 1]
        > 0.9
    )
    assert (
        abs(np.corrcoef(captured_features[-1].dense[:, -1], random_labels)[0, 1]) < 0.25
    )


def test_precision_and_recall_are_high_on_held_out_documents(spark):
    data_dir = supplied_data_dir("sf0.1")
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.col("doc_id") % 5 == 0
    scored = score_toxicity(
        docs.filter(is_held_out),
        fit_labelled_chain(docs.filter(~is_held_out), data_dir),
    )
    predictions = collect_sorted_rows(
        scored.join(read_table(spark, data_dir, "labels"), "doc_id"),
        "is_toxic",
        "toxic",
    )
    true_positives = predictions.count((True, 1))
    assert (
        predictions.count((False, 1)) < 0.1 * true_positives
        and predictions.count((True, 0)) < 0.1 * true_positives
    )


def test_query_scores_every_document_deterministically(spark):
    data_dir = supplied_data_dir("sf0.001")
    scores = collect_sorted_rows(queries.document_toxicity(spark, data_dir))
    assert len(scores) == read_table(spark, data_dir, "documents").count()
    assert scores == collect_sorted_rows(queries.document_toxicity(spark, data_dir))
