"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression model whose inputs are the text features and the probabilities of all
preceding categories. Training uses out-of-fold probabilities, with the row held out of both feature selection and
fitting, so later models weight them according to how reliable they are on unseen text.

Spark draws a bounded sample of the labelled rows, counts its features and selects the most informative ones. Only
the sample's counts for those features are collected. Scoring is a single pass over the full texts, with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.llm.batches import as_bytes, map_batches, map_column
from platbook.llm.logistic import Features, fit_logistic
from platbook.llm.stems import count_stems
from platbook.llm.words import compute_shingle_sets
from platbook.session import run_concurrently
from platbook.storage.scratch import materialize, scratch_scope

THRESHOLD = 0.5

_ALL_FOLDS = -1
_TYPICAL_BYTES = 2_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_rows`` caps the labelled sample and ``max_features`` the features per model."""

    max_rows: int = 20_000
    max_features: int = 512
    folds: int = 3
    l1: float = 0.3
    l2: float = 0.05


@dataclass(frozen=True)
class ClassifierChain:
    """A trained chain, with one vector of ``weights`` per category over the feature hashes in ``known``."""

    categories: tuple[str, ...]
    known: np.ndarray
    weights: tuple[np.ndarray, ...]

    def probabilities(self, text_col: Column | str) -> Column:
        """Return a struct column with the probability of each category. Null text is scored as an empty string."""

        def predict(texts: pa.Array) -> pa.StructArray:
            _, rows, columns, counts = count_stems(texts, self.known)
            features = _build_features(
                rows,
                columns,
                counts,
                len(self.known),
                [len(text) for text in as_bytes(texts)],
            )
            for weights in self.weights:
                features = features.beside(features.probabilities(weights))
            return pa.StructArray.from_arrays(
                list(features.dense.T[-len(self.weights) :]), self.categories
            )

        fields = ", ".join(f"`{category}`: double" for category in self.categories)
        return map_column(predict, text_col, f"struct<{fields}>")


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, plus ``p_<category>`` and ``is_<category>`` (probability >= ``threshold``) per category.

    Duplicate rows and rows with null IDs are scored as usual. Long texts are not truncated.
    """
    scored = docs.select("doc_id", chain.probabilities("text").alias("p"))
    probabilities = [F.col("p")[name].alias(f"p_{name}") for name in chain.categories]
    predictions = [
        (F.col("p")[name] >= threshold).alias(f"is_{name}") for name in chain.categories
    ]
    return scored.select("doc_id", *probabilities, *predictions)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Train a chain over ``categories``, in order. ``labels`` has a ``doc_id`` and a 0/1 column per category.

    A null label excludes the row from training for that category only, and conflicting labels resolve to 1. Labels
    with a null ID or no matching document are ignored. A category with no positive examples is never predicted.
    """
    with scratch_scope(docs.sparkSession):
        sample = materialize(_sample_training_data(docs, labels, categories, config))
        selected = _select_features(sample, len(categories), config)
        vocab = np.unique(selected["feature"])
        features, targets, folds = _collect_matrix(sample, vocab, len(categories))

    def fit_model(category: int, held_out: int) -> np.ndarray:
        target = targets[:, category]
        train_mask = (folds != held_out) & (target >= 0)
        model_mask = (selected["category"] == category) & (
            selected["held_out"] == held_out
        )
        feature_indices = np.searchsorted(vocab, selected["feature"][model_mask])
        weights = fit_logistic(
            features, target, train_mask, feature_indices, config.l1, config.l2
        )
        if not target[train_mask].any():
            weights[features.width] = -np.inf
        return weights

    models = []
    for category in range(len(categories)):
        models.append(fit_model(category, _ALL_FOLDS))
        if category < len(categories) - 1:
            fold_probabilities = [
                features.probabilities(fit_model(category, fold))
                for fold in range(config.folds)
            ]
            features = features.beside(np.choose(folds, fold_probabilities))
    return ClassifierChain(tuple(categories), vocab, tuple(models))


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    """Sample up to ``max_rows`` texts with their ``fold`` and ``targets`` (0, 1, or -1 if unlabelled).

    Near-duplicates with identical labels are deduplicated, so a large cluster can neither dominate training nor
    leak labels across folds.
    """

    def compute_minhashes(texts: pa.Array) -> list[int]:
        return [
            int(shingles[0] >> 1) if len(shingles) else 0
            for shingles in compute_shingle_sets(as_bytes(texts), 5)
        ]

    targets = F.array(
        *(
            F.coalesce(F.max((F.col(name).cast("int") > 0).cast("int")), F.lit(-1))
            for name in categories
        )
    )
    sampled_labels = (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(targets.alias("targets"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "targets")
        .agg(F.max("text").alias("text"))
        .withColumn("cluster", map_column(compute_minhashes, "text", "bigint"))
        .groupBy("cluster", "targets")
        .agg(F.min_by("text", "doc_id").alias("text"), F.min("doc_id").alias("doc_id"))
        .select(
            "doc_id",
            "text",
            "targets",
            F.pmod(F.hash("cluster"), F.lit(config.folds)).alias("fold"),
        )
    )


def _select_features(
    sample: DataFrame, n_categories: int, config: TrainingConfig
) -> dict[str, np.ndarray]:
    """Select the top positive features per ``category``, best first, on all folds and with each fold ``held_out``."""
    folds = range(config.folds)
    strata = [
        (category, fold, target)
        for category in range(n_categories)
        for fold in folds
        for target in (0, 1)
    ]
    count_cols = {stratum: "n_{}_{}_{}".format(*stratum) for stratum in strata}

    def count_documents(batch: pa.RecordBatch) -> list[np.ndarray]:
        hashes, rows, columns, _ = count_stems(batch["text"])
        targets = batch["targets"].flatten().to_numpy().reshape(-1, n_categories)
        row_folds = batch["fold"].to_numpy()
        masks = (
            (targets[:, category] == target) & (row_folds == fold)
            for category, fold, target in strata
        )
        return [
            hashes,
            *(
                np.bincount(columns[mask[rows]], minlength=len(hashes))
                for mask in masks
            ),
        ]

    sizes = (
        sample.select("fold", F.posexplode("targets"))
        .groupBy("pos", "fold", "col")
        .count()
        .collect()
    )
    sizes = {tuple(row[:3]): row["count"] for row in sizes}

    def score_sql(category: int, held_out: int) -> str:
        """Build the ``stack`` arguments that score a feature's excess frequency in positive rows, in standard errors."""
        by_class = [
            [(category, fold, target) for fold in folds if fold != held_out]
            for target in (0, 1)
        ]
        neg_freq, pos_freq = (
            f"({' + '.join(count_cols[stratum] for stratum in group)})"
            for group in by_class
        )
        negatives, positives = (
            sum(sizes.get(stratum, 0) for stratum in group) for group in by_class
        )
        std_error = f"sqrt(({pos_freq} + {neg_freq} + 1D) * ({negatives + positives} - {pos_freq} - {neg_freq} + 1D))"
        score = f"({pos_freq} * {negatives} - {neg_freq} * {positives}) / {std_error}"
        return f"{category}, {held_out}, if({pos_freq} > 1, {score}, 0D)"

    models = [(category, _ALL_FOLDS) for category in range(n_categories)]
    models += [
        (category, fold) for category in range(n_categories - 1) for fold in folds
    ]
    scores = f"stack({len(models)}, {', '.join(score_sql(*model) for model in models)}) AS (category, held_out, score)"
    schema = ", ".join(
        ["feature long", *(f"{name} int" for name in count_cols.values())]
    )
    counts = map_batches(sample, count_documents, schema).groupBy("feature")
    totals = counts.agg(*(F.sum(name).alias(name) for name in count_cols.values()))
    scored = materialize(totals.selectExpr("feature", scores).filter("score > 0"))

    def collect_top_features(model: tuple[int, int]) -> pa.Table:
        model_scores = scored.filter("category = {} AND held_out = {}".format(*model))
        return (
            model_scores.orderBy(F.desc("score"), "feature")
            .limit(config.max_features)
            .toArrow()
        )

    selected = pa.concat_tables(
        run_concurrently(sample.sparkSession, collect_top_features, models)
    )
    return {
        name: selected[name].to_numpy() for name in ("category", "held_out", "feature")
    }


def _collect_matrix(
    sample: DataFrame, vocab: np.ndarray, n_categories: int
) -> tuple[Features, np.ndarray, np.ndarray]:
    def count_features(batch: pa.RecordBatch) -> tuple:
        _, rows, columns, counts = count_stems(batch["text"], vocab)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        lists = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (columns, counts)
        )
        return (
            batch["doc_id"],
            batch["fold"],
            batch["targets"],
            [len(text) for text in as_bytes(batch["text"])],
            *lists,
        )

    schema = "doc_id long, fold int, targets array<int>, n_bytes long, columns array<int>, counts array<int>"
    table = map_batches(sample, count_features, schema).toArrow().sort_by("doc_id")
    targets, columns, counts = (
        table[name].combine_chunks() for name in ("targets", "columns", "counts")
    )
    rows = np.repeat(np.arange(len(table)), columns.value_lengths().to_numpy())
    entries = rows, columns.flatten().to_numpy(), counts.flatten().to_numpy()
    features = _build_features(*entries, len(vocab), table["n_bytes"].to_numpy())
    return (
        features,
        targets.flatten().to_numpy().reshape(-1, n_categories),
        table["fold"].to_numpy(),
    )


def _build_features(
    rows: np.ndarray,
    columns: np.ndarray,
    counts: np.ndarray,
    width: int,
    n_bytes: Sequence,
) -> Features:
    """Build log-scaled counts, an intercept, and a length feature that offsets chance matches in long texts."""
    log_len = np.log1p(np.asarray(n_bytes, float) / _TYPICAL_BYTES)
    return Features(
        rows,
        columns,
        np.log2(1.0 + counts),
        width,
        np.column_stack([np.ones(len(log_len)), log_len]),
    )
