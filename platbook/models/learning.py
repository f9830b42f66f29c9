"""Shared machine learning utilities: feature engineering, train/test splitting and reproducible training."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.values import parse_positive_number, valid_number
from platbook.operators.frames import filter_not_null
from platbook.operators.ordered import number_rows
from platbook.operators.skew import splittable_join
from platbook.records import ADDRESS
from platbook.storage.scratch import materialize

SEED = 1
FOLDS = 5

# Lower than any real feature value, so trees can split missing values into their own branch.
MISSING_SENTINEL = -1e6

_ROWS_PER_TASK = 200_000
_MIN_TASKS = 8
_CLASS_GROUPS = 64


def building_features() -> dict[str, Column]:
    """Return building size and construction features. Years and land use are excluded to avoid target leakage."""
    count_columns = [
        "total_rooms",
        "total_bedrooms",
        "total_calculated_bath_count",
        "no_of_stories",
    ]
    return {
        "ln_area": F.ln(parse_positive_number("building_area_sq_ft")),
        **{f"valid_{name}": valid_number(name) for name in count_columns},
        "quality": F.ascii("building_quality_stnd_code"),
        "fireplace": F.col("fireplace_flag") == "Y",
    }


def parcel_features() -> dict[str, Column]:
    """Return the size, tax and address type features of an assessed parcel."""
    return {
        "ln_lot": F.ln(parse_positive_number("lot_size_acres")),
        "ln_tax": F.ln(parse_positive_number("tax_amount")),
        "declared_buildings": valid_number("no_of_buildings"),
        "has_unit": F.col(ADDRESS).rlike(r"(?i)#|\b(APT|UNIT|STE)\b"),
    }


def split_name(label: str, key: str, test_suffixes: str) -> Column:
    """Return ``missing`` for a null label, ``test`` if the key ends in one of ``test_suffixes``, else ``train``."""
    is_test = F.right(key, F.lit(1)).isin(*test_suffixes)
    return F.when(F.isnull(label), "missing").when(is_test, "test").otherwise("train")


def with_out_of_fold_means(
    df: DataFrame, fold_key: str, encodings: Mapping[str, tuple[Sequence[str], str]]
) -> DataFrame:
    """Add out-of-fold target encodings. ``encodings`` maps each new column to (group keys, SQL expression to average).

    Rows are hashed into folds by ``fold_key``. To prevent target leakage, a row with a non-null value gets the
    mean of the other folds only. Sums use decimals, so they do not depend on row order.
    """
    source = materialize(
        df.withColumn("_fold", F.pmod(F.xxhash64(fold_key), F.lit(FOLDS)))
    )
    result = source
    for name, (group_keys, expression) in encodings.items():
        decimal_expr = f"CAST({expression} AS decimal(14, 6))"
        mean_exprs = [
            f"double(avg({decimal_expr}) FILTER (WHERE _fold <> {fold}))"
            for fold in range(FOLDS + 1)
        ]
        group_means = source.groupBy(*group_keys).agg(
            F.expr(f"array({', '.join(mean_exprs)}) AS {name}")
        )
        out_of_fold_mean = F.expr(f"{name}[nvl2({expression}, _fold, {FOLDS})]")
        result = splittable_join(result, group_means, group_keys, "left").withColumn(
            name, out_of_fold_mean
        )
    return result.drop("_fold")


def fit_and_predict(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: Column,
    estimator: Estimator,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit on rows with a non-null ``label`` and return a ``prediction`` for every row (null if none is labelled).

    MLlib generates random numbers per partition. Partitioning and sort order therefore depend only on the unique
    ``key`` and the training row count, so a rerun produces the same model on any cluster.
    """
    vector = array_to_vector(
        F.array(
            *(
                F.expr(f"coalesce(double({name}), {MISSING_SENTINEL}D)")
                for name in features
            )
        )
    )
    examples = materialize(
        df.select(
            key, *keep, vector.alias("features"), label.cast("double").alias("label")
        )
    )
    train_df = examples.filter("label IS NOT NULL").select(key, "features", "label")
    num_rows = train_df.count()
    if num_rows == 0:
        return examples.selectExpr(key, *keep, "double(NULL) AS prediction")
    model = estimator.fit(
        train_df.repartition(
            _MIN_TASKS + num_rows // _ROWS_PER_TASK, key
        ).sortWithinPartitions(key)
    )
    return model.transform(examples).select(key, *keep, "prediction")


def classify(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: Column,
    forest: RandomForestClassifier,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit and predict like :func:`fit_and_predict`, for a categorical ``label`` of any cardinality.

    MLlib stores a count per class in every node, so the trees are trained on class buckets, assigned round-robin
    by frequency. Each leaf is then labelled with the most frequent original class of its training rows, and each
    tree's vote is weighted by that class's share of the leaf. This allows even rare classes to be predicted.
    """
    df = materialize(df.withColumn("class", label))
    class_counts = (
        filter_not_null(df, "class")
        .groupBy("class")
        .agg(F.count("*").alias("size"), F.lit(True).alias("seen"))
    )
    if class_counts.isEmpty():
        return df.select(key, *keep, F.col("class").alias("prediction"))
    class_ranks = number_rows(
        materialize(class_counts), ["seen"], [-F.col("size"), "class"], "rank"
    )
    ranked = splittable_join(df, class_ranks.select("class", "rank"), ["class"], "left")

    leaf_estimator = forest.copy().setPredictionCol("group").setLeafCol("prediction")
    leaf_indices = fit_and_predict(
        ranked,
        key,
        features,
        (F.col("rank") - 1) % _CLASS_GROUPS,
        leaf_estimator,
        [*keep, "class"],
    )
    leaf_indices = materialize(
        leaf_indices.withColumn("prediction", vector_to_array("prediction"))
    )
    leaves = leaf_indices.select(
        key, *keep, "class", F.posexplode("prediction").alias("tree", "leaf")
    )
    # Small enough to broadcast: one row per leaf of the forest.
    leaf_labels = F.broadcast(
        filter_not_null(leaves, "class")
        .groupBy("tree", "leaf", "class")
        .count()
        .groupBy("tree", "leaf")
        .agg(
            F.expr("min(struct(-count, class)).class AS name"),
            F.expr("1000 * max(count) DIV sum(count) AS share"),
        )
    )
    votes = (
        leaves.join(leaf_labels, ["tree", "leaf"])
        .groupBy(key, *keep, "name")
        .agg(F.sum("share").alias("votes"))
    )
    return votes.groupBy(key, *keep).agg(
        F.expr("min(struct(-votes, name)).name AS prediction")
    )
