"""Impute track popularity so that the popularity index can include tracks with invalid values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    signum,
    when,
)

from playtally.functions.buckets import hash_bucket
from playtally.functions.parsing import to_number
from playtally.operators.plays import audience_per_track
from playtally.scratch import materialize

_LOWEST, _HIGHEST = 0.0, 100.0
_MIDPOINT = (_LOWEST + _HIGHEST) / 2
_RIDGE_PENALTY = 0.1


def impute_track_popularity(
    tracks: DataFrame, plays: DataFrame, num_folds: int = 10
) -> DataFrame:
    """Return the known and estimated popularity of each track in the raw catalogue.

    Estimates come from a ridge regression on play, listener and listing counts. Predictions are
    out-of-fold, so a track's own value never leaks into its estimate, and the error on known
    tracks is the error to expect on unknown ones.
    """
    dataset = materialize(_build_features(tracks, plays, num_folds), "popularity-cases")
    features = [
        lit(1.0),
        signum("plays"),
        log1p("plays"),
        log1p("listeners"),
        log1p("listeners") ** 2,
        log("listings"),
    ]
    weights = lit(_out_of_fold_weights(dataset, features, num_folds))[col("fold")]
    estimate = _MIDPOINT + sum(
        weights[index] * feature for index, feature in enumerate(features)
    )
    clipped_estimate = least(greatest(estimate, lit(_LOWEST)), lit(_HIGHEST))
    return dataset.select(
        "track_id",
        "known_popularity",
        "plays",
        clipped_estimate.alias("estimated_popularity"),
    )


def _build_features(tracks: DataFrame, plays: DataFrame, num_folds: int) -> DataFrame:
    popularity = to_number(col("popularity"))
    valid_popularity = when(popularity.between(_LOWEST, _HIGHEST), popularity)
    return (
        tracks.filter(col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.max(valid_popularity).alias("known_popularity"),
            count("*").alias("listings"),
        )
        .join(audience_per_track(plays), "track_id", "left")
        .fillna({"plays": 0, "listeners": 0})
        .withColumn("fold", hash_bucket("track_id", num_folds))
    )


def _out_of_fold_weights(
    dataset: DataFrame, features: list[Column], num_folds: int
) -> list[list[float]]:
    """Return the regression weights for each fold, fitted on all other folds.

    The normal equations of all folds, a few dozen numbers each, are aggregated in a single pass.
    Fitting each fold separately would scan the tracks once per fold.
    """
    num_features = len(features)
    terms = array(*features, col("known_popularity") - _MIDPOINT)
    outer_product = expr("flatten(transform(terms, a -> transform(terms, b -> a * b)))")
    product_sums = (
        dataset.filter(col("known_popularity").isNotNull())
        .select("fold", terms.alias("terms"))
        .select("fold", posexplode(outer_product).alias("cell", "product"))
        .groupBy("fold", "cell")
        .sum("product")
    )
    moments = np.zeros((num_folds, num_features + 1, num_features + 1))
    for fold, flat_index, total in product_sums.collect():
        moments[fold].flat[flat_index] = total

    weights = []
    for fold in range(num_folds):
        train_moments = np.delete(moments, fold, axis=0).sum(axis=0)
        gram = train_moments[:num_features, :num_features]
        rhs = train_moments[:num_features, num_features]
        weights.append(
            np.linalg.solve(gram + _RIDGE_PENALTY * np.eye(num_features), rhs).tolist()
        )
    return weights
