"""Tests for model output correctness, performance against baselines, and data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, mode, pmod, when

from playtally.flows.transitions import track_transitions
from playtally.models import (
    churn,
    forecast,
    genres,
    jobs,
    popularity,
    recommendations,
    segments,
)
from playtally.models.holdout import days_before, last_listen_date
from playtally.sources.tables import read_catalogue, read_plays, read_table
from tests.support import (
    assert_same_rows,
    time_at,
    make_catalogue,
    query_rows,
    play_log,
    sorted_rows,
    sample_dir,
)


def reassign_recent_listeners(plays, days):
    """Return ``plays`` with user IDs reassigned in the last ``days`` days of the log."""
    is_recent = days_before(last_listen_date(plays)) < days
    new_user_id = pmod("seq", lit(5))
    return plays.withColumn(
        "user_id", when(is_recent, new_user_id).otherwise(col("user_id"))
    )


class TestForecast:
    def test_actuals_and_baseline(self, spark, data_dir):
        query = """SELECT listen_time::DATE, hour(listen_time), count(DISTINCT user_id)
            FROM plays GROUP BY 1, 2"""
        listener_counts = Counter(
            {(d.toordinal(), h): n for d, h, n in query_rows(query, data_dir)}
        )
        result = sorted_rows(jobs.forecast_hourly_listeners(spark, data_dir))
        assert len(result) == (168 if listener_counts else 0)
        for day, hour, actual, baseline, predicted in result:
            last_day = max(listener_counts)[0]
            assert last_day - 7 < day.toordinal() <= last_day
            assert actual == listener_counts[day.toordinal(), hour]
            baseline_counts = [
                listener_counts[last_day - lag, hour] for lag in range(7, 35)
            ]
            assert baseline == pytest.approx(np.mean(baseline_counts))
            assert 0 <= predicted < float("inf")

    def test_outperforms_baseline(self, spark):
        result = jobs.forecast_hourly_listeners(spark, sample_dir("sf0.1")).toPandas()
        errors = (
            result[["forecast", "baseline"]]
            .sub(result.unique_listeners, axis=0)
            .abs()
            .sum()
        )
        assert errors.forecast < 0.8 * errors.baseline

    def test_no_leakage_from_holdout_week(self, spark):
        plays = read_plays(spark, sample_dir("sf0.001"))
        forecasts = (
            forecast.forecast_hourly_listeners(df).drop("unique_listeners")
            for df in (plays, reassign_recent_listeners(plays, 7))
        )
        assert_same_rows(*forecasts)

    def test_uses_old_history_but_ignores_near_epoch_timestamps(self, spark):
        old_rows = [(user, "a", time_at(weeks=-20)) for user in range(6)]
        plays = play_log(
            spark, [*old_rows, (1, "a", time_at(weeks=-2878)), (1, "a", time_at())]
        )
        result = forecast.forecast_hourly_listeners(plays).where("forecast > 0")
        assert sorted_rows(result.select("hour", "forecast")) == [(0, pytest.approx(6))]


class TestChurn:
    def test_listeners_and_churn_labels(self, spark, data_dir):
        expected = query_rows(
            """SELECT user_id, count(*) FILTER (age BETWEEN 14 AND 41) AS n, min(age) >= 14
            FROM (SELECT *, max(listen_time::DATE) OVER () - listen_time::DATE AS age FROM plays)
            GROUP BY 1 HAVING n > 0""",
            data_dir,
        )
        result = sorted_rows(jobs.listener_churn_scores(spark, data_dir))
        assert [row[:3] for row in result] == expected
        assert all(0 <= row[3] <= 1 for row in result)

    def test_roc_auc_meets_threshold(self, spark):
        scores = jobs.listener_churn_scores(spark, sample_dir("sf0.01")).toPandas()
        n_churned = scores.churned.sum()
        n_retained = (~scores.churned).sum()
        u_statistic = (
            scores.churn_score.rank()[scores.churned].sum()
            - n_churned * (n_churned + 1) / 2
        )
        assert u_statistic / (n_churned * n_retained) >= 0.68

    def test_no_leakage_from_holdout_period(self, spark):
        input_dir = sample_dir("sf0.001")
        plays = read_plays(spark, input_dir)
        users = read_table(spark, input_dir, "users")
        scores = (
            churn.listener_churn_scores(df, users).drop("churned")
            for df in (plays, reassign_recent_listeners(plays, 14))
        )
        assert_same_rows(*scores)


class TestSegments:
    @staticmethod
    def mixes(data_dir):
        query = "SELECT user_id, track_genre, count(*) FROM plays JOIN genres USING (track_id)"
        rows = query_rows(f"{query} GROUP BY ALL", data_dir)
        counts = pd.DataFrame(rows, columns=["user", "genre", "n"])
        return counts.pivot(index="user", columns="genre", values="n").fillna(0)

    def test_distances_are_to_nearest_centroid(self, spark, data_dir):
        counts = self.mixes(data_dir)
        result = (
            jobs.listener_taste_segments(spark, data_dir)
            .toPandas()
            .sort_values("user_id")
        )
        assert list(result.user_id) == list(counts.index)
        assert list(result.genre_plays) == list(counts.sum(axis=1))
        assert result.segment.between(0, 7).all()
        if len(result):
            shares = counts.div(counts.sum(axis=1), axis=0)
            centroids = shares.groupby(result.segment.to_numpy()).mean()
            assigned_dists = np.linalg.norm(
                shares.to_numpy() - centroids.loc[result.segment].to_numpy(), axis=1
            )
            assert np.allclose(result.distance, assigned_dists, rtol=0, atol=1e-6)
            all_dists = np.linalg.norm(
                shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
            )
            assert np.mean(assigned_dists <= all_dists.min(axis=1) + 1e-9) >= 0.9

    def test_segments_explain_variance_in_genre_shares(self, spark):
        counts = self.mixes(sample_dir("sf0.01"))
        shares = counts.div(counts.sum(axis=1), axis=0)
        result = jobs.listener_taste_segments(spark, sample_dir("sf0.01")).toPandas()
        assert (result.distance**2).sum() <= 0.8 * (
            (shares - shares.mean()) ** 2
        ).to_numpy().sum()

    def test_separates_rare_genres_at_high_cardinality(self, spark):
        tracks = make_catalogue(
            spark, [(str(n), f"genre {n}", "Ann", 1, "1") for n in range(570)]
        )
        common_genre_plays = spark.range(1_200 * 563).selectExpr(
            "id AS seq", "id DIV 563 AS user_id", "string(id % 563) AS track_id"
        )
        rare_genre_plays = spark.range(14).selectExpr(
            "-id - 1", "-id - 1", "string(563 + id % 7)"
        )
        result = segments.listener_taste_segments(
            common_genre_plays.union(rare_genre_plays), tracks
        )
        assert result.agg(F.max("distance")).first()[0] < 1e-6


class TestPopularity:
    def test_known_popularity_and_play_counts(self, spark, data_dir):
        expected = query_rows(
            r"""SELECT track_id,
                max(try_cast(popularity AS DOUBLE)) FILTER (
                    regexp_full_match(popularity, ' *[0-9eE.+-]+ *')
                    AND try_cast(popularity AS DOUBLE) BETWEEN 0 AND 100
                ),
                (SELECT count(*) FROM plays WHERE plays.track_id = tracks.track_id)
            FROM tracks WHERE track_id IS NOT NULL GROUP BY 1""",
            data_dir,
        )
        result = jobs.impute_track_popularity(spark, data_dir)
        assert sorted_rows(result.drop("estimated_popularity")) == expected
        assert all(0 <= row[3] <= 100 for row in sorted_rows(result))

    def test_outperforms_mean_baseline(self, spark):
        labelled = (
            jobs.impute_track_popularity(spark, sample_dir("sf0.01"))
            .toPandas()
            .dropna()
        )
        rmse = np.sqrt(
            ((labelled.estimated_popularity - labelled.known_popularity) ** 2).mean()
        )
        assert rmse <= 0.85 * labelled.known_popularity.std()

    def test_no_target_leakage(self, spark):
        input_dir = sample_dir("sf0.001")
        tracks = read_table(spark, input_dir, "tracks")
        plays = read_plays(spark, input_dir)
        is_top_track = col("track_id") == plays.agg(mode("track_id")).first()[0]
        perturbed = tracks.withColumn(
            "popularity", when(is_top_track, "0").otherwise(col("popularity"))
        )
        estimates = (
            popularity.impute_track_popularity(df, plays)
            .where(is_top_track)
            .drop("known_popularity")
            for df in (tracks, perturbed)
        )
        assert_same_rows(*estimates)


class TestGenres:
    def test_predictions_are_labels_of_other_tracks(self, spark, data_dir):
        labels = defaultdict(set)
        for track, genre in query_rows(
            "SELECT track_id, track_genre FROM tracks", data_dir
        ):
            if track is not None:
                labels[track] |= {genre} - {None, ""}
        label_counts = Counter(
            genre for track_labels in labels.values() for genre in track_labels
        )
        result = sorted_rows(jobs.predict_missing_genres(spark, data_dir))
        assert [row[0] for row in result] == sorted(labels)
        for track, n_labels, predicted, correct in result:
            assert n_labels == len(labels[track])
            assert label_counts[predicted] > (predicted in labels[track])
            assert correct == (predicted in labels[track] if labels[track] else None)

    def test_accuracy_meets_threshold(self, spark):
        result = jobs.predict_missing_genres(spark, sample_dir("sf0.01"))
        assert result.agg(avg(col("correct").cast("int"))).first()[0] >= 0.75

    def test_no_target_leakage(self, spark):
        input_dir = sample_dir("sf0.001")
        tracks = read_table(spark, input_dir, "tracks")
        plays = read_plays(spark, input_dir)
        is_top_track = col("track_id") == plays.agg(mode("track_id")).first()[0]
        relabelled = when(is_top_track, "polka").otherwise(col("track_genre"))
        predictions = (
            genres.predict_missing_genres(df, plays)
            .where(is_top_track)
            .select("predicted_genre")
            for df in (tracks, tracks.withColumn("track_genre", relabelled))
        )
        assert_same_rows(*predictions)

    def test_low_share_genre_contributes_to_prediction(self, spark):
        artist_genres = ["folk", "folk", *(f"genre {n}" for n in range(10)), None]
        rows = [
            (f"a{n}", genre, "Ann", 1, "1") for n, genre in enumerate(artist_genres)
        ]
        rows += [(f"b{n}", "pop", "Bob", 1, "1") for n in range(30)]
        result = genres.predict_missing_genres(
            make_catalogue(spark, rows), play_log(spark, [])
        )
        assert result.where("n_labels = 0").first().predicted_genre == "folk"


class TestRecommendations:
    @staticmethod
    def history(data_dir):
        """Return each listener's tracks, split into the training period and the holdout week."""
        train = defaultdict(set)
        holdout = defaultdict(set)
        for user, track, is_holdout in query_rows(
            """SELECT user_id, track_id, max(listen_time::DATE) OVER () - listen_time::DATE < 7
            FROM plays SEMI JOIN catalogue USING (track_id)""",
            data_dir,
        ):
            (holdout if is_holdout else train)[user].add(track)
        return train, holdout

    def test_returns_top_ten_unplayed_tracks_by_descending_score(self, spark, data_dir):
        train, holdout = self.history(data_dir)
        candidates = set().union(*train.values())
        recs_by_user = defaultdict(list)
        for user, *rec in sorted_rows(jobs.track_recommendations(spark, data_dir)):
            recs_by_user[user].append(rec)
        assert set(recs_by_user) == {user for user in train if candidates - train[user]}
        for user, recs in recs_by_user.items():
            ranks, tracks, scores, hits = zip(*recs)
            assert ranks == tuple(range(1, min(10, len(candidates - train[user])) + 1))
            assert len(set(tracks) & (candidates - train[user])) == len(tracks)
            sort_keys = [(-score, track) for score, track in zip(scores, tracks)]
            assert sort_keys == sorted(sort_keys)
            assert hits == tuple(track in holdout[user] for track in tracks)

    def test_outperforms_popularity_baseline(self, spark):
        train, holdout = self.history(sample_dir("sf0.01"))
        listener_counts = Counter(
            track for tracks in train.values() for track in tracks
        )
        ranked_tracks = sorted(
            listener_counts, key=lambda track: (-listener_counts[track], track)
        )
        baseline_hits = sum(
            len(
                holdout[user].intersection(
                    [track for track in ranked_tracks if track not in played][:10]
                )
            )
            for user, played in train.items()
        )
        hits = (
            jobs.track_recommendations(spark, sample_dir("sf0.01")).where("hit").count()
        )
        assert hits > 1.2 * baseline_hits

    def test_matches_brute_force_scoring(self, spark):
        plays = read_plays(spark, sample_dir("sf0.001"))
        counts = pd.crosstab(
            *plays.select("user_id", "track_id").toPandas().T.to_numpy()
        )
        transitions = track_transitions(plays).toPandas()
        transitions = transitions.pivot(
            index="track_id", columns="next_track_id", values="listeners"
        )
        transitions = transitions.reindex(
            index=counts.columns, columns=counts.columns
        ).fillna(0)
        outgoing_totals = transitions.sum(axis=1)
        is_frequent = (transitions >= 2) & transitions.ge(
            0.02 * outgoing_totals, axis=0
        )
        transition_probs = transitions.where(is_frequent, 0).div(
            outgoing_totals + 5, axis=0
        )
        prior_counts = (counts > 0).sum() + transitions.mask(is_frequent, 0).sum()
        affinity = counts.div(counts.sum(axis=1) + 5, axis=0) @ transition_probs
        scores = affinity + 0.5 * np.outer(
            1 - affinity.sum(axis=1), prior_counts / prior_counts.sum()
        )

        result = recommendations.recommend(plays).toPandas().sort_values("rec_rank")
        for user, recs in result.groupby("user_id"):
            top_scores = scores.loc[user][counts.loc[user] == 0].nlargest(10)
            assert list(recs.score) == pytest.approx(list(top_scores))

    def test_no_leakage_from_holdout_week(self, spark):
        input_dir = sample_dir("sf0.001")
        plays = read_plays(spark, input_dir)
        tracks = read_catalogue(spark, input_dir)
        results = (
            recommendations.track_recommendations(df, tracks).drop("hit")
            for df in (plays, reassign_recent_listeners(plays, 7))
        )
        assert_same_rows(*results)

    def test_no_recommendations_for_listener_who_played_all_tracks(self, spark):
        plays = play_log(
            spark,
            [(1, "a", time_at()), (1, "b", time_at(minutes=1)), (2, "a", time_at())],
        )
        assert sorted_rows(
            recommendations.recommend(plays).select("user_id", "track_id")
        ) == [(2, "b")]
