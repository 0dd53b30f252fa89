"""Cluster listeners into segments by genre distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.types import StructField, StructType

from playtally.catalogue.lookups import track_genres
from playtally.operators.joins import lookup_join
from playtally.operators.ranking import with_global_row_number
from playtally.scratch import materialize, temporary_dir
from playtally.sinks.files import write_parquet


def listener_taste_segments(
    plays: DataFrame, tracks: DataFrame, num_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Return each listener's k-means ``segment`` and ``distance`` from its centroid."""
    shares = materialize(_genre_shares(plays, tracks), "genre-shares")
    assignments = materialize(_assign_segments(shares, num_segments, seed), "segments")
    return _centroid_distances(shares.join(assignments, "user_id"), assignments)


def _genre_shares(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each listener's total ``genre_plays`` and the ``share`` of each genre they played."""
    return (
        lookup_join(
            plays.select("seq", "user_id", "track_id"), track_genres(tracks), "track_id"
        )
        .groupBy("user_id", "track_genre")
        .count()
        .withColumn("genre_plays", F.sum("count").over(Window.partitionBy("user_id")))
        .withColumn("share", col("count") / col("genre_plays"))
        .drop("count")
    )


def _assign_segments(shares: DataFrame, num_segments: int, seed: int) -> DataFrame:
    genres = with_global_row_number(
        shares.select("track_genre").distinct(), ["track_genre"], "number"
    )
    genre_index = materialize(
        genres.selectExpr("track_genre", "int(number - 1) AS axis"), "genre-axes"
    )
    entries = sort_array(collect_list(struct("axis", "share")))
    # No built-in function creates a sparse vector, so write its Parquet struct and read it back.
    sparse_vector = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(genre_index.count()).alias("size"),
        entries["axis"].alias("indices"),
        entries["share"].alias("values"),
    )
    spark = shares.sparkSession
    path = temporary_dir(shares.sparkSession, "genre-mixes")
    indexed_shares = lookup_join(shares, genre_index, "track_genre")
    feature_structs = indexed_shares.groupBy("user_id").agg(
        sparse_vector.alias("features")
    )
    if (
        len(write_parquet(feature_structs, path).select("features").distinct().take(2))
        < 2
    ):
        return shares.select("user_id", lit(0).alias("segment")).distinct()

    schema = StructType(
        [feature_structs.schema["user_id"], StructField("features", VectorUDT())]
    )
    feature_vectors = spark.read.schema(schema).parquet(path)
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
    )
    return kmeans.fit(feature_vectors).transform(feature_vectors).drop("features")


def _centroid_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute exact Euclidean distances, over all genres, to the final assignments' centroids."""
    mean = col("mean")
    centroids = materialize(
        shares.groupBy("segment", "track_genre")
        .agg(F.sum("share").alias("total"))
        .join(assignments.groupBy("segment").count(), "segment")
        .select("segment", "track_genre", (col("total") / col("count")).alias("mean"))
        .withColumn(
            "squared_length", F.sum(mean**2).over(Window.partitionBy("segment"))
        ),
        "segment-means",
    )
    # An unplayed genre contributes mean**2, which the centroid's squared norm already includes.
    correction = F.sum((col("share") - mean) ** 2 - mean**2)
    squared_distance = greatest(F.max("squared_length") + correction, lit(0.0))
    return (
        lookup_join(shares, centroids, ["segment", "track_genre"])
        .groupBy("user_id", "genre_plays", "segment")
        .agg(sqrt(squared_distance).alias("distance"))
    )
