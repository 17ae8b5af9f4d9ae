"""Rider segmentation: k-means clustering on the travel habits of regularly used cards."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, hour, rank

from fareflow.functions.clock import is_weekend
from fareflow.plans.taps import (
    CARD_COLUMN,
    TIME_COLUMN,
    is_feed,
    read_taps,
    filter_rider_taps,
)
from fareflow.schemas import BUS
from fareflow.scratch import materialize
from fareflow.session import run_concurrently

MIN_ENTRIES = 5
MORNING_ENDS, EVENING_STARTS = 9, 16
# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def travel_habits(taps: DataFrame) -> DataFrame:
    """Compute the weekend, morning, evening and bus shares of each regular card's entries."""
    conditions = {
        "weekend_share": is_weekend(col("tanggal")),
        "morning_share": hour(TIME_COLUMN) < MORNING_ENDS,
        "evening_share": hour(TIME_COLUMN) >= EVENING_STARTS,
        "bus_share": is_feed(BUS),
    }
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    entries_by_card = filter_rider_taps(taps).filter("gate_in_boo").groupBy(CARD_COLUMN)
    card_stats = entries_by_card.agg(count("*").alias("entries"), *shares)
    return card_stats.filter(col("entries") >= MIN_ENTRIES).drop("entries")


def assign_segments(habits: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add each card's ``segment``. Cards with identical features are fit as one weighted point."""
    habits, feature_cols = materialize(habits), habits.drop(CARD_COLUMN).columns
    points = materialize(habits.groupBy(*feature_cols).count())
    if points.count() <= num_segments:
        segment_id = rank().over(Window.orderBy(*feature_cols)) - 1
        point_segments = points.withColumn("segment", segment_id)
        return habits.join(point_segments, feature_cols).select(
            *habits.columns, "segment"
        )

    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=200, tol=5e-4
        )
        return k_means.setPredictionCol("segment").fit(assembler.transform(points))

    models = run_concurrently(habits.sparkSession, fit, SEEDS).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(habits)).drop("features")


def segment_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regularly used cards into five segments by when and how they travel."""
    return assign_segments(travel_habits(read_taps(spark, data_dir)))
