"""Estimating ratings for titles that have none.

A regression learns from rated titles: their year, length, genres and how the
other titles of the same people are rated. A title's own rating never takes
part in its features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import HashingTF, Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import CREDIT_CATEGORIES
from reelrank.functions.text import comma_list, digits_int, missing_to_null
from reelrank.operators.filters import best_ratings, filter_credit_category, filter_title_type
from reelrank.session import materialize

LOWEST, HIGHEST = 1.0, 10.0
# Genres are hashed to this many columns; the catalogue names a few dozen.
GENRE_COLUMNS = 64
# How many average ratings a person's mean starts from, so that few titles say little.
PRIOR_TITLES = 5
NUMBERS = ("year", "runtime", "people_rating")


def actual_ratings(titles: DataFrame, typed_ratings: DataFrame, title_type: str = "movie") -> DataFrame:
    """Every title of ``title_type`` once, with its rating or null."""
    inside = typed_ratings.where(F.col("averageRating").between(LOWEST, HIGHEST))
    rated = best_ratings(inside).select("tconst", F.col("averageRating").alias("actual_rating"))
    movies = filter_title_type(titles, title_type).dropDuplicates(["tconst"])
    return movies.select("tconst", "startYear", "runtimeMinutes", "genres").join(rated, "tconst", "left")


def rating_features(movies: DataFrame, credits: DataFrame, categories: Sequence[str] = CREDIT_CATEGORIES) -> DataFrame:
    """``movies`` with ``year``, ``runtime``, ``genre_list`` and ``people_rating``.

    ``people_rating`` is the mean, over the title's people, of the known
    ratings (``known_rating``) of their other titles, drawn towards the overall
    mean. People's sums are taken first and the title's own rating is taken
    out again, so nobody's titles are gathered in one place.
    """
    mean = movies.select(F.coalesce(F.avg("known_rating"), F.lit((LOWEST + HIGHEST) / 2))).scalar()
    worked = filter_credit_category(credits, categories).where("nconst IS NOT NULL").select("tconst", "nconst").distinct()
    worked = materialize(movies.sparkSession, worked.join(movies.select("tconst", "known_rating"), "tconst"), "rated-credits")
    known = materialize(
        movies.sparkSession, worked.groupBy("nconst").agg(F.sum("known_rating").alias("total"), F.count("known_rating").alias("rated")), "people-ratings"
    )
    others = (F.coalesce("total", F.lit(0.0)) - F.coalesce("known_rating", F.lit(0.0)) + PRIOR_TITLES * mean) / (
        F.col("rated") - F.col("known_rating").isNotNull().cast("int") + PRIOR_TITLES
    )
    people = worked.join(known, "nconst").groupBy("tconst").agg(F.avg(others).alias("people_rating"))
    return movies.join(people, "tconst", "left").withColumns(
        {
            "year": digits_int("startYear").cast("double"),
            "runtime": F.least(digits_int("runtimeMinutes"), F.lit(600)).cast("double"),
            "people_rating": F.coalesce("people_rating", mean),
            "genre_list": F.coalesce(comma_list(missing_to_null("genres")), F.array().cast("array<string>")),
        }
    )


def fit_ratings(learning: DataFrame) -> PipelineModel:
    """Fit a ridge regression to ``actual_rating``; features without values are filled with their median."""
    known = [name for name, value in learning.agg(*[F.count(name).alias(name) for name in NUMBERS]).first().asDict().items() if value]
    filled = [f"{name}_filled" for name in known]
    steps = [
        Imputer(strategy="median", inputCols=known, outputCols=filled),
        HashingTF(numFeatures=GENRE_COLUMNS, binary=True, inputCol="genre_list", outputCol="genre_columns"),
        VectorAssembler(inputCols=[*filled, "genre_columns"], outputCol="features"),
        LinearRegression(labelCol="actual_rating", predictionCol="estimate", regParam=0.1, solver="normal"),
    ]
    return Pipeline(stages=steps).fit(learning)


def predict_missing_ratings(
    spark: SparkSession, titles: DataFrame, typed_ratings: DataFrame, credits: DataFrame, held_out: Column, model_path: str, title_type: str = "movie"
) -> tuple[DataFrame, dict[str, float]]:
    """Ratings for unrated and held-out titles, and the model's error on the latter.

    Rated titles where ``held_out`` is true take no part in learning, and
    neither do their ratings. The model is saved to ``model_path``. Returns
    ``tconst``, ``actual_rating`` and ``predicted_rating`` (from 1 to 10), and
    the mean squared errors ``model`` and ``mean`` (always answering the mean);
    they are absent without held-out titles. With fewer than two rated titles
    to learn from, every answer is their rating or the middle of the scale.
    """
    movies = actual_ratings(titles, typed_ratings, title_type)
    movies = movies.withColumn("known_rating", F.when(~held_out, F.col("actual_rating")))
    movies = materialize(spark, rating_features(materialize(spark, movies, "movies"), credits), "rating-features")
    learning = movies.where("known_rating IS NOT NULL")
    rated, mean = learning.agg(F.count(F.lit(1)), F.avg("known_rating")).first()
    asked = movies.where("known_rating IS NULL")
    if rated > 1:
        model = fit_ratings(learning)
        model.write().save(model_path)
        asked = model.transform(asked)
    else:
        asked = asked.withColumn("estimate", F.lit(mean if rated else (LOWEST + HIGHEST) / 2))
    estimate = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.col("estimate"))).alias("predicted_rating")
    answers = materialize(spark, asked.select("tconst", "actual_rating", estimate), "predicted-ratings")
    tested = answers.where("actual_rating IS NOT NULL").withColumn("mean", F.lit(mean))
    if mean is None or tested.isEmpty():
        return answers, {}
    evaluator = RegressionEvaluator(labelCol="actual_rating", metricName="mse")
    return answers, {
        "model": evaluator.evaluate(tested, {evaluator.predictionCol: "predicted_rating"}),
        "mean": evaluator.evaluate(tested, {evaluator.predictionCol: "mean"}),
    }
