"""Model training jobs. Unless noted otherwise, they run HALS at rank 10 for 10 iterations of 10 sweeps."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.experiments.long_runs import train_with_checkpoints
from factorloom.ml import NMF
from factorloom.operators.als import train_als
from factorloom.operators.hals import train, train_rank_one
from factorloom.operators.ratings import cast_and_validate_ids, to_ratings
from factorloom.plans.lineage import new_output_path
from factorloom.queries.inputs import (
    NOISE_FLOOR,
    read_all_ratings,
    union_sides,
    read_distinct_plays,
    model_to_rows,
    purchases,
    load_stored_model,
    story_terms,
    read_usable_ratings,
)
from factorloom.sources.catalog import read_table
from factorloom.sources.filesystem import child
from factorloom.sources.models import ModelStore


def nmf_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorize the full rating matrix into user and movie factors, with random initialization."""
    return model_to_rows(train(read_all_ratings(spark, data_dir)).model)


def nmf_string_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorize story-term counts with string ids into topic weights for each story and term."""
    return model_to_rows(train(story_terms(spark, data_dir)).model, ("story", "term"))


def activity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorize event counts at rank 3, with numeric user ids and string item ids."""
    events = to_ratings(
        read_table(spark, data_dir, "events"), "user_id", "event_type", ""
    )
    model = train(events, rank=3).model
    users = model.users.withColumn("id", F.col("id").cast("string"))
    return model_to_rows(replace(model, users=users), ("user", "event_type"))


def purchase_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find latent purchase patterns in the order quantities per customer and part."""
    return model_to_rows(train(purchases(spark, data_dir)).model, ("customer", "part"))


def estimator_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the NMF estimator to the panel scores after quarantining invalid rows."""
    panel_scores = read_table(spark, data_dir, "panel_scores")
    validated = cast_and_validate_ids(
        panel_scores, {"member_no": "user", "title_no": "movie"}
    )
    is_valid = F.expr(
        "user_problem IS NULL AND movie_problem IS NULL AND score IS NOT NULL"
    )
    quarantine_path = child(output_dir or new_output_path(spark, "panel"), "quarantine")
    validated.filter(~is_valid).write.parquet(quarantine_path)
    estimator = NMF(
        userCol="member_no",
        itemCol="title_no",
        ratingCol="score",
        finalStorageLevel="NONE",
    )
    return model_to_rows(estimator.fit(validated.filter(is_valid)).factors)


def predict_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the NMF estimator to the plays in a ``pyspark.ml`` pipeline and score the requests."""
    estimator = NMF(
        userCol="user_id", itemCol="movie_id", ratingCol="", finalStorageLevel="NONE"
    )
    model = Pipeline(stages=[estimator]).fit(read_distinct_plays(spark, data_dir))
    return model.transform(
        read_table(spark, data_dir, "score_requests").drop("requested_at")
    )


def nmf_unit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the stored model for three iterations, treating each play as a rating of 1."""
    plays = to_ratings(
        read_distinct_plays(spark, data_dir), "user_id", "movie_id", rating_col=""
    )
    result = train(plays, max_iter=3, initial=load_stored_model(spark, data_dir))
    return model_to_rows(result.model, floor=NOISE_FLOOR)


def nmf_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the stored model for three more iterations with ridge (L2) regularization."""
    ratings = read_all_ratings(spark, data_dir)
    initial = load_stored_model(spark, data_dir)
    return model_to_rows(
        train(ratings, max_iter=3, ridge=0.1, initial=initial).model, floor=NOISE_FLOOR
    )


def nmf_early_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the stored model to a relative gradient norm of 0.1; publish it and return the trace."""
    ratings = read_all_ratings(spark, data_dir)
    initial = load_stored_model(spark, data_dir)
    tol = 0.1
    result = train(ratings, max_iter=30, tol=tol, initial=initial)
    model_store = ModelStore(spark, output_dir or new_output_path(spark, "converged"))
    model_store.publish(f"iteration-{result.iterations}", result.model)
    norms = result.gradient_norms
    trace = {
        "iteration": pa.array(range(1, len(norms) + 1), pa.int32()),
        "gradient_norm": norms,
        "converged": [norm <= tol * norms[0] for norm in norms],
    }
    return spark.createDataFrame(pa.table(trace))


def nmf_resume_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the stored model for two iterations, then resume from the checkpoint for two more."""
    ratings = read_all_ratings(spark, data_dir)
    initial = load_stored_model(spark, data_dir)
    checkpoint_dir = output_dir or new_output_path(spark, "training")
    train_with_checkpoints(ratings, checkpoint_dir, max_iter=2, initial=initial)
    return model_to_rows(
        train_with_checkpoints(ratings, checkpoint_dir, max_iter=4), floor=NOISE_FLOOR
    )


def als_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorize only the observed ratings, using non-negative alternating least squares."""
    return model_to_rows(train_als(read_all_ratings(spark, data_dir)))


def rank_one_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rank-1 activity and popularity model to convergence as a baseline for higher ranks."""
    model = train_rank_one(
        read_usable_ratings(spark, data_dir).filter("rating > 0")
    ).model

    def denoise_weights(side: str) -> DataFrame:
        df = model.side(side).selectExpr("id", "features[0] AS weight")
        weight = F.col("weight")
        noise_floor = 1e-12 * df.agg(F.max(weight)).scalar()
        return df.withColumn(
            "weight", F.when(weight < noise_floor, 0.0).otherwise(weight)
        )

    return union_sides(denoise_weights)
