import math

import numpy as np
import pytest
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel

from factorloom import NMF, NMFModel, train
from tests.support import dense
from tests.support.compare import collect_sorted_rows
from tests.support.dense import collect_factor_matrices, create_model, create_ratings_df

ENTRIES = [(0, 0, 2.0), (0, 1, 2.0), (0, 2, 2.0), (1, 0, 1.0), (1, 2, 1.0), (2, 1, 4.0)]
PARAMS = {
    "userCol": "u",
    "itemCol": "i",
    "ratingCol": "r",
    "predictionCol": "p",
    "rank": 2,
    "partitions": 3,
    "maxIter": 4,
    "maxInternIter": 5,
    "regParam": 0.25,
    "tol": 0.9,
    "seed": -(2**62),
    "intermediateStorageLevel": "DISK_ONLY",
    "finalStorageLevel": "MEMORY_ONLY_SER",
}


def settings_of(stage):
    return {
        name: getattr(stage, f"get{name[0].upper()}{name[1:]}")() for name in PARAMS
    }


def test_all_params_can_be_set_read_and_copied():
    estimator = NMF()
    assert (
        estimator.getRank(),
        estimator.getMaxIter(),
        estimator.getMaxInternIter(),
    ) == (10,) * 3
    assert (estimator.getRegParam(), estimator.getTol(), estimator.getSeed()) == (
        0,
        0,
        0,
    )
    for name, value in PARAMS.items():
        assert getattr(estimator, f"set{name[0].upper()}{name[1:]}")(value) is estimator
    assert {param.name for param in estimator.params} == set(PARAMS)
    assert settings_of(estimator.copy({estimator.rank: 7})) == PARAMS | {"rank": 7}
    assert settings_of(estimator) == PARAMS


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("rank", 0),
        ("partitions", 0),
        ("maxInternIter", 0),
        ("maxIter", -1),
        ("regParam", -1),
        ("intermediateStorageLevel", "NONE"),
        ("finalStorageLevel", "TAPE"),
    ],
)
def test_rejects_invalid_params(name, value):
    with pytest.raises(ValueError, match=name):
        NMF(**{name: value})


def test_fit_propagates_all_params(spark):
    ratings_df = create_ratings_df(spark, ENTRIES)
    matrix = dense.to_dense_matrix(ENTRIES)
    input_df = ratings_df.selectExpr(
        "double(user) AS u", "decimal(item) AS i", "int(rating) AS r"
    )
    model = NMF(**PARAMS).fit(input_df)
    reference = train(ratings_df, 2, 4, 5, ridge=0.25, tol=0.9, seed=PARAMS["seed"])
    assert reference.iterations < 4
    for actual, expected in zip(
        collect_factor_matrices(model.factors, matrix),
        collect_factor_matrices(reference.model, matrix),
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert settings_of(model) == PARAMS
    assert model.userFactors.dtypes == [("id", "int"), ("features", "array<double>")]
    assert model.itemFactors.storageLevel == StorageLevel.MEMORY_ONLY
    assert model.transform(input_df).filter("p >= 0").count() == len(ENTRIES)


def test_fit_rejects_invalid_rows(spark):
    schema = "user double, item long, rating double"
    with pytest.raises(
        PySparkException, match="user needs whole 32-bit ids but holds 1.5"
    ):
        NMF().fit(create_ratings_df(spark, [(1.0, 1, 1.0), (1.5, 1, 1.0)], schema))
    for invalid_row in ((1.0, None, 1.0), (1.0, 1, math.nan)):
        with pytest.raises(ValueError, match="1 of 2 rows"):
            NMF().fit(create_ratings_df(spark, [(1.0, 1, 1.0), invalid_row], schema))


def test_fitted_pipeline_predictions_match_after_save_and_load(spark, tmp_path):
    events_df = create_ratings_df(spark, ENTRIES).selectExpr(
        "string(user) AS user", "item"
    )
    fitted = Pipeline(stages=[NMF(ratingCol="", rank=2, maxIter=1, partitions=2)]).fit(
        events_df
    )
    fitted.save(str(tmp_path / "fitted"))
    loaded = PipelineModel.load(str(tmp_path / "fitted"))
    assert collect_sorted_rows(loaded.transform(events_df)) == collect_sorted_rows(
        fitted.transform(events_df)
    )


def test_unfitted_estimator_saves_and_loads(spark, tmp_path):
    estimator = NMF(**PARAMS)
    path = str(tmp_path / "estimator")
    estimator.save(path)
    loaded = NMF.load(path)
    assert (loaded.uid, settings_of(loaded)) == (estimator.uid, PARAMS)
    with pytest.raises(TypeError):
        NMFModel.load(path)


def test_model_replaces_its_source_path_only_in_overwrite_mode(spark, tmp_path):
    path = str(tmp_path / "model")
    NMFModel(create_model(spark, [[1, 0]], [[0, 0]]), maxIter=3).save(path)
    loaded = NMFModel.load(path).setUserCol("who")
    with pytest.raises(FileExistsError):
        loaded.save(path)
    assert NMFModel.load(path).getUserCol() == "user"
    loaded.write().overwrite().save(path)
    reloaded = NMFModel.load(path)
    assert (reloaded.getUserCol(), reloaded.getMaxIter(), reloaded.getRank()) == (
        "who",
        3,
        2,
    )
    assert collect_sorted_rows(reloaded.itemFactors) == [(0, [0, 0])]
