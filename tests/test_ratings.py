"""Tests for ratings projection, validation and ID casting."""

import math
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from factorloom import predict, reconstruction_error, to_ratings, validate
from factorloom.operators import matrix, metrics
from factorloom.operators.ratings import cast_and_validate_ids
from tests.support.compare import collect_sorted_rows
from tests.support.dense import create_model, create_ratings_df, table


def test_to_ratings_projects_arbitrary_columns(spark):
    schema = "`a.b` int, `the item` string, r decimal(5,2)"
    source_df = table(spark, [(1, "a", Decimal("2.50"))], schema)
    assert collect_sorted_rows(to_ratings(source_df, "a.b", "the item", "r")) == [
        (1, "a", 2.5)
    ]
    assert collect_sorted_rows(to_ratings(source_df, "a.b", "the item", "")) == [
        (1, "a", 1.0)
    ]


@pytest.mark.parametrize(
    ("schema", "error"),
    [
        ("user int, rating double", ValueError),
        ("user int, item int, rating string", TypeError),
        ("user date, item int, rating double", TypeError),
    ],
)
def test_validation_rejects_invalid_schema(spark, schema, error):
    with pytest.raises(error):
        validate(table(spark, [], schema))


def test_strict_validation_rejects_empty_input_and_invalid_rows(spark):
    assert (
        validate(create_ratings_df(spark, [(1, 1, -1.0)] * 2), strict=True)
        .first()
        .is_valid
    )
    for entries in ([], [(1, 1, 1.0), (1, 2, math.nan)]):
        assert not validate(create_ratings_df(spark, entries)).first().is_valid
        with pytest.raises(ValueError):
            validate(create_ratings_df(spark, entries), strict=True)


def test_reports_handle_empty_input(spark):
    empty_df = create_ratings_df(spark, [])
    model = create_model(spark, [[1.0]], [[1.0]])
    assert collect_sorted_rows(validate(empty_df)) == [(0,) * 9 + (False,)]
    assert collect_sorted_rows(matrix.shape(empty_df)) == [(0,) * 6 + (None,)]
    assert collect_sorted_rows(matrix.compute_norms(empty_df)) == [(0, 0)]
    assert collect_sorted_rows(reconstruction_error(empty_df, model)) == [
        (0, 0, 0, 0, None)
    ]
    assert collect_sorted_rows(metrics.all_cells_error(empty_df, model)) == [
        (0, 0, None)
    ]
    assert collect_sorted_rows(metrics.gradient_norm(empty_df, model, "item")) == [
        (0, 0)
    ]
    assert collect_sorted_rows(metrics.sampled_error(empty_df, model, 0.1, seed=0)) == [
        (0, None)
    ]
    assert collect_sorted_rows(metrics.residual_quantiles(empty_df, model, [50])) == [
        (50, 0, None)
    ]


def test_growth_estimates_ignore_duplicates_and_partitioning(spark):
    ratings = spark.range(200_000).selectExpr(
        "id AS user", "id % 50000 AS item", "id % 2 AS half"
    )
    baseline, with_duplicates = (
        collect_sorted_rows(matrix.estimate_growth(df, F.col("half")).drop("entries"))
        for df in (ratings.coalesce(1), ratings.union(ratings).repartition(5))
    )
    assert baseline == with_duplicates
    assert baseline[-1][1:] == pytest.approx((200_000, 50_000, 200_000), rel=0.05)


def test_strict_cast_accepts_integral_values(spark):
    source_df = table(spark, [(3.0,), (-1.0,), (2147483647.0,)], "n double")
    validated_df = cast_and_validate_ids(source_df, {"n": "user"}, strict=True)
    assert collect_sorted_rows(validated_df.select("user_id")) == [
        (-1,),
        (3,),
        (2147483647,),
    ]


@pytest.mark.parametrize(
    ("value", "data_type", "message"),
    [
        (1.5, "double", "1.5: fraction"),
        (math.nan, "float", "NaN: not_finite"),
        (2**31, "long", "2147483648: out_of_range"),
        (
            Decimal("1.00000000000000000001"),
            "decimal(30,20)",
            "1.00000000000000000001: fraction",
        ),
        (None, "int", "NULL: missing"),
    ],
)
def test_strict_cast_error_includes_invalid_value(spark, value, data_type, message):
    with pytest.raises(PySparkException, match=message):
        cast_and_validate_ids(
            table(spark, [(value,)], f"n {data_type}"), {"n": "user"}, strict=True
        ).collect()


def test_id_cast_rejects_string_columns(spark):
    with pytest.raises(TypeError, match="must be numeric"):
        cast_and_validate_ids(table(spark, [("7",)], "n string"), {"n": "user"})


def test_predict_preserves_input_columns_with_arbitrary_names(spark):
    model = create_model(spark, [[1, 2]], [[3, 4], [0, 0]])
    schema = "item int, `b.c` int, user string"
    pairs_df = table(spark, [(0, 0, "x"), (0, 1, "y"), (9, 0, None)], schema)
    scored_df = predict(
        pairs_df, model, user_col="item", item_col="b.c", prediction_col="row"
    )
    assert scored_df.columns == ["item", "b.c", "user", "row"]
    assert collect_sorted_rows(scored_df) == [
        (0, 0, "x", 11),
        (0, 1, "y", 0),
        (9, 0, None, None),
    ]
    with pytest.raises(ValueError, match="already exists"):
        predict(pairs_df, model, "item", "b.c", "user")


def test_predict_supports_high_rank(spark):
    model = create_model(spark, [range(300)], [[2] * 300])
    assert (
        predict(create_ratings_df(spark, [(0, 0, 1.0)]), model).first().prediction
        == 299 * 300
    )


def test_strict_reconstruction_error_raises_on_missing_vector(spark):
    ratings = create_ratings_df(spark, [(0, 0, 1.0), (8, 0, 1.0)])
    model = create_model(spark, [[1]], [[1]])
    assert reconstruction_error(ratings, model).first().unscored_rows == 1
    with pytest.raises(PySparkException, match="no vector for user 8"):
        reconstruction_error(ratings, model, strict=True).collect()
