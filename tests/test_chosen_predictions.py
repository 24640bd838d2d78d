"""Tests for evaluating multiple linear models in a single SQL expression."""

from quickhook.functions.expressions import derive
from quickhook.models.linear import LinearModel, predict_by_model_index
from tests.support import column, create_dataframe


def test_scores_each_row_with_its_selected_model_using_one_category_lookup(spark):
    first_model = LinearModel(
        {"intercept": 1.0, "platoon": 2.0, "state=b": 4.0}, logistic=False
    )
    second_model = LinearModel(
        {"intercept": 8.0, "platoon": None, "state=b": 16.0, "state=c": 32.0},
        logistic=False,
    )
    rows = [
        (1, 0, 1, "b"),
        (2, 0, 1, "c"),
        (3, 1, 1, "c"),
        (4, 1, 0, "a"),
        (5, 1, None, "b"),
        (6, None, 1, "b"),
    ]
    df = create_dataframe(
        spark, rows, id="int", place="int", platoon="int", state="string"
    )
    prediction_expr = predict_by_model_index([first_model, second_model], "place")
    assert column(derive(df, value=prediction_expr), "value", "id") == [
        7.0,
        3.0,
        40.0,
        8.0,
        None,
        None,
    ]
    assert prediction_expr.count("array_position") == 1
