import math

import pytest
from pyspark.sql.functions import lit

from twofold.functions.classification import (
    accuracy,
    bce_loss,
    confusion_counts,
    f1,
    logit_accuracy,
    precision,
    recall,
)
from twofold.functions.columns import array_literal, column, require_columns
from twofold.functions.logistic import (
    apply_threshold,
    cross_entropy,
    logit_to_class,
    sigmoid,
)
from twofold.functions.missing import finite
from twofold.functions.vectors import cls_pool, linear_head


def test_sigmoid_is_stable_for_extreme_logits(evaluate):
    assert evaluate(sigmoid("x"), [0.0, 1000.0, -1000.0, None], "double") == [
        0.5,
        1.0,
        0.0,
        None,
    ]
    assert evaluate(sigmoid("x"), [-720.0], "double") == pytest.approx(
        [math.exp(-720)], rel=1e-9, abs=0
    )


def test_cross_entropy_is_stable_and_null_for_invalid_input(evaluate):
    losses = evaluate(
        cross_entropy(lit(0), "x"), [1000.0, 0.0, -50.0, -1000.0], "double"
    )
    assert losses == pytest.approx(
        [1000, math.log(2), math.exp(-50), 0], rel=1e-12, abs=0
    )
    assert evaluate(cross_entropy("x", lit(1.0)), [None, -1, 2], "int") == [None] * 3
    assert evaluate(cross_entropy(lit(1), "x"), [None], "double") == [None]


def test_classification_at_threshold_boundary(evaluate):
    assert evaluate(
        apply_threshold("x"), [0.5, math.nextafter(0.5, 1), None], "double"
    ) == [0, 1, None]
    assert evaluate(
        apply_threshold("x", 0.8, inclusive=True),
        [0.8, math.nextafter(0.8, 0)],
        "double",
    ) == [1, 0]
    assert evaluate(logit_to_class("x"), [0.0, -0.0, 1e-300], "double") == [0, 0, 1]


def test_non_finite_values_become_null(evaluate):
    values = [1e308, -0.5, math.inf, -math.inf, math.nan, None]
    assert evaluate(finite("x"), values, "double") == [
        1e308,
        -0.5,
        None,
        None,
        None,
        None,
    ]


def test_metrics_are_computed_for_positive_class(frame):
    df = frame([(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 3 + [(0, 0)] * 4, "y int, p int")
    metrics = [metric("y", "p") for metric in (accuracy, precision, recall, f1)]
    assert tuple(df.agg(*confusion_counts("y", "p")).first()) == (2, 1, 3, 4)
    assert tuple(df.agg(*metrics).first()) == pytest.approx((0.6, 2 / 3, 0.4, 0.5))
    assert tuple(df.where("y = 0 AND p = 0").agg(*metrics).first()) == (1, 0, 0, 0)


def test_accuracy_and_loss_from_logits(frame):
    df = frame([(2.0, 1), (-1.0, 0), (0.0, 1), (3.0, 1)], "z double, y int")
    assert tuple(
        df.agg(logit_accuracy("y", "z"), bce_loss("y", "z")).first()
    ) == pytest.approx((0.75, 0.295481))


def test_cls_pool_validates_only_first_vector(evaluate):
    hidden_states = [
        [[1, 2], [math.nan]],
        [[1, 2, 3]],
        [[1, None]],
        [[1, math.inf]],
        [None],
        [],
        None,
    ]
    assert (
        evaluate(cls_pool("x", 2), hidden_states, "array<array<float>>")
        == [[1, 2]] + [None] * 6
    )


@pytest.mark.parametrize("width", [1, 16, 768])
def test_linear_head_supports_any_width(frame, width):
    vector = [i / 4 for i in range(width)]
    head = [(-1) ** i / 3 for i in range(width + 1)]
    df = frame(
        [(vector, head), (None, head)], "`the.vector` array<float>, head array<double>"
    )
    logits = [
        row[0] for row in df.select(linear_head("the.vector", "head", width)).collect()
    ]
    assert logits == [
        pytest.approx(sum(x * w for x, w in zip([*vector, 1], head))),
        None,
    ]


def test_array_literal_preserves_exact_values(evaluate):
    numbers = [0.1, 5e-324, -1.7976931348623157e308, math.inf]
    texts = ["", 'a"\\', "😀\x00", "${x}"]
    assert evaluate(array_literal(numbers, "double"), [0], "int") == [numbers]
    assert evaluate(array_literal(texts, "string"), [0], "int") == [texts]


def test_special_column_names_resolve_and_missing_columns_raise(frame):
    df = frame([(1,)], "x int").toDF("a.b`c")
    assert df.select(column("a.b`c")).first()[0] == 1
    with pytest.raises(ValueError, match="location"):
        require_columns(df, ["location"])
