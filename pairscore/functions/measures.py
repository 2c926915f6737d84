"""Confusion matrix counts and derived metrics, as SQL over ``tp``, ``fp``, ``tn`` and ``fn``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each confusion matrix cell to its (prediction, label).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator`` that yields 0 when the denominator is 0 or null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def confusion_counts(prediction_col: str) -> list[Column]:
    """Return the four confusion matrix aggregates for a 0/1 prediction column and ``label``."""
    return [
        F.expr(
            f"count_if({prediction_col} = {predicted} AND label = {actual}) AS {cell}"
        )
        for cell, (predicted, actual) in CONFUSION_CELLS.items()
    ]


# F1 uses a single division so that equal fractions produce identical floating-point values.
METRIC_EXPRS = (
    f"{safe_divide_sql('tp', 'tp + fp')} AS precision_pos",
    f"{safe_divide_sql('tp', 'tp + fn')} AS recall_pos",
    f"{safe_divide_sql('2 * tp', '2 * tp + fp + fn')} AS f1_pos",
    f"{safe_divide_sql('tn', 'tn + fn')} AS precision_neg",
    f"{safe_divide_sql('tn', 'tn + fp')} AS recall_neg",
    f"{safe_divide_sql('2 * tn', '2 * tn + fp + fn')} AS f1_neg",
)

# Null for empty input.
ACCURACY_EXPR = "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy"
