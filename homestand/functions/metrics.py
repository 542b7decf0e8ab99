"""Confusion matrix counts and derived metrics. A home win, label 1, is the positive class."""

# The (label, prediction) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# A zero denominator gives NULL.
METRIC_FORMULAS = {
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
    "accuracy": "try_divide(tn + tp, tn + fp + fn + tp)",
}
METRIC_EXPRS = tuple(
    f"{formula} AS {name}" for name, formula in METRIC_FORMULAS.items()
)


def cell_counts(label: str, prediction: str, weight: str = "1L") -> list[str]:
    """Build the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates, counting each row ``weight`` times."""
    return [
        f"coalesce(sum(IF({label} = {actual} AND {prediction} = {predicted}, {weight}, 0)), 0) AS {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
