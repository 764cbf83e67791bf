"""Derive predictions from probabilities, and classification metrics from tn, fp, fn and tp."""

from __future__ import annotations

from flowsentry.schema import ATTACK, NORMAL

# NaN sorts above every number, so it fails the range check just as null does.
HAS_PROBABILITIES = "(p_normal BETWEEN 0 AND 1 AND p_attack BETWEEN 0 AND 1)"
IS_EVALUABLE = f"(label IN (0, 1) AND {HAS_PROBABILITIES})"
PREDICTS_ATTACK = "(p_attack > p_normal)"

CONFUSION_CONDITIONS = {
    "tn": f"label = 0 AND NOT {PREDICTS_ATTACK}",
    "fp": f"label = 0 AND {PREDICTS_ATTACK}",
    "fn": f"label = 1 AND NOT {PREDICTS_ATTACK}",
    "tp": f"label = 1 AND {PREDICTS_ATTACK}",
}
TOTAL_ROWS = "(tn + fp + fn + tp)"

# The true positive, false positive and false negative columns for each choice of positive class.
_CONFUSION_COLUMNS_BY_LABEL = {ATTACK: ("tp", "fp", "fn"), NORMAL: ("tn", "fn", "fp")}


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def accuracy() -> str:
    return safe_divide("tp + tn", TOTAL_ROWS)


def support(target_label: int = ATTACK) -> str:
    tp, _, fn = _CONFUSION_COLUMNS_BY_LABEL[target_label]
    return f"({tp} + {fn})"


def precision(target_label: int = ATTACK) -> str:
    tp, fp, _ = _CONFUSION_COLUMNS_BY_LABEL[target_label]
    return safe_divide(tp, f"{tp} + {fp}")


def recall(target_label: int = ATTACK) -> str:
    return safe_divide(
        _CONFUSION_COLUMNS_BY_LABEL[target_label][0], support(target_label)
    )


def f1(target_label: int = ATTACK) -> str:
    tp, fp, fn = _CONFUSION_COLUMNS_BY_LABEL[target_label]
    return safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")


def class_metrics(
    alias_format: str = "{}_attack", target_label: int = ATTACK
) -> list[str]:
    """Return precision, recall and F1 expressions for one class, aliased using ``alias_format``."""
    metrics = {"precision": precision, "recall": recall, "f1": f1}
    return [
        f"{func(target_label)} AS {alias_format.format(name)}"
        for name, func in metrics.items()
    ]
