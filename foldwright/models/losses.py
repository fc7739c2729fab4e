"""Log loss and half squared error. Margins have shape (outputs, samples).

Regression and binary classification have one output. Multiclass classification has one per class.
"""

import numpy as np


def margins_to_predictions(margins: np.ndarray, class_count: int) -> np.ndarray:
    """Convert margins to regression predictions or class probabilities."""
    if class_count == 0:
        return margins
    if class_count == 2:
        return 1 / (1 + np.exp(-margins.clip(min=-700)))
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def compute_losses(
    margins: np.ndarray, labels: np.ndarray, class_count: int
) -> np.ndarray:
    if class_count == 0:
        return (margins[0] - labels) ** 2 / 2
    if class_count == 2:
        return np.logaddexp(0, margins[0] * (1 - 2 * labels))
    shifted = margins - margins.max(axis=0)
    return (
        np.log(np.exp(shifted).sum(axis=0))
        - shifted[labels.astype(int), np.arange(len(labels))]
    )


def compute_derivatives(
    margins: np.ndarray, labels: np.ndarray, class_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each sample's loss with respect to each of its margins."""
    predictions = margins_to_predictions(margins, class_count)
    targets = labels == np.arange(class_count)[:, None] if class_count > 2 else labels
    return predictions - targets, (
        predictions * (1 - predictions) if class_count else np.ones_like(predictions)
    )
