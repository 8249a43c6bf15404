"""Test that row-level metrics stay exact without rescanning most rows after each tree."""

import numpy as np
import pytest

from rooftree.learning import curves


@pytest.mark.parametrize(("scale", "share_visited"), [(1, 1), (1e6, 0.05)])
def test_cell_level_losses_match_row_level_losses(monkeypatch, scale, share_visited):
    rng = np.random.default_rng(2)
    cell_sizes = np.array([1, 2, 3000, *rng.integers(1, 80, 50)])
    y_true = rng.normal(0, 3 * scale, cell_sizes.sum()).round(1)
    y_true[::97] = 0
    row_counts = np.ones(len(y_true), np.uint8)
    staged_predictions = scale * (
        1 + rng.normal(0, 0.02, (20, len(cell_sizes))).cumsum(axis=0)
    )
    staged_predictions[7, 1] = y_true[1]
    row_predictions = staged_predictions.repeat(cell_sizes, axis=1).T
    expected = curves.total_losses(
        curves.METRICS, row_predictions, row_counts, y_true, 0
    )

    prediction_bounds = staged_predictions.min(axis=0), staged_predictions.max(axis=0)
    cell_losses = curves.CellLosses(
        curves.METRICS, *prediction_bounds, cell_sizes, row_counts, y_true, 0
    )
    scanned_counts = []
    original_losses = curves._losses

    def spy_losses(metric, errors, labels):
        scanned_counts.append(len(labels))
        return original_losses(metric, errors, labels)

    monkeypatch.setattr(curves, "_losses", spy_losses)
    assert np.hstack(list(map(cell_losses.at, staged_predictions))) == pytest.approx(
        expected, rel=1e-12
    )
    assert 0 < max(scanned_counts) < share_visited * len(y_true)
