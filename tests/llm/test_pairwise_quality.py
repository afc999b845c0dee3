"""The quality model against a plain fit over every pair of a good and a bad document."""

from __future__ import annotations

import numpy as np

from fareway.llm.pairwise_quality import COLUMNS, fit_pairs


def test_fit_counts_every_pair(spark):
    # Made-up features: good documents lie somewhat lower in the first three.
    random = np.random.default_rng(3)
    good = np.arange(400) % 4 > 0
    features = random.random((400, len(COLUMNS))) - 0.3 * good[:, None] * (np.arange(len(COLUMNS)) < 3)
    difference = (features[good][:, None] - features[~good][None]).reshape(-1, len(COLUMNS))
    weights = np.zeros(len(COLUMNS))
    for _ in range(25):
        loses = 1 / (1 + np.exp(difference @ weights))
        curvature = (difference * (loses * (1 - loses))[:, None]).T @ difference / len(difference) + 1e-3 * np.eye(len(COLUMNS))
        weights += np.linalg.solve(curvature, difference.T @ loses / len(difference) - 1e-3 * weights)
    rows = [(bool(g), *map(float, x)) for g, x in zip(good, features)]
    model = fit_pairs(spark.createDataFrame(rows, ["good", *COLUMNS]))
    assert np.abs(model.weights - weights).max() < 2e-3 * np.abs(weights).max()
    assert abs(model.threshold - np.quantile(features @ weights, [0.24, 0.26]).mean()) < 0.05


def test_labels_of_one_kind_prefer_nothing(spark):
    model = fit_pairs(spark.createDataFrame([(True, *[0.5] * len(COLUMNS))] * 3, ["good", *COLUMNS]))
    assert not model.weights.any() and model.threshold == 0
