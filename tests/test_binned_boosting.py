"""Tests for large-scale histogram-based boosting, run on small synthetic datasets."""

import numpy as np
import pandas as pd
import pytest

from cardlens.models import boosting, trees
from cardlens.models.classifiers import fit_boosted
from cardlens.models.features import FEATURES
from tests.test_binned_forest import probabilities


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    features_pdf = pd.DataFrame(
        rng.integers([24, 70, 900, 14, 2, 1000, 5000], size=(2000, 7))
    )
    pdf = features_pdf.set_axis(FEATURES, axis=1).assign(idx=range(len(features_pdf)))
    pdf["is_fraud"] = (
        rng.random(len(pdf)) < pdf["amt"] / 3000 + pdf["hour_of_day"] / 100
    )
    return spark.createDataFrame(pdf).coalesce(2).localCheckpoint()


@pytest.mark.parametrize("leaf", [0, 1, 2])
def test_leaf_histogram_has_exact_counts_and_residual_sums(spark, leaf):
    rng, blocks = np.random.default_rng(8), []
    tree = np.zeros(3 if leaf else 1, trees.NODE_DTYPE)
    tree["left"][0], tree["feature"][0], tree["bin"][0] = leaf > 0, 2, 20
    expected = np.zeros((len(FEATURES), trees.TREE_BINS, 2, 2))
    for label, size in [(0, 900), (1, 200), (0, 700), (1, 0)]:
        bins = rng.integers(trees.TREE_BINS, size=(len(FEATURES), size))
        margins = rng.normal(size=size)
        sign = 2.0 * label - 1
        edges = [np.arange(trees.TREE_BINS - 1)] * len(FEATURES)
        blocks.append((label, trees.pack_binned_rows(bins, edges), margins))
        residuals = 4 * sign / (1 + np.exp(2 * sign * margins))
        leaf_mask = [bins[2] >= 0, bins[2] <= 20, bins[2] > 20][leaf]
        for histogram, bin_ids in zip(expected, bins[:, leaf_mask]):
            histogram[:, 0, label] += np.bincount(bin_ids, minlength=trees.TREE_BINS)
            histogram[:, 1, label] += np.bincount(
                bin_ids, residuals[leaf_mask], trees.TREE_BINS
            )
    (actual,) = boosting._compute_histograms(
        spark.sparkContext.parallelize(blocks, 1), tree, np.array([leaf])
    )
    assert np.array_equal(actual, expected)
