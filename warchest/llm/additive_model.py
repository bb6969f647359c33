"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds of a row are an intercept plus one value from each lookup table. There is one table per binned feature
and one for each of the feature pairs that best explain the residuals. Training uses cyclic gradient boosting with
shallow trees and a small learning rate, so no single table absorbs the signal shared by correlated features.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

FEATURE_BINS = 256
PAIR_BINS = 16
LEARNING_RATE = 0.05
MAX_CYCLES = 300

# Tables are averaged over several bags. Each bag holds out its own validation fold and stops early after
# EARLY_STOPPING_ROUNDS cycles without an improvement in validation loss.
NUM_BAGS = 4
EARLY_STOPPING_ROUNDS = 10

_RIDGE = 1.0
_MIN_GAIN = 1e-5


@dataclass
class LookupTable:
    """The log-odds contribution of each bin combination of one or two ``features``, with bin boundaries ``edges``."""

    features: Sequence[int]
    edges: Sequence[np.ndarray]
    values: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.values.shape)


@dataclass
class AdditiveModel:
    intercept: float
    tables: list[LookupTable]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, pairs: int) -> AdditiveModel:
        """Fit binary ``labels`` on pre-shuffled ``rows``. With only one class, the model is just the smoothed prior."""
        num_positives = int(labels.sum())
        model = cls(
            float(np.log((num_positives + 1) / (len(labels) - num_positives + 1))), []
        )
        if 0 < num_positives < len(labels):
            feature_edges, pair_edges = (
                [_quantile_bin_edges(column, bins) for column in rows.T]
                for bins in (FEATURE_BINS, PAIR_BINS)
            )
            features = range(rows.shape[1])
            model._add(
                [_init_lookup_table([feature], feature_edges) for feature in features],
                rows,
                labels,
            )
            candidates = [
                _init_lookup_table(pair, pair_edges)
                for pair in itertools.combinations(features, 2)
            ]
            probs = model.probabilities(rows)
            histograms = (
                _histogram(table, table.cells(rows), labels, probs)
                for table in candidates
            )
            ranking = np.argsort(
                [-_quadrant_gains(histogram).max() for histogram in histograms],
                kind="stable",
            )
            model._add([candidates[index] for index in ranking[:pairs]], rows, labels)
        return model

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            (table.values.take(table.cells(rows)) for table in self.tables),
            np.full(len(rows), self.intercept),
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(rows))

    def to_json(self) -> str:
        return json.dumps(
            self,
            default=lambda value: (
                value.tolist() if isinstance(value, np.ndarray) else vars(value)
            ),
        )

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        data = json.loads(text)
        tables = [
            LookupTable(
                table["features"],
                list(map(np.array, table["edges"])),
                np.array(table["values"]),
            )
            for table in data["tables"]
        ]
        return cls(data["intercept"], tables)

    def _add(
        self, tables: list[LookupTable], rows: np.ndarray, labels: np.ndarray
    ) -> None:
        log_odds = self.log_odds(rows)
        fold_ids = np.arange(len(rows)) % NUM_BAGS
        bags = [
            _boost_tables(tables, rows, labels, log_odds, fold_ids == fold)
            for fold in np.unique(fold_ids)
        ]
        self.tables += [
            replace(table, values=np.mean(values, axis=0))
            for table, *values in zip(tables, *bags)
        ]


def _boost_tables(
    tables: list[LookupTable],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    val_mask: np.ndarray,
) -> list[np.ndarray]:
    """Boost ``tables`` and return their values from the cycle with the best loss on the ``val_mask`` rows."""
    train_cells, val_cells = (
        [table.cells(split) for table in tables]
        for split in (rows[~val_mask], rows[val_mask])
    )
    values = [table.values for table in tables]
    train_log_odds = log_odds[~val_mask]
    train_labels = labels[~val_mask]

    def val_loss() -> float:
        val_log_odds = log_odds[val_mask] + sum(map(np.take, values, val_cells))
        return np.mean(np.logaddexp(0, val_log_odds) - labels[val_mask] * val_log_odds)

    best_loss = val_loss()
    best_cycle = 0
    best_values = list(values)
    for cycle in range(1, MAX_CYCLES + 1):
        for index, table in enumerate(tables):
            step = LEARNING_RATE * _fit_tree(
                _histogram(
                    table, train_cells[index], train_labels, _logistic(train_log_odds)
                )
            )
            values[index] = values[index] + step
            train_log_odds += step.take(train_cells[index])
        if val_loss() < best_loss - _MIN_GAIN:
            best_loss = val_loss()
            best_cycle = cycle
            best_values = list(values)
        elif cycle - best_cycle >= EARLY_STOPPING_ROUNDS:
            break
    return best_values


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))


def _quantile_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return edges for up to ``max_bins`` quantile bins, each at the midpoint of two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    last_in_bin = np.searchsorted(
        np.cumsum(counts), np.arange(1, max_bins) * len(values) / max_bins
    )
    lower_indices = np.intersect1d(
        np.minimum(last_in_bin, len(distinct) - 2), np.arange(len(distinct) - 1)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_lookup_table(
    features: Sequence[int], edges: Sequence[np.ndarray]
) -> LookupTable:
    table_edges = [edges[feature] for feature in features]
    return LookupTable(
        features,
        table_edges,
        np.zeros([len(bin_edges) + 1 for bin_edges in table_edges]),
    )


def _histogram(
    table: LookupTable, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the log-loss residuals (index 0) and Hessians (index 1) for each cell of ``table``."""
    sums = [
        np.bincount(cells, weights, table.values.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *table.values.shape))


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _RIDGE)


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the total gain of the four quadrants for every pair of split points on two features."""
    corner = histogram.cumsum(axis=1).cumsum(axis=2)
    rows = corner[:, :, -1:]
    columns = corner[:, -1:]
    total = corner[:, -1:, -1:]
    return (
        _gain(corner)
        + _gain(rows - corner)
        + _gain(columns - corner)
        + _gain(total - rows - columns + corner)
    )


def _fit_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a tree with one level of splits per feature and return the Newton step of each cell's leaf.

    The first split of a pair maximizes the quadrant gain, since a pure interaction shows in neither feature alone.
    """
    if histogram.ndim == 3:
        children = np.split(
            histogram, [_quadrant_gains(histogram).max(axis=1).argmax() + 1], axis=1
        )
        return np.vstack(
            [
                np.broadcast_to(_fit_tree(child.sum(axis=1)), child.shape[1:])
                for child in children
            ]
        )
    left_sums = histogram.cumsum(axis=1)
    children = np.split(
        histogram,
        [(_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums)).argmax() + 1],
        axis=1,
    )
    return np.concatenate(
        [
            np.full(child.shape[1], child[0].sum() / (child[1].sum() + _RIDGE))
            for child in children
        ]
    )
