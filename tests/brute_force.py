"""Brute-force, in-memory reference implementations of the models, used to compute expected test results."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np


def quantile(values: np.ndarray, level: Fraction) -> float:
    sorted_values = np.sort(values)
    position = level * (len(values) - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return low + (high - low) * float(position % 1)


def thresholds(values: np.ndarray, count: int = 10) -> list[float]:
    if len(set(values)) <= count:
        return sorted(set(values))
    return sorted(
        {
            quantile(values, Fraction(1, 10) + Fraction(4, 5) * step / (count - 1))
            for step in range(count)
        }
    )


def gradient_descent(
    x: np.ndarray, loss_grad, learning_rate: float, steps: int, l2: float
) -> np.ndarray:
    """Return the weights followed by the bias; ``loss_grad`` maps each row's linear score to its loss derivative."""
    design = np.column_stack((x, np.ones(len(x))))
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        weights = weights - learning_rate * (
            loss_grad(design @ weights) @ design / len(x)
            + l2 * np.append(weights[:-1], 0)
        )
    return weights


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return gradient_descent(x, lambda z: z - y, 0.01, 600, 0.0001)


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return gradient_descent(
        x, lambda z: ((1 + np.tanh(z / 2)) / 2 - y) * (1 + 34 * y), 0.03, 650, 0.0005
    )


def hinge(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return gradient_descent(
        x, lambda z: (1 - y) * (z > -1) - 35 * y * (z < 1), 0.001, 500, 0.01
    )


def candidate_splits(
    x: np.ndarray, y: np.ndarray, gini: bool, features=None
) -> list[tuple[float, int, float]]:
    """Return (gain, feature, threshold) for every candidate split with two non-empty children."""

    def impurity(subset: np.ndarray) -> float:
        return (
            2 * subset.mean() * (1 - subset.mean()) * len(subset) / len(y)
            if gini
            else ((subset - subset.mean()) ** 2).sum()
        )

    return [
        (impurity(y) - impurity(y[left]) - impurity(y[~left]), feature, threshold)
        for feature in (range(x.shape[1]) if features is None else features)
        for threshold in thresholds(x[:, feature])
        if 0 < (left := x[:, feature] <= threshold + 1e-9).sum() < len(y)
    ]


def fit_tree(
    x: np.ndarray,
    y: np.ndarray,
    gini: bool,
    depth: int = 5,
    min_rows: int = 20,
    features_for_node=None,
) -> dict:
    """Fit a decision tree and return (value, row count, feature, threshold, gain) keyed by node id."""
    nodes, queue = {}, [(1, np.arange(len(y)))]
    for node_id, rows in queue:
        targets = y[rows]
        nodes[node_id] = (targets.mean(), len(rows), None, None, None)
        if (
            node_id >= 2**depth
            or len(rows) < min_rows
            or (abs(targets - targets[0]) <= 1e-8 + 1e-5 * abs(targets[0])).all()
        ):
            continue
        splits = candidate_splits(
            x[rows], targets, gini, features_for_node and features_for_node(node_id)
        )
        best_gain = max((split[0] for split in splits), default=0)
        if best_gain > 1e-12:
            gain, feature, threshold = next(
                s
                for s in splits
                if s[0] >= best_gain - (1e-12 if gini else 1e-9 * best_gain)
            )
            nodes[node_id] = (targets.mean(), len(rows), feature, threshold, gain)
            left = x[rows, feature] <= threshold + 1e-9
            queue += [(2 * node_id, rows[left]), (2 * node_id + 1, rows[~left])]
    return nodes


def leaf_values(nodes: dict, x: np.ndarray) -> np.ndarray:
    row_nodes = np.ones(len(x), dtype=int)
    for node_id, (_, _, feature, threshold, _) in sorted(nodes.items()):
        if feature is not None:
            row_nodes = np.where(
                row_nodes == node_id,
                2 * node_id + (x[:, feature] > threshold + 1e-9),
                row_nodes,
            )
    return np.array([nodes[leaf_id][0] for leaf_id in row_nodes])


def boosted_predictions(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, trees: int = 20
) -> np.ndarray:
    x_all = np.vstack((x, x_test))
    predictions = np.full(len(x_all), y.mean())
    for _ in range(trees):
        predictions += 0.05 * leaf_values(
            fit_tree(x, y - predictions[: len(x)], gini=False, depth=2), x_all
        )
    return predictions[len(x) :]


def stumps(x: np.ndarray, y: np.ndarray, count: int = 20) -> list[tuple]:
    """Fit AdaBoost decision stumps and return (feature, threshold, polarity, error, alpha) for each round."""
    candidates = [
        (f, t, p)
        for f in range(x.shape[1])
        for t in thresholds(x[:, f], 8)
        for p in (1, -1)
    ]
    misclassified = np.array(
        [(x[:, f] >= t - 1e-9) != ((y == 1) == (p == 1)) for f, t, p in candidates],
        dtype=float,
    )
    weights, ensemble = np.ones(len(y)), []
    for _ in range(count):
        errors = misclassified @ weights / weights.sum()
        best_index = np.flatnonzero(errors <= errors.min() + 1e-9)[0]
        error = max(errors[best_index], 1e-10)
        ensemble.append((*candidates[best_index], error, math.log(1 / error - 1) / 2))
        weights = np.where(
            misclassified[best_index], weights * (1 / error - 1), weights
        )
    return ensemble


def stump_margins(ensemble: list[tuple], x: np.ndarray) -> np.ndarray:
    return sum(
        alpha * np.where(x[:, f] >= t - 1e-9, p, -p) for f, t, p, _, alpha in ensemble
    )


def neighbors(
    x_train: np.ndarray, ids: np.ndarray, x_test: np.ndarray, k: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``k`` nearest training rows for each test row."""
    indices, distances = [], []
    for point in x_test:
        all_distances = np.sqrt(((x_train - point) ** 2).sum(axis=1))
        indices.append(np.lexsort((ids, all_distances))[:k])
        distances.append(all_distances[indices[-1]])
    return np.array(indices), np.array(distances)


def lloyd_kmeans(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    for iteration in range(1, 101):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        previous = centroids
        centroids = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else old
                for k, old in enumerate(previous)
            ]
        )
        if math.dist(centroids.ravel(), previous.ravel()) <= 1e-4:
            break
    return centroids, iteration


def average_linkage(points: np.ndarray, num_clusters: int = 3) -> list[int]:
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    clusters = [(index,) for index in range(len(points))]
    while len(clusters) > num_clusters:
        pair = min(
            combinations(clusters, 2), key=lambda pair: distances[np.ix_(*pair)].mean()
        )
        clusters = [cluster for cluster in clusters if cluster not in pair] + [
            pair[0] + pair[1]
        ]
    return [
        next(label for label, cluster in enumerate(clusters) if index in cluster)
        for index in range(len(points))
    ]


def matrix_average_linkage(points: np.ndarray, num_clusters: int = 3) -> list[int]:
    """Like ``average_linkage``, but update a mean-distance matrix in place to scale to thousands of points."""
    distances = np.hypot(*(np.subtract.outer(axis, axis) for axis in points.T))
    np.fill_diagonal(distances, np.inf)
    clusters = {index: [index] for index in range(len(points))}
    nearest = distances.argmin(axis=1)
    while len(clusters) > num_clusters:
        target = int(distances[np.arange(len(points)), nearest].argmin())
        source = int(nearest[target])
        target_rows = clusters.pop(target)
        source_rows = clusters.pop(source)
        clusters[target] = target_rows + source_rows
        merged = (
            len(target_rows) * distances[target] + len(source_rows) * distances[source]
        ) / len(clusters[target])
        distances[target] = distances[:, target] = merged
        distances[source] = distances[:, source] = np.inf
        stale = [
            index
            for index in np.flatnonzero((nearest == target) | (nearest == source))
            if index in clusters
        ]
        nearest[stale] = distances[stale].argmin(axis=1)
    labels = {
        index: label
        for label, cluster in enumerate(clusters.values())
        for index in cluster
    }
    return [labels[index] for index in range(len(points))]


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else 0.0


def f1(labels: np.ndarray, predictions: np.ndarray) -> float:
    return 2 * (labels * predictions).sum() / max(labels.sum() + predictions.sum(), 1)


def r2(targets: np.ndarray, predictions: np.ndarray) -> float:
    return (
        1 - ((targets - predictions) ** 2).mean() / targets.var()
        if len(set(targets)) > 1
        else 0.0
    )


def classify(
    name: str, x: np.ndarray, y: np.ndarray, ids: np.ndarray, x_test: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit the named classifier and return its scores and predicted labels for ``x_test``."""
    if name in ("decision_tree_classifier", "knn_classifier"):
        is_tree = name == "decision_tree_classifier"
        scores = (
            leaf_values(fit_tree(x, y, gini=True), x_test)
            if is_tree
            else y[neighbors(x, ids, x_test)[0]].mean(axis=1)
        )
        return scores, scores >= 0.5
    if name == "adaboost_classifier":
        margins = 2 * stump_margins(stumps(x, y), x_test)
    else:
        weights = (hinge if name == "linear_svm" else logistic)(x, y)
        margins = x_test @ weights[:-1] + weights[-1]
    return (
        margins if name == "linear_svm" else (1 + np.tanh(margins / 2)) / 2
    ), margins >= 0


def estimate(name: str, x: np.ndarray, y: np.ndarray, x_test: np.ndarray) -> np.ndarray:
    """Fit the named regressor and return its predictions for ``x_test``."""
    if name == "linear_regression":
        weights = fit_least_squares(x, y)
        return x_test @ weights[:-1] + weights[-1]
    if name == "decision_tree_regressor":
        return leaf_values(fit_tree(x, y, gini=False), x_test)
    return boosted_predictions(x, y, x_test)
