"""Row-by-row reference implementation of the additive model: a list of trees, without histograms or lookup tables."""

import math
from collections.abc import Callable
from itertools import combinations, product

from fundmill.llm.additive_model import LEARNING_RATE, MIN_GAIN, RIDGE, TREE_DEPTH

Row = list[float]
Tree = Callable[[Row], float]

# A feature row with its residual and Hessian.
Example = tuple[Row, float, float]


def _leaf_value(examples: list[Example]) -> float:
    return sum(residual for _, residual, _ in examples) / (
        sum(hessian for *_, hessian in examples) + RIDGE
    )


def _leaf_score(examples: list[Example]) -> float:
    return sum(residual for _, residual, _ in examples) * _leaf_value(examples)


def _find_best_split(
    examples: list[Example], bin_edges: list[Row], features: tuple[int, ...]
) -> tuple[float, Callable, dict]:
    """Find the best joint split on `features`. Return its gain, a row-to-branch function and each branch's examples."""

    def evaluate_split(thresholds: tuple) -> tuple[float, Callable, dict]:
        def get_branch(row: Row) -> tuple:
            return tuple(
                row[feature] > threshold
                for feature, threshold in zip(features, thresholds)
            )

        branches = {
            branch: [] for branch in product((False, True), repeat=len(features))
        }
        for example in examples:
            branches[get_branch(example[0])].append(example)
        return (
            sum(map(_leaf_score, branches.values())) - _leaf_score(examples),
            get_branch,
            branches,
        )

    candidate_thresholds = product(
        *([*bin_edges[feature], math.inf] for feature in features)
    )
    return max(map(evaluate_split, candidate_thresholds), key=lambda split: split[0])


def _fit_tree(
    examples: list[Example],
    bin_edges: list[Row],
    features: tuple[int, ...],
    depth: int = TREE_DEPTH,
) -> Tree:
    gain, get_branch, branches = _find_best_split(examples, bin_edges, features)
    if len(features) == 2:
        leaves = {
            branch: _leaf_value(subset) if gain >= 3 * MIN_GAIN else 0.0
            for branch, subset in branches.items()
        }
        return lambda row: leaves[get_branch(row)]
    if depth == 0 or gain < MIN_GAIN:
        value = _leaf_value(examples)
        return lambda row: value
    subtrees = {
        branch: _fit_tree(subset, bin_edges, features, depth - 1)
        for branch, subset in branches.items()
    }
    return lambda row: subtrees[get_branch(row)](row)


def fit_reference_model(
    rows: list[Row], labels: Row, bin_edges: list[Row], pairs: int, cycles: int
) -> Tree:
    """Fit the model and return a function predicting the probability of label 1. Trees split only at `bin_edges`."""
    trees = []
    intercept = math.log((sum(labels) + 0.5) / (len(labels) - sum(labels) + 0.5))

    def predict_proba(row: Row) -> float:
        return 1 / (
            1 + math.exp(-intercept - LEARNING_RATE * sum(tree(row) for tree in trees))
        )

    def build_examples() -> list[Example]:
        return [
            (row, label - p, p * (1 - p))
            for row, label, p in zip(rows, labels, map(predict_proba, rows))
        ]

    for term in cycles * [(feature,) for feature in range(len(bin_edges))]:
        trees.append(_fit_tree(build_examples(), bin_edges, term))
    all_pairs = combinations(range(len(bin_edges)), 2) if pairs else []
    for term in (
        cycles
        * sorted(
            all_pairs,
            key=lambda pair: -_find_best_split(build_examples(), bin_edges, pair)[0],
        )[:pairs]
    ):
        trees.append(_fit_tree(build_examples(), bin_edges, term))
    return predict_proba
