"""Brute-force reference implementations that the tests compare the package against."""

import csv
import io
import math
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from alarmsieve.model.forest import NODE_SCHEMA, Forest

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def build_forest(nodes, features):
    """Build a forest from node tuples."""
    records = [dict(zip(NODE_SCHEMA.names, node)) for node in nodes]
    return Forest(pa.Table.from_pylist(records, NODE_SCHEMA), features)


def make_leaf(tree_id, node_id, value, cover):
    """Return the node tuple for a leaf."""
    return tree_id, node_id, None, None, None, None, None, value, cover


def random_forest(rng, features, n_trees, depth, leaf_probability=0.25):
    """Generate a forest of random trees with integer split thresholds from 0 to 3."""
    nodes = []

    def build_subtree(tree_id, node_id, cover, remaining_depth):
        if remaining_depth == 0 or rng.random() < leaf_probability:
            nodes.append(make_leaf(tree_id, node_id, rng.normal(), cover))
            return
        feature = str(rng.choice(features))
        threshold = float(rng.integers(4))
        children = (2 * node_id + 1, 2 * node_id + 2)
        left_frac = rng.uniform(0.05, 0.95)
        nodes.append(
            (
                tree_id,
                node_id,
                feature,
                threshold,
                *children,
                left_frac < 0.5,
                None,
                cover,
            )
        )
        build_subtree(tree_id, children[0], cover * left_frac, remaining_depth - 1)
        build_subtree(
            tree_id, children[1], cover * (1 - left_frac), remaining_depth - 1
        )

    for i in range(n_trees):
        build_subtree(i, 0, 100.0, depth)
    return build_forest(nodes, features)


def group_nodes_by_tree(nodes):
    """Group node dicts into one dict per tree, keyed by node id."""
    trees = {}
    for node in nodes:
        trees.setdefault(node["tree"], {})[node["node"]] = node
    return list(trees.values())


def encoded(row, bundle):
    """Encode a raw row's features using the bundle's category mappings."""
    values = {name: row[name] for name in bundle.features}
    for name, codes in bundle.categories.small.items():
        values[name] = codes.get("Unknown" if row[name] is None else row[name], -1)
    return values


def expected_tree_value(tree, known_features, node_id=0):
    """Return a tree's expected output, weighting children by cover where a feature is unknown."""
    node = tree[node_id]
    if node["feature"] is None:
        return node["value"]
    left = node["left_child"]
    right = node["right_child"]
    if node["feature"] not in known_features:
        return (
            sum(
                expected_tree_value(tree, known_features, n) * tree[n]["cover"]
                for n in (left, right)
            )
            / node["cover"]
        )
    value = known_features[node["feature"]]
    is_missing = value is None or math.isnan(value)
    goes_left = node["missing_left"] if is_missing else value <= node["threshold"]
    return expected_tree_value(tree, known_features, left if goes_left else right)


def margin(trees, values):
    """Return a row's raw margin: the sum of its leaf values across all trees."""
    return sum(expected_tree_value(tree, values) for tree in trees)


def probability(trees, values):
    """Convert a row's margin to a probability with the sigmoid function."""
    return 1 / (1 + math.exp(-margin(trees, values)))


def shapley_values(trees, values):
    """Compute exact Shapley values from marginal contributions over all feature subsets."""
    contributions = dict.fromkeys(values, 0.0)
    for tree in trees:
        features = sorted({node["feature"] for node in tree.values()} - {None})
        subset_values = {
            frozenset(subset): expected_tree_value(
                tree, {name: values[name] for name in subset}
            )
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        }
        for subset, subset_value in subset_values.items():
            for feature in set(features) - subset:
                denom = len(features) * math.comb(len(features) - 1, len(subset))
                contributions[feature] += (
                    subset_values[subset | {feature}] - subset_value
                ) / denom
    return contributions


def nearest_distances(vectors, k):
    """Return the Euclidean distances from each vector to its ``k`` nearest neighbours."""
    pairwise_distances = (
        np.sqrt(((vectors - vector) ** 2).sum(axis=1)) for vector in vectors
    )
    return np.array([np.sort(distances)[1 : k + 1] for distances in pairwise_distances])


def parse_csv(content):
    """Parse CSV text into a header and records."""
    header, *records = [
        row for row in csv.reader(io.StringIO(content, newline="")) if row
    ] or [[]]
    return header, records
