"""Compile a tree ensemble to Spark expressions that score rows entirely in the JVM."""

from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import expr

from alarmsieve.functions.columns import quote_identifier
from alarmsieve.model.forest import Forest

# Maximum tree count and approximate maximum node count per generated class.
_GROUP_TREES, _GROUP_NODES = 128, 8192


def margin_steps(
    forest: Forest, feature_cols: Sequence[str], margin_col: str
) -> Iterator[Column]:
    """Yield one expression per group of trees, adding the group's output to ``margin_col``.

    Each tree becomes a nested conditional. ``feature_cols`` names the forest's feature columns,
    which must be doubles with no NaN values.
    """

    def double_literal(value: float) -> str:
        return f"double('{value}')"

    def subtree_to_sql(node: int) -> str:
        if forest.is_leaf[node]:
            return double_literal(forest.value[node])
        feature = quote_identifier(feature_cols[forest.feature[node]])
        threshold = double_literal(forest.threshold[node])
        left = subtree_to_sql(forest.left[node])
        right = subtree_to_sql(forest.right[node])
        if forest.missing_left[node]:
            return f"if({feature} > {threshold}, {right}, {left})"
        return f"if({feature} <= {threshold}, {left}, {right})"

    # Whole-stage code generation would put all trees into one method, too large for the JVM to
    # compile and about ten times slower. A higher-order function, which here adds 0, makes Spark
    # generate this one projection as many small methods instead.
    codegen_barrier = f"aggregate(array({quote_identifier(feature_cols[0])}), 0D, (sum, value) -> sum)"
    trees = enumerate(forest.roots)
    for _, group in groupby(
        trees, lambda tree: (tree[0] // _GROUP_TREES, tree[1] // _GROUP_NODES)
    ):
        yield expr(
            " + ".join(
                [
                    codegen_barrier,
                    quote_identifier(margin_col),
                    *(subtree_to_sql(root) for _, root in group),
                ]
            )
        )
