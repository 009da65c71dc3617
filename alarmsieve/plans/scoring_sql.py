"""DuckDB SQL equivalents of the ``scoring`` queries, using a recursive CTE for tree traversal."""

from alarmsieve.plans.extraction_sql import FINDING_CONTEXT, FINDING_FEATURES
from alarmsieve.plans.preparation_sql import SAVED_CATEGORIES, encode_categories_sql
from alarmsieve.schemas import FEATURES

SAVED_NODES = "SELECT unnest(nodes, recursive := true) FROM saved_model"

SAVED_THRESHOLD = "(SELECT (threshold_json ->> 'threshold')::DOUBLE FROM saved_model)"

BUNDLE_CONTENTS = f"""
SELECT feature, category, code, position::INT AS position, {SAVED_THRESHOLD} AS threshold,
       (SELECT count(DISTINCT tree) FROM ({SAVED_NODES}))::INT AS n_trees
FROM (SELECT unnest(names) AS feature, unnest(range(len(names))) AS position
      FROM (SELECT (feature_meta_json -> 'feature_cols')::TEXT[] AS names FROM saved_model))
LEFT JOIN ({SAVED_CATEGORIES}) USING (feature)
"""

_SPLIT_VALUE = " ".join(
    f"WHEN '{name}' THEN encoded.{name}::DOUBLE" for name in FEATURES
)


def leaf_values_sql(query: str, key: str) -> str:
    """Build SQL that returns ``key``, ``tree`` and leaf ``value`` for each input row and tree."""
    return f"""
    WITH RECURSIVE encoded AS MATERIALIZED ({encode_categories_sql(query)}),
    nodes AS MATERIALIZED ({SAVED_NODES}),
    walk AS (
        SELECT {key}, unnest((SELECT list(DISTINCT tree) FROM nodes)) AS tree, 0 AS node
        FROM encoded
        UNION ALL
        SELECT {key}, tree,
               if(ifnull(CASE feature {_SPLIT_VALUE} END <= threshold, missing_left),
                  left_child, right_child)
        FROM walk JOIN nodes USING (tree, node) JOIN encoded USING ({key})
        WHERE feature IS NOT NULL)
    SELECT {key}, tree, value FROM walk JOIN nodes USING (tree, node) WHERE feature IS NULL
    """


def _margins_sql(query: str, key: str) -> str:
    return f"SELECT {key}, sum(value) AS margin FROM ({leaf_values_sql(query, key)}) GROUP BY {key}"


def _scores_sql(query: str, key: str) -> str:
    return f"""
    SELECT {key}, 1 / (1 + exp(-margin)) AS probability,
           (probability > {SAVED_THRESHOLD})::INT AS prediction
    FROM ({_margins_sql(query, key)})
    """


MARGINS = _margins_sql("SELECT * FROM training_data", "row_id")

SCORES = _scores_sql("SELECT * FROM training_data", "row_id")

FIRST_SCORES = f"""
SELECT (row_number() OVER (ORDER BY row_id))::INT AS position,
       row_id, label, probability, prediction
FROM ({SCORES}) JOIN training_data USING (row_id) QUALIFY position <= 20
"""

FINDING_SCORES = f"""
SELECT finding_id, cve_id, probability, prediction
FROM ({_scores_sql(FINDING_FEATURES, "finding_id")}) JOIN findings ON findings.id = finding_id
"""

OPEN_FINDING_SCORES = f"""
SELECT finding_id, cve_id, tool, purl, probability, prediction
FROM ({FINDING_SCORES}) JOIN ({FINDING_CONTEXT}) USING (finding_id, cve_id)
ANTI JOIN (SELECT finding_id FROM fp_labels WHERE is_false_positive IS NOT NULL) USING (finding_id)
"""
