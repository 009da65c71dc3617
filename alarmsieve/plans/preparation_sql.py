"""DuckDB SQL equivalents of the ``preparation`` queries whose results involve no randomness."""

from alarmsieve.plans.extraction_sql import FINDING_CONTEXT, TRAINING_ROWS

SAVED_CATEGORIES = """
SELECT feature, unnest(map_keys(codes)) AS category, unnest(map_values(codes)) AS code
FROM (SELECT unnest(map_keys(maps)) AS feature, unnest(map_values(maps)) AS codes
      FROM (SELECT category_maps_json::JSON::MAP(TEXT, MAP(TEXT, INT)) AS maps FROM saved_model))
"""


def encode_categories_sql(query: str) -> str:
    """Build SQL that encodes a query's ``tool`` and ``ecosystem`` with the saved model's maps."""
    return f"""
    SELECT raw.* REPLACE (ifnull(tools.code, -1) AS tool, ifnull(ecosystems.code, -1) AS ecosystem)
    FROM ({query}) AS raw
    LEFT JOIN ({SAVED_CATEGORIES}) AS tools
        ON tools.feature = 'tool' AND tools.category = ifnull(raw.tool, 'Unknown')
    LEFT JOIN ({SAVED_CATEGORIES}) AS ecosystems
        ON ecosystems.feature = 'ecosystem'
        AND ecosystems.category = ifnull(raw.ecosystem, 'Unknown')
    """


def _category_code_sql(column: str) -> str:
    return f"(dense_rank() OVER (ORDER BY ifnull({column}, 'Unknown')) - 1)"


PREPARED_DATASET = f"""
SELECT * REPLACE ({_category_code_sql("tool")}::INT AS tool, {_category_code_sql("ecosystem")}::INT AS ecosystem,
                  (dense_rank() OVER (ORDER BY label) - 1)::INT AS label)
FROM training_data
"""

FITTED_CATEGORIES = """
SELECT feature, category,
       (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
       count(*) AS n_rows
FROM (SELECT unnest(['tool', 'ecosystem']) AS feature,
             ifnull(unnest([tool, ecosystem]), 'Unknown') AS category FROM training_data)
GROUP BY feature, category
"""

APPLIED_CATEGORIES = encode_categories_sql(
    "SELECT * EXCLUDE (label) FROM training_data"
)

UNSEEN_CATEGORIES = f"""
SELECT feature, category, count(*) AS n_findings,
       count(*) / (SELECT count(*) FROM ({FINDING_CONTEXT})) AS share
FROM (SELECT unnest(['tool', 'ecosystem']) AS feature,
             ifnull(unnest([tool, ecosystem]), 'Unknown') AS category FROM ({FINDING_CONTEXT}))
ANTI JOIN ({SAVED_CATEGORIES}) USING (feature, category)
GROUP BY feature, category
"""

PACKAGE_CODES = f"""
SELECT id AS package_id, {_category_code_sql("purl")} AS purl_code, {_category_code_sql("ecosystem")} AS ecosystem_code,
       {_category_code_sql("version")} AS version_code
FROM packages
"""

STATUS_CLASSES = """
SELECT id AS cve_id, status, (dense_rank() OVER (ORDER BY status NULLS LAST) - 1)::INT AS label
FROM cves
"""

CLASS_DISTRIBUTION = """
SELECT label, n_rows, n_rows / sum(n_rows) OVER () AS share, max(n_rows) OVER () AS balanced_rows,
       max(n_rows) OVER () - n_rows AS added_rows
FROM (SELECT label, count(*) AS n_rows FROM training_data GROUP BY label)
"""

BALANCED_SET_SIZES = f"""
WITH classes AS (
    SELECT label, size, sum(size) OVER () AS total, total - (total + 3) // 4 AS places
    FROM (SELECT label, count(*) AS size FROM ({TRAINING_ROWS}) GROUP BY label)),
shares AS (
    SELECT *, size * places // total AS whole,
           row_number() OVER (ORDER BY size * places % total DESC, label) AS claim
    FROM classes),
train AS (SELECT *, whole + if(claim <= places - sum(whole) OVER (), 1, 0) AS kept FROM shares)
SELECT 'train' AS split, label, kept::BIGINT AS original_rows,
       (max(kept) OVER () - kept)::BIGINT AS synthetic_rows, (max(kept) OVER ())::BIGINT AS n_rows
FROM train
UNION ALL
SELECT 'test', label, (size - kept)::BIGINT, 0, (size - kept)::BIGINT FROM train
"""
