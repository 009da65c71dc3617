"""DuckDB SQL equivalents of the ``extraction`` queries."""

from alarmsieve.plans.inputs import AS_OF

CVE_SCORE_ROLLUP = """
SELECT cve_id, max(score) AS max_score, avg(score) AS avg_score,
       max(coalesce(list_position(['low', 'medium', 'high', 'critical'], severity), 0))::INT
           AS severity_max
FROM cve_scores GROUP BY cve_id
"""

FIRST_LICENSE = """
SELECT package_id, min(license_id) AS license_id, count(*) AS n_links
FROM package_license WHERE license_id IN (SELECT id FROM licenses) GROUP BY package_id
"""

CVE_FEATURES = f"""
SELECT id AS cve_id, fix_available::INT AS fix_available,
       ifnull(score, 0) AS base_score, ifnull(confidence, 0) AS confidence,
       ifnull(len(cwes), 0)::INT AS num_cwes,
       ifnull(date_diff('day', published_at::DATE, DATE '{AS_OF}'), -1)::INT AS cve_age_days,
       if(published_at IS NULL, 1, 0) AS cve_age_missing,
       if(status = 'affected', 1, 0) AS affected,
       ifnull(max_score, 0) AS max_score, ifnull(avg_score, 0) AS avg_score,
       ifnull(severity_max, 0) AS severity_max
FROM cves LEFT JOIN ({CVE_SCORE_ROLLUP}) AS opinions ON opinions.cve_id = cves.id
"""

FINDING_CONTEXT = """
SELECT findings.id AS finding_id, dependency_id, scan_id, package_id, cve_id,
       tool, is_transitive, purl, ecosystem, version, status, score
FROM findings
JOIN dependencies ON dependencies.id = dependency_id
JOIN scans ON scans.id = scan_id
JOIN packages ON packages.id = package_id
JOIN cves ON cves.id = cve_id
"""

VERSION_MATCHES = """
SELECT findings.id AS finding_id, version,
       CASE WHEN version = affects_version THEN 'exact'
            WHEN contains(affects_range, version) THEN 'range' ELSE 'none' END AS matched_by,
       if(matched_by = 'none', 0, 1) AS is_version_affected
FROM findings
JOIN dependencies ON dependencies.id = dependency_id
JOIN packages ON packages.id = package_id
JOIN cves ON cves.id = cve_id
"""

FINDING_FEATURES = f"""
SELECT finding_id, tool, if(is_transitive, 1, 0) AS is_transitive, ecosystem, license_id,
       advisory.* EXCLUDE (cve_id), is_version_affected
FROM ({FINDING_CONTEXT})
JOIN ({CVE_FEATURES}) AS advisory USING (cve_id)
JOIN ({VERSION_MATCHES}) USING (finding_id)
LEFT JOIN ({FIRST_LICENSE}) USING (package_id)
"""

TRAINING_ROWS = f"""
SELECT features.*, is_false_positive::INT AS label
FROM ({FINDING_FEATURES}) AS features JOIN fp_labels USING (finding_id)
WHERE is_false_positive IS NOT NULL
"""

MERGED_TRAINING_ROWS = f"""
SELECT finding_id, label, features.* EXCLUDE (finding_id), n_verdicts,
       CASE late WHEN 0 THEN 'kept' WHEN n_verdicts THEN 'inserted' ELSE 'updated' END AS change
FROM (SELECT finding_id, is_false_positive::INT AS label, count(*) AS n_verdicts,
             count(*) FILTER (labeled_at >= TIMESTAMP '2024-07-01') AS late
      FROM fp_labels WHERE is_false_positive IS NOT NULL GROUP BY ALL)
JOIN ({FINDING_FEATURES}) AS features USING (finding_id)
"""

DROPPED_FINDINGS = """
SELECT findings.id AS finding_id,
       CASE WHEN dependencies.id IS NULL THEN 'dependency' WHEN scans.id IS NULL THEN 'scan'
            WHEN packages.id IS NULL THEN 'package' WHEN cves.id IS NULL THEN 'cve'
       END AS broken_link,
       CASE broken_link WHEN 'dependency' THEN dependency_id WHEN 'scan' THEN scan_id
            WHEN 'package' THEN package_id ELSE cve_id END AS missing_id,
       (SELECT count(is_false_positive) FROM fp_labels WHERE fp_labels.finding_id = findings.id)
           AS lost_verdicts
FROM findings
LEFT JOIN dependencies ON dependencies.id = dependency_id
LEFT JOIN scans ON scans.id = scan_id
LEFT JOIN packages ON packages.id = package_id
LEFT JOIN cves ON cves.id = cve_id
WHERE broken_link IS NOT NULL
"""

FINDINGS_WITH_LABELS = """
SELECT id AS finding_id, dependency_id, cve_id, fp_labels.finding_id IS NOT NULL AS reviewed,
       is_false_positive::INT AS label
FROM findings LEFT JOIN fp_labels ON fp_labels.finding_id = findings.id
"""

_VERDICT_LINEAGE_JOINS = """
FROM fp_labels
JOIN findings ON findings.id = finding_id
JOIN dependencies ON dependencies.id = dependency_id
JOIN packages ON packages.id = package_id
"""

LABEL_LINEAGE = f"SELECT finding_id, is_false_positive, cve_id, package_id, purl {_VERDICT_LINEAGE_JOINS}"

DATED_FALSE_ALARM_HISTORY = f"""
SELECT purl, cve_id, count(*) AS n_verdicts, min(labeled_at)::DATE AS first_marked
{_VERDICT_LINEAGE_JOINS} WHERE is_false_positive GROUP BY purl, cve_id
"""

FALSE_ALARM_HISTORY = f"SELECT purl, cve_id FROM ({DATED_FALSE_ALARM_HISTORY})"

HISTORY_LOOKUP = f"""
SELECT finding_id, purl, cve_id,
       EXISTS (SELECT 1 FROM ({FALSE_ALARM_HISTORY}) AS known
               WHERE known.purl = context.purl AND known.cve_id = context.cve_id)::INT
           AS known_false_alarm
FROM ({FINDING_CONTEXT}) AS context
"""

FALSE_ALARM_RATES = f"""
SELECT tool, ecosystem, count(*) AS n_rows, count(DISTINCT finding_id) AS n_findings,
       sum(label)::BIGINT AS false_alarms, avg(label) AS false_alarm_share
FROM ({TRAINING_ROWS}) GROUP BY tool, ecosystem
"""

FEATURE_DRIFT = f"""
WITH both_sides AS (
    SELECT 1 AS old, * EXCLUDE (row_id, label) FROM training_data
    UNION ALL BY NAME SELECT 0 AS old, * EXCLUDE (finding_id) FROM ({FINDING_FEATURES})
), cells AS (
    SELECT old, feature, feature IN ('tool', 'ecosystem') AS is_text,
           if(is_text, value, NULL) AS text,
           if(is_text, NULL, try_cast(value AS DECIMAL(38, 9))) AS number
    FROM (SELECT old, COLUMNS(* EXCLUDE (old))::VARCHAR FROM both_sides)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (old))))
), totals AS (
    SELECT feature, sum(old)::BIGINT AS train_rows, sum(1 - old)::BIGINT AS current_rows,
           count(*) FILTER (old = 1 AND text IS NULL AND number IS NULL) AS train_missing,
           count(*) FILTER (old = 0 AND text IS NULL AND number IS NULL) AS current_missing
    FROM cells GROUP BY feature
), steps AS (
    SELECT feature, is_text, number,
           sum(old) / any_value(nullif(train_rows - train_missing, 0))
               - sum(1 - old) / any_value(nullif(current_rows - current_missing, 0)) AS step
    FROM cells JOIN totals USING (feature) WHERE text IS NOT NULL OR number IS NOT NULL
    GROUP BY feature, is_text, text, number
), distances AS (
    SELECT feature, if(is_text, sum(abs(step)) / 2, max(abs(gap))) AS distance
    FROM (SELECT *, sum(step) OVER (PARTITION BY feature ORDER BY number) AS gap FROM steps)
    GROUP BY feature, is_text
)
SELECT * FROM totals LEFT JOIN distances USING (feature)
"""
