"""Column names and schemas of the input tables."""

ROW_ID = "row_id"
LABEL = "label"

# Columns that identify a row and are never features.
KEY_COLUMNS = (ROW_ID, "finding_id")

# Finding features, in export column order.
FEATURE_TYPES = {
    "tool": "string",
    "is_transitive": "int",
    "ecosystem": "string",
    "license_id": "bigint",
    "fix_available": "int",
    "base_score": "double",
    "confidence": "double",
    "num_cwes": "int",
    "cve_age_days": "int",
    "cve_age_missing": "int",
    "affected": "int",
    "max_score": "double",
    "avg_score": "double",
    "severity_max": "int",
    "is_version_affected": "int",
}
FEATURES = tuple(FEATURE_TYPES)

# Schema of a decision tree node. Leaves populate only tree, node, value and cover.
NODE_TYPES = {
    "tree": "int",
    "node": "int",
    "feature": "string",
    "threshold": "double",
    "left_child": "int",
    "right_child": "int",
    "missing_left": "boolean",
    "value": "double",
    "cover": "double",
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


SCANNER_TABLES = {
    "findings": {"id": "bigint", "dependency_id": "bigint", "cve_id": "bigint"},
    "dependencies": {
        "id": "bigint",
        "scan_id": "bigint",
        "package_id": "bigint",
        "is_transitive": "boolean",
    },
    "scans": {"id": "bigint", "tool": "string"},
    "packages": {
        "id": "bigint",
        "purl": "string",
        "ecosystem": "string",
        "version": "string",
    },
    "cves": {
        "id": "bigint",
        "fix_available": "boolean",
        "score": "double",
        "confidence": "double",
        "cwes": "array<string>",
        "published_at": "timestamp_ntz",
        "status": "string",
        "affects_version": "string",
        "affects_range": "string",
    },
    "cve_scores": {"cve_id": "bigint", "score": "double", "severity": "string"},
    "licenses": {"id": "bigint"},
    "package_license": {"package_id": "bigint", "license_id": "bigint"},
    "fp_labels": {
        "finding_id": "bigint",
        "is_false_positive": "boolean",
        "labeled_at": "timestamp_ntz",
    },
}

EXPORT_TYPES = {"finding_id": "bigint", **FEATURE_TYPES, LABEL: "int"}

TABLES = {
    **SCANNER_TABLES,
    "training_data": {ROW_ID: "bigint", **FEATURE_TYPES, LABEL: "int"},
    "csv_files": {"file_id": "bigint", "content": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", LABEL: "int"},
    "saved_model": {
        "model_name": "string",
        "nodes": f"array<struct<{to_ddl(NODE_TYPES)}>>",
        "feature_meta_json": "string",
        "category_maps_json": "string",
        "threshold_json": "string",
        "config_json": "string",
    },
}
