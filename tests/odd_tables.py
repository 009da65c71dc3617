"""A small dataset of edge-case rows. All names and texts are synthetic test data."""

import shutil
from datetime import datetime
from itertools import cycle, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alarmsieve.schemas import TABLES, to_ddl

LARGE_ID = 2**62
NONEXISTENT_ID = 999

TEXTS = [
    None,
    "",
    "Unknown",
    "N/A",
    "korvexa",
    "Korvexa",
    "korvexa ",
    'a, "b"',
    "back\\slash",
    "two\nlines",
    "prüfix",
    "prüfix",
    "ｊ",
    "\U0001d4bf",
]

SCANS = list(enumerate(TEXTS))
PACKAGES = [
    (1, "pkg:a@1.2", "jsmoor", "1.2"),
    (2, "pkg:a@1.2", None, "1.10"),
    (3, "PKG:A@1.2", "Unknown", ""),
    (4, None, "\U0001d4bf", None),
    (5, "pkg:" + "x" * 3000, "ｊ", "%"),
    (LARGE_ID, "pkg:b@1.5", "", "1.5"),
]
CVES = [
    (
        1,
        True,
        9.8,
        0.9,
        ["a", None, "a"],
        datetime(2024, 12, 31, 23, 59),
        "affected",
        "1.2",
        None,
    ),
    (2, False, 0.0, None, [], datetime(2025, 1, 2), "Affected", None, "<1.25"),
    (3, None, None, 0.5, None, None, None, None, None),
    (4, True, 4.0, 1.0, ["b"], datetime(2005, 1, 1), "affected ", "", ">=1.0,<2.0"),
    (LARGE_ID, False, 2.5, 0.1, ["c"], datetime(2020, 2, 29), "", "9", ""),
]
CVE_SCORES = [
    (1, 4.0, "low"),
    (1, None, "HIGH"),
    (1, 8.0, None),
    (2, None, "critical"),
    (4, 1.0, "medium"),
    (4, 1.0, "medium"),
    (4, 7.0, " high"),
    (None, 3.0, "high"),
    (NONEXISTENT_ID, float("nan"), "moderate"),
    (NONEXISTENT_ID, 5.0, ""),
]
LICENSES = [(3,), (9,), (LARGE_ID,)]
PACKAGE_LICENSE = [
    (1, 9),
    (1, 3),
    (1, 3),
    (1, 1),
    (2, 1),
    (3, None),
    (None, 9),
    (LARGE_ID, LARGE_ID),
]

_SCAN_FOREIGN_KEYS = [*range(len(TEXTS)), None, NONEXISTENT_ID]
_PACKAGE_FOREIGN_KEYS = [*(row[0] for row in PACKAGES), None, NONEXISTENT_ID]
DEPENDENCIES = [
    (index, *foreign_keys, transitive)
    for (index, foreign_keys), transitive in zip(
        enumerate(product(_SCAN_FOREIGN_KEYS, _PACKAGE_FOREIGN_KEYS)),
        cycle([True, False, None]),
    )
]

_DEPENDENCY_FOREIGN_KEYS = [*range(len(DEPENDENCIES)), None, NONEXISTENT_ID]
_CVE_FOREIGN_KEYS = [*(row[0] for row in CVES), 1, None, NONEXISTENT_ID]
FINDINGS = [
    (LARGE_ID + 3 * index, dependency_id, cve_id)
    for index, (dependency_id, cve_id) in enumerate(
        product(_DEPENDENCY_FOREIGN_KEYS, _CVE_FOREIGN_KEYS)
    )
]

_VERDICT_LISTS = [
    [],
    [False],
    [True, True],
    [False] * 3,
    [None],
    [True, False, None],
    [False],
]
_ISO_TIMESTAMPS = ["2024-06-30 23:59:59", "2024-07-01", "2024-01-01", "2024-12-31"]
_TIMESTAMP_CYCLE = cycle([None, *map(datetime.fromisoformat, _ISO_TIMESTAMPS)])
_FINDING_FOREIGN_KEYS = [*(row[0] for row in FINDINGS), None, NONEXISTENT_ID]
FP_LABELS = [
    (finding_id, verdict, next(_TIMESTAMP_CYCLE))
    for finding_id, verdicts in zip(_FINDING_FOREIGN_KEYS, cycle(_VERDICT_LISTS))
    for verdict in verdicts
]


def _make_training_row(index: int) -> tuple:
    """Build a training row. Every third row is identical except for its ID and label."""
    n = 0 if index % 3 == 0 else index
    license_id = [None, 7, 398][n % 3]
    fix = [None, 0, 1, 1][n % 4]
    scores = (
        n % 11 * 1.0,
        n % 5 / 4,
        n % 7,
        n * 37 % 4000 - 9,
        0,
        n % 2,
        n % 9 * 1.0,
        n % 8 / 2,
    )
    texts = TEXTS[n % len(TEXTS)], TEXTS[n // 2 % len(TEXTS)]
    leading_fields = (LARGE_ID - 5 * index, texts[0], n % 2, texts[1], license_id, fix)
    return (*leading_fields, *scores, n % 5, n // 3 % 2, int(index % 7 == 0))


EDGE_CASE_TABLES = {
    "scans": SCANS,
    "packages": PACKAGES,
    "cves": CVES,
    "cve_scores": CVE_SCORES,
    "licenses": LICENSES,
    "package_license": PACKAGE_LICENSE,
    "dependencies": DEPENDENCIES,
    "findings": FINDINGS,
    "fp_labels": FP_LABELS,
    "training_data": [_make_training_row(index) for index in range(250)],
}


def write_edge_case_tables(output_dir: Path, model_from: str) -> None:
    """Write the edge-case tables as Parquet and copy the saved model from `model_from`."""
    for name, rows in EDGE_CASE_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[name])))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    shutil.copyfile(
        f"{model_from}/saved_model.parquet", output_dir / "saved_model.parquet"
    )
