"""Tests that CSV export parsing, validation and scoring are consistent with Python's CSV reader."""

import random

import pytest
from alarmsieve.operators import exports
from alarmsieve.schemas import FEATURES
from alarmsieve.sources.tables import read_table
from tests.helpers import collect_sorted_tuples

HEADER = ",".join(FEATURES)
RECORD = "korvexa,1,jsmoor,12.0,,8.9,0.5,1,3099,0,1,1e1,+10.0,4,0"

# Synthetic test data: well-formed files covering field edge cases, with some invalid records.
EDGE_CASE_FILES = [
    "",
    "\n\r\n",
    HEADER,
    f"\n{HEADER}\r\n\r\n{RECORD}\r\n{RECORD},1\r\n\n{RECORD}",
    f'{HEADER},label,note\n"a,""b""\r\n\nc\\",1,"N/A"\n""\n \n,\n{RECORD},yes,\n{RECORD},1,yes\n',
    f"{HEADER.replace('tool', 'Tool')}\n" + f"{RECORD}\n" * 600,
    f'"tool",{HEADER.partition(",")[2]}\n"{"long, " * 20_000}",1\n',
    "label,flag,count,share,nothing\n1,True,-3,1.5,\n0,FALSE,+4,2,NA\n1,true,1,1,1,1\n",
    *("\n".join([HEADER, *[RECORD] * n_records]) for n_records in (500, 501, 1001)),
]
FIELDS = [
    "1",
    "-2.50",
    "3e-2",
    '"7"',
    "",
    '""',
    "nan",
    '"<NA>"',
    "x",
    '"a\n,"""',
    '"""NA"""',
]
BAD_NUMBERS = [" 1", "1 ", ".5", "5.", "1e", "0x1", "1d", "inf", '"1\n"', "١"]


def random_csv_content(rng):
    columns = rng.sample([*FEATURES, "label", "note"], rng.choice([16, 17, 17, 17]))
    lines = [",".join(columns)]
    for _ in range(rng.randrange(12)):
        field_pool = rng.choice(
            [FIELDS[:8], FIELDS[:8], FIELDS, FIELDS[:8] * 8 + BAD_NUMBERS]
        )
        lines.append(
            ",".join(
                rng.choices(field_pool, k=len(columns) + rng.choice([0, 0, 0, -5, 1]))
            )
        )
    return rng.choice(["\n", "\r\n"]).join(lines)


@pytest.fixture(scope="module")
def contents(spark, small_dir):
    rng = random.Random(7)
    sample_contents = [
        row.content for row in read_table(spark, small_dir, "csv_files").collect()
    ]
    return dict(
        enumerate(
            [
                *EDGE_CASE_FILES,
                *sample_contents,
                *(random_csv_content(rng) for _ in range(60)),
            ]
        )
    )


@pytest.fixture(scope="module")
def data_dir(spark, small_dir, contents, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    files_df = spark.createDataFrame(contents.items(), "file_id bigint, content string")
    files_df.write.parquet(f"{folder}/csv_files.parquet")
    read_table(spark, small_dir, "saved_model").write.parquet(
        f"{folder}/saved_model.parquet"
    )
    return str(folder)


def test_bare_carriage_return_is_preserved_in_field(table):
    files_df = table("file_id bigint, content string", [(1, "tool,label\na\rb,1\n")])
    assert collect_sorted_tuples(
        exports.read_exports(files_df).select("tool", "label")
    ) == [("a\rb", 1.0)]
