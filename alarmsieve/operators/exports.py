"""Read CSV exports that arrive as rows of ``file_id`` and ``content``, each with its own header.

Spark's CSV reader requires the same header for all files and cannot number records, so the text is
parsed with built-in expressions. Reading and scoring are stateless and also support streaming.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from alarmsieve.functions import csv_text
from alarmsieve.functions.columns import pushdown_barrier, quote_identifier
from alarmsieve.model.bundle import Bundle
from alarmsieve.operators.scoring import (
    PREDICTION,
    PROBABILITY,
    feature_values,
    encode_model_inputs,
    score,
)
from alarmsieve.runtime import repartition_across_cores
from alarmsieve.schemas import FEATURE_TYPES, FEATURES, LABEL

RECORD_KEY = ("file_id", "record_no")
REASON = "reason"

_CHUNK_RECORDS = 500


class Layout(NamedTuple):
    """The expected schema of an export: its features and the columns to read as strings."""

    features: Sequence[str] = FEATURES
    texts: Sequence[str] = tuple(
        name for name in FEATURES if FEATURE_TYPES[name] == "string"
    )

    @classmethod
    def of(cls, bundle: Bundle) -> "Layout":
        """Build a layout from a bundle's features and the label type it was trained on."""
        string_cols = bundle.categories.features
        if any(
            isinstance(value, str | bool) for value in bundle.config.get("classes", ())
        ):
            string_cols.append(LABEL)
        return cls(bundle.features, string_cols)

    @property
    def columns(self) -> list[str]:
        """Return the names of the columns to read: the features and the label."""
        return [*self.features, LABEL]


def _split_files(files_df: DataFrame) -> DataFrame:
    """Split each file into chunks of ``records``, each with its ``header`` and ``offset``.

    A file without records produces one empty chunk. Chunks are repartitioned so that large files
    are processed in parallel.
    """
    lines = pushdown_barrier(lines=csv_text.split_records(col("content")))
    header = transform(csv_text.split_fields(get("lines", 0)), csv_text.unquote)
    last_offset = greatest(size("lines") - 2, lit(0))
    offsets = sequence(lit(0), last_offset, lit(_CHUNK_RECORDS))
    records = F.slice("lines", col("offset") + 2, _CHUNK_RECORDS)
    return repartition_across_cores(
        files_df.select("file_id", lines)
        .withColumn("header", coalesce(header, array()))
        .withColumn("offset", explode(offsets))
        .select("file_id", "header", "offset", records.alias("records"))
    )


def _missing_features(layout: Layout) -> Column:
    return array_except(lit(list(layout.features)), "header")


def _read_records(
    chunks_df: DataFrame, layout: Layout, *passthrough_cols: str
) -> DataFrame:
    """Parse chunks into one row per record, with typed values and a ``reason`` if it is malformed.

    A file without records produces one row with a null ``record_no``.
    """
    names = lit(layout.columns)
    numeric_indices = [
        index for index, name in enumerate(layout.columns) if name not in layout.texts
    ]

    def parse_field(index: Column) -> Column:
        return csv_text.unquote(
            csv_text.null_if_missing(get("_fields", index), quoted=True)
        )

    def is_invalid_number(index: Column) -> Column:
        return ~csv_text.is_decimal(get("_values", index))

    header_indices = transform(
        names, lambda name: array_position("header", name).cast("int") - 1
    )
    first_invalid_col = get(
        names, get(F.filter(lit(numeric_indices), is_invalid_number), 0)
    )
    reason = when(
        size("_fields") > col("_width"), "more fields than the header"
    ).otherwise(concat(first_invalid_col, lit(" is not a number")))
    cast_exprs = [
        f"try_cast(_values[{index}] AS {'double' if index in numeric_indices else 'string'}) {quote_identifier(name)}"
        for index, name in enumerate(layout.columns)
    ]
    return (
        chunks_df.withColumns({"_places": header_indices, "_width": size("header")})
        .select("*", posexplode_outer("records").alias("_index", "_text"))
        .select("*", pushdown_barrier(_fields=csv_text.split_fields(col("_text"))))
        .withColumn("_values", transform("_places", parse_field))
        .select("*", pushdown_barrier(**{REASON: reason}))
        .selectExpr(
            "file_id",
            "offset + _index + 1 AS record_no",
            *passthrough_cols,
            *cast_exprs,
            REASON,
        )
    )


def read_exports(files_df: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Read every record by header name. Missing columns are null; bad records have a ``reason``."""
    return _read_records(_split_files(files_df), layout).dropna(subset="record_no")


def read_complete_exports(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Read records like ``read_exports``, but reject files with missing feature columns.

    A rejected file produces one row with a null ``record_no`` and the rejection ``reason``.
    """
    missing = _missing_features(layout)
    rejection_reason = when(size("header") == 0, "the file is empty").when(
        size(missing) > 0, concat(lit("missing features: "), array_join(missing, ","))
    )
    is_accepted = col("_refusal").isNull()
    validated_df = (
        _split_files(files_df)
        .select("*", pushdown_barrier(_refusal=rejection_reason))
        .filter(is_accepted | (col("offset") == 0))
        .withColumn("records", when(is_accepted, col("records")))
    )
    return (
        _read_records(validated_df, layout, "_refusal")
        .dropna(how="all", subset=["record_no", "_refusal"])
        .withColumn(REASON, coalesce("_refusal", REASON))
        .drop("_refusal")
    )


def _if_accepted(value: Column) -> Column:
    return when(col(REASON).isNull(), value)


def align_exports(files_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Return each record's ``features`` vector as the bundle expects, or a rejection ``reason``."""
    encoded_df = encode_model_inputs(
        read_complete_exports(files_df, Layout.of(bundle)), bundle
    )
    vector = array(*feature_values(bundle.forest))
    return encoded_df.select(
        *RECORD_KEY, _if_accepted(vector).alias("features"), REASON
    )


def score_exports(files_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Return each record's ``probability`` and ``prediction``, or a rejection ``reason``."""
    scored_df = score(read_complete_exports(files_df, Layout.of(bundle)), bundle)
    score_cols = [
        _if_accepted(col(name)).alias(name) for name in (PROBABILITY, PREDICTION)
    ]
    return scored_df.select(*RECORD_KEY, *score_cols, REASON)


def validate_exports(files_df: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Validate each file's header against the layout, and count its total and bad records."""
    missing = _missing_features(layout)
    header_check = struct(
        array_join(missing, ",").alias("missing_features"),
        array_join(array_except("header", lit(layout.columns)), ",").alias(
            "extra_columns"
        ),
        array_contains("header", LABEL).alias("has_label"),
        (size(missing) == 0).alias("can_score"),
    )
    return (
        _read_records(
            _split_files(files_df).withColumn("_check", header_check), layout, "_check"
        )
        .groupBy("file_id", "_check")
        .agg(count("record_no").alias("records"), count(REASON).alias("bad_records"))
        .select("file_id", "records", "bad_records", "_check.*")
    )


def infer_schemas(files_df: DataFrame) -> DataFrame:
    """Infer column types and roles per file, ignoring records with more fields than the header."""
    records_df = _split_files(files_df).withColumn("text", explode_outer("records"))
    fields_df = records_df.select(
        "*", pushdown_barrier(fields=csv_text.split_fields(col("text")))
    )
    is_valid_record = col("fields").isNotNull() & (size("fields") <= size("header"))
    columns = posexplode("header").alias("index", "column_name")
    cells_df = fields_df.select(
        "file_id", "fields", is_valid_record.alias("counts"), columns
    )
    cells_df = cells_df.withColumn("value", csv_text.unquote(get("fields", "index")))
    cells_df = cells_df.withColumn("value", csv_text.null_if_missing(col("value")))
    role = (
        when(col("column_name") == LABEL, "label")
        .when(col("inferred_type").isin("integer", "double"), "numeric")
        .otherwise("categorical")
    )
    return (
        cells_df.groupBy("file_id", (col("index") + 1).alias("position"), "column_name")
        .agg(
            csv_text.inferred_type(col("value"), col("counts")).alias("inferred_type"),
            count_if(col("counts") & col("value").isNull()).alias("missing"),
        )
        .withColumn("role", role)
    )
