"""Build document keys and join per-document results back to the input rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from alarmsieve.functions.columns import named

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

_MAX_ID = (1 << 63) - 1

ResultColumnsBuilder = Callable[[Column], Mapping[str, Column]]


def text_or_empty(text_col: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(named(text_col).cast("string"), lit(""))


def utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(text_col).cast("binary")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that identifies and sorts documents by id (nulls last), then by text hash.

    The key is never null and depends only on the row, so it is stable across scans and retries.
    """
    return struct(
        coalesce(named(id_col).cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64(named(text_col)).alias("version"),
    )


def compact_document_key(docs_df: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a key like ``document_key``, but skip hashing the text if all ids are unique."""
    key = document_key(id_col, text_col)
    doc_id = key["id"].alias("id")
    has_unique_ids = docs_df.groupBy(doc_id).count().filter("count > 1").count() == 0
    return (
        struct(doc_id, lit(0).cast("long").alias("version")) if has_unique_ids else key
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase name until it matches no existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so downstream filters don't re-evaluate it per reference."""
    return explode(array(value))


def with_derived_columns(
    df: DataFrame, value: Column, build_columns: ResultColumnsBuilder
) -> DataFrame:
    """Compute an expensive value once per row, and add the columns ``build_columns`` derives."""
    temp_col = unique_column_name(df, "_value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(build_columns(col(temp_col))))
        .drop(temp_col)
    )


def with_joined_results(
    df: DataFrame,
    join_key: Column,
    results_df: DataFrame,
    build_columns: ResultColumnsBuilder,
) -> DataFrame:
    """Left join a table with one row per ``document``, and add the columns from ``build_columns``.

    ``build_columns`` receives the matched row as a struct, which is null if there is no match.
    """
    temp_col = unique_column_name(df, "_found")
    lookup_df = results_df.select(struct("*").alias(temp_col))
    joined_df = df.join(lookup_df, join_key == col(temp_col)["document"], "left")
    return joined_df.withColumns(dict(build_columns(col(temp_col)))).drop(temp_col)
