"""Queries over CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from alarmsieve.jobs import score
from alarmsieve.operators import exports
from alarmsieve.plans.inputs import load_saved_bundle, training_data
from alarmsieve.runtime import scratch_folder
from alarmsieve.sources.csv_tables import read_csv, write_csv
from alarmsieve.sources.tables import read_table


def read_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw exports into one typed table, quarantining bad records with a rejection reason."""
    records = exports.read_exports(read_table(spark, data_dir, "csv_files"))
    return score.write_records(
        records, output or scratch_folder(spark, "records")
    ).accepted


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's schema and classify its columns as label, numeric or categorical."""
    return exports.infer_schemas(read_table(spark, data_dir, "csv_files"))


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export against the saved model's features and count its malformed records."""
    layout = exports.Layout.of(load_saved_bundle(spark, data_dir))
    return exports.validate_exports(read_table(spark, data_dir, "csv_files"), layout)


def align_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build feature vectors for the saved model, quarantining files with missing features."""
    files = read_table(spark, data_dir, "csv_files")
    vectors = exports.align_exports(files, load_saved_bundle(spark, data_dir))
    return score.write_records(
        vectors, output or scratch_folder(spark, "vectors")
    ).accepted


def score_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score raw exports with the saved model, quarantining input that cannot be scored."""
    files = read_table(spark, data_dir, "csv_files")
    bundle = load_saved_bundle(spark, data_dir)
    return score.score_exports(
        files, bundle, output or scratch_folder(spark, "scores")
    ).accepted


def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training data as CSV and read it back with the same schema."""
    output = output or scratch_folder(spark, "csv")
    df = training_data(spark, data_dir)
    write_csv(df, output)
    return read_csv(spark, output, df.schema)
