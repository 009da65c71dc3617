"""Queries that prepare data for training: encoding, splitting and oversampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from alarmsieve.jobs.train import write_balanced_sets
from alarmsieve.operators import encoding, oversampling, splitting
from alarmsieve.operators.features import training_rows
from alarmsieve.operators.findings import finding_context
from alarmsieve.plans.inputs import (
    AS_OF,
    encode_training_data,
    load_saved_bundle,
    load_scanner_tables,
    training_data,
)
from alarmsieve.runtime import scratch_folder
from alarmsieve.schemas import LABEL, ROW_ID
from alarmsieve.settings import Approximation
from alarmsieve.sources.tables import read_table

# Approximate neighbours are within twice the true neighbour's distance, and nearly always exact.
APPROXIMATE = Approximation(slack=1.0)
EMBEDDING_WIDTH = 64


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit category maps on the training data and return its numerically encoded rows."""
    return encode_training_data(spark, data_dir).rows


def fit_category_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save category-to-code maps for the training data's categorical features."""
    training_df = training_data(spark, data_dir)
    columns = encoding.categorical_columns(
        training_df, encoding.feature_columns(training_df)
    )
    category_maps, categories_df = encoding.fit_categories(training_df, columns)
    category_maps.save(spark, output or scratch_folder(spark, "maps"))
    return categories_df.withColumn("code", col("code").cast("int"))


def apply_category_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training data with the saved model's maps, using -1 for unseen categories."""
    features_df = training_data(spark, data_dir).drop(LABEL)
    return load_saved_bundle(spark, data_dir).categories.encode(features_df)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scanners and ecosystems in current findings that are not in the saved model's maps."""
    context_df = finding_context(load_scanner_tables(spark, data_dir))
    unseen_df = encoding.unseen_categories(
        context_df, load_saved_bundle(spark, data_dir).categories
    )
    return unseen_df.withColumnRenamed("n_rows", "n_findings")


def encode_large_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the high-cardinality string columns of ``packages`` and save the category maps."""
    packages_df = read_table(spark, data_dir, "packages")
    columns = ("purl", "ecosystem", "version")
    category_maps = encoding.fit_categories(packages_df, columns).maps
    category_maps.save(spark, output or scratch_folder(spark, "maps"))
    code_cols = [col(name).alias(f"{name}_code") for name in columns]
    return category_maps.encode(packages_df, "bigint").select(
        col("id").alias("package_id"), *code_cols
    )


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode advisory statuses as integer class labels."""
    cves_df = read_table(spark, data_dir, "cves").select(
        col("id").alias("cve_id"), "status"
    )
    return encoding.encode_label(cves_df, "status")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per class, along with the expected counts after oversampling."""
    return encoding.class_distribution(training_data(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 25% of the training data as a test set, stratified by class."""
    split_df = splitting.stratified_split(training_data(spark, data_dir))
    return split_df.select(ROW_ID, LABEL, splitting.SPLIT, "class_test_rows")


def approximate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 25% of the training data; split assignments stay stable as rows are added."""
    return splitting.approximate_split(
        training_data(spark, data_dir).select(ROW_ID, LABEL)
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to one of five cross-validation folds."""
    return splitting.assign_folds(training_data(spark, data_dir).select(ROW_ID, LABEL))


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class row."""
    dataset = encode_training_data(spark, data_dir)
    return oversampling.find_minority_neighbours(dataset.rows, dataset.features)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per minority-class row, shuffling fewer rows."""
    dataset = encode_training_data(spark, data_dir)
    return oversampling.find_minority_neighbours(
        dataset.rows, dataset.features, leeway=APPROXIMATE
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the encoded training data with SMOTE, returning original and synthetic rows."""
    dataset = encode_training_data(spark, data_dir)
    return oversampling.oversample(dataset.rows, dataset.features).rows


def approximate_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SMOTE with approximate neighbours and return only the synthetic rows."""
    dataset = encode_training_data(spark, data_dir)
    balanced_df = oversampling.oversample(
        dataset.rows, dataset.features, leeway=APPROXIMATE
    ).rows
    synthetic_df = balanced_df.filter(oversampling.SYNTHETIC).drop(
        oversampling.SYNTHETIC
    )
    return synthetic_df.withColumnRenamed(ROW_ID, "sample_no")


def smote_many_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic embeddings to oversample every class to the majority class size."""
    vectors_df = read_table(spark, data_dir, "embeddings").toDF("id", "vector", LABEL)
    synthetic_df = oversampling.generate_synthetic_vectors(vectors_df, EMBEDDING_WIDTH)
    return synthetic_df.withColumnRenamed("vector", "embedding")


def balanced_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an oversampled train set and a test set from the scanner tables; return row counts."""
    training_df = training_rows(load_scanner_tables(spark, data_dir), AS_OF)
    return write_balanced_sets(training_df, output or scratch_folder(spark, "balanced"))
