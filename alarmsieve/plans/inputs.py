"""Shared constants and input loaders for the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from alarmsieve.model.bundle import Bundle
from alarmsieve.operators.encoding import Dataset, prepare_dataset
from alarmsieve.settings import FixedFit
from alarmsieve.sources.tables import ScannerTables, read_table

AS_OF = date(2025, 1, 1)
SHORT_FIT = FixedFit(rounds=10)


def load_scanner_tables(spark: SparkSession, data_dir: str) -> ScannerTables:
    """Load the scanner tables from ``data_dir``."""
    return ScannerTables.from_folder(spark, data_dir)


def load_saved_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """Load the model bundle from the ``saved_model`` table."""
    return Bundle.from_table(read_table(spark, data_dir, "saved_model"))


def training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, labelled feature rows from the ``training_data`` table."""
    return read_table(spark, data_dir, "training_data")


def encode_training_data(spark: SparkSession, data_dir: str) -> Dataset:
    """Fit category maps on the training data and return the encoded dataset."""
    return prepare_dataset(training_data(spark, data_dir))
