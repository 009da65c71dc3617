"""Score rows with a model bundle. Scoring needs no shuffle and supports streaming DataFrames."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from alarmsieve.functions.columns import pushdown_barrier, named, number
from alarmsieve.functions.metrics import predict_label, logistic
from alarmsieve.functions.trees import margin_steps
from alarmsieve.model.bundle import Bundle
from alarmsieve.model.forest import Forest, feature_matrix
from alarmsieve.runtime import estimate_bytes_per_core
from alarmsieve.settings import require

MARGIN = "margin"
PROBABILITY = "probability"
PREDICTION = "prediction"

# Decision threshold used when none has been chosen for a model.
DEFAULT_THRESHOLD = 0.5

# Input bytes per core, per _PER_NODES tree nodes, needed to amortise codegen in every task.
_MIN_COMPILED_BYTES_PER_CORE = 2 << 20
_PER_NODES = 10_000

# Limit the size of a compiled forest: it is part of the query plan sent to every task.
_MAX_COMPILED_NODES = 1 << 17


def encode_model_inputs(rows: DataFrame, bundle: Bundle) -> DataFrame:
    """Encode the bundle's features, matched by name; other columns pass through unchanged."""
    missing_features = [name for name in bundle.features if name not in rows.columns]
    require(
        not missing_features,
        f"the rows lack these features of the model: {', '.join(missing_features)}",
    )
    return bundle.categories.encode(rows)


def feature_values(forest: Forest) -> list[Column]:
    """Return the encoded features as doubles in model order, with null for missing values."""
    return [number(name) for name in forest.features]


def with_margin(
    encoded: DataFrame, forest: Forest, compiled: bool | None = None
) -> DataFrame:
    """Add a ``margin`` column to encoded rows.

    Compiling the trees to a Spark expression gives about twice the throughput of the Arrow UDF,
    but takes seconds. By default they are therefore compiled only for large inputs; set
    ``compiled`` to override this. Both paths return the same columns and values.
    """
    if compiled is None:
        n_nodes = len(forest.nodes)
        break_even_bytes = _MIN_COMPILED_BYTES_PER_CORE * max(n_nodes / _PER_NODES, 1)
        compiled = (
            n_nodes <= _MAX_COMPILED_NODES
            and estimate_bytes_per_core(encoded) > break_even_bytes
        )
    input_cols = {
        f"_input_{index}": value for index, value in enumerate(feature_values(forest))
    }
    df = encoded.withColumns(input_cols).withColumn(MARGIN, lit(0.0))
    input_names = list(input_cols)
    steps = (
        margin_steps(forest, input_names, MARGIN)
        if compiled
        else [_compute_margin_with_arrow(forest, input_names)]
    )
    for step in steps:
        summed = df.withColumn("_sum", step).drop(MARGIN)
        df = summed.select("*", pushdown_barrier(margin=col("_sum"))).drop("_sum")
    return df.drop(*input_names)


def _compute_margin_with_arrow(forest: Forest, input_names: list[str]) -> Column:
    @arrow_udf("double")
    def predict_margins(*columns: pa.Array) -> pa.Array:
        return pa.array(forest.margins(feature_matrix(columns)))

    return predict_margins(*input_names)


def with_scores(encoded: DataFrame, forest: Forest, threshold: float) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction`` to encoded rows."""
    scored = with_margin(encoded, forest).withColumn(PROBABILITY, logistic(col(MARGIN)))
    return scored.withColumn(PREDICTION, predict_label(col(PROBABILITY), threshold))


def score(rows: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction`` to raw rows, preserving input values."""
    score_cols = (MARGIN, PROBABILITY, PREDICTION)
    raw_aliases = {
        f"_raw_{index}": name
        for index, name in enumerate(rows.columns)
        if name not in score_cols
    }
    with_raw_copies = rows.withColumns(
        {alias: named(name) for alias, name in raw_aliases.items()}
    )
    scored = with_scores(
        encode_model_inputs(with_raw_copies, bundle), bundle.forest, bundle.threshold
    )
    return scored.select(*raw_aliases, *score_cols).toDF(
        *raw_aliases.values(), *score_cols
    )
