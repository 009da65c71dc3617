"""Sample a corpus to match target token shares across several columns at once.

Token counts are aggregated per cell (a combination of column values). Iterative proportional
fitting, or raking (Deming and Stephan, 1940), fits the cells to each column's targets, subject to
sampling without replacement. Only non-empty cells are stored. Small cell tables are raked on the
driver and large ones run the same algorithm with joins, so columns can have any cardinality.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    substr,
    try_divide,
    when,
)

from alarmsieve.functions.columns import named
from alarmsieve.functions.randomness import uniform
from alarmsieve.llm.documents import unique_column_name
from alarmsieve.llm.staging import materialize_to_staging
from alarmsieve.operators.joins import enable_skew_join
from alarmsieve.runtime import checkpoint, create_local_dataframe
from alarmsieve.settings import DEFAULT_SEED, require

_CELLS_IN_MEMORY = 1 << 18
_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-10
_MAX_FACTOR = 1e9

# A key is _REST (unlisted values), _NULL, or the _TEXT prefix followed by the value as a string.
_REST, _NULL, _TEXT = "*", "-", "="


def _key(value: Column) -> Column:
    return coalesce(concat(lit(_TEXT), value.cast("string")), lit(_NULL))


@dataclass(frozen=True)
class Weights:
    """Explicit target weights per column value.

    Values are compared as strings, and ``None`` matches null. Unlisted values share ``rest``.
    """

    by_value: Mapping[str | None, float]
    rest: float = 0.0

    @property
    def _by_key(self) -> dict[str, float]:
        keys = (
            _NULL if value is None else f"{_TEXT}{value}" for value in self.by_value
        )
        return {
            _REST: float(self.rest),
            **dict(zip(keys, map(float, self.by_value.values()))),
        }

    def key(self, value: Column) -> Column:
        """Map a column value to its target key."""
        return when(_key(value).isin(*self._by_key), _key(value)).otherwise(_REST)

    def weights(self, totals: DataFrame) -> DataFrame:
        """Add ``weight`` to the totals per ``key``; targets absent from the data get zero totals."""
        require(
            all(weight >= 0 for weight in self._by_key.values()),
            "weights must not be negative",
        )
        weights_df = create_local_dataframe(
            totals.sparkSession, self._by_key.items(), "key string, weight double"
        )
        return weights_df.join(totals, "key", "left").fillna(0)


@dataclass(frozen=True)
class TemperatureWeights:
    """Target weights of ``tokens ** exponent``: 1 preserves the shares, 0 makes them uniform.

    Every value with a positive token count gets its own weight.
    """

    exponent: float = 0.5

    def key(self, value: Column) -> Column:
        """Map a column value to its target key."""
        return _key(value)

    def weights(self, totals: DataFrame) -> DataFrame:
        """Add a ``weight`` column computed from the ``tokens`` per ``key``."""
        weight = when(col("tokens") > 0, F.pow("tokens", lit(self.exponent))).otherwise(
            0.0
        )
        return totals.withColumn("weight", weight)


Targets = Mapping[str, Weights | TemperatureWeights]


def _cell(targets: Targets) -> Column:
    """Build a row's cell identifier: an array with one key per target column."""
    return array(*(target.key(named(column)) for column, target in targets.items()))


def _with_marginal_key(cells: DataFrame, place: int) -> DataFrame:
    return cells.withColumn("key", col("cell")[place])


def _marginal_totals(
    cells: DataFrame, place: int, **measures: Column | str
) -> DataFrame:
    """Sum each measure per ``key`` of the target column at index ``place``."""
    sums = (F.sum(measure).alias(name) for name, measure in measures.items())
    return _with_marginal_key(cells, place).groupBy("key").agg(*sums)


def _allocate_quotas(
    weights: np.ndarray, supply: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget by weight, capping quotas at ``supply`` and redistributing the excess."""
    quotas = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = budget - quotas[~is_active].sum()
        quotas[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        is_capped = is_active & (quotas > supply)
        if not is_capped.any():
            break
        quotas[is_capped], is_active = supply[is_capped], is_active & ~is_capped
    return quotas


def rake(
    tokens: np.ndarray, key_indices: list[np.ndarray], quotas: list[np.ndarray]
) -> np.ndarray:
    """Fit cell sampling probabilities to the quotas by iterative proportional fitting.

    Each probability is a product of one factor per column, capped at 1. For each column,
    ``key_indices`` maps every cell to its index in that column's ``quotas``.
    """
    factors = np.ones(len(tokens))
    for _ in range(_MAX_ITERATIONS):
        previous = factors
        for indices, quota in zip(key_indices, quotas):
            expected = np.bincount(indices, tokens * np.minimum(factors, 1), len(quota))
            scale = np.divide(
                quota, expected, out=np.zeros(len(quota)), where=expected > 0
            )
            factors = np.minimum(factors * scale[indices], _MAX_FACTOR)
        if (
            np.abs(np.minimum(factors, 1) - np.minimum(previous, 1)).max(initial=0)
            < _TOLERANCE
        ):
            break
    return np.minimum(factors, 1)


def _raked_in_memory(
    cells: DataFrame, weight_dfs: list[DataFrame], budget: float
) -> DataFrame:
    """Rake a small cell table to each column's weights on the driver, adding ``probability``."""
    table = cells.coalesce(1).sortWithinPartitions("cell").toArrow()
    tokens = table["tokens"].to_numpy().astype(float)
    weights, key_indices = [], []
    for col_idx, weights_df in enumerate(weight_dfs):
        weight_table = weights_df.toArrow().sort_by("key")
        keys = pc.list_element(table["cell"], col_idx)
        weights.append(weight_table["weight"].to_numpy())
        key_indices.append(
            pc.index_in(keys, weight_table["key"].combine_chunks()).to_numpy()
        )
    eligible_tokens = tokens * np.all(
        [w[idx] > 0 for w, idx in zip(weights, key_indices)], axis=0
    )
    quotas = [
        _allocate_quotas(w, np.bincount(idx, eligible_tokens, len(w)), budget)
        for w, idx in zip(weights, key_indices)
    ]
    raked = table.append_column(
        "probability", pa.array(rake(tokens, key_indices, quotas))
    )
    return cells.sparkSession.createDataFrame(raked)


def _allocate_quotas_distributed(marginals: DataFrame, budget: float) -> DataFrame:
    """Distributed ``_allocate_quotas``, given a positive ``weight`` and ``supply`` per ``key``."""
    weight, supply = col("weight"), col("supply")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale > supply
        n_capped, capped_supply, active_weight = marginals.agg(
            count_if(is_capped),
            F.sum(when(is_capped, supply)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not active_weight:
            return marginals.select("key", least(weight * scale, supply).alias("quota"))
        scale = max(scale, (budget - (capped_supply or 0)) / active_weight)
        prev_n_capped = n_capped


def _checkpoint_without_stats(rows: DataFrame) -> DataFrame:
    """Checkpoint and drop the plan's size estimate, which each self-join would otherwise square."""
    spark = rows.sparkSession
    jdf = checkpoint(rows)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _rake_distributed(
    cells: DataFrame, weight_dfs: list[DataFrame], budget: float
) -> DataFrame:
    """Distributed ``_raked_in_memory`` that does not collect cells or weights to the driver."""
    weight_dfs = [
        materialize_to_staging(df.filter("weight > 0"), "mixture-weights")
        for df in weight_dfs
    ]
    eligible_cells = cells
    for col_idx, weights_df in enumerate(weight_dfs):
        eligible_cells = _with_marginal_key(eligible_cells, col_idx).join(
            weights_df, "key", "left_semi"
        )
    eligible_cells = materialize_to_staging(
        eligible_cells.drop("key"), "mixture-wanted"
    )
    quotas = []
    for col_idx, weights_df in enumerate(weight_dfs):
        marginals = weights_df.join(
            _marginal_totals(eligible_cells, col_idx, supply="tokens"), "key"
        )
        quotas.append(
            _allocate_quotas_distributed(
                materialize_to_staging(marginals, "mixture-supply"), budget
            )
        )

    probability = least("factor", lit(1.0))
    scale = coalesce(try_divide("quota", "drawn"), lit(0.0))
    factor = least(col("factor") * scale, lit(_MAX_FACTOR)).alias("factor")
    cells = cells.withColumn("factor", lit(1.0))
    for _ in range(_MAX_ITERATIONS):
        cells = cells.withColumn("before", probability)
        for col_idx, quota in enumerate(quotas):
            expected = _marginal_totals(
                cells, col_idx, drawn=col("tokens") * probability
            ).join(quota, "key")
            joined = _with_marginal_key(cells, col_idx).join(
                enable_skew_join(expected), "key", "left"
            )
            cells = _checkpoint_without_stats(
                joined.select("cell", "tokens", "before", factor)
            )
        if cells.filter(F.abs(probability - col("before")) >= _TOLERANCE).isEmpty():
            break
    return materialize_to_staging(
        cells.select("cell", "tokens", probability.alias("probability")), "mixture"
    )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities per cell, with a report of the resulting marginals."""

    targets: Targets
    cells: DataFrame
    """The ``tokens`` and sampling ``probability`` of each non-empty ``cell``."""
    n_cells: int
    budget: float

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the available, target and expected token counts for each column value."""
        expected = col("tokens") * col("probability")
        marginals = []
        for col_idx, target in enumerate(self.targets.values()):
            weights_df = target.weights(
                _marginal_totals(
                    self.cells, col_idx, tokens="tokens", expected=expected
                )
            )
            total_weight = weights_df.agg(F.sum("weight").alias("all_weight"))
            marginals.append(
                weights_df.crossJoin(broadcast(total_weight)).withColumn(
                    "place", lit(col_idx)
                )
            )
        columns = create_local_dataframe(
            spark, enumerate(self.targets), "place int, column string"
        )
        report_df = reduce(DataFrame.unionByName, marginals).join(
            broadcast(columns), "place"
        )
        key = col("key")
        share = coalesce(try_divide("weight", "all_weight"), lit(0.0))
        return report_df.orderBy("place", "key").select(
            "column",
            when(key.startswith(_TEXT), substr(key, lit(2))).alias("value"),
            (key == _REST).alias("is_rest"),
            col("tokens").cast("double"),
            (share * self.budget).alias("target_tokens"),
            col("expected").alias("expected_tokens"),
        )

    def draw(
        self, docs: DataFrame, seed: int = DEFAULT_SEED, id_col: str = "doc_id"
    ) -> DataFrame:
        """Add each row's ``probability`` and a ``selected`` flag sampled deterministically by id.

        Rows with the same id get the same random number; rows with a null id derive it from all
        their columns. Cells not seen during fitting have probability 0.
        """
        cell_col = unique_column_name(docs, "_cell")
        prob_col = unique_column_name(docs, "_chance")
        cells = self.cells.select("cell", "probability").toDF(cell_col, prob_col)
        lookup = broadcast(cells) if self.n_cells <= _CELLS_IN_MEMORY else cells
        joined = docs.withColumn(cell_col, _cell(self.targets)).join(
            lookup, cell_col, "left"
        )
        content = when(
            named(id_col).isNull(), struct(*map(named, docs.columns)).cast("string")
        )
        probability = coalesce(prob_col, lit(0.0))
        is_selected = uniform(seed, "mixture", named(id_col), content) < probability
        flagged = joined.withColumns(
            {"probability": probability, "selected": is_selected}
        )
        return flagged.drop(cell_col, prob_col)


def fit_mixture(
    docs: DataFrame,
    targets: Targets,
    token_share: float = 0.5,
    tokens_col: str = "n_tokens",
) -> Mixture:
    """Fit probabilities that sample ``token_share`` of all tokens in the target proportions.

    A value with too few tokens is kept in full and its shortfall is redistributed to other values.
    If column targets conflict, the last column is matched most closely; ``Mixture.report`` shows
    how far the others deviate.

    Null is treated as a regular value. Null or negative token counts are treated as 0, and those
    rows use their cell's probability. Duplicate rows are all counted. If the input has no tokens or
    no rows, every probability is 0.
    """
    require(
        bool(targets) and 0 <= token_share <= 1,
        "name a column, and a token share from 0 to 1",
    )
    cell_tokens = F.sum(greatest(named(tokens_col).cast("long"), lit(0))).alias(
        "tokens"
    )
    cells = materialize_to_staging(
        docs.groupBy(_cell(targets).alias("cell")).agg(cell_tokens), "mixture-cells"
    )
    n_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    budget = float(token_share * (total_tokens or 0))
    weight_dfs = [
        target.weights(_marginal_totals(cells, col_idx, tokens="tokens"))
        for col_idx, target in enumerate(targets.values())
    ]
    rake_fn = _raked_in_memory if n_cells <= _CELLS_IN_MEMORY else _rake_distributed
    return Mixture(dict(targets), rake_fn(cells, weight_dfs, budget), n_cells, budget)
