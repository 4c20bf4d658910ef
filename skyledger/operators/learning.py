"""Small linear models. Spark aggregates the rows into a small Gram matrix, which is all the driver collects."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from skyledger.folders import HadoopPath

# Floating-point summation order varies between runs, so round to keep models reproducible.
DIGITS = 6


def moments(df: DataFrame, columns: Sequence[Column]) -> tuple[int, np.ndarray]:
    """Return the row count and the Gram matrix (sums of pairwise products) of ``columns``. Nulls count as 0."""
    values_df = df.select(
        *(column.cast("double").alias(f"v{i}") for i, column in enumerate(columns))
    )
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    count, *sums = values_df.selectExpr(
        "count(*)", *(f"coalesce(sum(v{i} * v{j}), 0)" for i, j in pairs)
    ).first()
    matrix = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums):
        matrix[i, j] = matrix[j, i] = total
    return count, matrix


def fit_ridge(
    df: DataFrame, features: Mapping[str, Column], target: Column, penalty: float = 1.0
) -> dict[str, float]:
    """Fit a ridge regression and return weights by feature name. The L2 penalty shrinks undetermined weights to 0."""
    _, matrix = moments(df.filter(target.isNotNull()), [*features.values(), target])
    weights = np.linalg.solve(
        matrix[:-1, :-1] + penalty * np.eye(len(features)), matrix[:-1, -1]
    )
    return dict(zip(features, weights.round(DIGITS).tolist()))


def predict(features: Mapping[str, Column], weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the features, treating nulls as 0."""
    return reduce(
        add,
        (coalesce(value, lit(0.0)) * weights[name] for name, value in features.items()),
    )


@dataclass(frozen=True)
class StationModel:
    """A fitted model with global parameters and a table with one row per station ``id``."""

    parameters: dict[str, float]
    stations: DataFrame

    def save(self, path: str) -> None:
        """Save the model to a new folder. It can be loaded once ``model.json``, which is written last, exists."""
        folder = HadoopPath(self.stations.sparkSession, path)
        self.stations.write.parquet(str(folder / "stations"))
        metadata = {
            "parameters": self.parameters,
            "stations": self.stations.schema.jsonValue(),
        }
        (folder / "model.json").write_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StationModel":
        folder = HadoopPath(spark, path)
        metadata = json.loads((folder / "model.json").read_text())
        stations = spark.read.schema(StructType.fromJson(metadata["stations"])).parquet(
            str(folder / "stations")
        )
        return cls(metadata["parameters"], stations)
