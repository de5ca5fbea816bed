"""Shared model utilities: time-based holdout splits and model persistence."""

import json
from dataclasses import asdict
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import datediff, lit

from quotemill.operators.ranking import max_subquery
from quotemill.sources.tables import write_new_table

HELD_OUT_DAYS = 14

Model = TypeVar("Model")


def is_held_out(daily: DataFrame, holdout_days: int = HELD_OUT_DAYS) -> Column:
    """Return a predicate matching the ``holdout_days`` calendar days that end on the latest date in ``daily``."""
    return datediff(max_subquery(daily, "extract_date"), "extract_date") < holdout_days


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a model's parameters as a single JSON document to a new or empty directory."""
    write_new_table(
        spark.range(1, numPartitions=1).select(lit(json.dumps(asdict(model)))),
        path,
        file_format="text",
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by ``save_model``."""
    return model_class(**json.loads(spark.read.text(path).first()[0]))


def linear_predictor_expr(intercept: float, weights: dict[str, float]) -> str:
    """Return SQL for the intercept plus the weighted sum of columns."""
    return " + ".join(
        [
            f"{intercept!r}D",
            *(f"{weight!r}D * {name}" for name, weight in weights.items()),
        ]
    )
