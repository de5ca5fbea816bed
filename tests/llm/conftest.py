import pytest
from pyspark.sql import DataFrame

from quotemill.sources.scratch import Scratch


@pytest.fixture
def whole_plan(monkeypatch):
    """Provide a function that returns the physical plans of a result and all materialized intermediates."""
    materialized, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: materialized.append(df) or original_keep(scratch, df),
    )

    def get_physical_plans(result: DataFrame) -> str:
        return "\n".join(
            df._jdf.queryExecution().executedPlan().toString()
            for df in [*materialized, result]
        )

    return get_physical_plans
