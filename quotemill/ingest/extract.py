"""Fetch paginated market listings with retries."""

import time
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from quotemill.ingest.snapshots import parse_bodies
from quotemill.sources.endpoint import Endpoint
from quotemill.sources.landing import PAGE_KEY
from quotemill.sources.scratch import Scratch

MAX_RETRIES = 2


def with_record_counts(responses: DataFrame) -> DataFrame:
    """Return ``(batch_id, page, records, body)``, where ``records`` is null unless the body is a JSON array."""
    return parse_bodies(responses).selectExpr(
        *PAGE_KEY, "bigint(array_size(elements)) as records", "body"
    )


def fetch_pages(
    pages: DataFrame,
    endpoint: Endpoint,
    scratch: Scratch,
    retries: int = MAX_RETRIES,
    retry_delay_seconds: float = 0,
) -> DataFrame:
    """Return the ``attempt``, ``records`` and ``body`` of each page's first successful response, or nulls.

    A response is successful if its status is below 400 and its body is a JSON array. Each attempt requests
    only the pending pages, and the retry delay does not block an executor. Responses are materialized
    immediately, so recomputing a lost task never calls the endpoint again.
    """
    pending_pages, responses = pages, []
    for attempt in range(1, retries + 2):
        counted = with_record_counts(
            endpoint(pending_pages, attempt).filter("http_status < 400")
        )
        successful = scratch.keep(counted).filter("records is not null")
        responses.append(
            successful.selectExpr(*PAGE_KEY, f"{attempt} as attempt", "records", "body")
        )
        pending_pages = pending_pages.join(
            successful.select(*PAGE_KEY), PAGE_KEY, "anti"
        )
        observation = Observation()
        if attempt > retries:
            break
        pending_pages = scratch.keep(
            pending_pages.observe(observation, expr("count(*) as pages"))
        )
        if not observation.get["pages"]:
            break
        time.sleep(retry_delay_seconds)
    return reduce(DataFrame.union, responses).unionByName(
        pending_pages, allowMissingColumns=True
    )


def run_outcomes(fetched: DataFrame) -> DataFrame:
    """Return each run's counts and status: ``landed`` if every page was fetched, otherwise ``failed``."""
    pages = (
        fetched.repartition("batch_id")
        .groupBy(*PAGE_KEY)
        .agg(expr("max(records) as records"))
    )
    runs = pages.groupBy("batch_id").agg(
        expr("count(*) as pages"),
        expr("count_if(records is null) as failed_pages"),
        expr("sum(records) as records"),
    )
    return runs.selectExpr(
        "batch_id",
        "if(failed_pages = 0, 'landed', 'failed') as status",
        "pages",
        "failed_pages",
        "if(failed_pages = 0, records, null) as records_count",
    )
