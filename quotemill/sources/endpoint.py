"""Live and recorded endpoints for the paginated market listing API.

An endpoint is called with a DataFrame of ``(batch_id, page)`` and an attempt number. It makes one request
per page and returns ``(batch_id, page, http_status, body)``. A request with no response produces a null
status or no row.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

Endpoint = Callable[[DataFrame, int], DataFrame]

# Query parameters for ingestion: coins by descending market cap, with their recent price changes.
LISTING_PARAMETERS = {
    "vs_currency": "usd",
    "order": "market_cap_desc",
    "per_page": 50,
    "sparkline": "false",
    "price_change_percentage": "1h,24h,7d",
}


def build_page_requests(spark: SparkSession, batch_id: str, pages: int) -> DataFrame:
    """Build a batch's request rows for pages 1 through ``pages``."""
    return spark.range(1, pages + 1).select(
        lit(batch_id).alias("batch_id"), expr("int(id) as page")
    )


@dataclass(frozen=True)
class HttpEndpoint:
    """Fetches pages on the executors, with at most ``connections`` concurrent connections."""

    url: str
    parameters: Mapping[str, object] = field(default_factory=LISTING_PARAMETERS.copy)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30
    connections: int = 8

    def __call__(self, pages: DataFrame, attempt: int) -> DataFrame:
        repartitioned_df = pages.repartition(self.connections, "batch_id", "page")
        return repartitioned_df.mapInPandas(
            self._fetch_all, "batch_id string, page int, http_status int, body string"
        )

    def page_url(self, page: int) -> str:
        return f"{self.url}?{urlencode({**self.parameters, 'page': page})}"

    def _fetch_all(
        self, request_batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        for pdf in request_batches:
            for batch_id, page in zip(pdf.batch_id, pdf.page):
                status, body = self._fetch(page)
                yield pd.DataFrame(
                    [
                        {
                            "batch_id": batch_id,
                            "page": page,
                            "http_status": status,
                            "body": body,
                        }
                    ]
                )

    def _fetch(self, page: int) -> tuple[int | None, str | None]:
        request = Request(self.page_url(page), headers=dict(self.headers))
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status or 200, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class RecordedEndpoint:
    """Replays a request log, returning the response recorded for each attempt."""

    log: DataFrame

    def __call__(self, pages: DataFrame, attempt: int) -> DataFrame:
        responses = self.log.where(f"attempt = {attempt}").select(
            "batch_id", "page", "http_status", "body"
        )
        return responses.join(pages, ["batch_id", "page"], "semi")

    def pages(self) -> DataFrame:
        """Return the distinct ``(batch_id, page)`` pairs in the request log."""
        return self.log.select("batch_id", "page").distinct()
