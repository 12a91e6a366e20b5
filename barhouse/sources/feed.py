"""Requesting intraday quotes for a watchlist and landing each response as a payload row.

Requests are spread over executors by shard: each shard's symbols are fetched
one after another in request order (as a rate-limited feed expects), while
different shards run in parallel.  The transport is injectable, so the same job
runs against the live HTTP feed or against recorded responses.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.operators.ordinal import global_ordinal
from barhouse.operators.sizing import discard, materialize
from barhouse.plans.warehouse import Warehouse
from barhouse.plans.watch import active_entries

# Query parameters of the feed's intraday request.
FUNCTION = "TIME_SERIES_INTRADAY"
INTERVAL = "15min"
OUTPUT_SIZE = "full"


class HttpTransport:
    """GET ``base_url`` with the intraday parameters; returns (status, body text)."""

    def __init__(self, base_url: str, api_key: str, timeout: float = 60.0):
        self.base_url = base_url
        self.api_key = api_key
        self.timeout = timeout

    def __call__(self, symbol: str) -> tuple[int, str]:
        params = {
            "function": FUNCTION,
            "symbol": symbol,
            "interval": INTERVAL,
            "outputsize": OUTPUT_SIZE,
            "apikey": self.api_key,
        }
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


class ReplayTransport:
    """Answers each symbol with a recorded response from a Parquet dataset.

    The dataset holds ``requested_symbol``, ``http_status`` and ``body``; a symbol
    without a recording gets an error body, as an unknown symbol would.
    """

    def __init__(self, path: str):
        self.path = path
        self._cache: dict[str, tuple[int, str]] | None = None

    def _load(self, symbols: list[str]) -> None:
        import pyarrow.dataset as ds

        table = ds.dataset(self.path, format="parquet").to_table(
            columns=["requested_symbol", "http_status", "body"],
            filter=ds.field("requested_symbol").isin(symbols),
        )
        self._cache = {
            s: (int(st), b)
            for s, st, b in zip(table["requested_symbol"].to_pylist(), table["http_status"].to_pylist(),
                                table["body"].to_pylist())
        }

    def prepare(self, symbols: list[str]) -> None:
        self._load(symbols)

    def __call__(self, symbol: str) -> tuple[int, str]:
        if self._cache is None:
            self._load([symbol])
        return self._cache.get(symbol, (200, '{"Error Message": "Invalid API call."}'))


def request_plan(active: DataFrame, batch_id: int, first_request_seq: int) -> DataFrame:
    """Number the active entries' requests: shards in id order, symbols by ``rn`` within a shard.

    ``active`` holds watch entries with shard_id, symbol and rn (see
    ``plans.watch.active_entries``); (shard_id, rn) is unique.
    """
    numbered = global_ordinal(active, "_seq", [F.col("shard_id"), F.col("rn")])
    return numbered.select(
        (F.lit(first_request_seq) + F.col("_seq")).cast("bigint").alias("request_seq"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "shard_id",
        "rn",
        F.col("symbol").alias("requested_symbol"),
    )


def fetch_quotes(plan: DataFrame, transport) -> DataFrame:
    """Run the requested fetches and return the stored payload rows (``schemas.QUOTE_PAYLOADS``).

    The responses are written once, so reading the result again sends no further request.  Pass the
    result to ``Warehouse.refresh`` to bring it to the marts.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            part = part.sort_values(["shard_id", "rn"])
            if hasattr(transport, "prepare"):
                transport.prepare(part["requested_symbol"].tolist())
            for seq, batch, symbol in zip(part["request_seq"], part["batch_id"], part["requested_symbol"]):
                sent = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, body = transport(symbol)
                yield pd.DataFrame([(seq, batch, symbol, sent, status, body)], columns=S.QUOTE_PAYLOADS.fieldNames())

    # A plan is small, so Spark would put all shards into one task unless their number is given.
    side_by_side = 2 * plan.sparkSession.sparkContext.defaultParallelism
    ordered = plan.repartition(side_by_side, "shard_id").sortWithinPartitions("shard_id", "rn")
    return materialize(ordered.mapInPandas(fetch, S.QUOTE_PAYLOADS))


def load_watchlist(wh: Warehouse, watchlist: DataFrame, at: dt.datetime, transport, batch_id: int, first_request_seq: int = 0) -> None:
    """One whole run: request every symbol listed at ``at``, land and load the responses, refresh core and marts.

    Shards are requested side by side, the entries of a shard in order, each once.  The stored responses
    are discarded once they are loaded; rejected ones stay in the warehouse's quarantine.
    """
    responses = fetch_quotes(request_plan(active_entries(watchlist, at), batch_id, first_request_seq), transport)
    wh.refresh(responses)
    discard(responses)
