"""Declared schemas of every stored table.

Tables are always read with these schemas, so a partition column or an empty
folder can never change a type behind the code's back.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MEASURES = ("open", "high", "low", "close", "volume")

# The raw bar log and the deduplicated raw_data share one layout: measures stay
# text exactly as the feed sent them.
BAR_LOG = _schema(
    ("batch_id", LongType()),
    ("index", LongType()),
    ("date", TimestampNTZType()),
    ("currency", StringType()),
    *[(m, StringType()) for m in MEASURES],
)
RAW_DATA = BAR_LOG

QUOTE_PAYLOADS = _schema(
    ("request_seq", LongType()),
    ("batch_id", LongType()),
    ("requested_symbol", StringType()),
    ("requested_at", TimestampNTZType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

WATCHLIST = _schema(
    ("watch_id", LongType()),
    ("symbol", StringType()),
    ("shard_id", LongType()),
    ("position", IntegerType()),
    ("added_at", TimestampNTZType()),
    ("removed_at", TimestampNTZType()),
    ("note", StringType()),
)

LOAD_RUNS = _schema(
    ("batch_id", LongType()),
    ("shard_id", LongType()),
    ("trigger", StringType()),
    ("attempt", IntegerType()),
    ("started_at", TimestampNTZType()),
    ("finished_at", TimestampNTZType()),
    ("status", StringType()),
    ("message", StringType()),
)

CORE_CURRENCIES = _schema(("cur_id", LongType()), ("cur_name", StringType()))

# Typed facts: one row per raw_data row of a known symbol.
CORE_FACTS = _schema(
    ("id", LongType()),
    ("cur_id", LongType()),
    ("cur_name", StringType()),
    ("date", TimestampNTZType()),
    *[(m, DoubleType()) for m in MEASURES],
)

MART_FULL = _schema(
    ("index", LongType()),
    ("datestamp", TimestampNTZType()),
    ("currency_name", StringType()),
    ("total_volume", DoubleType()),
    ("open_price", DoubleType()),
    ("close_price", DoubleType()),
    ("difference", DoubleType()),
    ("max_value_time", StringType()),
    ("max_price_time", StringType()),
    ("min_price_time", StringType()),
)

MART_DELTA = _schema(
    ("index", LongType()),
    ("dates_diff", StringType()),
    ("currency_name", StringType()),
    ("total_volume", DoubleType()),
    ("open_price", DoubleType()),
    ("close_price", DoubleType()),
    ("difference", DoubleType()),
)

# Every version of every bar, with the batches that opened it and the next one.
BAR_VERSIONS = _schema(
    ("currency", StringType()),
    ("date", TimestampNTZType()),
    ("version", LongType()),
    *[(m, StringType()) for m in MEASURES],
    ("valid_from", LongType()),
    ("valid_to", LongType()),
)

# Flattened payload rows before they are numbered into a raw batch.
PAYLOAD_BARS = _schema(
    ("request_seq", LongType()),
    ("batch_id", LongType()),
    ("position", LongType()),
    ("date", TimestampNTZType()),
    ("currency", StringType()),
    *[(m, StringType()) for m in MEASURES],
)

# Numbered rows of the raw log, which still know their place in the landed payloads.
LANDED_BARS = StructType([*BAR_LOG, PAYLOAD_BARS["request_seq"], PAYLOAD_BARS["position"]])

QUARANTINE = _schema(
    ("request_seq", LongType()),
    ("batch_id", LongType()),
    ("requested_symbol", StringType()),
    ("requested_at", TimestampNTZType()),
    ("reason", StringType()),
    ("body", StringType()),
)

# The feed's JSON document.
SERIES_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
SERIES_KEY = "Time Series (15min)"
META_KEY = "Meta Data"
SYMBOL_KEY = "2. Symbol"


def _document(entry):
    return StructType(
        [
            StructField(META_KEY, MapType(StringType(), StringType()), True),
            StructField(SERIES_KEY, MapType(StringType(), entry), True),
        ]
    )


PAYLOAD_JSON = _document(_schema(*[(f, StringType()) for f in SERIES_FIELDS]))

# The same with entries of any kind, to tell a malformed series from a missing one.
LOOSE_PAYLOAD_JSON = _document(StringType())
