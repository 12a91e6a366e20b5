"""DuckDB statements of how landed payloads decode and append, shared by reference SQL."""

_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
_KEY_OK = (
    "(regexp_full_match(key, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(key, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)
_FIELD_MISSING = " OR ".join(f"json_extract_string(value, '$.\"{f}\"') IS NULL" for f in _FIELDS)

# Decoded payloads (d), their series entries in document order (e) and the
# loadable verdict with its reason (v).
DECODED_CTE = f"""p0 AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS valid_body FROM quote_payloads),
p AS (
  SELECT *, coalesce(json_type(valid_body), '') = 'OBJECT' AS is_obj,
         CASE WHEN coalesce(json_type(valid_body), '') = 'OBJECT' THEN valid_body END AS doc
  FROM p0),
d AS (
  SELECT *, json_extract(doc, '$."Time Series (15min)"') AS series,
         json_extract_string(doc, '$."Meta Data"."2. Symbol"') AS symbol,
         coalesce(json_type(json_extract(doc, '$."Meta Data"')), '') = 'OBJECT' AS has_meta
  FROM p),
e AS (
  SELECT d.request_seq, (row_number() OVER (PARTITION BY d.request_seq ORDER BY j.id) - 1)::BIGINT AS position,
         j.key, j.value
  FROM d, json_each(d.series) j
  WHERE d.is_obj AND coalesce(json_type(d.series), '') = 'OBJECT'),
eb AS (
  SELECT request_seq, count(*) AS entries,
         count(*) FILTER (WHERE NOT {_KEY_OK} OR {_FIELD_MISSING}) AS bad, max(strptime(key, '%Y-%m-%d %H:%M:%S'))
           FILTER (WHERE {_KEY_OK}) AS newest, min(strptime(key, '%Y-%m-%d %H:%M:%S')) FILTER (WHERE {_KEY_OK}) AS oldest
  FROM e GROUP BY 1),
v AS (
  SELECT d.*, coalesce(eb.entries, 0) AS entries, eb.newest, eb.oldest,
         CASE WHEN NOT d.is_obj THEN 'not_json'
              WHEN coalesce(json_type(d.series), '') <> 'OBJECT' THEN 'no_series'
              WHEN d.symbol IS NULL THEN 'no_symbol'
              WHEN coalesce(eb.bad, 0) > 0 THEN 'bad_bar' END AS reason
  FROM d LEFT JOIN eb USING (request_seq)),
payload_bars AS (
  SELECT v.request_seq, v.batch_id, e.position, strptime(e.key, '%Y-%m-%d %H:%M:%S') AS "date", v.symbol AS currency,
         json_extract_string(e.value, '$."1. open"') AS "open", json_extract_string(e.value, '$."2. high"') AS high,
         json_extract_string(e.value, '$."3. low"') AS low, json_extract_string(e.value, '$."4. close"') AS "close",
         json_extract_string(e.value, '$."5. volume"') AS volume
  FROM v JOIN e USING (request_seq) WHERE v.reason IS NULL)"""

# bar_log followed by the raw rows the valid payloads append (index runs per batch).
COMBINED_LOG_CTE = f"""{DECODED_CTE},
shifts AS (
  SELECT request_seq, coalesce(sum(entries) OVER (PARTITION BY batch_id ORDER BY request_seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS shift
  FROM v WHERE reason IS NULL),
combined AS (
  SELECT batch_id, "index", "date", currency, "open", high, low, "close", volume FROM bar_log
  UNION ALL
  SELECT b.batch_id, (s.shift + b.position)::BIGINT, b."date", b.currency, b."open", b.high, b.low, b."close", b.volume
  FROM payload_bars b JOIN shifts s USING (request_seq))"""
