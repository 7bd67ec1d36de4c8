"""DuckDB reference SQL for the stream jobs, over the captured messages as a table.

Stream order is (timestamp, topic_partition, topic_offset).  Windowed outputs
hold back windows that end after the stream's largest trade time minus ten
minutes, as the watermark does.
"""

from tickvault.functions.sql import dec


def _typed(path: str, json_type: str, cast: str) -> str:
    return f"(CASE WHEN json_type(value, '{path}') IN ({json_type}) THEN (value ->> '{path}')::{cast} END)"


_INT = "'UBIGINT', 'BIGINT'"
_STR = "'VARCHAR'"
_BOOL = "'BOOLEAN'"

PARSED = f"""parsed AS (
  SELECT topic_partition, topic_offset, timezone('UTC', timestamp) AS broker_timestamp,
    {_typed('$.e', _STR, 'VARCHAR')} AS event_type,
    epoch_ms({_typed('$.E', _INT, 'BIGINT')}) AS event_time,
    {_typed('$.s', _STR, 'VARCHAR')} AS symbol,
    {_typed('$.t', _INT, 'BIGINT')} AS trade_id,
    {dec(_typed('$.p', _STR, 'VARCHAR'))} AS price,
    {dec(_typed('$.q', _STR, 'VARCHAR'))} AS qty,
    {_typed('$.b', _INT, 'BIGINT')} AS buyer_order_id,
    {_typed('$.a', _INT, 'BIGINT')} AS seller_order_id,
    epoch_ms({_typed('$.T', _INT, 'BIGINT')}) AS trade_time,
    {_typed('$.m', _BOOL, 'BOOLEAN')} AS is_buyer_maker,
    {_typed('$.M', _BOOL, 'BOOLEAN')} AS is_best_match,
    value ->> '$.p' AS price_text, value ->> '$.q' AS qty_text
  FROM trade_stream
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND {_typed('$.e', _STR, 'VARCHAR')} = 'trade'
)"""

COMPLETE = """complete AS (
  SELECT * FROM parsed WHERE trade_time IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
), firsts AS (
  SELECT * FROM complete
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id
                             ORDER BY broker_timestamp, topic_partition, topic_offset) = 1
), horizon AS (
  SELECT max(trade_time) - INTERVAL 10 MINUTES AS h FROM complete
)"""

STREAM_PARSE_TRADES = f"""WITH {PARSED}
SELECT * EXCLUDE (price_text, qty_text) FROM parsed"""

_PARTS = ("year(trade_time)::INT AS year, month(trade_time)::INT AS month, day(trade_time)::INT AS day, "
          "hour(trade_time)::INT AS hour, minute(trade_time)::INT AS minute, second(trade_time)::INT AS second")

STREAM_FEATURES = f"""WITH {PARSED}, {COMPLETE}
SELECT topic_partition, topic_offset, symbol, trade_id, {_PARTS}, qty::DOUBLE AS qty, price::DOUBLE AS price
FROM complete"""


def _mean6(price: str) -> str:
    s = f"(sum({price}) * 10000000000)::HUGEINT"
    n = "count(*)::HUGEINT"
    return f"(((2 * {s} + {n} * 10000) // (2 * {n} * 10000))::DOUBLE / 1000000.0)"


STREAM_SECOND_BARS = f"""WITH {PARSED}, {COMPLETE}
SELECT symbol, date_trunc('second', trade_time) AS window_start,
  year(window_start)::INT AS year, month(window_start)::INT AS month, day(window_start)::INT AS day,
  hour(window_start)::INT AS hour, minute(window_start)::INT AS minute, second(window_start)::INT AS second,
  round(sum(qty), 6)::DOUBLE AS qty, {_mean6('price')} AS price, count(*)::BIGINT AS n_trades
FROM firsts, horizon
WHERE date_trunc('second', trade_time) + INTERVAL 1 SECOND <= h
GROUP BY symbol, window_start"""

STREAM_MINUTE_COUNTS = f"""WITH {PARSED}, {COMPLETE}
SELECT symbol, date_trunc('minute', trade_time) AS window_start,
  date_trunc('minute', trade_time) + INTERVAL 1 MINUTE AS window_end,
  count(*)::BIGINT AS n_trades, sum(qty)::DECIMAL(28,10) AS volume
FROM firsts, horizon
WHERE date_trunc('minute', trade_time) + INTERVAL 1 MINUTE <= h
GROUP BY symbol, window_start, window_end"""

STREAM_DEDUP_TRADES = f"""WITH {PARSED}
SELECT symbol, trade_id,
  arg_min(broker_timestamp, (broker_timestamp, topic_partition, topic_offset)) AS broker_timestamp,
  arg_min(event_time, (broker_timestamp, topic_partition, topic_offset)) AS event_time,
  arg_min(price, (broker_timestamp, topic_partition, topic_offset)) AS price,
  arg_min(qty, (broker_timestamp, topic_partition, topic_offset)) AS qty,
  arg_min(trade_time, (broker_timestamp, topic_partition, topic_offset)) AS trade_time,
  arg_min(is_buyer_maker, (broker_timestamp, topic_partition, topic_offset)) AS is_buyer_maker,
  count(*)::BIGINT AS deliveries
FROM parsed WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
GROUP BY symbol, trade_id"""

STREAM_KEYED_LATEST = f"""WITH {PARSED}, {COMPLETE}
SELECT symbol || ':' || strftime(trade_time, '%Y-%m-%d-%H-%M-%S') AS key, symbol,
  arg_max(qty_text || ',' || price_text, trade_id) AS value
FROM complete
GROUP BY symbol, strftime(trade_time, '%Y-%m-%d-%H-%M-%S')"""

STREAM_RAW_RELAY = """SELECT topic_partition, topic_offset, value AS data FROM trade_stream"""

STREAM_PUBLISH = f"""SELECT topic_partition, topic_offset, value ->> '$.s' AS symbol, value
FROM trade_stream
WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND {_typed('$.s', _STR, 'VARCHAR')} IN ('KVRUSDV')"""

QUERIES = {
    "stream_parse_trades": STREAM_PARSE_TRADES,
    "stream_features": STREAM_FEATURES,
    "stream_second_bars": STREAM_SECOND_BARS,
    "stream_minute_counts": STREAM_MINUTE_COUNTS,
    "stream_dedup_trades": STREAM_DEDUP_TRADES,
    "stream_keyed_latest": STREAM_KEYED_LATEST,
    "stream_raw_relay": STREAM_RAW_RELAY,
    "stream_publish": STREAM_PUBLISH,
}
