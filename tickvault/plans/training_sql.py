"""DuckDB reference SQL for the training bars and their train/test split (symbol KVRUSDV, run date 2025-05-14)."""

from tickvault.functions.sql import dec
from tickvault.operators.market_sql import mean_half_up_6

TRAINING_BARS = f"""bars AS (
  SELECT date_trunc('second', epoch_ms(time)) AS window_start,
    round(sum({dec('qty')}), 6)::DOUBLE AS qty, {mean_half_up_6(dec('price'))} AS price
  FROM (
    SELECT * FROM trades
    WHERE symbol = 'KVRUSDV' AND year = '2025' AND month = '05' AND day = '14' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at, run_id) = 1
  )
  WHERE {dec('price')} IS NOT NULL AND {dec('qty')} IS NOT NULL
  GROUP BY 1
)"""

BUCKET = "(('0x' || substr(md5('42:' || epoch(window_start)::BIGINT::VARCHAR), 1, 8))::UBIGINT % 100)::INT"

SPLIT_TRAIN_TEST = f"""WITH {TRAINING_BARS}
SELECT window_start, {BUCKET} AS bucket, CASE WHEN {BUCKET} < 90 THEN 'train' ELSE 'test' END AS split
FROM bars"""

QUERIES = {"split_train_test": SPLIT_TRAIN_TEST}
