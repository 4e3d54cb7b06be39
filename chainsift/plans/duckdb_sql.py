"""The jobs' results restated as DuckDB SQL over the export tables.

Each constant is one query, written independently of the Spark code, over
views named after the tables (chain_txs, chain_blocks, tx_receipts,
event_logs, tx_reexport, exchange_wallets, score_addresses).  The tests run
both and compare the rows.  Parameters are the jobs' defaults: report date
2024-03-01, scan date 2024-01-15, date range 2023-12-01 to 2024-03-01.
"""

from __future__ import annotations

# Typed, validated transactions (the cleaning rules), then one row per hash
# and the slim view with event time.
_CLEAN = r"""
tx_ts AS (
  SELECT *,
    CASE
      WHEN timestamp IS NULL OR timestamp = '' THEN CAST(0 AS BIGINT)
      WHEN regexp_full_match(timestamp, '(0[xX])?[0-9a-fA-F]{1,16}') THEN
        CASE WHEN CAST('0x' || regexp_extract(timestamp, '^(0[xX])?([0-9a-fA-F]{1,16})$', 2)
                       AS UBIGINT) <= 9223372036854775807
             THEN CAST(CAST('0x' || regexp_extract(timestamp, '^(0[xX])?([0-9a-fA-F]{1,16})$', 2)
                            AS UBIGINT) AS BIGINT) END
    END AS ts_decoded
  FROM chain_txs
),
clean_txs AS (
  SELECT version, from_address, to_address,
         CAST(value AS DECIMAL(38,0)) AS value,
         CASE WHEN step_limit IS NULL OR step_limit = '' THEN NULL
              ELSE CAST(step_limit AS DECIMAL(38,0)) END AS step_limit,
         ts_decoded AS timestamp,
         CASE WHEN nid IS NULL OR nid = '' THEN NULL ELSE CAST(nid AS INTEGER) END AS nid,
         CASE WHEN nonce = '' THEN NULL ELSE nonce END AS nonce,
         hash, transaction_index, block_hash, block_number,
         CASE WHEN fee IS NULL OR fee = '' THEN NULL ELSE CAST(fee AS DECIMAL(38,0)) END AS fee,
         signature, data_type, data, block_date
  FROM tx_ts
  WHERE value IS NOT NULL AND regexp_full_match(value, '[0-9]{1,38}')
    AND (step_limit IS NULL OR step_limit = '' OR regexp_full_match(step_limit, '[0-9]{1,38}'))
    AND (fee IS NULL OR fee = '' OR regexp_full_match(fee, '[0-9]{1,38}'))
    AND ts_decoded IS NOT NULL
    AND (nid IS NULL OR nid = ''
         OR (regexp_full_match(nid, '[0-9]+') AND TRY_CAST(nid AS INTEGER) IS NOT NULL))
    AND (nonce IS NULL OR nonce = '' OR regexp_full_match(nonce, '[0-9]+'))
    AND hash IS NOT NULL AND transaction_index IS NOT NULL
    AND block_hash IS NOT NULL AND block_number IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY hash
    ORDER BY block_number DESC, transaction_index DESC, timestamp ASC,
             from_address ASC NULLS FIRST, to_address ASC NULLS FIRST,
             value ASC NULLS FIRST, data_type ASC NULLS FIRST, data ASC NULLS FIRST) AS rn
  FROM clean_txs
),
by_hash AS (
  SELECT hash, block_number, transaction_index, block_date, to_address, from_address, value,
         data_type, data,
         make_timestamp(CAST(left(CAST(timestamp AS VARCHAR), 10) AS BIGINT) * 1000000)
           AS timestamp
  FROM ranked WHERE rn = 1
),
reduced AS (
  SELECT to_address, from_address, value, timestamp, data_type, data FROM by_hash
),
current_period AS (
  SELECT * FROM reduced
  WHERE starts_with(from_address, 'hx')
    AND timestamp BETWEEN TIMESTAMP '2024-01-31 00:00:00' AND TIMESTAMP '2024-03-01 00:00:00'
),
previous_period AS (
  SELECT * FROM reduced
  WHERE starts_with(from_address, 'hx')
    AND timestamp BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-30 00:00:00'
),
labels AS (
  SELECT address, exchange AS name FROM exchange_wallets
  UNION ALL
  SELECT address, name FROM score_addresses
)
"""

_W = "WITH " + _CLEAN

CLEAN_TRANSACTIONS = _W + "SELECT * FROM clean_txs"

REDUCED_TRANSACTIONS = _W + "SELECT * FROM reduced"

CURRENT_PERIOD = _W + "SELECT * FROM current_period"

PREVIOUS_PERIOD = _W + "SELECT * FROM previous_period"

TX_PER_WALLET = _W + """
SELECT total_tx, total_active_wallets,
       CASE WHEN total_active_wallets > 0 THEN total_tx // total_active_wallets END
         AS average_tx_per_wallet
FROM (SELECT count(*) AS total_tx, count(DISTINCT from_address) AS total_active_wallets
      FROM current_period)
"""

TX_PER_DESTINATION = _W + """
SELECT d.to_address, l.name, d.total_tx, d.total_active_wallets,
       d.total_tx // d.total_active_wallets AS average_tx_per_wallet
FROM (SELECT to_address, count(*) AS total_tx,
             count(DISTINCT from_address) AS total_active_wallets
      FROM current_period GROUP BY to_address) d
LEFT JOIN labels l ON d.to_address = l.address
"""

WALLET_ACTIVITY_CHANGE = _W + """
SELECT a.to_address, l.name, a.total_active_wallets_pp, a.total_active_wallets_cp,
       a.total_active_wallets_cp - a.total_active_wallets_pp AS delta
FROM (SELECT to_address,
             len(list_distinct(list(from_address) FILTER (NOT recent))) AS total_active_wallets_pp,
             len(list_distinct(list(from_address) FILTER (recent))) AS total_active_wallets_cp
      FROM (SELECT to_address, from_address, true AS recent FROM current_period
            UNION ALL SELECT to_address, from_address, false FROM previous_period)
      WHERE to_address IS NOT NULL GROUP BY to_address HAVING bool_or(recent) AND NOT bool_and(recent)) a
LEFT JOIN labels l ON a.to_address = l.address
"""

ADDRESS_LABELS = _W + "SELECT address, name FROM labels"

DAILY_ACTIVITY = _W + """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS tx_count,
       count(DISTINCT CASE WHEN starts_with(from_address, 'hx') THEN from_address END)
         AS wallet_senders,
       count(DISTINCT from_address) AS senders,
       count(DISTINCT to_address) AS destinations
FROM reduced GROUP BY 1
"""

DAILY_NEW_WALLETS = _W + """
SELECT day, count(*) AS new_wallets
FROM (SELECT from_address, CAST(min(timestamp) AS DATE) AS day FROM reduced
      WHERE starts_with(from_address, 'hx') GROUP BY from_address)
GROUP BY day
"""

ROLLING_30D_ACTIVE_WALLETS = _W + """
SELECT CAST(d.day AS DATE) AS day,
       count(DISTINCT r.from_address) AS active_wallets,
       count(r.from_address) AS tx_count
FROM generate_series(DATE '2023-12-01', DATE '2024-03-01', INTERVAL 1 DAY) AS d(day)
LEFT JOIN reduced r
  ON starts_with(r.from_address, 'hx')
 AND r.timestamp >= CAST(d.day AS DATE) - INTERVAL 29 DAY
 AND r.timestamp < CAST(d.day AS DATE) + INTERVAL 1 DAY
GROUP BY 1
"""

ACTIVE_WALLETS_BY_WINDOW = _W + """
SELECT CAST(d.day AS DATE) AS day,
       count(DISTINCT r.from_address) FILTER (r.timestamp >= CAST(d.day AS DATE)) AS wallets_1d,
       count(DISTINCT r.from_address)
         FILTER (r.timestamp >= CAST(d.day AS DATE) - INTERVAL 6 DAY) AS wallets_7d,
       count(DISTINCT r.from_address) AS wallets_30d
FROM generate_series(DATE '2023-12-01', DATE '2024-03-01', INTERVAL 1 DAY) AS d(day)
LEFT JOIN reduced r
  ON starts_with(r.from_address, 'hx')
 AND r.timestamp >= CAST(d.day AS DATE) - INTERVAL 29 DAY
 AND r.timestamp < CAST(d.day AS DATE) + INTERVAL 1 DAY
GROUP BY 1
"""

TOP_DESTINATIONS_PER_DAY = _W + """
SELECT day, CAST(rank AS INTEGER) AS rank, to_address, tx_count FROM (
  SELECT day, to_address, tx_count,
         row_number() OVER (PARTITION BY day ORDER BY tx_count DESC, to_address ASC) AS rank
  FROM (SELECT CAST(timestamp AS DATE) AS day, to_address, count(*) AS tx_count
        FROM reduced WHERE to_address IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""

WALLET_RETENTION = _W + """
SELECT (SELECT count(DISTINCT from_address) FROM previous_period) AS previous_wallets,
       (SELECT count(DISTINCT from_address) FROM current_period) AS current_wallets,
       (SELECT count(*) FROM (SELECT DISTINCT from_address FROM previous_period
                              INTERSECT SELECT DISTINCT from_address FROM current_period))
         AS retained,
       (SELECT count(*) FROM (SELECT DISTINCT from_address FROM previous_period
                              EXCEPT SELECT DISTINCT from_address FROM current_period))
         AS churned,
       (SELECT count(*) FROM (SELECT DISTINCT from_address FROM current_period
                              EXCEPT SELECT DISTINCT from_address FROM previous_period))
         AS new_wallets
"""

EXCHANGE_FLOWS_DAILY = _W + """
, owners AS (SELECT DISTINCT address, exchange FROM exchange_wallets
             WHERE address IS NOT NULL AND exchange IS NOT NULL),
ends AS (
  SELECT CAST(r.timestamp AS DATE) AS day, o.exchange, r.value, TRUE AS inflow
  FROM reduced r JOIN owners o ON r.to_address = o.address
  UNION ALL
  SELECT CAST(r.timestamp AS DATE) AS day, o.exchange, r.value, FALSE AS inflow
  FROM reduced r JOIN owners o ON r.from_address = o.address
)
SELECT day, exchange,
       sum(CASE WHEN inflow THEN 1 ELSE 0 END) AS inflow_tx,
       CAST(coalesce(sum(CASE WHEN inflow THEN value END), 0) AS DECIMAL(38,0)) AS inflow_value,
       sum(CASE WHEN inflow THEN 0 ELSE 1 END) AS outflow_tx,
       CAST(coalesce(sum(CASE WHEN inflow THEN NULL ELSE value END), 0) AS DECIMAL(38,0))
         AS outflow_value
FROM ends GROUP BY day, exchange
"""

NET_VALUE_PER_WALLET = _W + """
, ok AS (
  SELECT b.* FROM by_hash b
  WHERE EXISTS (SELECT 1 FROM tx_receipts r WHERE r.transaction_hash = b.hash
                AND r.block_number = b.block_number AND r.status IN ('1', '0x1'))
),
ends AS (
  SELECT to_address AS address, value, 1 AS i, 0 AS o FROM ok
  UNION ALL
  SELECT from_address AS address, value, 0 AS i, 1 AS o FROM ok
)
SELECT address, sum(i) AS tx_in,
       CAST(coalesce(sum(CASE WHEN i = 1 THEN value END), 0) AS DECIMAL(38,0)) AS received,
       sum(o) AS tx_out,
       CAST(coalesce(sum(CASE WHEN o = 1 THEN value END), 0) AS DECIMAL(38,0)) AS sent,
       CAST(coalesce(sum(CASE WHEN i = 1 THEN value END), 0)
            - coalesce(sum(CASE WHEN o = 1 THEN value END), 0) AS DECIMAL(38,0)) AS net
FROM ends WHERE starts_with(address, 'hx') GROUP BY address
"""

LARGEST_TRANSFERS = _W + """
SELECT CAST(row_number() OVER (ORDER BY value DESC, hash ASC) AS INTEGER) AS rank,
       hash, from_address, to_address, value, timestamp
FROM by_hash ORDER BY value DESC, hash ASC LIMIT 100
"""

FAILURE_RATE_BY_CONTRACT = _W + """
, outcome AS (
  SELECT transaction_hash AS hash, block_number,
         bool_or(status IN ('1', '0x1')) AS ok, bool_or(status IN ('0', '0x0')) AS bad
  FROM tx_receipts GROUP BY 1, 2
)
SELECT b.to_address, count(*) AS tx_count,
       sum(CASE WHEN o.bad THEN 1 ELSE 0 END) AS failed_count,
       sum(CASE WHEN o.bad THEN 1 ELSE 0 END) / count(*) AS failure_rate
FROM by_hash b JOIN outcome o ON b.hash = o.hash AND b.block_number = o.block_number
WHERE starts_with(b.to_address, 'cx') AND (o.ok OR o.bad)
GROUP BY b.to_address
"""

LATE_TRANSACTIONS = _W + """
, blocks AS (
  SELECT number, min(CAST(left(CAST(timestamp AS VARCHAR), 10) AS BIGINT)) AS secs
  FROM chain_blocks GROUP BY number
),
j AS (
  SELECT b.block_date, b.timestamp,
         k.secs - CAST(epoch(b.timestamp) AS BIGINT) AS delay
  FROM by_hash b JOIN blocks k ON k.number = b.block_number
)
SELECT block_date, count(*) AS tx_count,
       sum(CASE WHEN delay > 3600 THEN 1 ELSE 0 END) AS late_tx,
       sum(CASE WHEN CAST(timestamp AS DATE) <> block_date THEN 1 ELSE 0 END) AS cross_day,
       max(delay) AS max_delay_seconds
FROM j GROUP BY block_date
"""

SCAN_DATE_PARTITION = "SELECT * FROM chain_txs WHERE block_date = DATE '2024-01-15'"

TRANSACTION_HASHES_BY_DATE = "SELECT DISTINCT block_date, hash FROM chain_txs"

DECODE_TX_TIMESTAMPS = _W + """
SELECT hash, block_number, timestamp AS raw, ts_decoded AS decoded,
       ts_decoded IS NOT NULL AS valid
FROM tx_ts
"""

NORMALIZE_BLOCK_TIMES = """
SELECT number, hash, timestamp AS raw, secs AS seconds,
       make_timestamp(secs * 1000000) AS block_time,
       CAST(make_timestamp(secs * 1000000) AS DATE) AS block_day,
       block_date > CAST(make_timestamp(secs * 1000000) AS DATE) AS late_export
FROM (SELECT *, CAST(left(CAST(timestamp AS VARCHAR), 10) AS BIGINT) AS secs FROM chain_blocks)
"""

BLOCK_RANGE_MANIFEST = """
SELECT CAST(make_timestamp(CAST(left(CAST(timestamp AS VARCHAR), 10) AS BIGINT) * 1000000)
            AS DATE) AS block_day,
       min(number) AS start_block, max(number) AS end_block
FROM chain_blocks WHERE timestamp IS NOT NULL GROUP BY 1
"""

BLOCK_INTERVAL_STATS = """
WITH n AS (
  SELECT number, min(CAST(left(CAST(timestamp AS VARCHAR), 10) AS BIGINT)) AS secs
  FROM chain_blocks GROUP BY number
)
SELECT CAST(make_timestamp(a.secs * 1000000) AS DATE) AS block_day,
       count(*) AS intervals, min(a.secs - b.secs) AS min_interval,
       max(a.secs - b.secs) AS max_interval, avg(a.secs - b.secs) AS avg_interval
FROM n a JOIN n b ON b.number = a.number - 1
GROUP BY 1
"""

VALIDATOR_BLOCK_COUNTS = """
SELECT peer_id, count(DISTINCT number) AS blocks, min(number) AS first_block,
       max(number) AS last_block,
       count(DISTINCT CASE WHEN next_leader IS NULL OR next_leader = '' THEN number END)
         AS no_next_leader
FROM chain_blocks WHERE peer_id IS NOT NULL GROUP BY peer_id
"""

DUPLICATE_TRANSACTION_KEYS = """
SELECT hash, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM chain_txs d
                              WHERE d.hash = t.hash)) AS distinct_rows,
       count(DISTINCT block_number) AS block_count
FROM chain_txs t GROUP BY hash HAVING count(*) > 1
"""

DUPLICATE_BLOCK_NUMBERS = """
SELECT number, count(*) AS row_count, count(DISTINCT hash) AS hash_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM chain_blocks d
                              WHERE d.number = t.number)) AS distinct_rows
FROM chain_blocks t GROUP BY number HAVING count(*) > 1
"""

DUPLICATE_RECEIPT_KEYS = """
SELECT transaction_hash, transaction_index, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tx_receipts d
                              WHERE d.transaction_hash = t.transaction_hash
                                AND d.transaction_index = t.transaction_index)) AS distinct_rows
FROM tx_receipts t GROUP BY transaction_hash, transaction_index HAVING count(*) > 1
"""

DUPLICATE_LOG_KEYS = """
SELECT log_index, transaction_hash, transaction_index, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM event_logs d
                              WHERE d.log_index = t.log_index
                                AND d.transaction_hash = t.transaction_hash
                                AND d.transaction_index = t.transaction_index)) AS distinct_rows
FROM event_logs t GROUP BY log_index, transaction_hash, transaction_index HAVING count(*) > 1
"""

DUPLICATE_LABEL_ADDRESSES = """
WITH labels AS (SELECT address, exchange AS name FROM exchange_wallets
                UNION ALL SELECT address, name FROM score_addresses)
SELECT address, count(*) AS row_count,
       list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names
FROM labels WHERE address IS NOT NULL GROUP BY address HAVING count(*) > 1
"""

MISSING_EXPORT_DATES = """
WITH days AS (SELECT CAST(d AS DATE) AS block_date
              FROM generate_series(DATE '2023-12-01', DATE '2024-03-01', INTERVAL 1 DAY) t(d)),
present AS (
  SELECT DISTINCT 'chain_blocks' AS table_name, block_date FROM chain_blocks
  UNION SELECT DISTINCT 'chain_txs', block_date FROM chain_txs
  UNION SELECT DISTINCT 'tx_receipts', block_date FROM tx_receipts
  UNION SELECT DISTINCT 'event_logs', block_date FROM event_logs
)
SELECT t.table_name, d.block_date
FROM (VALUES ('chain_blocks'), ('chain_txs'), ('tx_receipts'), ('event_logs')) t(table_name)
CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.table_name = t.table_name
                  AND p.block_date = d.block_date)
"""

KEY_CONFLICTS = """
SELECT * FROM tx_reexport b WHERE EXISTS (SELECT 1 FROM chain_txs l WHERE l.hash = b.hash)
"""

DROP_REPLACED_BLOCKS = """
SELECT * FROM chain_txs l
WHERE NOT EXISTS (SELECT 1 FROM tx_reexport b WHERE b.block_number = l.block_number)
"""

ORPHAN_TRANSACTIONS = """
SELECT DISTINCT hash, block_number, block_date FROM chain_txs t
WHERE NOT EXISTS (SELECT 1 FROM chain_blocks b WHERE b.number = t.block_number)
"""

MISSING_RECEIPTS = """
SELECT hash, block_number, min(block_date) AS block_date FROM chain_txs t
WHERE NOT EXISTS (SELECT 1 FROM tx_receipts r WHERE r.transaction_hash = t.hash
                  AND r.block_number = t.block_number)
GROUP BY hash, block_number
"""

CHAIN_CONTINUITY = """
WITH b AS (SELECT DISTINCT number, hash, parent_hash FROM chain_blocks),
n AS (SELECT number, count(DISTINCT hash) AS hc FROM b GROUP BY number)
SELECT number, 'gap' AS issue FROM n
WHERE number > (SELECT min(number) FROM n)
  AND NOT EXISTS (SELECT 1 FROM n m WHERE m.number = n.number - 1)
UNION ALL
SELECT number, 'fork' FROM n WHERE hc > 1
UNION ALL
SELECT number, 'broken_link' FROM n
WHERE EXISTS (SELECT 1 FROM n m WHERE m.number = n.number - 1)
  AND NOT EXISTS (SELECT 1 FROM b c JOIN b p ON p.number = c.number - 1
                  AND p.hash = c.parent_hash WHERE c.number = n.number)
"""

STEP_FEES_DAILY = """
WITH r AS (
  SELECT transaction_hash, transaction_index, block_hash, block_number,
         CAST(cumulative_step_used AS DECIMAL(38,0)) AS cumulative_step_used,
         CAST(step_used AS DECIMAL(38,0)) AS step_used,
         CASE WHEN step_price IS NULL OR step_price = '' THEN NULL
              ELSE CAST(step_price AS DECIMAL(38,0)) END AS step_price,
         score_address,
         CASE WHEN status IN ('1', '0x1') THEN '1' WHEN status IN ('0', '0x0') THEN '0' END
           AS status,
         block_date
  FROM (SELECT DISTINCT * FROM tx_receipts)
  WHERE transaction_hash IS NOT NULL AND transaction_index IS NOT NULL
    AND block_hash IS NOT NULL AND block_number IS NOT NULL
    AND regexp_full_match(coalesce(cumulative_step_used, ''), '[0-9]{1,38}')
    AND regexp_full_match(coalesce(step_used, ''), '[0-9]{1,38}')
    AND (step_price IS NULL OR step_price = '' OR regexp_full_match(step_price, '[0-9]{1,38}'))
    AND (status IS NULL OR status IN ('', '1', '0x1', '0', '0x0'))
)
SELECT block_date, count(*) AS receipts, count(step_price) AS priced,
       CAST(coalesce(sum(step_used), 0) AS DECIMAL(38,0)) AS total_step_used,
       CAST(coalesce(sum(step_used * step_price), 0) AS DECIMAL(38,0)) AS total_fee,
       sum(CASE WHEN status = '0' THEN 1 ELSE 0 END) AS failed
FROM r GROUP BY block_date
"""

EVENT_COUNTS_BY_CONTRACT = """
WITH d AS (SELECT DISTINCT * FROM event_logs),
p AS (
  SELECT address, transaction_hash,
         CASE WHEN json_valid(indexed) AND json_type(indexed) = 'ARRAY'
              THEN json_extract_string(indexed, '$[0]') END AS event
  FROM d
)
SELECT address, event, count(*) AS log_count, count(DISTINCT transaction_hash) AS tx_count
FROM p GROUP BY address, event
"""

_CLEAN_RECEIPTS = r"""
clean_receipts AS (
  SELECT DISTINCT transaction_hash, transaction_index, block_hash, block_number,
         CAST(cumulative_step_used AS DECIMAL(38,0)) AS cumulative_step_used,
         CAST(step_used AS DECIMAL(38,0)) AS step_used,
         CASE WHEN step_price IS NULL OR step_price = '' THEN NULL
              ELSE CAST(step_price AS DECIMAL(38,0)) END AS step_price,
         score_address,
         CASE WHEN status IN ('1', '0x1') THEN '1' WHEN status IN ('0', '0x0') THEN '0' END
           AS status,
         block_date
  FROM tx_receipts
  WHERE transaction_hash IS NOT NULL AND transaction_index IS NOT NULL
    AND block_hash IS NOT NULL AND block_number IS NOT NULL
    AND regexp_full_match(coalesce(cumulative_step_used, ''), '[0-9]{1,38}')
    AND regexp_full_match(coalesce(step_used, ''), '[0-9]{1,38}')
    AND (step_price IS NULL OR step_price = '' OR regexp_full_match(step_price, '[0-9]{1,38}'))
    AND (status IS NULL OR status IN ('', '1', '0x1', '0', '0x0'))
)
"""

CONTRACT_DEPLOYMENTS_DAILY = _W + ", " + _CLEAN_RECEIPTS + """
, created AS (
  SELECT DISTINCT transaction_hash AS hash, block_number, block_date, score_address, status
  FROM clean_receipts WHERE score_address IS NOT NULL AND score_address <> ''
)
SELECT c.block_date, count(DISTINCT c.score_address) AS contracts_created,
       count(DISTINCT CASE WHEN starts_with(b.from_address, 'hx') THEN b.from_address END)
         AS deployers,
       count(DISTINCT CASE WHEN c.status = '0' THEN c.score_address END) AS failed_deploys
FROM created c LEFT JOIN by_hash b ON b.hash = c.hash AND b.block_number = c.block_number
GROUP BY c.block_date
"""

BLOCK_FULLNESS_DAILY = _W + ", " + _CLEAN_RECEIPTS + """
, per_block AS (
  SELECT block_date, block_number, count(*) AS txs FROM by_hash GROUP BY 1, 2
),
steps AS (
  SELECT block_number, sum(step_used) AS steps
  FROM (SELECT DISTINCT transaction_hash, transaction_index, block_number, step_used
        FROM clean_receipts)
  GROUP BY block_number
)
SELECT p.block_date, count(*) AS blocks, avg(p.txs) AS avg_tx_per_block,
       max(p.txs) AS max_tx_per_block,
       avg(CAST(coalesce(s.steps, 0) AS DOUBLE)) AS avg_steps_per_block,
       CAST(max(coalesce(s.steps, 0)) AS DECIMAL(38,0)) AS max_steps_per_block
FROM per_block p LEFT JOIN steps s ON s.block_number = p.block_number
GROUP BY p.block_date
"""


def _clean_from(source: str, name: str) -> str:
    """The cleaning rules over ``source`` as a CTE named ``name``."""
    ts = _CLEAN[_CLEAN.index("tx_ts AS ("):_CLEAN.index("clean_txs AS (")]
    body = _CLEAN[_CLEAN.index("clean_txs AS ("):_CLEAN.index("ranked AS (")]
    return (ts.replace("tx_ts AS (", f"{name}_ts AS (").replace("FROM chain_txs", f"FROM {source}")
            + body.replace("clean_txs AS (", f"{name} AS (").replace("FROM tx_ts", f"FROM {name}_ts")
            ).rstrip().rstrip(",")


_REPLACED = ("WITH " + _clean_from("chain_txs", "target") + ",\n" + _clean_from("tx_reexport", "batch")
             + """
SELECT * FROM target
WHERE block_number NOT IN (SELECT block_number FROM batch)
UNION ALL
SELECT * FROM batch
""")

LOAD_TRANSACTIONS_REPLACE_BY_BLOCK = _REPLACED

QUARANTINE_TRANSACTIONS = _W + """
SELECT hash, block_number, transaction_index, block_date, reasons FROM (
  SELECT hash, block_number, transaction_index, block_date,
         list_filter([
           CASE WHEN value IS NULL OR NOT regexp_full_match(value, '[0-9]{1,38}') THEN 'value' END,
           CASE WHEN NOT (step_limit IS NULL OR step_limit = ''
                          OR regexp_full_match(step_limit, '[0-9]{1,38}')) THEN 'step_limit' END,
           CASE WHEN ts_decoded IS NULL THEN 'timestamp' END,
           CASE WHEN NOT (nid IS NULL OR nid = '' OR (regexp_full_match(nid, '[0-9]+')
                          AND TRY_CAST(nid AS INTEGER) IS NOT NULL)) THEN 'nid' END,
           CASE WHEN NOT (nonce IS NULL OR nonce = '' OR regexp_full_match(nonce, '[0-9]+'))
                THEN 'nonce' END,
           CASE WHEN hash IS NULL THEN 'hash' END,
           CASE WHEN transaction_index IS NULL THEN 'transaction_index' END,
           CASE WHEN block_hash IS NULL THEN 'block_hash' END,
           CASE WHEN block_number IS NULL THEN 'block_number' END,
           CASE WHEN NOT (fee IS NULL OR fee = '' OR regexp_full_match(fee, '[0-9]{1,38}'))
                THEN 'fee' END], lambda x: x IS NOT NULL) AS reasons
  FROM tx_ts)
WHERE len(reasons) > 0
"""

CLEAN_RECEIPTS = """
SELECT transaction_hash, transaction_index, block_hash, block_number,
       CAST(cumulative_step_used AS DECIMAL(38,0)) AS cumulative_step_used,
       CAST(step_used AS DECIMAL(38,0)) AS step_used,
       CASE WHEN step_price IS NULL OR step_price = '' THEN NULL
            ELSE CAST(step_price AS DECIMAL(38,0)) END AS step_price,
       score_address,
       CASE WHEN status IN ('1', '0x1') THEN '1' WHEN status IN ('0', '0x0') THEN '0' END AS status,
       block_date
FROM tx_receipts
WHERE transaction_hash IS NOT NULL AND transaction_index IS NOT NULL
  AND block_hash IS NOT NULL AND block_number IS NOT NULL
  AND regexp_full_match(coalesce(cumulative_step_used, ''), '[0-9]{1,38}')
  AND regexp_full_match(coalesce(step_used, ''), '[0-9]{1,38}')
  AND (step_price IS NULL OR step_price = '' OR regexp_full_match(step_price, '[0-9]{1,38}'))
  AND (status IS NULL OR status IN ('', '1', '0x1', '0', '0x0'))
"""

_TEXT_TX = ["version", "from_address", "to_address", "value", "step_limit", "timestamp", "nid",
            "nonce", "hash", "transaction_index", "block_hash", "block_number", "fee",
            "signature", "data_type", "data"]

CSV_EXPORT_ROUNDTRIP = ("SELECT "
                        + ", ".join(c if c in ("transaction_index", "block_number")
                                    else f"coalesce({c}, '') AS {c}" for c in _TEXT_TX)
                        + ", block_date FROM chain_txs")

LOGS_JSON_ROUNDTRIP = "SELECT * FROM event_logs"

_RECEIPT_TEXT = ["transaction_hash", "block_hash", "cumulative_step_used", "step_used",
                 "score_address", "status"]

LOAD_RECEIPTS_ANY_LAYOUT = """
SELECT 9 AS layout, coalesce(transaction_hash, '') AS transaction_hash, transaction_index,
       coalesce(block_hash, '') AS block_hash, block_number,
       coalesce(cumulative_step_used, '') AS cumulative_step_used,
       coalesce(step_used, '') AS step_used, coalesce(step_price, '') AS step_price,
       coalesce(score_address, '') AS score_address, coalesce(status, '') AS status, block_date
FROM tx_receipts
UNION ALL
SELECT 8, coalesce(transaction_hash, ''), transaction_index, coalesce(block_hash, ''),
       block_number, coalesce(cumulative_step_used, ''), coalesce(step_used, ''), NULL,
       coalesce(score_address, ''), coalesce(status, ''), block_date
FROM tx_receipts
"""

STREAMING_FIRST_SEEN_HASHES = """
WITH f AS (SELECT hash, min(block_date) AS first_block_date, count(*) AS copies
           FROM chain_txs GROUP BY hash)
SELECT f.hash, f.first_block_date,
       (SELECT min(t.block_number) FROM chain_txs t
        WHERE t.hash = f.hash AND t.block_date = f.first_block_date) AS first_block,
       f.copies
FROM f
"""

REFRESH_VIEWS = _W + """
SELECT 'reduced_trans' AS view, count(*) AS row_count FROM reduced
UNION ALL SELECT 'current_period', count(*) FROM current_period
UNION ALL SELECT 'previous_period', count(*) FROM previous_period
"""

CREATE_OR_REPLACE_VIEW = _W + """
SELECT block_date, count(*) AS tx_count, count(DISTINCT from_address) AS senders
FROM clean_txs GROUP BY block_date
"""



def _q(expr: str) -> str:
    """A CSV field: quoted, inner quotes doubled, NULL as empty."""
    return f"""'"' || replace(coalesce(CAST({expr} AS VARCHAR), ''), '"', '""') || '"'"""


_DEST_LINES = f"""
dest AS ({TX_PER_DESTINATION[TX_PER_DESTINATION.index("SELECT d.to_address"):]}),
dest_lines AS (
  SELECT row_number() OVER (ORDER BY total_active_wallets DESC, to_address ASC NULLS LAST,
                                     name ASC NULLS LAST) AS line_no,
         {_q("to_address")} || ',' || {_q("name")} || ',' || {_q("total_tx")} || ','
           || {_q("total_active_wallets")} || ',' || {_q("average_tx_per_wallet")} AS line
  FROM dest
)
"""

PUBLISH_REPORT_CSV = _W + ", " + _DEST_LINES + "SELECT line_no, line FROM dest_lines"

NIGHTLY_REPORTS = _W + ", " + _DEST_LINES + f"""
, wallet AS ({TX_PER_WALLET[TX_PER_WALLET.index("SELECT total_tx"):]}),
change AS ({WALLET_ACTIVITY_CHANGE[WALLET_ACTIVITY_CHANGE.index("SELECT a.to_address"):]})
SELECT 'tx_per_destination' AS report, line_no, line FROM dest_lines
UNION ALL
SELECT 'tx_per_wallet', 1, {_q("total_tx")} || ',' || {_q("total_active_wallets")} || ','
       || {_q("average_tx_per_wallet")} FROM wallet
UNION ALL
SELECT 'wallet_activity_change',
       row_number() OVER (ORDER BY delta ASC, to_address ASC NULLS LAST, name ASC NULLS LAST),
       {_q("to_address")} || ',' || {_q("name")} || ',' || {_q("total_active_wallets_pp")}
       || ',' || {_q("total_active_wallets_cp")} || ',' || {_q("delta")}
FROM change
"""


# Logs with their JSON arrays decoded; text that is not a JSON array is NULL.
_PARSED_LOGS = """
parsed AS (
  SELECT *,
    CASE WHEN json_valid(indexed) AND json_type(indexed) = 'ARRAY'
         THEN json_transform(indexed, '["VARCHAR"]') END AS idx,
    CASE WHEN json_valid(data) AND json_type(data) = 'ARRAY'
         THEN json_transform(data, '["VARCHAR"]') END AS dv
  FROM {source}
)
"""

PARSE_LOG_EVENTS = "WITH " + _PARSED_LOGS.format(source="event_logs") + """
SELECT log_index, transaction_hash, block_number, address, idx[1] AS event,
       CASE WHEN idx IS NOT NULL THEN idx[2:] END AS indexed_values, dv AS data_values
FROM parsed
"""

_TRANSFERS = ("WITH " + _PARSED_LOGS.format(source="(SELECT DISTINCT * FROM event_logs)") + """,
transfers AS (
  SELECT address, block_date, idx[2] AS sender, idx[3] AS receiver,
         regexp_extract(dv[1], '^0[xX]([0-9a-fA-F]+)$', 1) AS digits
  FROM parsed
  WHERE idx[1] = 'Transfer(Address,Address,int,bytes)'
    AND regexp_full_match(dv[1], '0[xX][0-9a-fA-F]+')
),
amounts AS (
  SELECT address, block_date, sender, receiver,
         CAST(CAST('0x' || digits AS UHUGEINT) AS DECIMAL(38,0)) AS amount
  FROM transfers WHERE length(ltrim(digits, '0')) <= 31
)
""")

TOKEN_TRANSFER_VOLUME = _TRANSFERS + """
SELECT address, block_date, count(*) AS transfers,
       CAST(sum(amount) AS DECIMAL(38,0)) AS amount_total, count(DISTINCT sender) AS senders
FROM amounts GROUP BY address, block_date
"""

TOKEN_BALANCE_CHANGES = _TRANSFERS + """
, ends AS (
  SELECT address AS token, receiver AS holder, amount, 1 AS i, 0 AS o FROM amounts
  UNION ALL
  SELECT address, sender, amount, 0, 1 FROM amounts
)
SELECT token, holder, sum(i) AS transfers_in,
       CAST(coalesce(sum(CASE WHEN i = 1 THEN amount END), 0) AS DECIMAL(38,0)) AS received,
       sum(o) AS transfers_out,
       CAST(coalesce(sum(CASE WHEN o = 1 THEN amount END), 0) AS DECIMAL(38,0)) AS sent,
       CAST(coalesce(sum(CASE WHEN i = 1 THEN amount END), 0)
            - coalesce(sum(CASE WHEN o = 1 THEN amount END), 0) AS DECIMAL(38,0)) AS net
FROM ends WHERE holder IS NOT NULL GROUP BY token, holder
"""

METHOD_CALLS_BY_CONTRACT = _W + """
SELECT to_address, method, count(*) AS calls, count(DISTINCT from_address) AS senders
FROM (SELECT to_address, from_address,
             CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
                       AND json_type(data, '$.method') = 'VARCHAR'
                  THEN json_extract_string(data, '$.method') END AS method
      FROM by_hash WHERE data_type = 'call')
GROUP BY to_address, method
"""


def _missing(table: str, cols) -> str:
    items = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in cols)
    cond = " OR ".join(f"{c} IS NULL" for c in cols)
    return (f"SELECT '{table}' AS table_name, block_date, "
            f"list_filter([{items}], lambda x: x IS NOT NULL) AS missing "
            f"FROM {table} WHERE {cond}")


MISSING_REQUIRED_FIELDS = "\nUNION ALL\n".join([
    _missing("chain_blocks", ["number", "hash", "timestamp"]),
    _missing("chain_txs", ["hash", "transaction_index", "block_hash", "block_number"]),
    _missing("tx_receipts", ["transaction_hash", "transaction_index", "block_hash",
                             "block_number"]),
    _missing("event_logs", ["log_index", "transaction_hash", "transaction_index", "block_hash",
                            "block_number"]),
])

APPLY_SCHEMA_FILE = "SELECT * FROM chain_txs"


# Unicode White_Space: the separators (Z) plus tab, line feed, vertical tab,
# form feed, carriage return and next line.
_BLANK = r"[\t\n\x0B\f\r\x{85}\p{Z}]*"

CLEAN_TRANSACTIONS_BLANKS_NULL = _W + "SELECT " + ", ".join(
    f"CASE WHEN {c} IS NULL OR regexp_full_match({c}, '{_BLANK}') THEN NULL ELSE {c} END AS {c}"
    if c in ("version", "from_address", "to_address", "nonce", "signature", "data_type", "data")
    else c
    for c in ["version", "from_address", "to_address", "value", "step_limit", "timestamp", "nid",
              "nonce", "hash", "transaction_index", "block_hash", "block_number", "fee",
              "signature", "data_type", "data", "block_date"]) + " FROM clean_txs"


WALLET_TRANSFER_COMPONENTS = "WITH RECURSIVE " + _CLEAN + """
, edges AS (
  SELECT DISTINCT from_address AS a, to_address AS b FROM reduced
  WHERE starts_with(from_address, 'hx') AND starts_with(to_address, 'hx')
    AND from_address <> to_address
),
undirected AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
nodes AS (SELECT DISTINCT a AS n FROM undirected),
reach(n, r) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT reach.n, undirected.b FROM reach JOIN undirected ON reach.r = undirected.a
),
comp AS (SELECT n, min(r) AS component FROM reach GROUP BY n)
SELECT n AS address, component, count(*) OVER (PARTITION BY component) AS component_size
FROM comp
"""


# Dates are walked in order, carrying the accepted ones: a date is refused
# when a hash repeats inside it or appears under an accepted earlier date.
LOAD_TRANSACTIONS_APPEND = "WITH RECURSIVE " + _CLEAN + """
, pairs AS (SELECT DISTINCT block_date, hash FROM clean_txs),
repeated AS (SELECT DISTINCT block_date FROM clean_txs GROUP BY block_date, hash
             HAVING count(*) > 1),
days AS (SELECT block_date, row_number() OVER (ORDER BY block_date) AS k
         FROM (SELECT DISTINCT block_date FROM clean_txs)),
walk(k, accepted) AS (
  SELECT 0, CAST([] AS DATE[])
  UNION ALL
  SELECT w.k + 1,
         CASE WHEN d.block_date IN (SELECT block_date FROM repeated)
                OR EXISTS (SELECT 1 FROM pairs a JOIN pairs b ON a.hash = b.hash
                           WHERE a.block_date = d.block_date
                             AND list_contains(w.accepted, b.block_date))
              THEN w.accepted
              ELSE list_append(w.accepted, d.block_date) END
  FROM walk w JOIN days d ON d.k = w.k + 1
)
SELECT version, from_address, to_address, value, step_limit, timestamp, nid, nonce, hash,
       transaction_index, block_hash, block_number, fee, signature, data_type, data,
       block_date
FROM clean_txs
WHERE list_contains((SELECT accepted FROM walk ORDER BY k DESC LIMIT 1), block_date)
"""


# Long payloads split into characters; the cut keeps the most characters
# whose running UTF-8 byte total stays within the column width.
TRUNCATE_LONG_TEXT = """
WITH long AS (
  SELECT hash, block_number, data, strlen(data) AS original_bytes,
         row_number() OVER () AS rid
  FROM chain_txs WHERE strlen(data) > 65535
),
chars AS (
  SELECT rid, unnest(generate_series(1, length(data))) AS i,
         unnest(string_split(data, '')) AS ch
  FROM long
),
running AS (
  SELECT rid, i, sum(strlen(ch)) OVER (PARTITION BY rid ORDER BY i) AS bytes FROM chars
),
cut AS (SELECT rid, max(i) AS n FROM running WHERE bytes <= 65535 GROUP BY rid)
SELECT l.hash, l.block_number, l.original_bytes, left(l.data, c.n) AS data_cut
FROM long l JOIN cut c ON c.rid = l.rid
"""


LEADER_HANDOFF_MISSES = """
WITH b AS (SELECT DISTINCT number, peer_id, next_leader FROM chain_blocks),
named AS (SELECT DISTINCT number, next_leader FROM b
          WHERE next_leader IS NOT NULL AND next_leader <> ''),
handoffs AS (SELECT * FROM named n
             WHERE EXISTS (SELECT 1 FROM b WHERE b.number = n.number + 1))
SELECT next_leader, count(*) AS handoffs,
       sum(CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.number = h.number + 1
                             AND b.peer_id = h.next_leader) THEN 0 ELSE 1 END) AS missed
FROM handoffs h GROUP BY next_leader
"""

BLOCKS_TO_REEXPORT = "WITH " + _CLEAN_RECEIPTS + """
, heights AS (
  SELECT unnest(range(min(n), max(n) + 1)) AS n FROM (
    SELECT number AS n FROM chain_blocks UNION ALL SELECT block_number FROM chain_txs
    UNION ALL SELECT block_number FROM tx_receipts UNION ALL SELECT block_number FROM event_logs)
),
sums AS (
  SELECT block_number, cumulative_step_used AS c,
         sum(step_used) OVER (PARTITION BY block_number ORDER BY transaction_index) AS s FROM clean_receipts
),
unreadable AS (
  SELECT block_number FROM tx_receipts GROUP BY ALL
  HAVING count(*) <> count(CASE WHEN regexp_full_match(coalesce(cumulative_step_used, ''), '[0-9]{1,38}')
    AND regexp_full_match(coalesce(step_used, ''), '[0-9]{1,38}')
    AND (step_price IS NULL OR step_price = '' OR regexp_full_match(step_price, '[0-9]{1,38}'))
    AND (status IS NULL OR status IN ('', '1', '0x1', '0', '0x0')) THEN 1 END)
),
faults AS (
  SELECT n, 1 AS kind FROM heights WHERE n NOT IN (
    SELECT number FROM chain_blocks GROUP BY number HAVING count(DISTINCT hash) = 1)
  UNION SELECT n, 2 FROM heights WHERE n NOT IN (
    SELECT block_number FROM chain_txs GROUP BY block_number
    HAVING min(transaction_index) = 0 AND max(transaction_index) = count(DISTINCT transaction_index) - 1)
  UNION SELECT block_number, 3 FROM chain_txs t WHERE NOT EXISTS (
    SELECT 1 FROM tx_receipts r WHERE r.transaction_hash = t.hash AND r.block_number = t.block_number)
  UNION SELECT block_number, 3 FROM sums WHERE c <> s
  UNION SELECT block_number, 3 FROM unreadable
  UNION SELECT block_number, 4 FROM event_logs GROUP BY block_number
  HAVING min(log_index) <> 0 OR max(log_index) <> count(DISTINCT log_index) - 1
),
runs AS (SELECT n, kind, n - dense_rank() OVER (ORDER BY n) AS run FROM faults)
SELECT min(n) AS start_block, max(n) AS end_block,
       list_transform(list_sort(list(DISTINCT kind)),
                      lambda k: ['blocks', 'transactions', 'receipts', 'logs'][k]) AS faults
FROM runs GROUP BY run
"""

ADDRESS_PROFILES = _W + ", " + _CLEAN_RECEIPTS + """
, txs AS (
  SELECT b.hash, b.block_number, b.from_address, b.to_address, min(r.status) AS status
  FROM by_hash b LEFT JOIN clean_receipts r ON r.transaction_hash = b.hash AND r.block_number = b.block_number
  GROUP BY ALL
),
created AS (SELECT * FROM clean_receipts WHERE status = '1' AND score_address IS NOT NULL),
events AS (SELECT DISTINCT * FROM event_logs),
seen AS (
  SELECT from_address AS address, block_number AS n FROM txs UNION ALL SELECT to_address, block_number FROM txs
  UNION ALL SELECT score_address, block_number FROM created UNION ALL SELECT address, block_number FROM events
),
others AS (
  SELECT from_address AS address, to_address AS other FROM txs UNION SELECT to_address, from_address FROM txs
),
sent AS (SELECT from_address AS address, count(*) AS n, count(CASE WHEN status = '0' THEN 1 END) AS failed
         FROM txs GROUP BY 1),
received AS (SELECT to_address AS address, count(*) AS n FROM txs GROUP BY 1),
met AS (SELECT address, count(*) AS n FROM others
        WHERE other <> address AND (starts_with(other, 'hx') OR starts_with(other, 'cx')) GROUP BY 1),
emitted AS (SELECT address, count(*) AS n FROM events GROUP BY 1),
origin AS (SELECT DISTINCT ON (score_address) score_address AS address, transaction_hash FROM created
           ORDER BY score_address, block_number, transaction_index, transaction_hash),
names AS (SELECT address, min(name) AS name FROM labels GROUP BY 1)
SELECT a.address, names.name, origin.transaction_hash AS created_in, coalesce(sent.n, 0) AS sent_tx,
       coalesce(received.n, 0) AS received_tx, coalesce(sent.failed, 0) AS failed_tx,
       coalesce(met.n, 0) AS counterparties, coalesce(emitted.n, 0) AS events, a.first_block, a.last_block
FROM (SELECT address, min(n) AS first_block, max(n) AS last_block FROM seen
      WHERE starts_with(address, 'hx') OR starts_with(address, 'cx') GROUP BY 1) a
LEFT JOIN names USING (address) LEFT JOIN origin USING (address) LEFT JOIN sent USING (address)
LEFT JOIN received USING (address) LEFT JOIN met USING (address) LEFT JOIN emitted USING (address)
"""

DUCKDB_SQL = {
    "blocks_to_reexport": BLOCKS_TO_REEXPORT,
    "address_profiles": ADDRESS_PROFILES,
    "clean_transactions": CLEAN_TRANSACTIONS,
    "reduced_transactions": REDUCED_TRANSACTIONS,
    "current_period": CURRENT_PERIOD,
    "previous_period": PREVIOUS_PERIOD,
    "tx_per_wallet": TX_PER_WALLET,
    "tx_per_destination": TX_PER_DESTINATION,
    "wallet_activity_change": WALLET_ACTIVITY_CHANGE,
    "address_labels": ADDRESS_LABELS,
    "daily_activity": DAILY_ACTIVITY,
    "daily_new_wallets": DAILY_NEW_WALLETS,
    "active_wallets_by_window": ACTIVE_WALLETS_BY_WINDOW,
    "rolling_30d_active_wallets": ROLLING_30D_ACTIVE_WALLETS,
    "top_destinations_per_day": TOP_DESTINATIONS_PER_DAY,
    "wallet_retention": WALLET_RETENTION,
    "exchange_flows_daily": EXCHANGE_FLOWS_DAILY,
    "net_value_per_wallet": NET_VALUE_PER_WALLET,
    "largest_transfers": LARGEST_TRANSFERS,
    "failure_rate_by_contract": FAILURE_RATE_BY_CONTRACT,
    "late_transactions": LATE_TRANSACTIONS,
    "scan_date_partition": SCAN_DATE_PARTITION,
    "transaction_hashes_by_date": TRANSACTION_HASHES_BY_DATE,
    "decode_tx_timestamps": DECODE_TX_TIMESTAMPS,
    "normalize_block_times": NORMALIZE_BLOCK_TIMES,
    "block_range_manifest": BLOCK_RANGE_MANIFEST,
    "block_interval_stats": BLOCK_INTERVAL_STATS,
    "validator_block_counts": VALIDATOR_BLOCK_COUNTS,
    "duplicate_transaction_keys": DUPLICATE_TRANSACTION_KEYS,
    "duplicate_block_numbers": DUPLICATE_BLOCK_NUMBERS,
    "duplicate_receipt_keys": DUPLICATE_RECEIPT_KEYS,
    "duplicate_log_keys": DUPLICATE_LOG_KEYS,
    "duplicate_label_addresses": DUPLICATE_LABEL_ADDRESSES,
    "missing_export_dates": MISSING_EXPORT_DATES,
    "key_conflicts": KEY_CONFLICTS,
    "drop_replaced_blocks": DROP_REPLACED_BLOCKS,
    "orphan_transactions": ORPHAN_TRANSACTIONS,
    "missing_receipts": MISSING_RECEIPTS,
    "chain_continuity": CHAIN_CONTINUITY,
    "step_fees_daily": STEP_FEES_DAILY,
    "event_counts_by_contract": EVENT_COUNTS_BY_CONTRACT,
    "contract_deployments_daily": CONTRACT_DEPLOYMENTS_DAILY,
    "block_fullness_daily": BLOCK_FULLNESS_DAILY,
    "reload_transactions_full": CLEAN_TRANSACTIONS,
    "write_clustered_by_block": CLEAN_TRANSACTIONS,
    "load_transactions_replace_by_block": LOAD_TRANSACTIONS_REPLACE_BY_BLOCK,
    "quarantine_transactions": QUARANTINE_TRANSACTIONS,
    "clean_receipts": CLEAN_RECEIPTS,
    "csv_export_roundtrip": CSV_EXPORT_ROUNDTRIP,
    "logs_json_roundtrip": LOGS_JSON_ROUNDTRIP,
    "load_receipts_any_layout": LOAD_RECEIPTS_ANY_LAYOUT,
    "refresh_views": REFRESH_VIEWS,
    "save_query_result": TX_PER_DESTINATION,
    "create_or_replace_view": CREATE_OR_REPLACE_VIEW,
    "publish_report_csv": PUBLISH_REPORT_CSV,
    "nightly_reports": NIGHTLY_REPORTS,
    "parse_log_events": PARSE_LOG_EVENTS,
    "token_transfer_volume": TOKEN_TRANSFER_VOLUME,
    "token_balance_changes": TOKEN_BALANCE_CHANGES,
    "method_calls_by_contract": METHOD_CALLS_BY_CONTRACT,
    "missing_required_fields": MISSING_REQUIRED_FIELDS,
    "apply_schema_file": APPLY_SCHEMA_FILE,
    "clean_transactions_blanks_null": CLEAN_TRANSACTIONS_BLANKS_NULL,
    "wallet_transfer_components": WALLET_TRANSFER_COMPONENTS,
    "load_transactions_append": LOAD_TRANSACTIONS_APPEND,
    "truncate_long_text": TRUNCATE_LONG_TEXT,
    "leader_handoff_misses": LEADER_HANDOFF_MISSES,
}
