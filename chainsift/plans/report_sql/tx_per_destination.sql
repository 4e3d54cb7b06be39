-- Per destination of the current period: transactions, active wallets,
-- integer average and label name; most active first.
WITH per_dest AS (
  SELECT to_address,
         count(*) AS total_tx,
         count(DISTINCT from_address) AS total_active_wallets
  FROM current_period
  GROUP BY to_address
),
labels AS (
  SELECT address, exchange AS name FROM exchange_wallets
  UNION ALL
  SELECT address, name FROM score_addresses
)
SELECT d.to_address, l.name, d.total_tx, d.total_active_wallets,
       d.total_tx div nullif(d.total_active_wallets, 0) AS average_tx_per_wallet
FROM per_dest d
LEFT JOIN labels l ON d.to_address = l.address
ORDER BY d.total_active_wallets DESC, d.to_address ASC NULLS LAST, l.name ASC NULLS LAST
