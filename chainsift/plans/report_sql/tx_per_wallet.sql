-- Transactions, active wallets and integer transactions per wallet in the
-- current period; the ratio is NULL when the period is empty.
SELECT total_tx,
       total_active_wallets,
       total_tx div nullif(total_active_wallets, 0) AS average_tx_per_wallet
FROM (SELECT count(*) AS total_tx,
             count(DISTINCT from_address) AS total_active_wallets
      FROM current_period) t
