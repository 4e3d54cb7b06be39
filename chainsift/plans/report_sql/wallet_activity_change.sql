-- Change in active wallets per destination between the two periods, largest
-- loss first.  Each (destination, wallet) pair is counted once for each period
-- that saw it; destinations without wallets in both are left out.
SELECT to_address, name, earlier AS total_active_wallets_pp, later AS total_active_wallets_cp,
       later - earlier AS delta
FROM (
  SELECT to_address, sum(was) AS earlier, sum(now_in) AS later
  FROM (
    SELECT to_address, from_address, max(was) AS was, max(now_in) AS now_in
    FROM (SELECT to_address, from_address, 1L AS was, 0L AS now_in FROM previous_period
          UNION ALL SELECT to_address, from_address, 0L, 1L FROM current_period)
    WHERE to_address IS NOT NULL
    GROUP BY to_address, from_address
  )
  GROUP BY to_address
) LEFT JOIN (
  SELECT address AS to_address, exchange AS name FROM exchange_wallets
  UNION ALL SELECT address, name FROM score_addresses
) USING (to_address)
WHERE earlier > 0 AND later > 0
ORDER BY delta, to_address, name NULLS LAST
