WITH weekly AS (
    SELECT store_id, (sale_date - DATE '2024-01-01') // 7 AS week, sum(total) AS revenue
    FROM ($known_store_days)
    WHERE sale_date >= DATE '2024-01-01'
    GROUP BY ALL
), shares AS (
    SELECT store_id, week, sum(revenue) OVER (PARTITION BY week) AS chain,
           CASE WHEN chain > 0
                THEN (coalesce(revenue, 0) * 100)::HUGEINT / (chain * 100)::HUGEINT
                ELSE 0 END AS share
    FROM (SELECT store_id, unnest(range(104)) AS week FROM stores)
    LEFT JOIN weekly USING (store_id, week)
), fitted AS (
    SELECT *, avg(share) OVER (PARTITION BY store_id, split, week < split) AS mean
    FROM (SELECT *, unnest(range(8, 97))::INT AS split FROM shares)
), best AS (
    SELECT store_id, split, sum((share - mean) ^ 2) AS loss,
           arg_min(mean, week) AS earlier, arg_max(mean, week) AS later
    FROM fitted
    GROUP BY store_id, split
    HAVING min(share) < max(share)
    QUALIFY loss <= min(loss) OVER (PARTITION BY store_id) * (1 + 1e-9)
)
SELECT store_id, DATE '2024-01-01' + 7 * min(split) AS shift_week,
       arg_min(earlier, split) AS share_before, arg_min(later, split) AS share_after
FROM best
GROUP BY store_id
