-- Each listed store within its region.
-- uses: exact_sales
WITH totals AS (
    SELECT
        store_id,
        store_name,
        store_type,
        stores.region,
        count(sale_id) AS num_transactions,
        count(DISTINCT customer_id) AS unique_customers,
        coalesce(sum(amount), 0) AS own
    FROM silver_store_master AS stores LEFT JOIN exact_sales USING (store_id)
    WHERE store_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (own),
    own::DOUBLE AS revenue,
    coalesce(own / nullif(sum(own) OVER (PARTITION BY region), 0), 0) AS share_of_region,
    (rank() OVER (PARTITION BY region ORDER BY own DESC))::INT AS rank_in_region
FROM totals
