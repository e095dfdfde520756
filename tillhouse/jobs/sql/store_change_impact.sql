-- Each change of a store with the cleansed till lines and revenue whose usable region it changes.
-- uses: store_changes, silver_store_sales
SELECT
    store_changes.*,
    count(transaction_id) AS num_transactions,
    coalesce(sum(total_amount::VARCHAR::DECIMAL(27, 9)), 0)::DOUBLE AS revenue
FROM store_changes
LEFT JOIN silver_store_sales AS sales
    ON sales.store_id = store_changes.store_id
        AND if(trim(old_region, ' ') <> '' AND old_region <> 'NaN', old_region, NULL)
            IS DISTINCT FROM if(trim(new_region, ' ') <> '' AND new_region <> 'NaN', new_region, NULL)
GROUP BY ALL
