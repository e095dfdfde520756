-- The ten best-selling names with ties, overall and per category.
-- uses: exact_products
WITH names AS (
    SELECT 'all' AS scope, NULL AS category, product_name, sum(revenue) AS amount FROM exact_products GROUP BY ALL
    UNION ALL
    SELECT 'category', category, product_name, sum(revenue) FROM exact_products GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY scope, category ORDER BY amount DESC))::INT AS name_rank FROM names
)
SELECT
    scope, category, product_name, amount::DOUBLE AS revenue, name_rank,
    (sum(amount) OVER (PARTITION BY scope, category))::DOUBLE AS top_names_revenue
FROM ranked
WHERE name_rank <= 10
