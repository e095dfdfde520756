-- Revenue, units, share and rank of each category.
-- uses: exact_product_sales
SELECT
    category,
    sum(amount)::DOUBLE AS revenue,
    sum(quantity)::BIGINT AS units_sold,
    coalesce(sum(amount) / nullif(sum(sum(amount)) OVER (), 0), 0) AS revenue_share,
    (rank() OVER (ORDER BY sum(amount) DESC))::INT AS category_rank
FROM exact_product_sales
GROUP BY category
