-- Revenue per category and sub-category, with both shares.
-- uses: exact_product_sales
SELECT
    category,
    sub_category,
    sum(amount)::DOUBLE AS revenue,
    coalesce(sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY category), 0), 0) AS share_of_category,
    coalesce(sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY sub_category), 0), 0) AS category_share
FROM exact_product_sales
GROUP BY category, sub_category
