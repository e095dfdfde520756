-- The headline figures of the product page.
-- uses: top_product_names
SELECT
    sum(revenue)::DOUBLE AS product_revenue,
    sum(units_sold)::BIGINT AS product_units_sold,
    sum(unique_customers)::BIGINT AS summed_customers,
    if(summed_customers > 0, product_revenue / summed_customers, 0) AS revenue_per_customer,
    (SELECT max(top_names_revenue) FROM top_product_names WHERE scope = 'all') AS top_names_revenue
FROM exact_products
