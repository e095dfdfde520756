-- The cube over month, region, channel and category.
-- uses: exact_product_sales
SELECT
    concat_ws(
        ',',
        if(grouping(year_month) = 0, 'year_month', NULL),
        if(grouping(region) = 0, 'region', NULL),
        if(grouping(channel) = 0, 'channel', NULL),
        if(grouping(category) = 0, 'category', NULL)
    ) AS grouped_by,
    year_month,
    region,
    channel,
    category,
    count(*) AS num_sales,
    sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DOUBLE AS revenue,
    count(DISTINCT customer_id) AS unique_customers
FROM exact_product_sales
GROUP BY CUBE (year_month, region, channel, category)
HAVING count(*) > 0
