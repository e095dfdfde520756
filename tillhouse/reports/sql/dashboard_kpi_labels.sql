-- The ten headline cards as text.
-- uses: sales_kpi_cards, product_kpi_cards, region_kpi_cards
SELECT
    'sales' AS page,
    unnest(['total_revenue', 'total_transactions', 'avg_order_value', 'online_revenue_share']) AS card,
    unnest([
        '$' || round(total_revenue::DECIMAL(27, 6) * 0.000001, 1) || 'M',
        format('{:,}', total_transactions),
        format('${:,}', round(avg_order_value)::BIGINT),
        round((online_revenue_share * 100)::DECIMAL(18, 11), 1) || '%'
    ]) AS label
FROM sales_kpi_cards
UNION ALL
SELECT
    'product',
    unnest(['product_revenue', 'product_units_sold', 'summed_customers']),
    unnest([
        '$' || round(product_revenue::DECIMAL(27, 6) * 0.000001, 1) || 'M',
        format('{:,}', product_units_sold),
        format('{:,}', summed_customers)
    ])
FROM product_kpi_cards
UNION ALL
SELECT
    'region',
    unnest(['regions_covered', 'top_region', 'avg_transaction_value']),
    unnest([regions_covered::VARCHAR, top_region, format('${:,}', round(avg_transaction_value)::BIGINT)])
FROM region_kpi_cards
