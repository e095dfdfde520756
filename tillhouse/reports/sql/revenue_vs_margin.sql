-- Revenue and margin per day.
-- uses: exact_daily
SELECT
    sale_date,
    sum(gross_revenue)::DOUBLE AS total_revenue,
    sum(exact_daily.gross_margin)::DOUBLE AS gross_margin,
    if(total_revenue > 0, sum(exact_daily.gross_margin) / total_revenue, 0) AS gross_margin_pct
FROM exact_daily
WHERE sale_date IS NOT NULL
GROUP BY sale_date
