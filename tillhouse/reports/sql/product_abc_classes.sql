-- Products by their place in cumulative revenue.
-- uses: exact_sales
WITH ranked AS (
    SELECT
        product_id,
        sum(amount) AS own,
        row_number() OVER best_first AS place,
        sum(sum(amount)) OVER best_first AS so_far,
        sum(sum(amount)) OVER () AS overall
    FROM exact_sales
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    WINDOW best_first AS (ORDER BY sum(amount) DESC, product_id)
)
SELECT
    product_id,
    own::DOUBLE AS revenue,
    place AS position,
    if(overall > 0, so_far / overall, 0) AS cumulative_share,
    CASE WHEN so_far - own < overall * 0.8 THEN 'A' WHEN so_far - own < overall * 0.95 THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
