-- The ten products of highest revenue.
-- uses: exact_products
WITH placed AS (
    SELECT *, revenue AS amount, row_number() OVER (ORDER BY revenue DESC, product_id) AS place FROM exact_products
)
SELECT
    place::INT AS position, product_id, product_name, category, amount::DOUBLE AS revenue,
    '$' || round(amount * 0.001) || 'K' AS revenue_label
FROM placed
WHERE place <= 10
