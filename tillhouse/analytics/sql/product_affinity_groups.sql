-- Each linked product with the least product that it can reach.
-- uses: product_affinity_pairs
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM product_affinity_pairs
    WHERE pair_baskets * 20 >= baskets_a AND pair_baskets * 20 >= baskets_b
), reached (product_id, origin) AS (
    SELECT product_id, product_id FROM links
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE origin < neighbour
), grouped AS (
    SELECT product_id, min(origin) AS group_id FROM reached GROUP BY product_id
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, count(*) AS links
FROM grouped JOIN links USING (product_id)
GROUP BY product_id, group_id
