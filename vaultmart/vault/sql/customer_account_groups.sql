WITH RECURSIVE billed AS (
    SELECT DISTINCT customer_id, hub_invoice_hash_key FROM {{psa_build}} WHERE customer_id <> 0
),
links AS (
    SELECT DISTINCT near.customer_id AS near_id, far.customer_id AS far_id
    FROM billed AS near
    JOIN billed AS far USING (hub_invoice_hash_key)
),
reachable (customer_id, other) AS (
    SELECT near_id, far_id FROM links
    UNION
    SELECT customer_id, far_id FROM reachable JOIN links ON near_id = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
