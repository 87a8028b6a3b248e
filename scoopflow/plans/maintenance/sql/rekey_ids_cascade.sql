WITH asked AS (
    SELECT request_id, kind, id_pedido AS old_id, new_id_pedido AS new_id
    FROM maintenance_requests WHERE kind = 'rekey_order'
    UNION ALL SELECT request_id, kind, id_producto, new_id_producto
    FROM maintenance_requests WHERE kind = 'rekey_product'
    UNION ALL SELECT request_id, kind, id_suc, new_id_suc
    FROM maintenance_requests WHERE kind = 'rekey_branch'
),
parents AS (
    SELECT 'rekey_order' AS kind, id_pedido AS id FROM pedido
    UNION SELECT 'rekey_product', id_producto FROM product_catalog
    UNION SELECT 'rekey_branch', id_suc FROM sucursal
),
children AS (
    SELECT 'rekey_order' AS kind, id_pedido AS id FROM contiene
    UNION ALL SELECT 'rekey_order', id_pedido FROM entrega
    UNION ALL SELECT 'rekey_product', id_producto FROM contiene
    UNION ALL SELECT 'rekey_branch', id_suc FROM usuario
    UNION ALL SELECT 'rekey_branch', id_suc FROM pedido
),
checked AS (
    SELECT a.*, CASE
        WHEN held.id IS NULL THEN 'unknown_key'
        WHEN new_id IS NULL THEN 'missing_value'
        WHEN taken.id IS NOT NULL THEN 'key_taken'
    END AS fault
    FROM asked a
    LEFT JOIN parents held ON held.kind = a.kind AND held.id = old_id
    LEFT JOIN parents taken ON taken.kind = a.kind AND taken.id = new_id
),
judged AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN request_id > min(request_id) OVER (PARTITION BY fault, kind, old_id) THEN 'conflict'
        WHEN request_id > min(request_id) OVER (PARTITION BY fault, kind, new_id) THEN 'conflict'
        ELSE 'applied'
    END AS outcome
    FROM checked
)
SELECT
    request_id,
    kind,
    outcome,
    IF(outcome = 'applied',
        (SELECT count(*) FROM children c WHERE c.kind = j.kind AND c.id = old_id), 0) AS n_children
FROM judged j
