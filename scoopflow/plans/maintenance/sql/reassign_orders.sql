WITH judged AS (
    SELECT request_id, r.id_pedido, new_id_suc, new_dni, p.id_suc, p.dni_empleado, CASE
        WHEN p.id_pedido IS NULL THEN 'unknown_order'
        WHEN new_dni IS NOT NULL AND NOT coalesce(
            e.activo AND e.es_empleado AND e.es_encargado AND e.id_suc = new_id_suc, false)
            THEN 'bad_issuer'
        WHEN dni_admin IS NOT NULL AND NOT coalesce(a.activo AND a.es_administrador, false)
            THEN 'bad_admin'
        WHEN new_dni IS NULL THEN 'missing_value'
        WHEN new_id_suc NOT IN (SELECT id_suc FROM sucursal) THEN 'unknown_branch'
        ELSE 'applied'
    END AS outcome
    FROM maintenance_requests r
    LEFT JOIN pedido p ON p.id_pedido = r.id_pedido
    LEFT JOIN usuario e ON e.dni = new_dni
    LEFT JOIN usuario a ON a.dni = dni_admin
    WHERE kind = 'reassign_order'
)
SELECT
    request_id,
    outcome,
    coalesce(last(IF(outcome = 'applied', new_id_suc, NULL) IGNORE NULLS) OVER so_far, id_suc)
        AS id_suc_after,
    coalesce(last(IF(outcome = 'applied', new_dni, NULL) IGNORE NULLS) OVER so_far, dni_empleado)
        AS dni_empleado_after
FROM judged
WINDOW so_far AS (PARTITION BY id_pedido ORDER BY request_id)
