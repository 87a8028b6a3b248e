SELECT
    e.id_pedido,
    CASE
        WHEN e.dni_empleado IS NOT NULL
            AND NOT coalesce(activo AND es_empleado AND u.id_suc IS NOT NULL, false)
            THEN 'receiver_not_active'
        WHEN e.dni_empleado IS NOT NULL AND u.id_suc IS DISTINCT FROM p.id_suc THEN 'wrong_branch'
        WHEN p.id_pedido IS NULL THEN 'unknown_order'
        WHEN estado = 'cancelado' THEN 'order_cancelled'
    END AS outcome,
    p.id_suc AS order_branch,
    u.id_suc AS receiver_branch
FROM entrega e
LEFT JOIN pedido p ON p.id_pedido = e.id_pedido
LEFT JOIN usuario u ON u.dni = e.dni_empleado
WHERE outcome IS NOT NULL
