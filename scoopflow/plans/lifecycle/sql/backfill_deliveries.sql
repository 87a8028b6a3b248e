WITH lacking AS (
    SELECT
        id_pedido,
        (SELECT min(dni) FROM usuario u WHERE u.id_suc = p.id_suc AND activo AND es_empleado)
            AS receiver,
        (SELECT coalesce(min(dni), '30-00000000-0') FROM usuario WHERE es_proveedor) AS supplier
    FROM pedido p
    WHERE estado = 'entregado' AND id_pedido NOT IN (SELECT id_pedido FROM entrega)
)
SELECT
    id_pedido,
    'created' AS outcome,
    supplier AS dni_proveedor,
    receiver AS dni_empleado,
    TIMESTAMP '2026-01-01' AS fecha_recepcion
FROM lacking
WHERE receiver IS NOT NULL
UNION ALL
SELECT id_pedido, 'no_receiver', NULL, NULL, NULL FROM lacking WHERE receiver IS NULL
