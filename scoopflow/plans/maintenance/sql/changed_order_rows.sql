WITH doomed AS (
    SELECT * FROM pedido
    WHERE id_pedido IN (SELECT id_pedido FROM maintenance_requests WHERE kind = 'delete_order')
), kept AS (
    SELECT * FROM pedido ANTI JOIN doomed USING (id_pedido)
), moved AS (
    SELECT p.*, new_id_suc, new_dni
    FROM maintenance_requests r
    JOIN kept p ON p.id_pedido = r.id_pedido
    JOIN usuario e ON e.dni = new_dni AND e.id_suc = new_id_suc
    LEFT JOIN usuario a ON a.dni = dni_admin
    WHERE kind = 'reassign_order'
        AND e.activo AND e.es_empleado AND e.es_encargado
        AND (dni_admin IS NULL OR a.activo AND a.es_administrador)
        AND new_id_suc IN (SELECT id_suc FROM sucursal)
    QUALIFY row_number() OVER (PARTITION BY p.id_pedido ORDER BY request_id DESC) = 1
        AND (p.id_suc IS DISTINCT FROM new_id_suc OR p.dni_empleado IS DISTINCT FROM new_dni)
), backfilled AS (
    SELECT
        id_pedido,
        (SELECT coalesce(min(dni), '30-00000000-0') FROM usuario WHERE es_proveedor)
            AS dni_proveedor,
        (SELECT min(dni) FROM usuario u WHERE u.id_suc = p.id_suc AND activo AND es_empleado)
            AS dni_empleado,
        TIMESTAMP '2026-01-01' AS fecha_recepcion
    FROM kept p
    WHERE estado = 'entregado' AND id_pedido NOT IN (SELECT id_pedido FROM entrega)
), changed AS (
    SELECT 'pedido' AS table_name, 'delete' AS change, * FROM doomed
    UNION ALL
    SELECT 'pedido', 'update_before', * EXCLUDE (new_id_suc, new_dni) FROM moved
    UNION ALL
    SELECT 'pedido', 'update_after', id_pedido, estado, fecha_emision, new_id_suc, new_dni, dni_admin
    FROM moved
    UNION ALL BY NAME
    SELECT 'contiene' AS table_name, 'delete' AS change, *
    FROM contiene SEMI JOIN doomed USING (id_pedido)
    UNION ALL BY NAME
    SELECT 'entrega' AS table_name, 'delete' AS change, *
    FROM entrega SEMI JOIN doomed USING (id_pedido)
    UNION ALL BY NAME
    SELECT 'entrega' AS table_name, 'insert' AS change, *
    FROM backfilled WHERE dni_empleado IS NOT NULL
)
SELECT table_name, change, count(*) AS n_copies, * EXCLUDE (table_name, change)
FROM changed
GROUP BY ALL
