WITH checked_orders AS (
    SELECT *, CASE
        WHEN estado IS NULL OR fecha_emision IS NULL OR id_suc IS NULL OR dni_empleado IS NULL
            THEN 'missing_value'
        WHEN estado NOT IN ('emitido', 'aprobado', 'preparado', 'entregado', 'cancelado')
            THEN 'bad_value'
        WHEN id_suc NOT IN (SELECT id_suc FROM sucursal)
            OR dni_empleado NOT IN (SELECT dni FROM usuario WHERE es_empleado)
            OR dni_admin IS NOT NULL
                AND dni_admin NOT IN (SELECT dni FROM usuario WHERE es_administrador)
            THEN 'orphan'
        ELSE 'loaded'
    END AS outcome
    FROM pedido
),
loaded_orders AS (SELECT * FROM checked_orders WHERE outcome = 'loaded'),
sound_lines AS (
    SELECT *, CASE
        WHEN id_pedido IS NULL OR id_producto IS NULL OR cantidad IS NULL THEN 'missing_value'
        WHEN cantidad < 1 THEN 'bad_value'
        WHEN NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.id_producto = c.id_producto)
            THEN 'orphan'
        WHEN id_pedido NOT IN (SELECT id_pedido FROM loaded_orders) THEN 'no_order'
    END AS fault
    FROM contiene c
),
checked_lines AS (
    SELECT *, coalesce(fault, IF(row_number() OVER repeats = 1, 'loaded', 'duplicate')) AS outcome
    FROM sound_lines
    WINDOW repeats AS (PARTITION BY id_pedido, id_producto, fault ORDER BY cantidad DESC)
),
checked_deliveries AS (
    SELECT *, CASE
        WHEN dni_proveedor IS NULL OR dni_empleado IS NULL OR fecha_recepcion IS NULL
            THEN 'missing_value'
        WHEN dni_proveedor NOT IN (SELECT dni FROM usuario WHERE es_proveedor)
            OR dni_empleado NOT IN (SELECT dni FROM usuario WHERE es_empleado)
            THEN 'orphan'
        WHEN id_pedido NOT IN (SELECT id_pedido FROM loaded_orders) THEN 'no_order'
        ELSE 'loaded'
    END AS outcome
    FROM entrega
),
everything AS (
    SELECT 'pedido' AS table_name, outcome, 0 AS cantidad FROM checked_orders
    UNION ALL SELECT 'contiene', outcome, coalesce(cantidad, 0) FROM checked_lines
    UNION ALL SELECT 'entrega', outcome, 0 FROM checked_deliveries
)
SELECT table_name, outcome, count(*) AS n_rows, sum(cantidad)::BIGINT AS units
FROM everything
GROUP BY ALL
