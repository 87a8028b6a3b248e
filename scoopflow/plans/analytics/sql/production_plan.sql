WITH lines AS (
    SELECT *
    FROM contiene JOIN pedido USING (id_pedido)
    WHERE id_producto IS NOT NULL AND cantidad > 0
),
listing AS (
    SELECT
        id_producto,
        regexp_replace(nombre, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS nombre,
        regexp_replace(categoria, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS categoria,
        regexp_replace(familia, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS familia
    FROM product_catalog
    QUALIFY row_number() OVER (PARTITION BY id_producto ORDER BY line_no) = 1
)
SELECT
    id_producto,
    nombre AS producto,
    sum(IF(estado = 'emitido', cantidad, 0))::BIGINT AS units_issued,
    sum(IF(estado = 'aprobado', cantidad, 0))::BIGINT AS units_approved,
    sum(IF(estado = 'preparado', cantidad, 0))::BIGINT AS units_prepared,
    count(DISTINCT id_pedido) AS n_orders,
    count(DISTINCT id_suc) AS n_branches,
    min(fecha_emision) AS oldest_issue
FROM lines LEFT JOIN listing USING (id_producto)
WHERE estado IN ('emitido', 'aprobado', 'preparado')
    AND id_pedido NOT IN (SELECT id_pedido FROM entrega)
GROUP BY id_producto, nombre
