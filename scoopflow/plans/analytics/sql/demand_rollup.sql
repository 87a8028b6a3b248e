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
),
counted AS (
    SELECT
        id_pedido,
        cantidad,
        strftime(fecha_emision, '%Y-%m') AS m,
        coalesce(categoria, '') AS c,
        coalesce(familia, '') AS f
    FROM lines LEFT JOIN listing USING (id_producto)
    WHERE estado IS DISTINCT FROM 'cancelado' AND fecha_emision IS NOT NULL
)
SELECT
    (3 - grouping(m) - grouping(c) - grouping(f))::INTEGER AS level,
    coalesce(m, '*') AS month,
    coalesce(c, '*') AS categoria,
    coalesce(f, '*') AS familia,
    sum(cantidad)::BIGINT AS units,
    count(DISTINCT id_pedido) AS n_orders
FROM counted
GROUP BY ROLLUP (m, c, f)
HAVING count(*) > 0
