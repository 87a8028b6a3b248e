WITH lines AS (
    SELECT *
    FROM contiene JOIN pedido USING (id_pedido)
    WHERE id_producto IS NOT NULL AND cantidad > 0
),
amounts AS (
    SELECT id_pedido, id_producto, id_suc, sum(cantidad)::BIGINT AS units
    FROM lines
    WHERE id_suc IS NOT NULL
    GROUP BY ALL
)
SELECT *, median(units::DOUBLE) OVER pair AS median_units, count(*) OVER pair AS n_orders
FROM amounts
WINDOW pair AS (PARTITION BY id_suc, id_producto)
QUALIFY n_orders >= 10 AND units > 5 * median_units
