WITH lines AS (
    SELECT *
    FROM contiene JOIN pedido USING (id_pedido)
    WHERE id_producto IS NOT NULL AND cantidad > 0
),
items AS (SELECT DISTINCT id_pedido, id_producto FROM lines),
singles AS (SELECT id_producto, count(*) AS n FROM items GROUP BY ALL),
pairs AS (
    SELECT a.id_producto, b.id_producto AS other_id, count(*) AS n_both
    FROM items a JOIN items b ON a.id_pedido = b.id_pedido AND a.id_producto <> b.id_producto
    GROUP BY ALL
)
SELECT
    pairs.*,
    n_both / own.n AS confidence,
    n_both / own.n / (other.n / (SELECT count(DISTINCT id_pedido) FROM items)) AS lift
FROM pairs
JOIN singles own ON own.id_producto = pairs.id_producto
JOIN singles other ON other.id_producto = pairs.other_id
WHERE n_both >= 5
