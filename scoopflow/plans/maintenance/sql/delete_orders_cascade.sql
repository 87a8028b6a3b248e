WITH asked AS (
    SELECT id_pedido, count(*) AS n_requests, id_pedido IN (SELECT id_pedido FROM pedido) AS found
    FROM maintenance_requests
    WHERE kind = 'delete_order' AND id_pedido IS NOT NULL
    GROUP BY id_pedido
)
SELECT
    id_pedido,
    n_requests,
    IF(found, 'deleted', 'not_found') AS outcome,
    IF(found, (SELECT count(*) FROM contiene c WHERE c.id_pedido = a.id_pedido), 0) AS n_lines,
    IF(found, (SELECT count(*) FROM entrega e WHERE e.id_pedido = a.id_pedido), 0) AS n_deliveries
FROM asked a
