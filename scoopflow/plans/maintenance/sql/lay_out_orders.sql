WITH everything AS (
    SELECT id_pedido, 'order' AS kind FROM pedido
    UNION ALL SELECT id_pedido, 'line' FROM contiene
    UNION ALL SELECT id_pedido, 'delivery' FROM entrega
), checked AS (
    SELECT *, NOT EXISTS (FROM pedido p WHERE p.id_pedido = e.id_pedido) AS is_orphan
    FROM everything e
)
SELECT CAST((coalesce(id_pedido, 0) // 1048576 % 4096 + 4096) % 4096 AS INTEGER) AS id_range,
       count(*) FILTER (kind = 'order') AS n_orders,
       count(*) FILTER (kind = 'line') AS n_lines,
       count(*) FILTER (kind = 'line' AND is_orphan) AS n_orphan_lines,
       count(*) FILTER (kind = 'delivery') AS n_deliveries,
       count(*) FILTER (kind = 'delivery' AND is_orphan) AS n_orphan_deliveries
FROM checked
GROUP BY id_range
