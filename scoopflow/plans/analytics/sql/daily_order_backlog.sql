WITH calendar AS (
    SELECT
        id_suc,
        unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM sucursal
),
spans AS (
    SELECT id_suc, fecha_emision::DATE AS opened, fecha_recepcion::DATE AS closed
    FROM pedido LEFT JOIN entrega USING (id_pedido)
    WHERE estado IS DISTINCT FROM 'cancelado'
        AND (estado IS DISTINCT FROM 'entregado' OR fecha_recepcion IS NOT NULL)
)
SELECT c.id_suc, day, count(opened) AS n_open, count(*) FILTER (day - opened > 7) AS n_overdue
FROM calendar c
LEFT JOIN spans s
    ON s.id_suc = c.id_suc AND opened <= day AND coalesce(closed, DATE '9999-12-31') > day
GROUP BY c.id_suc, day
