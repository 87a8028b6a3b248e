WITH lines AS (
    SELECT *
    FROM contiene JOIN pedido USING (id_pedido)
    WHERE id_producto IS NOT NULL AND cantidad > 0
),
weekly AS (
    SELECT id_suc, id_producto, date_trunc('week', fecha_emision)::DATE AS week, sum(cantidad) AS n
    FROM lines
    WHERE estado IS DISTINCT FROM 'cancelado' AND id_suc IS NOT NULL AND fecha_emision IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        id_suc,
        id_producto,
        unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
    FROM weekly
    GROUP BY id_suc, id_producto
)
SELECT
    id_suc,
    id_producto,
    week,
    coalesce(n, 0)::BIGINT AS units,
    avg(coalesce(n, 0)) OVER (series ROWS 3 PRECEDING) AS average_4w,
    (lag(coalesce(n, 0), 52) OVER series)::BIGINT AS units_year_ago
FROM calendar LEFT JOIN weekly USING (id_suc, id_producto, week)
WINDOW series AS (PARTITION BY id_suc, id_producto ORDER BY week)
