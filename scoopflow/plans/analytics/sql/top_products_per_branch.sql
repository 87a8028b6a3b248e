WITH lines AS (
    SELECT *
    FROM contiene JOIN pedido USING (id_pedido)
    WHERE id_producto IS NOT NULL AND cantidad > 0
),
totals AS (
    SELECT
        id_suc,
        date_trunc('quarter', fecha_emision)::DATE AS quarter,
        id_producto,
        sum(cantidad)::BIGINT AS units
    FROM lines
    WHERE estado IS DISTINCT FROM 'cancelado' AND id_suc IS NOT NULL AND fecha_emision IS NOT NULL
    GROUP BY ALL
)
SELECT
    id_suc,
    quarter,
    (row_number() OVER (branch ORDER BY units DESC, id_producto))::INTEGER AS position,
    id_producto,
    units,
    units / sum(units) OVER branch AS share
FROM totals
WINDOW branch AS (PARTITION BY id_suc, quarter)
QUALIFY position <= 10
