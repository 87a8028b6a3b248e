WITH timed AS (
    SELECT
        id_suc,
        date_trunc('month', fecha_emision)::DATE AS month,
        estado,
        CASE WHEN fecha_recepcion >= fecha_emision
            THEN (epoch_us(fecha_recepcion) - epoch_us(fecha_emision)) / 3600e6
        END AS lead_time
    FROM pedido LEFT JOIN entrega USING (id_pedido)
    WHERE id_suc IS NOT NULL AND fecha_emision IS NOT NULL
)
SELECT
    id_suc,
    month,
    count(*) AS n_orders,
    count(*) FILTER (estado = 'cancelado') AS n_cancelled,
    count(*) FILTER (estado = 'entregado') AS n_delivered,
    count(lead_time) AS n_timed,
    avg(lead_time) AS mean_hours,
    list_sort(list(lead_time))[(count(lead_time) + 1) // 2] AS median_hours,
    list_sort(list(lead_time))[(9 * count(lead_time) + 9) // 10] AS p90_hours
FROM timed
GROUP BY id_suc, month
