WITH lines AS (
    SELECT *
    FROM contiene JOIN pedido USING (id_pedido)
    WHERE id_producto IS NOT NULL AND cantidad > 0
),
contents AS (
    SELECT
        id_pedido,
        id_suc,
        fecha_emision,
        dni_empleado,
        list_sort(list(DISTINCT [id_producto, cantidad])) AS content
    FROM lines
    WHERE id_suc IS NOT NULL AND fecha_emision IS NOT NULL AND dni_empleado IS NOT NULL
    GROUP BY ALL
)
SELECT
    id_pedido,
    min(id_pedido) OVER same AS original_id,
    count(*) OVER same AS n_copies,
    len(content) AS n_pairs
FROM contents
WINDOW same AS (PARTITION BY id_suc, fecha_emision, dni_empleado, content)
QUALIFY id_pedido > original_id
