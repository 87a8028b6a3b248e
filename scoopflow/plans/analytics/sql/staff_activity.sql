WITH deeds AS (
    SELECT dni_empleado AS dni, 'issued' AS deed, fecha_emision AS done_at FROM pedido
    UNION ALL SELECT dni_admin, 'signed', fecha_emision FROM pedido
    UNION ALL SELECT dni_proveedor, 'supplied', fecha_recepcion FROM entrega
    UNION ALL SELECT dni_empleado, 'received', fecha_recepcion FROM entrega
)
SELECT
    dni,
    count(*) FILTER (deed = 'issued') AS n_issued,
    count(*) FILTER (deed = 'signed') AS n_signed,
    count(*) FILTER (deed = 'supplied') AS n_supplied,
    count(*) FILTER (deed = 'received') AS n_received,
    max(done_at) AS last_activity,
    coalesce(activo, false) AND coalesce(max(done_at) < TIMESTAMP '2025-10-01', true) AS idle
FROM usuario LEFT JOIN deeds USING (dni)
GROUP BY dni, activo
