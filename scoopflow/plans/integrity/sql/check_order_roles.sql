WITH faults AS (
    SELECT
        p.*,
        CASE
            WHEN dni_empleado IS NULL THEN 'missing'
            WHEN e.dni IS NULL THEN 'unknown_person'
            WHEN NOT coalesce(e.es_empleado AND e.es_encargado, false) THEN 'wrong_role'
            WHEN NOT coalesce(e.activo, false) THEN 'inactive'
            WHEN NOT coalesce(e.id_suc = p.id_suc, false) THEN 'wrong_branch'
        END AS issuer_fault,
        CASE
            WHEN dni_admin IS NULL THEN NULL
            WHEN a.dni IS NULL THEN 'unknown_person'
            WHEN NOT a.es_administrador THEN 'wrong_role'
            WHEN NOT coalesce(a.activo, false) THEN 'inactive'
        END AS admin_fault
    FROM pedido p
    LEFT JOIN usuario e ON e.dni = dni_empleado
    LEFT JOIN usuario a ON a.dni = dni_admin
)
SELECT id_pedido, 'bad_issuer' AS outcome, dni_empleado AS dni, issuer_fault AS detail
FROM faults
WHERE issuer_fault IS NOT NULL
UNION ALL
SELECT id_pedido, 'bad_admin', dni_admin, admin_fault
FROM faults
WHERE issuer_fault IS NULL AND admin_fault IS NOT NULL
