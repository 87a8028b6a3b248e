WITH asked AS (
    SELECT DISTINCT dni FROM maintenance_requests WHERE kind = 'delete_person' AND dni IS NOT NULL
),
people AS (
    SELECT
        *,
        (SELECT count(*) FROM pedido WHERE dni_empleado = u.dni) AS issued,
        (SELECT count(*) FROM pedido WHERE dni_admin = u.dni) AS approved,
        (SELECT count(*) FROM entrega WHERE dni_proveedor = u.dni) AS supplied,
        (SELECT count(*) FROM entrega WHERE dni_empleado = u.dni) AS received
    FROM usuario u
),
counted AS (
    SELECT
        dni,
        es_empleado::INTEGER + es_administrador::INTEGER + es_proveedor::INTEGER AS n_roles,
        IF(es_empleado, issued + received, 0) + IF(es_administrador, approved, 0)
            + IF(es_proveedor, supplied, 0) AS n
    FROM people
)
SELECT
    dni,
    CASE WHEN n > 0 THEN 'blocked' WHEN n = 0 THEN 'deleted' ELSE 'not_found' END AS outcome,
    coalesce(n, 0) AS n_references,
    IF(n = 0, n_roles, 0) AS n_roles_removed
FROM asked LEFT JOIN counted USING (dni)
