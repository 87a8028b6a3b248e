WITH active AS (SELECT * FROM usuario WHERE activo),
choices AS (
    SELECT
        id_suc,
        (SELECT min(dni) FROM active u WHERE u.id_suc = s.id_suc AND es_empleado AND es_encargado)
            AS manager,
        (SELECT min(dni) FROM active u WHERE u.id_suc = s.id_suc AND es_empleado) AS own_employee,
        (SELECT min(dni) FROM active WHERE es_empleado) AS any_employee,
        (SELECT min(dni) FROM active u WHERE u.id_suc = s.id_suc AND es_administrador) AS own_admin,
        (SELECT min(dni) FROM active WHERE es_administrador) AS any_admin
    FROM sucursal s
)
SELECT
    id_suc,
    coalesce(manager, own_employee, any_employee) AS dni_empleado,
    CASE dni_empleado WHEN manager THEN 1 WHEN own_employee THEN 2 WHEN any_employee THEN 3 END
        AS employee_tier,
    coalesce(own_admin, any_admin) AS dni_admin,
    (SELECT coalesce(min(dni), '30-00000000-0') FROM usuario WHERE es_proveedor) AS dni_proveedor,
    manager IS NOT NULL AND own_admin IS NOT NULL AS staffed
FROM choices
