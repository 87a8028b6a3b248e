WITH held AS (
    SELECT dni, 'administrador' AS role, id_suc FROM usuario WHERE es_administrador
    UNION ALL SELECT dni, 'proveedor', id_suc FROM usuario WHERE es_proveedor
),
office AS (SELECT min(id_suc) AS id FROM sucursal WHERE nombre = 'Casa Central')
SELECT *, CASE
    WHEN (SELECT id FROM office) IS NULL THEN 'no_head_office'
    WHEN (SELECT id FROM office) = id_suc THEN 'ok'
    ELSE 'not_head_office'
END AS outcome
FROM held
