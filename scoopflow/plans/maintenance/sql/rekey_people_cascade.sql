WITH checked AS (
    SELECT request_id, dni, new_dni, CASE
        WHEN dni IS NULL OR dni NOT IN (SELECT dni FROM usuario) THEN 'unknown_key'
        WHEN new_dni IS NULL THEN 'missing_value'
        WHEN new_dni IN (SELECT dni FROM usuario) THEN 'key_taken'
    END AS fault
    FROM maintenance_requests
    WHERE kind = 'rekey_person'
),
judged AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN request_id > min(request_id) OVER (PARTITION BY fault, dni) THEN 'conflict'
        WHEN request_id > min(request_id) OVER (PARTITION BY fault, new_dni) THEN 'conflict'
        ELSE 'applied'
    END AS outcome
    FROM checked
),
rewritten AS (
    SELECT
        request_id,
        (SELECT count(*) FROM pedido WHERE dni_empleado = j.dni) AS issued,
        (SELECT count(*) FROM pedido WHERE dni_admin = j.dni) AS approved,
        (SELECT count(*) FROM entrega WHERE dni_proveedor = j.dni) AS supplied,
        (SELECT count(*) FROM entrega WHERE dni_empleado = j.dni) AS received
    FROM judged j
    WHERE outcome = 'applied'
)
SELECT
    request_id,
    outcome,
    coalesce(issued, 0) AS n_issued,
    coalesce(approved, 0) AS n_approved,
    coalesce(supplied, 0) AS n_supplied,
    coalesce(received, 0) AS n_received
FROM judged LEFT JOIN rewritten USING (request_id)
