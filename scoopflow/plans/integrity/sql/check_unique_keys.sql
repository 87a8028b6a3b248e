WITH held AS (
    SELECT 'usuario_mail' AS constraint_name, [mail] AS parts FROM usuario
    UNION ALL SELECT 'contiene_key', [id_pedido::VARCHAR, id_producto::VARCHAR] FROM contiene
    UNION ALL SELECT 'producto_id', [id_producto::VARCHAR] FROM product_catalog
    UNION ALL
    SELECT 'producto_name', [
        nullif(regexp_replace(nombre, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ''),
        nullif(regexp_replace(categoria, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ''),
        nullif(regexp_replace(familia, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
    ]
    FROM product_catalog
    UNION ALL
    SELECT
        'sucursal_address',
        [nombre, calle, numero::VARCHAR, coalesce(piso, ''), coalesce(depto, ''), localidad, cp]
    FROM sucursal
)
SELECT constraint_name, array_to_string(parts, '|') AS key_value, count(*) AS n_rows
FROM held
WHERE list_count(parts) = len(parts)
GROUP BY constraint_name, parts
HAVING count(*) > 1
