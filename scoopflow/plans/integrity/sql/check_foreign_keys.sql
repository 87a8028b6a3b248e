WITH uses AS (
    SELECT 'usuario.id_suc' AS child_column, 'sucursal' AS parent, id_suc::VARCHAR AS value
    FROM usuario
    UNION ALL SELECT 'pedido.id_suc', 'sucursal', id_suc::VARCHAR FROM pedido
    UNION ALL SELECT 'pedido.dni_empleado', 'empleado', dni_empleado FROM pedido
    UNION ALL SELECT 'pedido.dni_admin', 'administrador', dni_admin FROM pedido
    UNION ALL SELECT 'contiene.id_pedido', 'pedido', id_pedido::VARCHAR FROM contiene
    UNION ALL SELECT 'contiene.id_producto', 'producto', id_producto::VARCHAR FROM contiene
    UNION ALL SELECT 'entrega.id_pedido', 'pedido', id_pedido::VARCHAR FROM entrega
    UNION ALL SELECT 'entrega.dni_empleado', 'empleado', dni_empleado FROM entrega
    UNION ALL SELECT 'entrega.dni_proveedor', 'proveedor', dni_proveedor FROM entrega
    UNION ALL
    SELECT
        'product_catalog.categoria',
        'categoria',
        nullif(regexp_replace(categoria, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
    FROM product_catalog
    UNION ALL
    SELECT
        'product_catalog.familia',
        'familia',
        nullif(regexp_replace(familia, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
    FROM product_catalog
),
parents AS (
    SELECT 'sucursal' AS parent, id_suc::VARCHAR AS value FROM sucursal
    UNION SELECT 'pedido', id_pedido::VARCHAR FROM pedido
    UNION SELECT 'producto', id_producto::VARCHAR FROM product_catalog
    UNION SELECT 'empleado', dni FROM usuario WHERE es_empleado
    UNION SELECT 'administrador', dni FROM usuario WHERE es_administrador
    UNION SELECT 'proveedor', dni FROM usuario WHERE es_proveedor
    UNION
    SELECT list_name, regexp_replace(nombre, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM name_lists
    WHERE list_name IN ('categoria', 'familia')
)
SELECT child_column, value AS missing_value, count(*) AS n_rows
FROM uses ANTI JOIN parents USING (parent, value)
WHERE value IS NOT NULL
GROUP BY ALL
