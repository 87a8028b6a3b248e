WITH findings AS (
    SELECT 'sucursal' AS table_name, id_suc::VARCHAR AS row_key, unnest([
        IF(nombre IS NULL, 'nombre not_null', NULL),
        IF(calle IS NULL, 'calle not_null', NULL),
        IF(localidad IS NULL, 'localidad not_null', NULL),
        IF(cp IS NULL, 'cp not_null', NULL),
        IF(numero <= 0, 'numero domain', NULL)
    ]) AS finding
    FROM sucursal
    UNION ALL
    SELECT 'usuario', dni, unnest([
        IF(nombre IS NULL, 'nombre not_null', NULL),
        IF(activo IS NULL, 'activo not_null', NULL),
        IF(es_empleado AND es_encargado IS NULL, 'es_encargado not_null', NULL)
    ])
    FROM usuario
    UNION ALL
    SELECT 'pedido', id_pedido::VARCHAR, unnest([
        IF(estado IS NULL, 'estado not_null', NULL),
        IF(fecha_emision IS NULL, 'fecha_emision not_null', NULL),
        IF(id_suc IS NULL, 'id_suc not_null', NULL),
        IF(dni_empleado IS NULL, 'dni_empleado not_null', NULL),
        IF(estado NOT IN ('emitido', 'aprobado', 'preparado', 'entregado', 'cancelado'),
            'estado domain', NULL)
    ])
    FROM pedido
    UNION ALL
    SELECT 'contiene', concat(id_pedido, '/', id_producto), unnest([
        IF(id_pedido IS NULL, 'id_pedido not_null', NULL),
        IF(id_producto IS NULL, 'id_producto not_null', NULL),
        IF(cantidad IS NULL, 'cantidad not_null', NULL),
        IF(cantidad <= 0, 'cantidad domain', NULL)
    ])
    FROM contiene
    UNION ALL
    SELECT 'entrega', id_pedido::VARCHAR, unnest([
        IF(dni_proveedor IS NULL, 'dni_proveedor not_null', NULL),
        IF(dni_empleado IS NULL, 'dni_empleado not_null', NULL),
        IF(fecha_recepcion IS NULL, 'fecha_recepcion not_null', NULL)
    ])
    FROM entrega
)
SELECT
    table_name,
    row_key,
    split_part(finding, ' ', 1) AS column_name,
    split_part(finding, ' ', 2) AS rule,
    count(*) AS n_rows
FROM findings
WHERE finding IS NOT NULL
GROUP BY ALL
