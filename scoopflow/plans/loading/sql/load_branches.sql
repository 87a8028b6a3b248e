WITH judged AS (
    SELECT
        id_suc,
        nombre,
        min(id_suc) OVER (
            PARTITION BY nombre, calle, numero, coalesce(piso, ''), coalesce(depto, ''), localidad, cp
        ) AS first_id,
        CASE
            WHEN nombre IS NULL OR calle IS NULL OR localidad IS NULL OR cp IS NULL
                THEN 'missing_value'
            WHEN numero <= 0 THEN 'bad_number'
            WHEN numero IS NOT NULL AND first_id < id_suc THEN 'duplicate_address'
            ELSE 'inserted'
        END AS outcome
    FROM sucursal
)
SELECT
    id_suc,
    outcome,
    IF(outcome = 'duplicate_address', first_id, NULL) AS duplicate_of,
    id_suc IS NOT DISTINCT FROM (
        SELECT min(id_suc) FROM judged WHERE outcome = 'inserted' AND nombre = 'Casa Central'
    ) AS head_office
FROM judged
