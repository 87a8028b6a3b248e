WITH distinct_names AS (
    SELECT list_name, regexp_replace(nombre, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS name, min(line_no) AS n
    FROM name_lists
    WHERE list_name IN ('categoria', 'familia')
    GROUP BY ALL
)
SELECT
    list_name,
    name AS nombre,
    row_number() OVER (PARTITION BY list_name ORDER BY n) AS id,
    n AS line_no
FROM distinct_names
WHERE name <> ''
