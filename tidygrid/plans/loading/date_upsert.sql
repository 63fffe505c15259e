WITH {operators/validation},
loaded AS (SELECT * FROM valid_rows),
{operators/members},
{operators/member_ids},
incoming AS (
  SELECT id AS id_date, CAST(smallest AS DATE) AS fecha, CAST(year(fecha) AS INT) AS anio,
    CAST(quarter(fecha) AS INT) AS trimestre, CAST(month(fecha) AS INT) AS mes,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
     'Noviembre', 'Diciembre'][mes] AS nombre_mes
  FROM described WHERE dimension = 'date'
), changed AS (FROM incoming EXCEPT FROM dim_date)
SELECT *, CASE WHEN id_date IN (SELECT id_date FROM dim_date) THEN 'updated' ELSE 'inserted' END AS action
FROM changed
UNION ALL SELECT *, 'unchanged' FROM dim_date ANTI JOIN changed USING (id_date)
