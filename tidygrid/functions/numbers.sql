typed_cells AS (
  -- Each distinct cell, with its amount worked out digit by digit, its year and its month.
  WITH texts AS (
    SELECT *, trimmed(cell_value) AS text, CASE WHEN kind = 'text' THEN folded(cell_value) END AS label_key
    FROM (SELECT DISTINCT * FROM sheet_cells)
  ), numbers AS (
    SELECT *, CASE WHEN kind IN ('number', 'text')
      AND regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN text END AS number
    FROM texts
  ), written AS (
    SELECT *, regexp_replace(number, '[eE].*|[+.-]', '', 'g') AS mantissa FROM numbers
  ), significant AS (
    -- The number is 0.<digits> times ten to the power of <point>.
    SELECT *, trim(mantissa, '0') AS digits,
      length(regexp_extract(number, '^[+-]?([0-9]*)', 1)) - length(mantissa) + length(ltrim(mantissa, '0'))
        + coalesce(TRY_CAST(regexp_extract(number, '[eE](.*)', 1) AS BIGINT), 0) AS point
    FROM written
  ), cut AS (
    SELECT *, CASE WHEN digits <> '' AND point BETWEEN -6 AND 15 THEN CAST(point + 6 AS INT) END AS kept
    FROM significant
  ), millionths AS (
    SELECT *, CAST('0' || rpad(left(digits, kept), kept, '0') AS HUGEINT) AS units, digits[kept + 1:] AS rest
    FROM cut
  )
  SELECT source_id, layout, file_seq, sheet_no, row_no, col_no, kind, cell_value, text, label_key,
    CAST(
      CASE WHEN digits = '' OR point < -6 THEN 0
        WHEN point > 15 THEN CAST('1000000000000000000000' AS HUGEINT)
        ELSE units + CAST(rest > '5' OR (rest = '5' AND units % 2 = 1) AS INT)
      END * CASE WHEN number LIKE '-%' THEN -1 ELSE 1 END AS DECIMAL(24, 0)
    ) * 0.000001 AS amount,
    CASE WHEN point = 4 AND length(digits) <= 4 AND units // 1000000 BETWEEN 1900 AND 2100
      THEN CAST(units // 1000000 AS INT) END AS anio,
    CAST(list_position(
      ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
       'octubre', 'noviembre', 'diciembre'],
      CASE label_key WHEN 'setiembre' THEN 'septiembre' ELSE label_key END) AS INT) AS mes
  FROM millionths
)
