WITH contents AS (
  SELECT file_seq, list_sort(list((sheet_no, row_no, col_no, kind, cell_value))) AS content
  FROM (SELECT DISTINCT file_seq, sheet_no, row_no, col_no, kind, cell_value FROM sheet_cells)
  WHERE cell_value IS NOT NULL
  GROUP BY file_seq
), alike AS (
  SELECT unnest(list(file_seq)) AS file_seq, min(file_seq) AS original_file_seq, count(*) AS copies,
    len(content) AS cells
  FROM contents GROUP BY content
)
SELECT * FROM alike WHERE file_seq > original_file_seq
