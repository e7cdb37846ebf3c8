-- Provider VM rows of captured provider tables: id, name, status and the last cell, networks.
WITH l AS (
  SELECT DISTINCT capture_id, cloud, captured_ts, line_no, line FROM capture_lines WHERE kind = 'nova_list'
), c AS (
  SELECT *, list_transform(string_split(regexp_replace(regexp_replace(rtrim(line), '^\|', ''), '\|$', ''), '|'),
                           lambda x: trim(x)) AS cells
  FROM l WHERE starts_with(line, '|')
)
SELECT capture_id, line_no, cloud, captured_ts, nullif(cells[1], '') AS vm_id, nullif(cells[2], '') AS name,
       nullif(cells[3], '') AS status, nullif(cells[-1], '') AS networks
FROM c WHERE len(cells) >= 6 AND cells[1] <> 'ID'
