SELECT id,
  CAST(trunc(CAST(first_dims ->> '$.clientWidth' AS DOUBLE)) AS INTEGER) AS client_width,
  CAST(trunc(CAST(first_dims ->> '$.clientHeight' AS DOUBLE)) AS INTEGER) AS client_height,
  CAST(trunc(CAST(first_dims ->> '$.naturalWidth' AS DOUBLE)) AS INTEGER) AS natural_width,
  CAST(trunc(CAST(first_dims ->> '$.naturalHeight' AS DOUBLE)) AS INTEGER) AS natural_height
FROM (
  SELECT id,
    CASE WHEN json_type(mj, '$.subject_dimensions') = 'ARRAY'
         THEN list_filter(json_extract(mj, '$.subject_dimensions[*]'), lambda e: json_type(e) = 'OBJECT')[1] END AS first_dims
  FROM accepted
)
