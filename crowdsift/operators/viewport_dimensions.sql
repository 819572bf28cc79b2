SELECT id,
  CASE WHEN json_type(mj, '$.viewport.width') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(trunc(CAST(mj ->> '$.viewport.width' AS DOUBLE)) AS INTEGER) END AS viewport_width,
  CASE WHEN json_type(mj, '$.viewport.height') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(trunc(CAST(mj ->> '$.viewport.height' AS DOUBLE)) AS INTEGER) END AS viewport_height
FROM accepted
