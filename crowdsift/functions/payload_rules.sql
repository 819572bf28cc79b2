-- The payload rules, stated over DuckDB's JSON functions. Continues the WITH clause of an input
-- that defines rec(k, fields_ok, mj, aj, ...): one row per input (record or message) with a
-- unique key k, whether its own fields are acceptable, and its metadata and
-- annotations as JSON. Each query's statement then appends its final SELECT.
--   accepted: inputs whose fields and both payloads are acceptable
--   el:       one row per flattened annotation (kind single, multiple, survey or drawing)
--   pts:      one row per point of a drawing mark
, meta AS (
  SELECT k,
    coalesce(
      json_type(mj) = 'OBJECT'
      AND (json_type(mj, '$.viewport') IS NULL OR json_type(mj, '$.viewport') = 'NULL'
           OR (json_type(mj, '$.viewport') = 'OBJECT'
               AND coalesce(list_bool_and(list_transform(json_extract(mj, '$.viewport.*'),
                     lambda v: coalesce(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                               AND trunc(CAST(v ->> '$' AS DOUBLE)) BETWEEN -2147483648 AND 2147483647, false))), true)))
      AND coalesce(json_type(mj, '$.started_at') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(mj, '$.finished_at') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(mj, '$.user_agent') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(mj, '$.utc_offset') IN ('NULL', 'VARCHAR'), true)
      AND coalesce(json_type(mj, '$.user_language') IN ('NULL', 'VARCHAR'), true)
      AND (json_type(mj, '$.subject_dimensions') IS NULL OR json_type(mj, '$.subject_dimensions') = 'NULL'
           OR (json_type(mj, '$.subject_dimensions') = 'ARRAY'
               AND coalesce(list_bool_and(list_transform(json_extract(mj, '$.subject_dimensions[*]'),
                     lambda e: coalesce(json_type(e) = 'NULL'
                               OR (json_type(e) = 'OBJECT'
                                   AND coalesce(list_bool_and(list_transform(json_extract(e, '$.*'),
                                         lambda v: coalesce(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                                   AND trunc(CAST(v ->> '$' AS DOUBLE)) BETWEEN -2147483648 AND 2147483647, false))), true)), false))), true))),
      false) AS ok
  FROM rec
),
items AS (
  SELECT k, unnest(range(len(json_extract(aj, '$[*]')))) AS ai, unnest(json_extract(aj, '$[*]')) AS item
  FROM rec WHERE json_type(aj) = 'ARRAY'
),
it AS (
  SELECT k, ai, item, json_type(item) AS ity, json_type(item, '$.task') AS tty, item ->> '$.task' AS task,
         json_extract(item, '$.value') AS v, json_type(item, '$.value') AS vty
  FROM items
),
bad_items AS (
  SELECT DISTINCT k FROM it
  WHERE ity <> 'OBJECT' OR tty IS DISTINCT FROM 'VARCHAR'
     OR vty IS NULL OR vty NOT IN ('ARRAY', 'OBJECT', 'BIGINT', 'UBIGINT', 'DOUBLE')
),
el0 AS (
  SELECT k, ai, task, unnest(range(len(json_extract(v, '$[*]')))) AS ii, unnest(json_extract(v, '$[*]')) AS x, false AS lone
  FROM it WHERE ity = 'OBJECT' AND tty = 'VARCHAR' AND vty = 'ARRAY'
  UNION ALL
  SELECT k, ai, task, 0, v, true FROM it WHERE ity = 'OBJECT' AND tty = 'VARCHAR' AND vty = 'OBJECT'
  UNION ALL
  SELECT k, ai, task, NULL, v, true FROM it WHERE ity = 'OBJECT' AND tty = 'VARCHAR' AND vty IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
el1 AS (
  SELECT *,
    CASE
      WHEN json_type(x) = 'OBJECT' AND json_extract(x, '$.choice') IS NOT NULL THEN 'survey'
      WHEN json_type(x) = 'OBJECT' AND NOT lone THEN 'drawing'
      WHEN json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND lone THEN 'single'
      WHEN json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'multiple'
      ELSE 'error' END AS kind,
    list_sort(list_transform(
      list_distinct(list_transform(list_filter(json_keys(x), lambda k: k NOT IN ('tool', 'frame', 'details')),
                                   lambda k: regexp_extract(k, '(?s)([0-9]+|.)$', 1))),
      lambda s: {'n': length(s), 's': s})) AS sfx
  FROM el0
),
el AS (
  SELECT *,
    CASE kind
      WHEN 'single' THEN trunc(CAST(x ->> '$' AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
      WHEN 'multiple' THEN trunc(CAST(x ->> '$' AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
      WHEN 'survey' THEN coalesce(
        json_type(x, '$.choice') = 'VARCHAR' AND json_type(x, '$.answers') = 'OBJECT' AND json_type(x, '$.filters') = 'OBJECT'
        AND coalesce(list_bool_and(list_transform(json_extract(x, '$.answers.*'),
              lambda a: coalesce(json_type(a) = 'VARCHAR'
                        OR (json_type(a) = 'ARRAY'
                            AND coalesce(list_bool_and(list_transform(json_extract(a, '$[*]'), lambda s: coalesce(json_type(s) = 'VARCHAR', false))), true)), false))), true)
        AND coalesce(list_bool_and(list_transform(json_extract(x, '$.filters.*'), lambda f: coalesce(json_type(f) = 'VARCHAR', false))), true),
        false)
      WHEN 'drawing' THEN coalesce(
        json_type(x, '$.tool') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND CAST(x ->> '$.tool' AS DOUBLE) = trunc(CAST(x ->> '$.tool' AS DOUBLE))
        AND CAST(x ->> '$.tool' AS DOUBLE) BETWEEN -2147483648 AND 2147483647
        AND json_type(x, '$.frame') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND CAST(x ->> '$.frame' AS DOUBLE) = trunc(CAST(x ->> '$.frame' AS DOUBLE))
        AND CAST(x ->> '$.frame' AS DOUBLE) BETWEEN -2147483648 AND 2147483647
        AND json_type(x, '$.details') = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(json_extract(x, '$.details[*]'),
              lambda d: coalesce(json_type(d) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        AND CAST(d ->> '$' AS DOUBLE) = trunc(CAST(d ->> '$' AS DOUBLE))
                        AND CAST(d ->> '$' AS DOUBLE) BETWEEN -2147483648 AND 2147483647, false))), true)
        AND coalesce(list_bool_and(list_transform(sfx,
              lambda p: coalesce(p.s <> ''
                        AND json_type(x, '$."x' || p.s || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        AND json_type(x, '$."y' || p.s || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))), true),
        false)
      ELSE false END AS ok
  FROM el1
),
bad_el AS (SELECT DISTINCT k FROM el WHERE NOT ok),
accepted AS (
  SELECT r.* FROM rec r JOIN meta m ON m.k = r.k
  WHERE m.ok AND r.fields_ok AND json_type(r.aj) = 'ARRAY'
    AND r.k NOT IN (SELECT k FROM bad_items) AND r.k NOT IN (SELECT k FROM bad_el)
),
pts AS (
  SELECT k, ai, ii, unnest(range(len(sfx))) AS point_index, unnest(sfx).s AS suffix, x
  FROM el WHERE kind = 'drawing' AND k IN (SELECT k FROM accepted)
)
