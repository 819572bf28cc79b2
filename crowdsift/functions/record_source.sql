-- Database records as an input of the payload rules: one row per record, keyed by id, with
-- its comma-joined subject ids split into a list (empty text gives an empty list; a piece that
-- is not a plain base-10 integer in bigint range nulls the list). Opens the WITH clause.
WITH rec_db AS (
  SELECT *, id AS k, true AS fields_ok,
    CASE WHEN json_valid(metadata) THEN metadata::JSON END AS mj,
    CASE WHEN json_valid(annotations) THEN annotations::JSON END AS aj,
    CASE WHEN subject_ids IS NULL THEN NULL
         WHEN subject_ids = '' THEN CAST([] AS BIGINT[])
         WHEN list_bool_and(list_transform(string_split(subject_ids, ','),
                lambda p: regexp_full_match(p, '-?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL))
           THEN list_transform(string_split(subject_ids, ','), lambda p: CAST(p AS BIGINT))
         ELSE NULL END AS subject_list
  FROM classification_records
)
