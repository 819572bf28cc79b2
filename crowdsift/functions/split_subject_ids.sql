-- Comma-joined subject ids as a list of bigints: empty text gives an empty list, null stays
-- null, and any piece that is not a plain base-10 integer in bigint range nulls the list.
SELECT id,
  CASE WHEN subject_ids IS NULL THEN NULL
       WHEN subject_ids = '' THEN CAST([] AS BIGINT[])
       WHEN list_bool_and(list_transform(string_split(subject_ids, ','),
              lambda p: regexp_full_match(p, '-?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL))
         THEN list_transform(string_split(subject_ids, ','), lambda p: CAST(p AS BIGINT))
       ELSE NULL END AS subject_ids
FROM classification_records
