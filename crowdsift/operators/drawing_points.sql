SELECT k AS id, CAST(ai AS INTEGER) AS annotation_index, CAST(ii AS INTEGER) AS item_index,
       CAST(point_index AS INTEGER) AS point_index, suffix,
       CAST(json_extract_string(x, '$."x' || suffix || '"') AS DOUBLE) AS x,
       CAST(json_extract_string(x, '$."y' || suffix || '"') AS DOUBLE) AS y
FROM pts
