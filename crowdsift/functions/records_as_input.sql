-- The payload rules read database records.
, rec AS (SELECT * FROM rec_db)
