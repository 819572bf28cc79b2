SELECT * FROM export
