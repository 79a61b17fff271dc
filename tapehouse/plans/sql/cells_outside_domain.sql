WITH terms AS (SELECT category_field AS column_name, term AS cell FROM data_dictionary WHERE kind = 'domain')
SELECT * FROM ${category_cells} SEMI JOIN terms USING (column_name) ANTI JOIN terms AS allowed USING (column_name, cell)
