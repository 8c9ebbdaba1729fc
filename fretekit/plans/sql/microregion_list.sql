SELECT CAST(row_number() OVER (ORDER BY microrregiao) AS INTEGER) AS posicao, microrregiao
FROM (SELECT DISTINCT microrregiao FROM dm)
