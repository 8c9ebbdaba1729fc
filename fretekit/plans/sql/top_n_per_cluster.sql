SELECT cluster, CAST(posicao AS INTEGER) AS posicao, rota_municipio, volume_total
FROM (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY volume_total DESC, rota_municipio) AS posicao FROM routes_full)
WHERE posicao <= 3
