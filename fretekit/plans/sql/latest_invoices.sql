SELECT microrregiao, CAST(posicao AS INTEGER) AS posicao, linha, data_faturamento, rota_microregiao, volume_ton, preco_ref
FROM (SELECT *, row_number() OVER (PARTITION BY microrregiao ORDER BY data_faturamento DESC, linha) AS posicao FROM dm)
WHERE posicao <= 5
