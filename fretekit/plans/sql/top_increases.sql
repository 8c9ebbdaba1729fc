SELECT CAST(row_number() OVER (ORDER BY oportunidade ASC, linha) AS INTEGER) AS posicao, linha, rota_municipio,
  transportadora, volume_ton, tku, referencia, oportunidade
FROM least4 WHERE acao = 'Aumento' QUALIFY posicao <= 5
