SELECT CAST(row_number() OVER (ORDER BY oportunidade DESC, linha) AS INTEGER) AS posicao, linha, rota_municipio,
  transportadora, volume_ton, tku, referencia, oportunidade
FROM least4 WHERE acao = 'Redução' QUALIFY posicao <= 5
