SELECT CAST(row_number() OVER (ORDER BY diferenca_pct DESC NULLS LAST, t.microrregiao) AS INTEGER) AS posicao,
  t.microrregiao, direcao, forca, atual, recomendado, acao, confiabilidade, coalesce(r.rotas, 0) AS rotas,
  diferenca_pct,
  CASE WHEN abs(diferenca_pct) > 5 THEN 'ALTO' WHEN abs(diferenca_pct) > 2 THEN 'MÉDIO' ELSE 'BAIXO' END AS impacto
FROM trend t LEFT JOIN (SELECT microrregiao, count(DISTINCT rota_microregiao) AS rotas FROM dm GROUP BY 1) r
  ON t.microrregiao = r.microrregiao
