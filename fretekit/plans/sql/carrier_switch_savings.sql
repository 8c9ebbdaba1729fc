WITH best AS (
  SELECT d.rota_municipio, arg_min(d.transportadora, {'s': -s.score_final, 't': d.transportadora}) AS melhor
  FROM deliveries d JOIN scorecard s ON d.transportadora = s.transportadora
  WHERE s.score_final IS NOT NULL GROUP BY 1
), price AS (
  SELECT d.rota_municipio, melhor, sum(frete_brl) / sum(volume_ton * distancia_km) AS preco
  FROM deliveries d JOIN best b ON d.rota_municipio IS NOT DISTINCT FROM b.rota_municipio AND d.transportadora = b.melhor
  GROUP BY 1, 2
), moved AS (
  SELECT d.*, p.melhor, p.preco, p.melhor IS NOT NULL AND d.transportadora IS DISTINCT FROM p.melhor AS muda
  FROM deliveries d LEFT JOIN price p ON d.rota_municipio IS NOT DISTINCT FROM p.rota_municipio
), totals AS (
  SELECT rota_municipio, melhor AS transportadora, preco, count(*) AS entregas, sum(frete_brl) AS frete_atual,
    count(*) FILTER (WHERE muda) AS n,
    coalesce(sum(frete_brl - preco * volume_ton * distancia_km) FILTER (WHERE muda), 0) AS economia
  FROM moved GROUP BY 1, 2, 3
)
SELECT rota_municipio, transportadora, entregas, CASE WHEN preco IS NOT NULL THEN n END AS a_mover, frete_atual, preco,
  CASE WHEN preco IS NOT NULL THEN frete_atual - economia END AS frete_proposto,
  CASE WHEN preco IS NOT NULL THEN economia END AS economia
FROM totals
