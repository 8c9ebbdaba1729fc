WITH g AS (
  SELECT nivel_1, nivel_2, nivel_3, sum(volume_ton) AS volume_total, sum(frete_brl) AS custo_total,
    avg(distancia_km) AS distancia_media
  FROM levels GROUP BY 1, 2, 3
), p AS (SELECT DISTINCT nivel_1, nivel_2, nivel_3, microrregiao FROM levels),
mi AS (SELECT microrregiao, avg(tku) AS preco_micro FROM dm GROUP BY 1),
j AS (
  SELECT p.nivel_1, p.nivel_2, p.nivel_3, p.microrregiao, g.volume_total, g.custo_total, g.distancia_media,
    CASE WHEN g.volume_total <= 0 THEN 0.0 ELSE g.custo_total / (g.volume_total * g.distancia_media) END AS preco_ton_km,
    mi.preco_micro
  FROM p JOIN g ON p.nivel_1 IS NOT DISTINCT FROM g.nivel_1 AND p.nivel_2 IS NOT DISTINCT FROM g.nivel_2
    AND p.nivel_3 IS NOT DISTINCT FROM g.nivel_3
  LEFT JOIN mi ON p.microrregiao = mi.microrregiao
)
SELECT *, CASE WHEN preco_micro IS NULL THEN 0.0 ELSE preco_ton_km - preco_micro END AS oportunidade,
  CASE WHEN (CASE WHEN preco_micro IS NULL THEN 0.0 ELSE preco_ton_km - preco_micro END) > 0.01 THEN 'Redução'
       WHEN (CASE WHEN preco_micro IS NULL THEN 0.0 ELSE preco_ton_km - preco_micro END) < -0.01 THEN 'Aumento'
       ELSE 'Manter' END AS acao
FROM j
