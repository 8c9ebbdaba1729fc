WITH j AS (
  SELECT d.linha, d.tku, mi.m AS media_micro, cl.m AS media_cluster, least(mi.m, cl.m) AS referencia
  FROM dcc d
  LEFT JOIN (SELECT microrregiao, avg(tku) AS m FROM dcc GROUP BY 1) mi ON d.microrregiao = mi.microrregiao
  LEFT JOIN (SELECT cluster, avg(tku) AS m FROM dcc GROUP BY 1) cl ON d.cluster = cl.cluster
), o AS (SELECT *, CASE WHEN referencia IS NULL THEN 0.0 ELSE tku - referencia END AS oportunidade FROM j)
SELECT linha, tku, media_micro, media_cluster, referencia, oportunidade,
  CASE WHEN oportunidade > 0.01 THEN 'Redução' WHEN oportunidade < -0.01 THEN 'Aumento' ELSE 'Manter' END AS acao
FROM o
