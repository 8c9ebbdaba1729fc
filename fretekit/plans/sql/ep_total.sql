WITH r AS (SELECT *, avg(indice) OVER (PARTITION BY cluster) AS m FROM routes_full)
SELECT cluster, count(*) AS rotas, any_value(m) AS media,
  coalesce(sum(CASE WHEN indice > m THEN (indice - m) * distancia * volume_total ELSE 0 END), 0.0) AS ep
FROM r GROUP BY cluster
