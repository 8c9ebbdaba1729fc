WITH r AS (
  SELECT cluster, rota_municipio, indice AS p, distancia * volume_total AS w,
    count(*) OVER (PARTITION BY cluster) AS n, sum(indice) OVER (PARTITION BY cluster) AS sp
  FROM routes_full
), r2 AS (SELECT * FROM r WHERE n >= 2),
ep_all AS (SELECT cluster, sum(CASE WHEN p > sp / n THEN (p - sp / n) * w ELSE 0 END) AS ep FROM r2 GROUP BY 1),
pairs AS (
  SELECT a.cluster, a.rota_municipio, (a.sp - a.p) / (a.n - 1) AS m, b.p AS bp, b.w AS bw
  FROM r2 a JOIN r2 b ON a.cluster = b.cluster AND a.rota_municipio IS DISTINCT FROM b.rota_municipio
), sem AS (
  SELECT cluster, rota_municipio, sum(CASE WHEN bp > m THEN (bp - m) * bw ELSE 0 END) AS ep_sem FROM pairs GROUP BY 1, 2
)
SELECT s.cluster, s.rota_municipio, e.ep, s.ep_sem,
  CASE WHEN e.ep = 0 THEN NULL ELSE (e.ep - s.ep_sem) / e.ep END AS variacao
FROM sem s JOIN ep_all e ON s.cluster = e.cluster
