WITH mi AS (SELECT microrregiao, avg(tku) AS m, stddev_samp(tku) AS s, count(*) AS n FROM dcc GROUP BY 1),
cl AS (SELECT cluster, avg(tku) AS m, stddev_samp(tku) AS s, count(*) AS n FROM dcc GROUP BY 1),
p AS (SELECT DISTINCT microrregiao, cluster FROM dcc)
SELECT p.microrregiao, p.cluster, mi.m AS micro_preco_medio, mi.s AS micro_desvio, mi.n AS micro_entregas,
  cl.m AS cluster_preco_medio, cl.s AS cluster_desvio, cl.n AS cluster_entregas
FROM p JOIN mi ON p.microrregiao = mi.microrregiao JOIN cl ON p.cluster = cl.cluster
