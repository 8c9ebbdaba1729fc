SELECT 'impacto' AS dimensao, impacto AS valor, count(*) AS entregas FROM least4 GROUP BY 2
UNION ALL
SELECT 'cluster', cluster, count(*) FROM least4 GROUP BY 2
