WITH c AS (
  SELECT *, coalesce(rota_mesoregiao, 'UNKNOWN') || ' | ' || CASE WHEN distancia_km > 2000 THEN '> 2000' WHEN distancia_km BETWEEN 1501 AND 2000 THEN '1501 a 2000'
    WHEN distancia_km BETWEEN 1001 AND 1500 THEN '1001 a 1500' WHEN distancia_km BETWEEN 751 AND 1000 THEN '751 a 1000'
    WHEN distancia_km BETWEEN 501 AND 750 THEN '501 a 750' WHEN distancia_km BETWEEN 401 AND 500 THEN '401 a 500'
    WHEN distancia_km BETWEEN 301 AND 400 THEN '301 a 400' WHEN distancia_km BETWEEN 201 AND 300 THEN '201 a 300'
    WHEN distancia_km BETWEEN 151 AND 200 THEN '151 a 200' WHEN distancia_km BETWEEN 101 AND 150 THEN '101 a 150' ELSE '<= 100' END AS cl FROM dm
), j AS (
  SELECT c.linha, c.cl AS cluster, c.microrregiao, c.preco_ref AS preco, c.volume_ton,
    coalesce(k.m, mi.m) AS referencia
  FROM c
  LEFT JOIN (SELECT cl, avg(preco_ref) AS m FROM c GROUP BY 1) k ON c.cl = k.cl
  LEFT JOIN (SELECT microrregiao, avg(preco_ref) AS m FROM c GROUP BY 1) mi ON c.microrregiao = mi.microrregiao
), o AS (
  SELECT *, (volume_ton < 100 OR referencia IS NULL) AS skip,
    CASE WHEN volume_ton < 100 OR referencia IS NULL THEN 0.0 ELSE preco - referencia END AS oportunidade
  FROM j
), l AS (
  SELECT *, least(CASE WHEN 100 * oportunidade / referencia <= 10 THEN 0
                       WHEN 100 * oportunidade / referencia <= 25 THEN 1 ELSE 2 END
                  + CASE WHEN volume_ton > 1000 THEN 1 ELSE 0 END, 2) AS nivel,
    CASE WHEN oportunidade > 0.02 THEN 'Redução' WHEN oportunidade < -0.02 THEN 'Aumento' ELSE 'Manter' END AS acao
  FROM o
)
SELECT linha, cluster, microrregiao, preco, referencia, oportunidade,
  CASE WHEN skip THEN 'NÃO APLICÁVEL' WHEN oportunidade <= 0 THEN 'OK'
       WHEN nivel = 0 THEN 'BAIXO' WHEN nivel = 1 THEN 'MÉDIO' ELSE 'ALTO' END AS impacto,
  acao, CASE WHEN acao = 'Redução' THEN referencia ELSE preco END AS preco_sugerido
FROM l
