WITH g AS (
  SELECT periodo, rota_municipio, any_value(mercado) AS mercado,
    sum(participacao * abs(indice - mercado)) AS indice_impacto
  FROM matrix GROUP BY 1, 2
), q AS (
  SELECT periodo, quantile_cont(indice_impacto, 0.5) AS p50, quantile_cont(indice_impacto, 0.9) AS p90 FROM g GROUP BY 1
)
SELECT g.periodo, rota_municipio, mercado, indice_impacto,
  CASE WHEN indice_impacto >= p90 THEN 'ALTO' WHEN indice_impacto >= p50 THEN 'MÉDIO' ELSE 'BAIXO' END AS impacto
FROM g JOIN q ON g.periodo = q.periodo
