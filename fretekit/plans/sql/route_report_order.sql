WITH r AS (
  SELECT *, CASE faixa WHEN '<= 100' THEN 100.0 WHEN '> 2000' THEN 2500.0
    ELSE (CAST(split_part(faixa, ' a ', 1) AS DOUBLE) + CAST(split_part(faixa, ' a ', 2) AS DOUBLE)) / 2 END AS centro
  FROM routes_full
), m AS (
  SELECT mesoregiao, row_number() OVER (ORDER BY count(*) DESC, mesoregiao) AS rank_meso FROM routes_full GROUP BY 1
)
SELECT row_number() OVER (ORDER BY rank_meso, centro, rota_municipio NULLS LAST) AS posicao, rota_municipio, r.mesoregiao, faixa,
  CAST(rank_meso AS INTEGER) AS rank_meso, centro
FROM r JOIN m ON r.mesoregiao = m.mesoregiao
