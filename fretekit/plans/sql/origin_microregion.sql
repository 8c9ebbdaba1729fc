SELECT d.centro_origem, CASE WHEN d.centro_origem IS NULL THEN 'UNKNOWN' ELSE mm.microrregiao END AS microrregiao,
  count(*) AS entregas
FROM deliveries d LEFT JOIN micro_map mm ON d.centro_origem = mm.texto
GROUP BY ALL
