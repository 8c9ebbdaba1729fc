SELECT count(*) FILTER (WHERE acao = 'Redução') AS entregas,
  coalesce(sum(oportunidade * volume_ton * distancia_km) FILTER (WHERE acao = 'Redução'), 0.0) AS economia_brl
FROM least4
