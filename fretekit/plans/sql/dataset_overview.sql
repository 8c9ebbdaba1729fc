SELECT count(*) AS entregas, min(data_faturamento) AS data_min, max(data_faturamento) AS data_max,
  avg(tku) AS tku_medio, sum(volume_ton) AS volume_total, avg(distancia_km) AS distancia_media,
  count(DISTINCT rota_municipio) AS rotas, count(DISTINCT transportadora) AS transportadoras,
  count(DISTINCT microrregiao) AS microrregioes
FROM dm
