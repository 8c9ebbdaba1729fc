SELECT cluster,
  list(rota_municipio ORDER BY indice NULLS LAST, rota_municipio) AS rotas,
  list(indice ORDER BY indice NULLS LAST, rota_municipio) AS indices,
  list(distancia ORDER BY indice NULLS LAST, rota_municipio) AS distancias,
  list(volume_total ORDER BY indice NULLS LAST, rota_municipio) AS volumes
FROM routes_full GROUP BY cluster
