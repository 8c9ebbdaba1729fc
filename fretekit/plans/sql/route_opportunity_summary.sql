SELECT CAST(meses AS INTEGER) AS meses, rota_microregiao, microrregiao, volume_total, distancia_media, preco_medio, referencia, oportunidade, acao, impacto FROM route_summary
