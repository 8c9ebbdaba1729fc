SELECT microrregiao, strftime(data_faturamento, '%Y-%m') AS mes,
  CAST(round(CAST(avg(preco_ref) AS DECIMAL(38, 10)), 4) AS DOUBLE) AS preco_medio, CAST(round(CAST(quantile_cont(preco_ref, 0.5) AS DECIMAL(38, 10)), 4) AS DOUBLE) AS preco_mediana,
  CAST(round(CAST(stddev_samp(preco_ref) AS DECIMAL(38, 10)), 4) AS DOUBLE) AS desvio, count(*) AS entregas, CAST(round(CAST(sum(volume_ton) AS DECIMAL(38, 10)), 4) AS DOUBLE) AS volume_total,
  CAST(round(CAST(avg(distancia_km) AS DECIMAL(38, 10)), 4) AS DOUBLE) AS distancia_media
FROM dm GROUP BY 1, 2
