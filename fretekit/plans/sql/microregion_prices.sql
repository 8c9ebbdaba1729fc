SELECT microrregiao, avg(tku) AS preco_medio, stddev_samp(tku) AS desvio, count(*) AS entregas,
  sum(volume_ton) AS volume_total FROM dm GROUP BY microrregiao
