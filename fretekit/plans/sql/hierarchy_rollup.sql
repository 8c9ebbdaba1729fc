SELECT 1 AS nivel, nivel_1, NULL AS nivel_2, NULL AS nivel_3, sum(volume_ton) AS volume_total,
  sum(frete_brl) AS custo_total, avg(distancia_km) AS distancia_media, count(*) AS entregas FROM levels GROUP BY nivel_1
UNION ALL
SELECT 2, nivel_1, nivel_2, NULL, sum(volume_ton), sum(frete_brl), avg(distancia_km), count(*) FROM levels GROUP BY nivel_1, nivel_2
UNION ALL
SELECT 3, nivel_1, nivel_2, nivel_3, sum(volume_ton), sum(frete_brl), avg(distancia_km), count(*) FROM levels
GROUP BY nivel_1, nivel_2, nivel_3
