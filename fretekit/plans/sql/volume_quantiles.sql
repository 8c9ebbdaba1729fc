SELECT 'entrega' AS nivel, quantile_cont(volume_ton, 0.5) AS p50, quantile_cont(volume_ton, 0.75) AS p75,
  quantile_cont(volume_ton, 0.9) AS p90 FROM deliveries
UNION ALL
SELECT 'rota', quantile_cont(volume_total, 0.5), quantile_cont(volume_total, 0.75), quantile_cont(volume_total, 0.9)
FROM routes_full
