SELECT cluster, count(DISTINCT rota_microregiao) AS rotas, count(*) AS entregas FROM dcc GROUP BY 1
