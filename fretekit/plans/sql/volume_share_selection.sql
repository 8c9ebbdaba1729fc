SELECT mesoregiao, rota_municipio, volume_total, limite, volume_total >= limite AS selecionada
FROM (SELECT *, max(volume_total) OVER (PARTITION BY mesoregiao) / 16 AS limite FROM routes_full)
