SELECT periodo, rota_municipio, transportadora, volume, indice, mercado, participacao, diff_pct FROM matrix
