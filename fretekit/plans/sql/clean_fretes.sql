SELECT linha, fatura, transporte, data_faturamento, centro_origem, descricao_centro, rota_uf, rota_mesoregiao, rota_microregiao, rota_municipio, transportadora, id_transportadora, modal, tipo_rodovia, tipo_veiculo, volume_ton, frete_brl, distancia_km, preco_ton, preco_ton_km, tku, preco_ref FROM deliveries
