SELECT DISTINCT * FROM fretes_raw WHERE coalesce(id_fatura, id_transporte, dt_doc_faturamento, nm_centro_origem_unidade, dc_centro_unidade_descricao, rota_uf_origem_uf_destino, rota_meso_origem_meso_destino, rota_micro_origem_micro_destino, rota_muni_origem_muni_destino, nm_transportadora_aux, id_transportadora, nm_modal, nm_tipo_rodovia, nm_veiculo, vl_volume_ton, vl_frete_geral_brl, vl_distancia_km, vl_preco_frete_ton, vl_preco_frete_ton_km) IS NOT NULL
