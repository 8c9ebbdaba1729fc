SELECT 'id_fatura' AS coluna, count(*) FILTER (WHERE id_fatura IS NOT NULL AND trim(id_fatura) <> '') AS preenchidos, count(*) FILTER (WHERE id_fatura IS NULL) AS nulos, count(*) FILTER (WHERE id_fatura IS NOT NULL AND trim(id_fatura) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'id_transporte' AS coluna, count(*) FILTER (WHERE id_transporte IS NOT NULL AND trim(id_transporte) <> '') AS preenchidos, count(*) FILTER (WHERE id_transporte IS NULL) AS nulos, count(*) FILTER (WHERE id_transporte IS NOT NULL AND trim(id_transporte) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'dt_doc_faturamento' AS coluna, count(*) FILTER (WHERE dt_doc_faturamento IS NOT NULL AND trim(dt_doc_faturamento) <> '') AS preenchidos, count(*) FILTER (WHERE dt_doc_faturamento IS NULL) AS nulos, count(*) FILTER (WHERE dt_doc_faturamento IS NOT NULL AND trim(dt_doc_faturamento) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'nm_centro_origem_unidade' AS coluna, count(*) FILTER (WHERE nm_centro_origem_unidade IS NOT NULL AND trim(nm_centro_origem_unidade) <> '') AS preenchidos, count(*) FILTER (WHERE nm_centro_origem_unidade IS NULL) AS nulos, count(*) FILTER (WHERE nm_centro_origem_unidade IS NOT NULL AND trim(nm_centro_origem_unidade) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'dc_centro_unidade_descricao' AS coluna, count(*) FILTER (WHERE dc_centro_unidade_descricao IS NOT NULL AND trim(dc_centro_unidade_descricao) <> '') AS preenchidos, count(*) FILTER (WHERE dc_centro_unidade_descricao IS NULL) AS nulos, count(*) FILTER (WHERE dc_centro_unidade_descricao IS NOT NULL AND trim(dc_centro_unidade_descricao) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'rota_uf_origem_uf_destino' AS coluna, count(*) FILTER (WHERE rota_uf_origem_uf_destino IS NOT NULL AND trim(rota_uf_origem_uf_destino) <> '') AS preenchidos, count(*) FILTER (WHERE rota_uf_origem_uf_destino IS NULL) AS nulos, count(*) FILTER (WHERE rota_uf_origem_uf_destino IS NOT NULL AND trim(rota_uf_origem_uf_destino) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'rota_meso_origem_meso_destino' AS coluna, count(*) FILTER (WHERE rota_meso_origem_meso_destino IS NOT NULL AND trim(rota_meso_origem_meso_destino) <> '') AS preenchidos, count(*) FILTER (WHERE rota_meso_origem_meso_destino IS NULL) AS nulos, count(*) FILTER (WHERE rota_meso_origem_meso_destino IS NOT NULL AND trim(rota_meso_origem_meso_destino) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'rota_micro_origem_micro_destino' AS coluna, count(*) FILTER (WHERE rota_micro_origem_micro_destino IS NOT NULL AND trim(rota_micro_origem_micro_destino) <> '') AS preenchidos, count(*) FILTER (WHERE rota_micro_origem_micro_destino IS NULL) AS nulos, count(*) FILTER (WHERE rota_micro_origem_micro_destino IS NOT NULL AND trim(rota_micro_origem_micro_destino) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'rota_muni_origem_muni_destino' AS coluna, count(*) FILTER (WHERE rota_muni_origem_muni_destino IS NOT NULL AND trim(rota_muni_origem_muni_destino) <> '') AS preenchidos, count(*) FILTER (WHERE rota_muni_origem_muni_destino IS NULL) AS nulos, count(*) FILTER (WHERE rota_muni_origem_muni_destino IS NOT NULL AND trim(rota_muni_origem_muni_destino) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'nm_transportadora_aux' AS coluna, count(*) FILTER (WHERE nm_transportadora_aux IS NOT NULL AND trim(nm_transportadora_aux) <> '') AS preenchidos, count(*) FILTER (WHERE nm_transportadora_aux IS NULL) AS nulos, count(*) FILTER (WHERE nm_transportadora_aux IS NOT NULL AND trim(nm_transportadora_aux) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'id_transportadora' AS coluna, count(*) FILTER (WHERE id_transportadora IS NOT NULL AND trim(id_transportadora) <> '') AS preenchidos, count(*) FILTER (WHERE id_transportadora IS NULL) AS nulos, count(*) FILTER (WHERE id_transportadora IS NOT NULL AND trim(id_transportadora) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'nm_modal' AS coluna, count(*) FILTER (WHERE nm_modal IS NOT NULL AND trim(nm_modal) <> '') AS preenchidos, count(*) FILTER (WHERE nm_modal IS NULL) AS nulos, count(*) FILTER (WHERE nm_modal IS NOT NULL AND trim(nm_modal) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'nm_tipo_rodovia' AS coluna, count(*) FILTER (WHERE nm_tipo_rodovia IS NOT NULL AND trim(nm_tipo_rodovia) <> '') AS preenchidos, count(*) FILTER (WHERE nm_tipo_rodovia IS NULL) AS nulos, count(*) FILTER (WHERE nm_tipo_rodovia IS NOT NULL AND trim(nm_tipo_rodovia) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'nm_veiculo' AS coluna, count(*) FILTER (WHERE nm_veiculo IS NOT NULL AND trim(nm_veiculo) <> '') AS preenchidos, count(*) FILTER (WHERE nm_veiculo IS NULL) AS nulos, count(*) FILTER (WHERE nm_veiculo IS NOT NULL AND trim(nm_veiculo) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'vl_volume_ton' AS coluna, count(*) FILTER (WHERE vl_volume_ton IS NOT NULL AND trim(vl_volume_ton) <> '') AS preenchidos, count(*) FILTER (WHERE vl_volume_ton IS NULL) AS nulos, count(*) FILTER (WHERE vl_volume_ton IS NOT NULL AND trim(vl_volume_ton) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'vl_frete_geral_brl' AS coluna, count(*) FILTER (WHERE vl_frete_geral_brl IS NOT NULL AND trim(vl_frete_geral_brl) <> '') AS preenchidos, count(*) FILTER (WHERE vl_frete_geral_brl IS NULL) AS nulos, count(*) FILTER (WHERE vl_frete_geral_brl IS NOT NULL AND trim(vl_frete_geral_brl) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'vl_distancia_km' AS coluna, count(*) FILTER (WHERE vl_distancia_km IS NOT NULL AND trim(vl_distancia_km) <> '') AS preenchidos, count(*) FILTER (WHERE vl_distancia_km IS NULL) AS nulos, count(*) FILTER (WHERE vl_distancia_km IS NOT NULL AND trim(vl_distancia_km) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'vl_preco_frete_ton' AS coluna, count(*) FILTER (WHERE vl_preco_frete_ton IS NOT NULL AND trim(vl_preco_frete_ton) <> '') AS preenchidos, count(*) FILTER (WHERE vl_preco_frete_ton IS NULL) AS nulos, count(*) FILTER (WHERE vl_preco_frete_ton IS NOT NULL AND trim(vl_preco_frete_ton) = '') AS vazios FROM fretes_raw
UNION ALL
SELECT 'vl_preco_frete_ton_km' AS coluna, count(*) FILTER (WHERE vl_preco_frete_ton_km IS NOT NULL AND trim(vl_preco_frete_ton_km) <> '') AS preenchidos, count(*) FILTER (WHERE vl_preco_frete_ton_km IS NULL) AS nulos, count(*) FILTER (WHERE vl_preco_frete_ton_km IS NOT NULL AND trim(vl_preco_frete_ton_km) = '') AS vazios FROM fretes_raw
