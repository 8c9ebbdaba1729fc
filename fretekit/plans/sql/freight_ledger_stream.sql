WITH bronze AS (
  WITH firsts AS (
    SELECT registro_id, arg_min({'recebido_em': recebido_em, 'endpoint': endpoint, 'payload': payload}, recebido_em) AS r
    FROM registros_api GROUP BY registro_id
  ), ok AS (
    SELECT registro_id, r.recebido_em AS recebido_em, r.endpoint AS endpoint, r.payload AS payload
    FROM firsts
    WHERE CASE WHEN json_valid(r.payload) THEN json_type(r.payload) = 'OBJECT' ELSE false END
  )
  SELECT registro_id, recebido_em, endpoint,
    json_extract_string(payload, '$.id_fatura') AS id_fatura,
    TRY_CAST(TRY_STRPTIME(json_extract_string(payload, '$.data_faturamento'), '%Y-%m-%d') AS DATE) AS data_faturamento,
    json_extract_string(payload, '$.rota') AS rota,
    json_extract_string(payload, '$.transportadora') AS transportadora,
    json_extract_string(payload, '$.modal') AS modal,
    TRY_CAST(replace(trim(json_extract_string(payload, '$.volume_ton')), ',', '.') AS DOUBLE) AS volume_ton,
    TRY_CAST(replace(trim(json_extract_string(payload, '$.frete_brl')), ',', '.') AS DOUBLE) AS frete_brl,
    TRY_CAST(replace(trim(json_extract_string(payload, '$.distancia_km')), ',', '.') AS DOUBLE) AS distancia_km
  FROM ok
)
SELECT CAST(date_trunc('month', data_faturamento) AS DATE) AS mes, nullif(upper(trim(rota)), '') AS rota, count(*) AS entregas,
  sum(volume_ton) AS volume_total, sum(frete_brl) AS frete_total,
  sum(frete_brl) / sum(volume_ton * distancia_km) AS preco, max(recebido_em) AS ultima_chegada
FROM bronze
WHERE data_faturamento IS NOT NULL AND volume_ton > 0 AND distancia_km > 0 AND frete_brl > 0
  AND isfinite(volume_ton) AND isfinite(distancia_km) AND isfinite(frete_brl)
GROUP BY 1, 2
