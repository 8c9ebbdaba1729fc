-- Shared definitions of the DuckDB statements that restate each query independently.
-- raw: export rows with their file position; deliveries: valid distinct rows;
-- dm: deliveries with origin micro-region; dcc: plus continuous band and delivery cluster;
-- least4: least-of-four opportunity; routes_full: one row per municipal route.
WITH raw AS (
  SELECT row_number() OVER () - 1 AS linha, * FROM fretes_raw
),
distinct_raw AS (
  SELECT id_fatura, id_transporte, dt_doc_faturamento, nm_centro_origem_unidade, dc_centro_unidade_descricao, rota_uf_origem_uf_destino, rota_meso_origem_meso_destino, rota_micro_origem_micro_destino, rota_muni_origem_muni_destino, nm_transportadora_aux, id_transportadora, nm_modal, nm_tipo_rodovia, nm_veiculo, vl_volume_ton, vl_frete_geral_brl, vl_distancia_km, vl_preco_frete_ton, vl_preco_frete_ton_km, min(linha) AS linha, count(*) AS copias
  FROM raw GROUP BY ALL
),
parsed AS (
  SELECT linha, copias,
    nullif(upper(trim(id_fatura)), '') AS fatura,
    nullif(upper(trim(id_transporte)), '') AS transporte,
    CAST(coalesce(try_strptime(trim(dt_doc_faturamento), '%d/%m/%Y'), try_strptime(trim(dt_doc_faturamento), '%Y-%m-%d')) AS DATE) AS data_faturamento,
    nullif(upper(trim(nm_centro_origem_unidade)), '') AS centro_origem,
    nullif(upper(trim(dc_centro_unidade_descricao)), '') AS descricao_centro,
    nullif(upper(trim(rota_uf_origem_uf_destino)), '') AS rota_uf,
    nullif(upper(trim(rota_meso_origem_meso_destino)), '') AS rota_mesoregiao,
    nullif(upper(trim(rota_micro_origem_micro_destino)), '') AS rota_microregiao,
    nullif(upper(trim(rota_muni_origem_muni_destino)), '') AS rota_municipio,
    nullif(upper(trim(nm_transportadora_aux)), '') AS transportadora,
    nullif(upper(trim(id_transportadora)), '') AS id_transportadora,
    nullif(upper(trim(nm_modal)), '') AS modal,
    nullif(upper(trim(nm_tipo_rodovia)), '') AS tipo_rodovia,
    nullif(upper(trim(nm_veiculo)), '') AS tipo_veiculo,
    TRY_CAST(replace(trim(vl_volume_ton), ',', '.') AS DOUBLE) AS volume_ton,
    TRY_CAST(replace(trim(vl_frete_geral_brl), ',', '.') AS DOUBLE) AS frete_brl,
    TRY_CAST(replace(trim(vl_distancia_km), ',', '.') AS DOUBLE) AS distancia_km,
    TRY_CAST(replace(trim(vl_preco_frete_ton), ',', '.') AS DOUBLE) AS preco_ton,
    TRY_CAST(replace(trim(vl_preco_frete_ton_km), ',', '.') AS DOUBLE) AS preco_ton_km,
    dt_doc_faturamento AS data_texto, vl_volume_ton AS volume_texto,
    vl_distancia_km AS distancia_texto, vl_frete_geral_brl AS frete_texto
  FROM distinct_raw
  WHERE NOT (nullif(trim(dt_doc_faturamento), '') IS NULL AND nullif(trim(rota_muni_origem_muni_destino), '') IS NULL)
),
checked AS (
  SELECT *, CASE WHEN data_faturamento IS NULL THEN 'DATA_INVALIDA'
    WHEN coalesce(volume_ton <= 0, true) THEN 'VOLUME_INVALIDO'
    WHEN coalesce(distancia_km <= 0, true) THEN 'DISTANCIA_INVALIDA'
    WHEN coalesce(frete_brl <= 0, true) THEN 'FRETE_INVALIDO' END AS motivo
  FROM parsed
),
deliveries AS (
  SELECT linha, fatura, transporte, data_faturamento, centro_origem, descricao_centro, rota_uf, rota_mesoregiao, rota_microregiao, rota_municipio, transportadora, id_transportadora, modal, tipo_rodovia, tipo_veiculo, volume_ton, frete_brl, distancia_km, preco_ton, preco_ton_km,
    frete_brl / (volume_ton * distancia_km) AS tku,
    CASE WHEN preco_ton_km > 0 THEN preco_ton_km ELSE frete_brl / (volume_ton * distancia_km) END AS preco_ref
  FROM checked WHERE motivo IS NULL
),
micro_map AS (
  SELECT o.texto, coalesce(arg_min(m.microrregiao, m.prioridade), o.texto) AS microrregiao
  FROM (SELECT DISTINCT centro_origem AS texto FROM deliveries WHERE centro_origem IS NOT NULL) o
  LEFT JOIN mapa_microrregiao m ON contains(o.texto, m.chave)
  GROUP BY o.texto
),
dm AS (
  SELECT d.*, coalesce(mm.microrregiao, 'UNKNOWN') AS microrregiao
  FROM deliveries d LEFT JOIN micro_map mm ON d.centro_origem = mm.texto
),
dcf AS (
  SELECT *, CASE WHEN distancia_km > 2000 THEN '> 2000' WHEN distancia_km > 1500 THEN '1501 a 2000' WHEN distancia_km > 1000 THEN '1001 a 1500'
    WHEN distancia_km > 750 THEN '751 a 1000' WHEN distancia_km > 500 THEN '501 a 750' WHEN distancia_km > 400 THEN '401 a 500'
    WHEN distancia_km > 300 THEN '301 a 400' WHEN distancia_km > 200 THEN '201 a 300' WHEN distancia_km > 150 THEN '151 a 200'
    WHEN distancia_km > 100 THEN '101 a 150' ELSE '<= 100' END AS faixa FROM dm
),
dcc AS (
  SELECT *, CASE WHEN rota_mesoregiao IS NULL THEN 'UNKNOWN' ELSE rota_mesoregiao || ' | ' || faixa END AS cluster FROM dcf
),
least4_means AS (
  SELECT d.*, mi.m AS media_micro, cl.m AS media_cluster, me.m AS media_meso, fa.m AS media_faixa,
    least(mi.m, cl.m, me.m, fa.m) AS referencia
  FROM dcc d
  LEFT JOIN (SELECT microrregiao, avg(tku) AS m FROM dcc GROUP BY 1) mi ON d.microrregiao = mi.microrregiao
  LEFT JOIN (SELECT cluster, avg(tku) AS m FROM dcc GROUP BY 1) cl ON d.cluster = cl.cluster
  LEFT JOIN (SELECT rota_mesoregiao, avg(tku) AS m FROM dcc WHERE rota_mesoregiao IS NOT NULL GROUP BY 1) me
    ON d.rota_mesoregiao = me.rota_mesoregiao
  LEFT JOIN (SELECT faixa, avg(tku) AS m FROM dcc GROUP BY 1) fa ON d.faixa = fa.faixa
),
least4 AS (
  SELECT *,
    CASE WHEN oportunidade > 0.01 THEN 'Redução' WHEN oportunidade < -0.01 THEN 'Aumento' ELSE 'Manter' END AS acao,
    CASE WHEN abs(oportunidade) * volume_ton * distancia_km / 1e6 > 1000 THEN 'ALTO'
         WHEN abs(oportunidade) * volume_ton * distancia_km / 1e6 > 100 THEN 'MÉDIO' ELSE 'BAIXO' END AS impacto
  FROM (SELECT *, CASE WHEN media_micro IS NULL THEN 0.0 ELSE tku - referencia END AS oportunidade FROM least4_means)
),
routes AS (
  SELECT rota_municipio, sum(volume_ton) AS volume_total, sum(frete_brl) AS frete_total, count(*) AS entregas,
    arg_min({'d': distancia_km, 'm': rota_mesoregiao}, linha) AS first_row
  FROM deliveries GROUP BY rota_municipio
),
routes_band AS (
  SELECT rota_municipio, coalesce(first_row.m, 'UNKNOWN') AS mesoregiao,
    CASE WHEN first_row.d > 2000 THEN '> 2000' WHEN first_row.d BETWEEN 1501 AND 2000 THEN '1501 a 2000'
    WHEN first_row.d BETWEEN 1001 AND 1500 THEN '1001 a 1500' WHEN first_row.d BETWEEN 751 AND 1000 THEN '751 a 1000'
    WHEN first_row.d BETWEEN 501 AND 750 THEN '501 a 750' WHEN first_row.d BETWEEN 401 AND 500 THEN '401 a 500'
    WHEN first_row.d BETWEEN 301 AND 400 THEN '301 a 400' WHEN first_row.d BETWEEN 201 AND 300 THEN '201 a 300'
    WHEN first_row.d BETWEEN 151 AND 200 THEN '151 a 200' WHEN first_row.d BETWEEN 101 AND 150 THEN '101 a 150' ELSE '<= 100' END AS faixa,
    volume_total, frete_total, entregas, first_row.d AS distancia,
    frete_total / (volume_total * first_row.d) AS indice
  FROM routes
),
routes_full AS (
  SELECT rota_municipio, mesoregiao, faixa, mesoregiao || ' | ' || faixa AS cluster,
    volume_total, frete_total, entregas, distancia, indice
  FROM routes_band
),
route_map AS (
  SELECT rota_microregiao, origem, CASE WHEN origem = '' THEN 'UNKNOWN' ELSE coalesce(hit, upper(origem)) END AS microrregiao
  FROM (
    SELECT r.rota_microregiao, r.origem, arg_min(k.microrregiao, k.prioridade) AS hit
    FROM (SELECT DISTINCT rota_microregiao, trim(split_part(rota_microregiao, '-', 1)) AS origem
          FROM deliveries WHERE rota_microregiao IS NOT NULL) r
    LEFT JOIN mapa_microrregiao k ON contains(upper(r.origem), k.chave)
    GROUP BY ALL
  )
),
monthly AS (
  SELECT microrregiao, strftime(data_faturamento, '%Y-%m') AS mes,
    CAST(round(CAST(avg(preco_ref) AS DECIMAL(38, 10)), 4) AS DOUBLE) AS y
  FROM dm GROUP BY 1, 2
),
trend AS (
  SELECT microrregiao, meses, CASE WHEN meses < 2 THEN 0.0 ELSE s END AS inclinacao, r2, direcao,
    CASE WHEN meses < 2 THEN 'N/A' WHEN abs(s) > 0.01 THEN 'FORTE' WHEN abs(s) > 0.001 THEN 'MODERADA' ELSE 'ESTÁVEL' END AS forca,
    CASE WHEN r2 > 0.7 THEN 'ALTA' WHEN r2 > 0.4 THEN 'MÉDIA' ELSE 'BAIXA' END AS confiabilidade,
    atual, media, recomendado, acao, 100 * (recomendado - atual) / nullif(atual, 0) AS diferenca_pct
  FROM (
    SELECT *,
      CASE WHEN meses < 2 THEN media WHEN direcao = 'AUMENTANDO' AND atual < media THEN 1.05 * atual
           WHEN direcao = 'DIMINUINDO' AND atual > media THEN 0.95 * atual ELSE atual END AS recomendado,
      CASE WHEN meses < 2 THEN 'ANALISAR_MAIS_DADOS' WHEN direcao = 'AUMENTANDO' AND atual < media THEN 'AUMENTAR'
           WHEN direcao = 'DIMINUINDO' AND atual > media THEN 'REDUZIR' ELSE 'MANTER' END AS acao
    FROM (
      SELECT f.*, o.media,
        CASE WHEN meses < 2 THEN 'INSUFICIENTE_DADOS' WHEN s > 0.001 THEN 'AUMENTANDO'
             WHEN s < -0.001 THEN 'DIMINUINDO' ELSE 'ESTÁVEL' END AS direcao,
        CASE WHEN meses < 2 THEN 0.0 WHEN v = 0 THEN NULL ELSE r2raw END AS r2
      FROM (
        SELECT microrregiao, count(*) AS meses, regr_slope(y, x) AS s, regr_r2(y, x) AS r2raw, var_pop(y) AS v,
          arg_max(y, x) AS atual
        FROM (SELECT *, row_number() OVER (PARTITION BY microrregiao ORDER BY mes) - 1 AS x FROM monthly)
        GROUP BY 1
      ) f JOIN (SELECT microrregiao, avg(preco_ref) AS media FROM dm GROUP BY 1) o ON f.microrregiao = o.microrregiao
    )
  )
),
month_periods AS (
  SELECT p.meses, d.*
  FROM dm d, (SELECT max(data_faturamento) AS fim FROM deliveries) mx, (VALUES (3), (6), (12)) p(meses)
  WHERE d.data_faturamento >= CAST(mx.fim - to_months(p.meses) AS DATE)
),
route_summary AS (
  SELECT r.meses, r.rota_microregiao, m.microrregiao, r.volume_total, r.distancia_media, r.preco_medio, f.referencia,
    r.preco_medio - f.referencia AS oportunidade,
    CASE WHEN r.preco_medio - f.referencia > 0.01 THEN 'Redução' WHEN r.preco_medio - f.referencia < -0.01 THEN 'Aumento'
         ELSE 'Manter' END AS acao,
    CASE WHEN abs(r.preco_medio - f.referencia) * r.volume_total * r.distancia_media / 1e6 > 1000 THEN 'ALTO'
         WHEN abs(r.preco_medio - f.referencia) * r.volume_total * r.distancia_media / 1e6 > 100 THEN 'MÉDIO'
         ELSE 'BAIXO' END AS impacto
  FROM (SELECT meses, rota_microregiao, sum(volume_ton) AS volume_total, avg(distancia_km) AS distancia_media,
          avg(preco_ref) AS preco_medio
        FROM month_periods WHERE rota_microregiao IS NOT NULL GROUP BY 1, 2) r
  LEFT JOIN route_map m ON r.rota_microregiao = m.rota_microregiao
  LEFT JOIN (SELECT meses, microrregiao, avg(preco_ref) AS referencia FROM month_periods GROUP BY 1, 2) f
    ON r.meses = f.meses AND m.microrregiao = f.microrregiao
),
levels AS (
  SELECT *, CASE WHEN centro_origem LIKE '%USINA%' THEN 'Usina' WHEN centro_origem LIKE '%ITABIRA%' THEN 'ITABIRA'
      ELSE centro_origem END AS nivel_1,
    coalesce(rota_microregiao, rota_municipio) AS nivel_2, coalesce(rota_municipio, rota_microregiao) AS nivel_3
  FROM dm
),
matrix_rows AS (
  SELECT * FROM (
    SELECT CAST(coalesce(try_strptime(trim(dt_doc_faturamento), '%d/%m/%Y'),
                         try_strptime(trim(dt_doc_faturamento), '%Y-%m-%d')) AS DATE) AS data_faturamento,
      upper(trim(rota_muni_origem_muni_destino)) AS rota_municipio, upper(trim(nm_transportadora_aux)) AS transportadora,
      coalesce(TRY_CAST(replace(trim(vl_preco_frete_ton_km), ',', '.') AS DOUBLE), 0.0) AS p,
      coalesce(TRY_CAST(replace(trim(vl_volume_ton), ',', '.') AS DOUBLE), 0.0) AS v
    FROM fretes_raw
    WHERE NOT (nullif(trim(dt_doc_faturamento), '') IS NULL AND nullif(trim(rota_muni_origem_muni_destino), '') IS NULL)
  ) WHERE data_faturamento IS NOT NULL
),
matrix AS (
  SELECT *, CASE WHEN mercado = 0 THEN NULL ELSE 100 * (indice - mercado) / mercado END AS diff_pct
  FROM (
    SELECT CAST(periodo AS INTEGER) AS periodo, rota_municipio, transportadora, volume,
      CASE WHEN volume = 0 THEN 0.0 ELSE pv / volume END AS indice,
      CASE WHEN rv = 0 THEN 0.0 ELSE rpv / rv END AS mercado,
      CASE WHEN rv = 0 THEN 0.0 ELSE 100 * volume / rv END AS participacao
    FROM (
      SELECT *, sum(volume) OVER (PARTITION BY periodo, rota_municipio) AS rv,
        sum(pv) OVER (PARTITION BY periodo, rota_municipio) AS rpv
      FROM (
        SELECT p.periodo, r.rota_municipio, r.transportadora, sum(r.v) AS volume, sum(r.p * r.v) AS pv
        FROM matrix_rows r, (SELECT max(data_faturamento) AS fim FROM matrix_rows) mx, (VALUES (90), (180), (365)) p(periodo)
        WHERE r.data_faturamento BETWEEN mx.fim - p.periodo AND mx.fim
        GROUP BY ALL
      )
    )
  )
),
scorecard AS (
  SELECT *, CASE WHEN score_final >= 0.8 THEN 'ALTA' WHEN score_final >= 0.6 THEN 'MÉDIA' ELSE 'BAIXA' END AS prioridade
  FROM (
    SELECT *, 0.20 * performance + 0.25 * confiabilidade + 0.15 * capacidade + 0.15 * custo_beneficio AS score_final
    FROM (
      SELECT c.transportadora, c.entregas,
        0.4 * ((xp - preco) / nullif(xp - np, 0)) + 0.3 * (vol / nullif(xv, 0)) + 0.2 * (n / nullif(xn, 0))
          + 0.1 * ((xd - desvio) / nullif(xd - nd, 0)) AS performance,
        (xcv - cv) / nullif(xcv - ncv, 0) AS confiabilidade,
        0.4 * (vol / nullif(xv, 0)) + 0.2 * ((xdi - dist) / nullif(xdi - ndi, 0)) + 0.2 * (n / nullif(xn, 0))
          + 0.2 * (carga / nullif(xc, 0)) AS capacidade,
        (xcu - custo) / nullif(xcu - ncu, 0) AS custo_beneficio
      FROM (
        SELECT *, desvio / nullif(preco, 0) AS cv, preco * vol * dist AS custo FROM (
          SELECT transportadora, avg(tku) AS preco, stddev_samp(tku) AS desvio, sum(volume_ton) AS vol,
            count(*) AS entregas, CAST(count(*) AS DOUBLE) AS n, avg(distancia_km) AS dist, max(volume_ton) AS carga
          FROM deliveries GROUP BY 1)
      ) c, (
        SELECT max(preco) AS xp, min(preco) AS np, max(desvio) AS xd, min(desvio) AS nd, max(vol) AS xv, max(n) AS xn,
          max(dist) AS xdi, min(dist) AS ndi, max(carga) AS xc, max(cv) AS xcv, min(cv) AS ncv, max(custo) AS xcu,
          min(custo) AS ncu
        FROM (SELECT *, desvio / nullif(preco, 0) AS cv, preco * vol * dist AS custo FROM (
          SELECT transportadora, avg(tku) AS preco, stddev_samp(tku) AS desvio, sum(volume_ton) AS vol,
            CAST(count(*) AS DOUBLE) AS n, avg(distancia_km) AS dist, max(volume_ton) AS carga
          FROM deliveries GROUP BY 1))
      ) b
    )
  )
),
feat_base AS (
  SELECT d.*, q.v25, q.v75, q.d25, q.d75,
    CAST(isodow(data_faturamento) AS INTEGER) AS dia_semana, CAST(dayofyear(data_faturamento) AS INTEGER) AS dia_ano,
    CAST(weekofyear(data_faturamento) AS INTEGER) AS semana_ano, CAST(quarter(data_faturamento) AS INTEGER) AS trimestre,
    CAST(year(data_faturamento) AS INTEGER) AS ano, CAST(month(data_faturamento) AS INTEGER) AS mes,
    CAST(day(data_faturamento) AS INTEGER) AS dia_mes,
    CAST((day(data_faturamento) - 1) // 7 + 1 AS INTEGER) AS semana_mes,
    CAST(CASE WHEN month(data_faturamento) IN (12, 1, 2) THEN 1 WHEN month(data_faturamento) IN (3, 4, 5) THEN 2
              WHEN month(data_faturamento) IN (6, 7, 8) THEN 3 ELSE 4 END AS INTEGER) AS estacao,
    CAST(CASE WHEN month(data_faturamento) IN (1, 7, 12) THEN 1 ELSE 0 END AS INTEGER) AS mes_alta_temporada,
    CAST(CASE WHEN isodow(data_faturamento) >= 5 THEN 1 ELSE 0 END AS INTEGER) AS fim_semana,
    CAST(CASE WHEN (month(data_faturamento) = 12 AND day(data_faturamento) >= 20)
                OR (month(data_faturamento) = 1 AND day(data_faturamento) <= 10)
                OR (month(data_faturamento) = 7 AND day(data_faturamento) BETWEEN 15 AND 25) THEN 1 ELSE 0 END AS INTEGER)
      AS periodo_feriado,
    regexp_extract_all(rota_uf, '[A-Z]{2}')[1] AS estado_origem,
    regexp_extract_all(rota_uf, '[A-Z]{2}')[-1] AS estado_destino,
    CASE WHEN contains(rota_uf, 'SP') OR contains(rota_uf, 'RJ') OR contains(rota_uf, 'MG') OR contains(rota_uf, 'ES') THEN 'Sudeste'
         WHEN contains(rota_uf, 'RS') OR contains(rota_uf, 'SC') OR contains(rota_uf, 'PR') THEN 'Sul'
         WHEN contains(rota_uf, 'GO') OR contains(rota_uf, 'MT') OR contains(rota_uf, 'MS') OR contains(rota_uf, 'DF') THEN 'Centro-Oeste'
         WHEN contains(rota_uf, 'BA') OR contains(rota_uf, 'SE') OR contains(rota_uf, 'AL') OR contains(rota_uf, 'PE')
           OR contains(rota_uf, 'PB') OR contains(rota_uf, 'RN') OR contains(rota_uf, 'CE') OR contains(rota_uf, 'PI')
           OR contains(rota_uf, 'MA') THEN 'Nordeste'
         WHEN contains(rota_uf, 'AM') OR contains(rota_uf, 'PA') OR contains(rota_uf, 'AP') OR contains(rota_uf, 'TO')
           OR contains(rota_uf, 'RO') OR contains(rota_uf, 'AC') OR contains(rota_uf, 'RR') THEN 'Norte'
         ELSE 'Outras' END AS regiao,
    CAST(CASE WHEN contains(rota_uf, 'SP') THEN 1 ELSE 0 END AS INTEGER) AS origem_sp,
    CAST(CASE WHEN contains(rota_uf, 'RJ') THEN 1 ELSE 0 END AS INTEGER) AS destino_rj,
    CAST(CASE WHEN contains(rota_uf, 'MG') THEN 1 ELSE 0 END AS INTEGER) AS passa_mg,
    CAST(CASE WHEN contains(rota_uf, 'RS') THEN 1 ELSE 0 END AS INTEGER) AS destino_rs,
    CAST(CASE WHEN contains(rota_uf, 'PR') THEN 1 ELSE 0 END AS INTEGER) AS destino_pr,
    CASE WHEN contains(rota_uf, 'SP') OR contains(rota_uf, 'RJ') OR contains(rota_uf, 'MG') THEN 'curta'
         WHEN contains(rota_uf, 'RS') OR contains(rota_uf, 'SC') OR contains(rota_uf, 'PR') OR contains(rota_uf, 'GO')
           OR contains(rota_uf, 'MT') THEN 'media' ELSE 'longa' END AS distancia_regional,
    CASE WHEN distancia_km <= 100 THEN 'local' WHEN distancia_km <= 500 THEN 'regional'
         WHEN distancia_km <= 1000 THEN 'interestadual' ELSE 'longa_distancia' END AS categoria_distancia,
    CAST(CASE WHEN coalesce(regexp_extract_all(rota_uf, '[A-Z]{2}')[1] <> regexp_extract_all(rota_uf, '[A-Z]{2}')[-1], false)
         THEN 1 ELSE 0 END AS INTEGER) AS rota_interestadual,
    CAST(CASE modal WHEN 'RODOVIARIO' THEN 1 WHEN 'FERROVIARIO' THEN 2 WHEN 'AQUAVIARIO' THEN 3 ELSE 0 END AS INTEGER) AS modal_encoded,
    CAST(CASE WHEN contains(tipo_rodovia, 'BR') THEN 1 WHEN contains(tipo_rodovia, 'SP') THEN 2
              WHEN contains(tipo_rodovia, 'RJ') THEN 3 ELSE 0 END AS INTEGER) AS tipo_rodovia_encoded,
    CAST(CASE WHEN contains(tipo_veiculo, 'TRUCK') THEN 1 WHEN contains(tipo_veiculo, 'CARRO') THEN 2
              WHEN contains(tipo_veiculo, 'VAN') THEN 3 ELSE 0 END AS INTEGER) AS tipo_veiculo_encoded,
    volume_ton / distancia_km AS eficiencia_volume, frete_brl / distancia_km AS custo_por_km,
    frete_brl / volume_ton AS custo_por_ton,
    CASE WHEN volume_ton <= 10 THEN 'pequena' WHEN volume_ton <= 50 THEN 'media' WHEN volume_ton <= 100 THEN 'grande'
         ELSE 'muito_grande' END AS categoria_volume,
    CASE WHEN distancia_km <= 100 THEN 'curta' WHEN distancia_km <= 500 THEN 'media' WHEN distancia_km <= 1000 THEN 'longa'
         ELSE 'muito_longa' END AS categoria_distancia_km,
    frete_brl / (volume_ton * distancia_km) AS preco_ton_km_calculado, frete_brl / volume_ton AS preco_por_ton,
    frete_brl / distancia_km AS preco_por_km, volume_ton * distancia_km AS tonelada_km,
    volume_ton / distancia_km AS densidade_volume, volume_ton * volume_ton AS volume_quadrado,
    distancia_km * distancia_km AS distancia_quadrada, frete_brl / (volume_ton * distancia_km) AS custo_efetivo,
    frete_brl / volume_ton AS custo_por_tonelada,
    ln(volume_ton) AS log_volume, ln(distancia_km) AS log_distancia, ln(frete_brl) AS log_frete,
    sqrt(volume_ton) AS sqrt_volume, sqrt(distancia_km) AS sqrt_distancia, 1.0 / volume_ton AS inv_volume,
    1.0 / distancia_km AS inv_distancia, frete_brl / volume_ton AS frete_volume_ratio,
    distancia_km / volume_ton AS distancia_volume_ratio, distancia_km - volume_ton AS distancia_volume_diff,
    frete_brl - volume_ton AS frete_volume_diff,
    CASE WHEN volume_ton <= q.v25 THEN 'baixo' WHEN volume_ton <= q.v75 THEN 'medio' ELSE 'alto' END AS percentil_volume,
    CASE WHEN distancia_km <= q.d25 THEN 'baixo' WHEN distancia_km <= q.d75 THEN 'medio' ELSE 'alto' END AS percentil_distancia
  FROM deliveries d, (
    SELECT quantile_cont(volume_ton, 0.25) AS v25, quantile_cont(volume_ton, 0.75) AS v75,
      quantile_cont(distancia_km, 0.25) AS d25, quantile_cont(distancia_km, 0.75) AS d75 FROM deliveries) q
)
