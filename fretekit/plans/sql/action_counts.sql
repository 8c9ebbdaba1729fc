SELECT count(*) AS total, count(*) FILTER (WHERE acao = 'Redução') AS reducao,
  count(*) FILTER (WHERE acao = 'Aumento') AS aumento, count(*) FILTER (WHERE acao = 'Manter') AS manter
FROM least4
