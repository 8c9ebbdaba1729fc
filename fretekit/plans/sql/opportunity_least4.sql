SELECT linha, microrregiao, cluster, tku, media_micro, media_cluster, media_meso, media_faixa,
  referencia, oportunidade, acao, impacto FROM least4
