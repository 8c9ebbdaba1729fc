SELECT rota_microregiao, origem, microrregiao FROM route_map
