"""Small delivery tables for tests."""

import datetime

from fretekit.sources.fretes import DELIVERY_COLUMNS, NUMERIC

DEFAULTS = {"data_faturamento": datetime.date(2024, 6, 1), "modal": "RODOVIARIO", "tipo_rodovia": "LIVRE", "tipo_veiculo": "TRUCK",
            "volume_ton": 10.0, "distancia_km": 100.0, "frete_brl": 200.0, "rota_mesoregiao": "M1-M2", "rota_municipio": "A-B",
            "transportadora": "T1", "centro_origem": "USINA", "rota_uf": "SP-RJ", "rota_microregiao": "X-Y"}


def deliveries(spark, rows, **extra):
    """Clean deliveries from dicts that name only what matters; ``tku`` follows from the freight."""
    kinds = {"linha": "bigint", "data_faturamento": "date", "tku": "double", "preco_ref": "double"} | dict.fromkeys(NUMERIC, "double") | extra
    columns = [*DELIVERY_COLUMNS, *extra]
    full = []
    for k, row in enumerate(rows):
        r = {"linha": k} | DEFAULTS | row
        r.setdefault("tku", r["frete_brl"] / (r["volume_ton"] * r["distancia_km"]))
        r.setdefault("preco_ref", r["tku"])
        full.append(tuple(r.get(c) for c in columns))
    return spark.createDataFrame(full, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))
