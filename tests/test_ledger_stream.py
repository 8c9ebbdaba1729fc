"""The running ledger: restarts, repeated batches and other batch sizes."""

import os

import pyarrow.parquet as pq
import pytest
from fretekit.streaming import ledger_stream
from tests.conftest import data_dir


def rows(ledger):
    return [tuple(r) for r in ledger.orderBy("mes", "rota").collect()]


@pytest.fixture(scope="module")
def arrivals():
    return pq.read_table(os.path.join(data_dir("sf0.001"), "registros_api.parquet")).sort_by("recebido_em")


def land(arrivals, folder, start, end, parts):
    """Write the records from ``start`` to ``end`` as files in order of arrival."""
    folder.mkdir(exist_ok=True)
    cuts = [start + (end - start) * k // parts for k in range(parts + 1)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        pq.write_table(arrivals.slice(a, b - a), folder / f"{a:09}.parquet")


def test_records_that_do_not_count(spark):
    bronze = spark.sql("""
        SELECT * FROM VALUES (date'2024-02-29', ' a ', 2D, 10D, 40D), (date'2024-02-01', 'A', 1D, 10D, 20D), (date'2024-02-01', ' ', 1D, 1D, 1D),
          (null, 'A', 1D, 1D, 1D), (date'2024-02-01', 'A', double('NaN'), 1D, 1D), (date'2024-02-01', 'A', 1D, double('Infinity'), 1D),
          (date'2024-02-01', 'A', 1D, 1D, 0D), (date'2024-02-01', 'A', 1D, null, 1D)
        AS t(data_faturamento, rota, volume_ton, distancia_km, frete_brl)""").selectExpr("*", "timestamp_ntz'2024-03-01 00:00:00' AS recebido_em")
    got = {r.rota: (str(r.mes), r.entregas, r.volume_total, r.preco) for r in ledger_stream.ledger(ledger_stream.month_parts(bronze)).collect()}
    assert got == {"A": ("2024-02-01", 2, 3.0, 2.0), None: ("2024-02-01", 1, 1.0, 1.0)}
