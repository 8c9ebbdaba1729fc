"""The clean deliveries that a session keeps."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from fretekit.plans import tables
from fretekit.sources import fretes
from fretekit.sources.fretes import RAW_COLUMNS

ROW = {"id_fatura": "1", "dt_doc_faturamento": "01/06/2024", "rota_muni_origem_muni_destino": "A-B", "vl_volume_ton": "10,0",
       "vl_frete_geral_brl": "200,0", "vl_distancia_km": "100,0"}


def export(folder, ids):
    rows = [dict.fromkeys(RAW_COLUMNS) | ROW | {"id_fatura": i} for i in ids]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema([(c, pa.string()) for c in RAW_COLUMNS])), folder / "fretes_raw.parquet")


def test_an_export_is_cleaned_once(spark, tmp_path):
    export(tmp_path, ["1", "2", "2"])
    first, again = (tables.deliveries(spark, str(tmp_path)) for _ in range(2))
    assert sorted(r.fatura for r in first.collect()) == ["1", "2"]
    # both read what was written, not the export
    assert first.inputFiles() == again.inputFiles()
    assert not any(os.path.join(str(tmp_path), "fretes_raw") in f for f in first.inputFiles())


def test_a_changed_export_is_cleaned_again(spark, tmp_path):
    export(tmp_path, ["1", "2"])
    assert tables.deliveries(spark, str(tmp_path)).count() == 2
    export(tmp_path, ["1", "2", "3333"])
    assert tables.deliveries(spark, str(tmp_path)).count() == 3


def test_copies_are_found_without_moving_single_rows(spark, monkeypatch):
    # the third and fourth row differ, though hashing skips the missing value
    rows = [("1", "a", "x"), ("1", "a", "x"), ("2", None, "b"), ("2", "b", None), (None, None, None), (None, None, None), ("3", "c", "y")]
    names = [*fretes.RAW_COLUMNS[:3]]
    raw = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], f"linha long, {', '.join(f'{c} string' for c in names)}")
    raw = raw.selectExpr("*", *[f"cast(null as string) as {c}" for c in fretes.RAW_COLUMNS[3:]]).cache()
    expected = sorted((r.linha, r.copias) for r in fretes.distinct_raw(raw).collect())
    assert expected == [(0, 2), (2, 1), (3, 1), (4, 2), (6, 1)]
    group, grouped = fretes.distinct_raw, []
    monkeypatch.setattr(fretes, "distinct_raw", lambda rows: grouped.append(rows.count()) or group(rows))
    assert sorted((r.linha, r.copias) for r in fretes.first_copies(raw).collect()) == expected
    assert grouped == [6]
    monkeypatch.setattr(fretes, "MAX_REPEATED", 0)
    assert sorted((r.linha, r.copias) for r in fretes.first_copies(raw).collect()) == expected
