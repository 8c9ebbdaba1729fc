"""Exports as workbooks.  All workbooks and deliveries here are made up for the tests."""

import io
import zipfile
from datetime import date
from xml.sax.saxutils import escape

import pytest

from pyspark.sql import functions as F

from fretekit.sources.site_exports import (CSV_OPTIONS, REQUIRED, load_site_exports, merge_site_exports, read_site_exports,
                                           read_table)
from fretekit.sources.workbooks import read_workbooks, sheet_rows, write_workbook, write_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def xml_workbook(path, rows, shared=(), date1904=0):
    """Write cells given as XML, or as texts, which become inline strings."""
    def cell(value):
        return value if value.startswith("<c") else f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'

    body = "".join(f"<row>{''.join(cell(v) for v in row)}</row>" for row in rows)
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS}"><workbookPr date1904="{date1904}"/>'
                                         '<sheets><sheet name="b" r:id="r2"/><sheet name="a" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/other.xml"/>'
                                                    '<Relationship Id="r2" Target="worksheets/data.xml"/></Relationships>')
        book.writestr("xl/styles.xml", f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/>'
                                       '<numFmt numFmtId="171" formatCode="0.0&quot; days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
                                       '<xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')
        book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{''.join(f'<si>{s}</si>' for s in shared)}</sst>")
        book.writestr("xl/worksheets/data.xml", f"<worksheet {MAIN}><sheetData>{body}</sheetData></worksheet>")


def test_kinds_of_cells(spark, tmp_path):
    rows = [["a", "b", "c", "d"],
            ['<c r="A2" t="s"><v>0</v></c>', '<c r="C2"><v>0.10000000000000001</v></c>', '<c r="D2" s="1"><v>45292</v></c>'],
            [],
            ['<c r="B4" s="2"><v>45351.75</v></c>', '<c r="C4" s="3"><v>12</v></c>', '<c r="D4" t="b"><v>1</v></c>'],
            ['<c t="s"><v>1</v></c>', "", '<c t="e"><v>#N/A</v></c>', '<c t="str"><v> x </v></c>']]
    xml_workbook(tmp_path / "one.xlsx", rows, shared=["<t>é &amp; ü</t>", "<r><t>in </t></r><r><t>pieces</t></r><rPh><t>no</t></rPh>"])
    got = [tuple(r) for r in read_workbooks(spark, str(tmp_path / "one.xlsx")).collect()]
    assert got == [("é & ü", None, "0.1", "2024-01-01"), (None, "2024-02-29", "12", "true"), ("in pieces", None, None, " x ")]


def test_folder_of_workbooks_matches_columns_by_name(spark, tmp_path):
    xml_workbook(tmp_path / "1.xlsx", [["a", "b"], ["1", "2"]])
    xml_workbook(tmp_path / "2.xlsx", [["b", "other", "a"], ["4", "x", "3"]])
    xml_workbook(tmp_path / "3.xlsx", [["b"], ["5"], ['<c s="1"><v>0</v></c>']], date1904=1)
    got = {tuple(r) for r in read_workbooks(spark, str(tmp_path)).collect()}
    assert got == {("1", "2"), ("3", "4"), (None, "5"), (None, "1904-01-01")}


def test_site_exports_of_each_file_type_give_the_same_deliveries(spark, tmp_path):
    values = {"registro": "7", "id_fatura": "F1", "dt_doc_faturamento": "05/03/2024", "rota_muni_origem_muni_destino": "A - B",
              "vl_volume_ton": "10,5", "vl_distancia_km": "100", "vl_frete_geral_brl": "2100"}
    rows = [tuple(values.get(c) for c in REQUIRED), tuple(values.get(c) if c != "id_fatura" else "F2" for c in REQUIRED)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REQUIRED))
    table.write.csv(str(tmp_path / "a.csv"), header=True)
    table.write.parquet(str(tmp_path / "b.parquet"))
    xml_workbook(tmp_path / "c.xlsx", [list(REQUIRED), *[[v or "" for v in row] for row in rows]])
    exports = {kind: str(tmp_path / kind) for kind in ("a.csv", "b.parquet", "c.xlsx")}
    got = merge_site_exports(read_site_exports(spark, exports)).collect()
    assert sorted(r.fatura for r in got) == ["F1", "F2"] and all(r.bases == list(exports) and r.tku == 2 for r in got)


def test_other_files_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot read .ods"):
        read_table(spark, str(tmp_path / "a.ods"))
    xml_workbook(tmp_path / "empty.xlsx", [])
    with pytest.raises(ValueError, match="no workbook with a header"):
        read_table(spark, str(tmp_path / "empty.xlsx"))


# texts that are hard to keep: spaces, line breaks, control characters, escapes and their look-alikes
ODD_TEXTS = ["007", " x ", "a\r\nb\rc\n", "\t", "\x00\x07\x1f", "_x0041_", "_x005F_x0041_", "\ufffe é e\u0301 \U0001f69a", "<&>\"'", '"', "1,5",
             "\x00\"", ",", "\\", "\\\"", "_x", "\x85\u2028", None]


def test_written_cells_come_back_from_all_sheets():
    rows = [[text, 0.1 + 0.2, date(1900, 1, 1)] for text in ODD_TEXTS] + [["x", 1e300, date(1900, 3, 1)], ["x", 12.0, date(9999, 12, 31)]]
    file = io.BytesIO()
    write_workbook(file, ["a", "b", "c"], iter(rows), sheet_lines=4)
    assert len([n for n in zipfile.ZipFile(file).namelist() if "worksheets" in n]) == 7
    got = list(sheet_rows(file.getvalue()))
    assert got[0] == ["a", "b", "c"] and [r[0] for r in got[1:]] == [r[0] for r in rows]
    assert [float(r[1]) for r in got[1:]] == [r[1] for r in rows] and got[-1][1] == "12"
    assert [r[2] for r in got[1:]] == [str(r[2]) for r in rows]
    empty = io.BytesIO()
    write_workbook(empty, ["a"], [])
    assert list(sheet_rows(empty.getvalue())) == [["a"]]


def test_a_site_gives_the_same_rows_as_workbook_and_as_csv(spark, tmp_path):
    values = {"dt_doc_faturamento": "05/03/2024", "rota_muni_origem_muni_destino": "A - B", "vl_volume_ton": " 10,5",
              "vl_distancia_km": "100", "vl_frete_geral_brl": "2100.10"}
    rows = [tuple({**values, "registro": str(k), "id_fatura": text, "nm_veiculo": text}.get(c) for c in REQUIRED)
            for k, text in enumerate(ODD_TEXTS + ["same", "same"])]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REQUIRED)).withColumn("site", F.lit("s"))
    write_workbooks(table, "site", str(tmp_path), {"vl_volume_ton": F.lit(10.5), "dt_doc_faturamento": F.lit("2024-03-05").cast("date")})
    table.drop("site").write.options(**CSV_OPTIONS, quoteAll=True).csv(str(tmp_path / "s.csv"))
    found = [sorted(map(tuple, load_site_exports(read_site_exports(spark, {"s": str(tmp_path / name)})).collect()))
             for name in ("s.xlsx", "s.csv")]
    assert found[0] == found[1] and len(found[0]) == len(rows)
    want = [(text or "").strip(" ").upper() or None for text in ODD_TEXTS]
    assert [r[2] for r in found[0][:-2]] == want
