"""Workbooks (``.xlsx``) as tables of text: the first sheet of each file, its columns named by its first row.

A sheet holds a limited number of lines, so a long table goes on in further sheets, each with the same first row.
Spark hands each file to one task, which reads or writes the sheets row by row.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import date, datetime, timedelta
from itertools import groupby, islice
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: Numbers of the built-in formats that show a date.
DATE_FORMATS = {14, 15, 16, 17, 22}
BATCH_ROWS = 10_000


def _sheets(book: zipfile.ZipFile, workbook: ElementTree.Element) -> list[str]:
    """Names of the sheets' parts in the archive, in the order of the workbook."""
    links = {x.get("Id"): x.get("Target") for x in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    targets = [links[sheet.get(LINK)] for sheet in workbook.iterfind(f"{MAIN}sheets/{MAIN}sheet")]
    names = [t.lstrip("/") if t.startswith("/") else f"xl/{t}" for t in targets]
    return [n for n in names if n in book.namelist()]


def _unescaped(text: str) -> str:
    """Text with characters that XML cannot hold, which workbooks write as ``_x0007_``."""
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _number(text: str) -> str:
    """A number as shortest text that gives the same number again; whole ones without a decimal point."""
    value = float(text)
    return str(int(value)) if value.is_integer() and abs(value) < 1e15 else repr(value)


def _date(text: str, from_1904: bool) -> str:
    """Day of a date cell; workbooks that count from 1900 hold a 29 February 1900, so earlier days are off by one."""
    days = float(text)
    day_0 = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 31 if days < 60 else 30)
    return f"{day_0 + timedelta(days=days):%Y-%m-%d}"


def _shared_texts(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    texts = []
    with book.open("xl/sharedStrings.xml") as part:
        for _, item in ElementTree.iterparse(part):
            if item.tag == f"{MAIN}si":
                # a text is plain, or in pieces with formats of their own
                pieces = [t.text or "" for path in (f"{MAIN}t", f"{MAIN}r/{MAIN}t") for t in item.iterfind(path)]
                texts.append(_unescaped("".join(pieces)))
                item.clear()
    return texts


def _date_styles(book: zipfile.ZipFile) -> set[str]:
    """Styles whose cells hold dates, which are stored as numbers of days."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ElementTree.fromstring(book.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")) for f in styles.iter(f"{MAIN}numFmt")
           if re.search("[dy]", re.sub(r'"[^"]*"|\[[^]]*\]|\\.', "", f.get("formatCode").lower()))}
    formats = styles.iterfind(f"{MAIN}cellXfs/{MAIN}xf")
    return {str(k) for k, f in enumerate(formats) if int(f.get("numFmtId", 0)) in DATE_FORMATS | own}


def _column(reference: str) -> int:
    """Position of a cell's column from 0: A1 is in 0, AA1 in 26."""
    place = 0
    for letter in reference.rstrip("0123456789"):
        place = 26 * place + ord(letter) - 64
    return place - 1


def sheet_rows(data: bytes) -> Iterator[list[str | None]]:
    """Rows of the first sheet as texts, then those of every sheet that begins with the same row, which comes once.

    Rows without any value are left out.  Dates come as ``yyyy-MM-dd``, other numbers with a decimal dot.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        settings = workbook.find(f"{MAIN}workbookPr")
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        texts, dates = _shared_texts(book), _date_styles(book)

        def value(cell: ElementTree.Element) -> str | None:
            kind, text = cell.get("t", "n"), cell.findtext(f"{MAIN}v")
            if kind == "inlineStr":
                return _unescaped("".join(t.text or "" for t in cell.iter(f"{MAIN}t"))) or None
            if not text or kind == "e":
                return None
            if kind == "s":
                return texts[int(text)] or None
            if kind == "b":
                return "true" if text == "1" else "false"
            if kind == "n":
                return _date(text, from_1904) if cell.get("s") in dates else _number(text)
            return _unescaped(text)

        def rows(sheet: str) -> Iterator[list[str | None]]:
            with book.open(sheet) as part:
                for _, row in ElementTree.iterparse(part):
                    if row.tag != f"{MAIN}row":
                        continue
                    cells: list[str | None] = []
                    for cell in row.iterfind(f"{MAIN}c"):
                        place = _column(cell.get("r")) if cell.get("r") else len(cells)
                        cells += [None] * (place - len(cells)) + [value(cell)]
                    row.clear()
                    if any(c is not None for c in cells):
                        yield cells

        header = None
        for sheet in _sheets(book, workbook):
            found = rows(sheet)
            first = next(found, None)
            if header is None:
                if first is None:
                    return
                header = first
                yield header
            elif first != header:
                continue
            yield from found


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the workbook at ``path``, or of all workbooks in that folder, as text.

    The first file names the columns.  Columns of the others are matched by name; those they lack are null.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [next(sheet_rows(data.as_py()), []) for data in batch.column("content")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["header"])

    first = files.select("path").agg(F.min("path")).first()[0]
    header = files.where(F.col("path") == first).mapInArrow(headers, "header array<string>").first().header if first else []
    names = [name for name in header if name]
    if not names:
        raise ValueError(f"no workbook with a header at {path}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                rows = sheet_rows(data.as_py())
                place = {name: k for k, name in enumerate(next(rows, []))}
                while part := list(islice(rows, BATCH_ROWS)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row[place[n]] if place.get(n, len(row)) < len(row) else None for row in part], pa.string())
                         for n in names], names)

    return files.mapInArrow(run, ", ".join(f"`{name.replace('`', '``')}` string" for name in names))


HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
SHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
LINK_TYPE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
#: Lines that a sheet can hold, its header included.
SHEET_LINES = 1_048_576


def _escaped(text: str) -> str:
    """Text for XML; control characters, and texts that look like their escapes, are written as ``_x0007_``."""
    text = re.sub(r"_(?=x[0-9A-Fa-f]{4}_)|[\x00-\x08\x0b-\x1f\ufffe\uffff]", lambda m: f"_x{ord(m[0]):04X}_", text)
    return escape(text)


def _cell(value: str | float | date | None) -> str:
    if value is None or value == "":
        return "<c/>"
    if isinstance(value, str):
        return f'<c t="inlineStr"><is><t xml:space="preserve">{_escaped(value)}</t></is></c>'
    if isinstance(value, date):
        days = (value - date(1899, 12, 30)).days
        return f'<c s="1"><v>{days if days > 60 else days - 1}</v></c>'
    return f"<c><v>{value!r}</v></c>"


def write_workbook(file: BinaryIO, header: list[str], rows: Iterable[Iterable], sheet_lines: int = SHEET_LINES) -> None:
    """Write rows of texts, numbers and dates (from 1900 on) to a workbook, on as many sheets as they need.

    Missing and empty values are empty cells.  Rows are written as they come, so memory does not grow with them.
    """
    def sheet(number: int) -> str:
        return f"xl/worksheets/sheet{number}.xml"

    def line(values: Iterable) -> bytes:
        return f"<row>{''.join(map(_cell, values))}</row>".encode()

    rows, count = iter(rows), 0
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as book:
        following = next(rows, None)
        while following is not None or not count:
            count += 1
            with book.open(sheet(count), "w", force_zip64=True) as part:
                part.write(f'{HEAD}<worksheet xmlns="{MAIN[1:-1]}"><sheetData>'.encode() + line(header))
                for _ in range(sheet_lines - 1):
                    if following is None:
                        break
                    part.write(line(following))
                    following = next(rows, None)
                part.write(b"</sheetData></worksheet>")
        numbers = range(1, count + 1)
        book.writestr("xl/workbook.xml", f'{HEAD}<workbook xmlns="{MAIN[1:-1]}" xmlns:r="{LINK_TYPE}"><sheets>' + "".join(
            f'<sheet name="{k}" sheetId="{k}" r:id="r{k}"/>' for k in numbers) + "</sheets></workbook>")
        book.writestr("xl/_rels/workbook.xml.rels", f'{HEAD}<Relationships xmlns="{PACKAGE}/relationships">' + "".join(
            f'<Relationship Id="r{k}" Type="{LINK_TYPE}/worksheet" Target="worksheets/sheet{k}.xml"/>' for k in numbers)
            + f'<Relationship Id="s" Type="{LINK_TYPE}/styles" Target="styles.xml"/></Relationships>')
        book.writestr("xl/styles.xml", f'{HEAD}<styleSheet xmlns="{MAIN[1:-1]}"><fonts count="1"><font/></fonts><fills count="1"><fill/></fills>'
                      '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
                      '<cellXfs count="2"><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>')
        book.writestr("_rels/.rels", f'{HEAD}<Relationships xmlns="{PACKAGE}/relationships"><Relationship Id="r1" '
                                     f'Type="{LINK_TYPE}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        parts = {"xl/workbook.xml": "sheet.main", "xl/styles.xml": "styles"} | {sheet(k): "worksheet" for k in numbers}
        book.writestr("[Content_Types].xml", f'{HEAD}<Types xmlns="{PACKAGE}/content-types"><Default Extension="rels" '
                      'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>' + "".join(
                          f'<Override PartName="/{name}" ContentType="{SHEET_TYPE}.{kind}+xml"/>' for name, kind in parts.items()) + "</Types>")


def write_workbooks(table: DataFrame, name_col: str, folder: str, typed: dict[str, Column]) -> None:
    """Write a workbook ``<folder>/<name>.xlsx`` for every value of ``name_col`` with the other columns of ``table`` as text.

    Where an expression in ``typed`` gives a number or a date for its column, the cell holds that instead of the text.
    Each workbook is written by one task into the folder, which all executors must reach, and named when it is complete.
    """
    columns, mixed = [c for c in table.columns if c != name_col], set(typed)
    wide = table.select(F.col(name_col).cast("string").alias("_arquivo"), *columns,
                        *[value.alias(f"_valor_{c}") for c, value in typed.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for part in (batch.slice(k, BATCH_ROWS) for k in range(0, batch.num_rows, BATCH_ROWS)):
                    lists = {c: part.column(c).to_pylist() for c in part.schema.names}
                    cells = [[t if v is None else v for v, t in zip(lists[f"_valor_{c}"], lists[c])] if c in mixed else lists[c]
                             for c in columns]
                    yield from zip(lists["_arquivo"], zip(*cells))

        files, target = FileSystem.from_uri(folder) if "://" in folder else (LocalFileSystem(), folder.removeprefix("file:"))
        files.create_dir(target, recursive=True)
        for name, group in groupby(rows(), lambda row: row[0]):
            draft = f"{target}/_{uuid.uuid4().hex}"
            with files.open_output_stream(draft) as out:
                write_workbook(out, columns, (row for _, row in group))
            files.move(draft, f"{target}/{name}.xlsx")
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["arquivo"])

    wide.repartition("_arquivo").sortWithinPartitions("_arquivo").mapInArrow(run, "arquivo string").count()
