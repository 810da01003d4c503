"""Read dictionary workbooks (.xlsx) at scale.

Workbooks are listed and loaded with the ``binaryFile`` source, one row per
file. A task unpacks a workbook and cuts its sheet into pieces of whole rows, which
takes little time; the pieces are shuffled and decoded with ``xml.etree`` by all
tasks, so neither memory nor time hangs on the largest workbook's rows, and no workbook
passes through the driver. A file that cannot be read to its end yields a row with
``error`` set instead of stopping the job; see :func:`whole_files`.
"""

from __future__ import annotations

import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dictforge.operators.layouts import NUMBER, WHOLE_NUMBER

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Positions (from 0) and names of the dictionary workbook's columns; positions
# 4 and 12-14 are not read.
DICTIONARY_COLUMNS = [(0, "file"), (1, "rectype"), (2, "field"), (3, "occflg"), (5, "table"),
                      (6, "column"), (7, "seq"), (8, "stype"), (9, "len"), (10, "dec"),
                      (11, "nullind"), (15, "kseq"), (16, "ix_name"), (17, "ix_type"),
                      (18, "rule"), (19, "issue"), (20, "isbase64"), (21, "legacyeasydatatype")]
# Header names (lower-cased) read by name from the dictionary sheet.
NAMED_COLUMNS = ["file", "rectype", "field", "occflg", "table", "column", "seq", "stype", "len",
                 "dec", "rule", "isbase64", "legacyeasydatatype"]
DICTIONARY_SHEET = "Data Dictionary Output"


_M = f"{{{_NS['m']}}}"
_ROW, _CELL, _VALUE, _INLINE, _TEXT = f"{_M}row", f"{_M}c", f"{_M}v", f"{_M}is", f"{_M}t"
_ITEM = f"{_M}si"
_SHEET_DATA = re.compile(rb"<((?:[\w.-]+:)?)sheetData(?:\s[^<>]*)?(?<!/)>")
_BLOCK = 1 << 16
PIECE_BYTES = 4 << 20  # of a sheet's XML, decoded together
_LETTERS = re.compile(r"[A-Z]+")
_COLUMN_CACHE: dict[str, int] = {}


def _col_index(ref: str) -> int:
    """Zero-based column of a cell reference such as 'AB12'."""
    index = _COLUMN_CACHE.get(ref.rstrip("0123456789"))
    if index is None:
        letters = _LETTERS.match(ref).group(0)
        n = 0
        for ch in letters:
            n = n * 26 + (ord(ch) - 64)
        index = _COLUMN_CACHE[letters] = n - 1
    return index


@lru_cache(maxsize=10_000)
def _number_text(raw: str) -> str:
    try:
        num = float(raw)
    except ValueError:
        return raw
    return str(int(num)) if num.is_integer() else raw


def _cell_text(cell: ET.Element, shared: dict[int, str]) -> str | None:
    t = cell.get("t")
    raw = None
    for child in cell:
        if child.tag == _INLINE:
            text = "".join(x.text or "" for x in child.iter(_TEXT))
            return text or None
        if child.tag == _VALUE:
            raw = child.text
    if raw is None:
        return None
    if t == "s":
        return shared[int(raw)] or None
    if t == "b":
        return "TRUE" if raw == "1" else "FALSE"
    return _number_text(raw) if t in (None, "n") else raw or None


def _sheet_path(zf: zipfile.ZipFile, sheet_name: str | None) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    if not sheets:
        raise ValueError("workbook has no sheets")
    chosen = sheets[0] if sheet_name is None else next(
        (s for s in sheets if s.get("name") == sheet_name), None)
    if chosen is None:
        raise ValueError(f"no sheet named {sheet_name!r}")
    rid = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
    target = target.lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def _shared_strings(zf: zipfile.ZipFile) -> pa.Array:
    """The string table of a workbook, held in little more than the size of its texts."""
    arrays, texts = [], []
    if "xl/sharedStrings.xml" in zf.namelist():
        with zf.open("xl/sharedStrings.xml") as fh:
            events = ET.iterparse(fh, ("start", "end"))
            _, root = next(events)
            for event, elem in events:
                if event == "end" and elem.tag == _ITEM:
                    texts.append("".join(x.text or "" for x in elem.iter(_TEXT)))
                    root.clear()
                    if len(texts) >= 10_000:
                        arrays.append(pa.array(texts, pa.large_string()))
                        texts = []
    return pa.concat_arrays([*arrays, pa.array(texts, pa.large_string())])


def _sheet_rows(top: bytes, body: bytes, strings: dict[int, str], last: bool) -> Iterator[dict[int, str | None]]:
    """Rows of a piece of a sheet as {column index: text}. ``top`` is what stands before the
    first row of the sheet; only the last piece is a document with an end."""
    parser = ET.XMLPullParser()
    parser.feed(top)
    for at in range(0, len(body) + 1, _BLOCK):
        parser.feed(body[at:at + _BLOCK])
        if at + _BLOCK > len(body):
            parser.close() if last else parser.flush()
        for _, elem in parser.read_events():
            if elem.tag == _ROW:
                cells = {}
                for i, c in enumerate(x for x in elem if x.tag == _CELL):
                    ref = c.get("r")
                    cells[_col_index(ref) if ref else i] = _cell_text(c, strings)
                yield cells
                elem.clear()


def sheet_pieces(workbook: BinaryIO, sheet_name: str | None = None, max_rows: int | None = None,
                 size: int = PIECE_BYTES) -> Iterator[dict]:
    """One sheet in pieces of about ``size`` bytes that can be decoded apart from each other.

    Pieces end where a row ends. Each has the number of its first row, the sheet's first
    row as ``header``, and those texts of the string table that its cells refer to. A sheet
    with comments or other markup that may hide the end of a row is not cut from there on,
    nor is one whose text isn't ASCII-compatible. Pieces after ``max_rows`` data rows are left out.
    """
    with zipfile.ZipFile(workbook) as zf:
        strings = _shared_strings(zf)
        with zf.open(_sheet_path(zf, sheet_name)) as fh:
            rest, first, header = bytearray(fh.read(size)), 0, None
            start = _SHEET_DATA.search(rest)
            top, prefix = (bytes(rest[:start.end()]), bytes(start[1])) if start else (b"", b"")
            del rest[:len(top)]
            tag = re.escape(prefix)
            row_end, row_start = b"</" + prefix + b"row>", re.compile(b"<" + tag + rb"row[\s/>]")
            value = re.compile(b"<" + tag + rb"v(?:\s[^<>]*)?>([^<]*)<")
            plain, last = start is not None, False
            while not last and (max_rows is None or first <= max_rows):
                more = fh.read(size)
                last, plain = not more, plain and b"<!" not in rest and b"<?" not in rest
                end = len(rest) if last else rest.rfind(row_end) + len(row_end) if plain and row_end in rest else 0
                if end or last:
                    body = bytes(rest[:end])
                    del rest[:end]
                    used = sorted({int(v) for v in set(value.findall(body)) if v.strip().isdigit() and int(v) < len(strings)}) \
                        if plain else range(len(strings))
                    texts = strings.take(pa.array(used, pa.int64())).to_pylist()
                    if header is None:
                        header = next(_sheet_rows(top, body, dict(zip(used, texts)), last), {})
                    yield {"first": first, "last": last, "header": list(header.items()), "top": top, "body": body,
                           "used": used, "texts": texts}
                    first += len(row_start.findall(body))
                rest += more


def _file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def list_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """One row per workbook: ``path`` and ``content`` (the file's bytes).

    The file source gives a large file a task of its own and packs small ones by size, so
    the contents, which are one value each, stay where they are read.
    """
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")


PIECES = pa.schema([
    ("path", pa.string()), ("error", pa.string()), ("first", pa.int32()), ("last", pa.bool_()),
    ("header", pa.map_(pa.int32(), pa.string())), ("top", pa.binary()), ("body", pa.binary()),
    ("used", pa.list_(pa.int32())), ("texts", pa.list_(pa.string()))])
PIECES_DDL = ("path string, error string, first int, last boolean, header map<int, string>, top binary, body binary, "
              "used array<int>, texts array<string>")
ARROW_TYPES = {"string": pa.string(), "map<string, string>": pa.map_(pa.string(), pa.string())}


def _scan(files: DataFrame, sheet: str | None, max_rows: int | None, columns: dict[str, str],
          reader: Callable[[dict], Callable[[int, dict], list | None]]) -> DataFrame:
    """Rows of one sheet of every workbook, with ``file_name``, ``sheet_row`` and ``error``.

    One task reads a workbook and cuts its sheet; the pieces are dealt out and decoded by
    all tasks. ``reader`` gets the sheet's first row and returns what makes the values of the
    ``columns`` of a row from its number and cells, or None for a row to leave out.
    """
    schema = pa.schema([("file_name", pa.string()), ("sheet_row", pa.int32()), ("error", pa.string()),
                        *((name, ARROW_TYPES[kind]) for name, kind in columns.items())])
    ddl = ", ".join(["file_name string, sheet_row int, error string", *(f"{name} {kind}" for name, kind in columns.items())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                try:
                    for piece in sheet_pieces(pa.BufferReader(content.as_buffer()), sheet, max_rows):
                        yield pa.RecordBatch.from_pylist([{"path": path, **piece}], PIECES)
                except Exception as exc:
                    yield pa.RecordBatch.from_pylist([{"path": path, "error": f"{type(exc).__name__}: {exc}"}], PIECES)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        values = zip(*rows) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(v, field.type) for v, field in zip(values, schema)], schema=schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (row.to_pylist()[0] for batch in batches for row in map(batch.slice, range(len(batch)), repeat(1))):
            out, name, error = [], _file_name(piece["path"]), piece["error"]
            try:
                if error is None:
                    strings, values = dict(zip(piece["used"], piece["texts"])), reader(dict(piece["header"]))
                    for i, cells in enumerate(_sheet_rows(piece["top"], piece["body"], strings, piece["last"]), piece["first"]):
                        if max_rows is not None and i > max_rows:
                            break
                        found = values(i, cells)
                        if found is not None:
                            out.append((name, i, None, *found))
                        if len(out) >= 10_000:
                            yield table(out)
                            out = []
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            if error is not None:
                out.append((name, None, error, *[None] * len(columns)))
            yield table(out)

    pieces = files.select("path", "content").mapInArrow(cut, PIECES_DDL)
    # A number of tasks of its own: small pieces take long to decode, so few tasks would be too few.
    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    return pieces.repartition(tasks, "path", "first").mapInArrow(decode, ddl)


def _by_position(positions: list[int | None]) -> Callable[[int, dict], list | None]:
    return lambda i, cells: [*map(cells.get, positions)] if i else None


def scan_named_sheet(files: DataFrame, sheet: str = DICTIONARY_SHEET) -> DataFrame:
    """Rows of the named sheet of every workbook, header names as column names."""
    def reader(header: dict) -> Callable[[int, dict], list | None]:
        index = {v.strip().lower(): k for k, v in header.items() if v is not None}
        return _by_position([index.get(n) for n in NAMED_COLUMNS])

    return _scan(files, sheet, None, dict.fromkeys(NAMED_COLUMNS, "string"), reader)


def scan_first_sheet(files: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Rows of the first sheet of every workbook, columns named by position."""
    columns = {n: "string" for _, n in DICTIONARY_COLUMNS}
    return _scan(files, None, max_rows, columns, lambda header: _by_position([p for p, _ in DICTIONARY_COLUMNS]))


def whole_files(rows: DataFrame) -> DataFrame:
    """Rows of a scan without those of files that break off somewhere. ``rows`` is read
    twice, so it should be stored."""
    broken = rows.where(F.col("error").isNotNull()).select("file_name").distinct()
    return rows.join(broken, "file_name", "left_anti").drop("error")


def scan_cells(files: DataFrame, sheet: str = DICTIONARY_SHEET) -> DataFrame:
    """Rows of the named sheet of every workbook as ``cells``, a map of the non-empty
    cells by lower-case header. Every header column is a key of the first row, which has
    sheet_row 0; of columns with the same header the first counts."""
    def reader(header: dict) -> Callable[[int, dict], list | None]:
        positions: dict[str, int] = {}
        for at, name in sorted(header.items()):
            if name is not None:
                positions.setdefault(name.strip().lower(), at)
        return lambda i, cells: [[(name, cells.get(at) if i else None) for name, at in positions.items()
                                  if i == 0 or cells.get(at) is not None]]

    return _scan(files, sheet, None, {"cells": "map<string, string>"}, reader)


def column_types(cells: DataFrame) -> DataFrame:
    """The narrowest type that holds all cells of each column of ``scan_cells``: bigint,
    decimal or string, with its non-empty cells and the most digits before and after the
    point. Each figure is a sum or a maximum, so neither order nor partitioning matter."""
    value = F.col("value")
    kind = F.when(value.rlike(WHOLE_NUMBER), 0).when(value.rlike(NUMBER), 1).otherwise(2)
    fraction = F.length(F.regexp_extract(value, r"\.([0-9]+)$", 1))
    whole = F.length(F.regexp_extract(value, r"^-?([0-9]+)", 1))
    return cells.where("sheet_row > 0").select(F.explode("cells").alias("column_name", "value")).groupBy("column_name").agg(
        F.element_at(F.array(*map(F.lit, ("bigint", "decimal", "string"))), F.max(kind) + 1).alias("data_type"),
        F.count("value").alias("filled"), F.max(whole).alias("whole"), F.max(fraction).alias("fraction"))


def workbook_source_entities(rows: DataFrame, env: str = "MAIN", keep: tuple[str, ...] = ()) -> DataFrame:
    """Workbook dictionary rows as source entities, without deduplication;
    ``keep`` names extra columns to carry along."""
    return rows.select(F.lit(env).alias("partition_key"), F.col("file").alias("row_key"), "rectype",
                       F.lit("1").alias("is_active"), *keep)
