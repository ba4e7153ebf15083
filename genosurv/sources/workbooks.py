"""Scan the configured columns of the sheet of many registry workbooks.

Registries arrive as folders of ``.xlsx`` workbooks. The scan is a Spark
job over a DataFrame of workbook paths, one task per workbook: the task
opens the file through PyArrow's filesystem layer, reads the sheet XML as a
stream and yields Arrow batches of rows. Each configured column becomes a
decoded cell ``struct<text string, number double, stamp timestamp_ntz>``
(the form the registry cleaner takes), next to ``workbook`` (file name) and
``sheet_row`` (the sheet's row number).

Cells are decoded as a spreadsheet stores them: shared and inline strings
are text, numbers are numbers, numbers in a date or time style are stamps
counted in days from 1899-12-30 (to the millisecond), booleans are text, errors and blanks are
blank cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType,
)

from genosurv.sources.files import file_opener

CELL_TYPE = StructType([
    StructField("text", StringType()),
    StructField("number", DoubleType()),
    StructField("stamp", TimestampNTZType()),
])

# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = frozenset(list(range(14, 23)) + list(range(27, 37)) + [45, 46, 47] + list(range(50, 59)))


def _sheet_reader(columns: Sequence[str], sheet: str | int, header_row: int, batch_rows: int,
                  date_ids: frozenset[int]):
    """The per-task reader; it imports only the standard library, pandas and
    PyArrow, so executors need nothing else."""
    wanted = list(columns)

    open_file = file_opener()

    def read(batches):
        import datetime
        import posixpath
        import re
        import zipfile
        from xml.etree import ElementTree as ET

        import pandas as pd

        main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        rel = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
        pkg = "{http://schemas.openxmlformats.org/package/2006/relationships}"
        base = datetime.datetime(1899, 12, 30)

        def col_index(ref):
            letters = re.match(r"[A-Z]+", ref).group(0)
            n = 0
            for ch in letters:
                n = n * 26 + ord(ch) - 64
            return n

        def is_date_format(code):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
            return bool(re.search(r"[dmyhs]", code, re.I))

        def si_text(si):
            parts = []
            for child in si:
                if child.tag == main + "t":
                    parts.append(child.text or "")
                elif child.tag == main + "r":
                    for t in child.iter(main + "t"):
                        parts.append(t.text or "")
            return "".join(parts)

        def open_book(path):
            return zipfile.ZipFile(open_file(path))

        def sheet_path(book):
            wb = ET.fromstring(book.read("xl/workbook.xml"))
            sheets = wb.find(main + "sheets").findall(main + "sheet")
            if isinstance(sheet, int):
                chosen = sheets[sheet]
            else:
                matches = [s for s in sheets if s.get("name") == sheet]
                if not matches:
                    raise ValueError(f"no sheet named {sheet!r}")
                chosen = matches[0]
            rid = chosen.get(rel + "id")
            rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
            target = next(r.get("Target") for r in rels.iter(pkg + "Relationship") if r.get("Id") == rid)
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath("xl/" + target)

        def date_styles(book):
            if "xl/styles.xml" not in book.namelist():
                return set()
            st = ET.fromstring(book.read("xl/styles.xml"))
            custom = {}
            fmts = st.find(main + "numFmts")
            if fmts is not None:
                for f in fmts.findall(main + "numFmt"):
                    custom[int(f.get("numFmtId"))] = f.get("formatCode") or ""
            xfs = st.find(main + "cellXfs")
            out = set()
            if xfs is not None:
                for i, xf in enumerate(xfs.findall(main + "xf")):
                    fid = int(xf.get("numFmtId") or 0)
                    if fid in date_ids or (fid in custom and is_date_format(custom[fid])):
                        out.add(i)
            return out

        def shared_strings(book):
            if "xl/sharedStrings.xml" not in book.namelist():
                return []
            out = []
            with book.open("xl/sharedStrings.xml") as f:
                for _, el in ET.iterparse(f):
                    if el.tag == main + "si":
                        out.append(si_text(el))
                        el.clear()
            return out

        def decode(c, strings, dates):
            t = c.get("t", "n")
            v = c.find(main + "v")
            value = v.text if v is not None else None
            if t == "s" and value is not None:
                return {"text": strings[int(value)], "number": None, "stamp": None}
            if t == "inlineStr":
                node = c.find(main + "is")
                return {"text": si_text(node) if node is not None else "", "number": None, "stamp": None}
            if t in ("str", "d") and value is not None:
                return {"text": value, "number": None, "stamp": None}
            if t == "b" and value is not None:
                return {"text": "TRUE" if value == "1" else "FALSE", "number": None, "stamp": None}
            if t == "n" and value is not None:
                number = float(value)
                if int(c.get("s", "0")) in dates:
                    # serials carry about 15 significant digits: round to milliseconds
                    millis = round(number * 86400 * 1000)
                    return {"text": None, "number": None, "stamp": base + datetime.timedelta(milliseconds=millis)}
                return {"text": None, "number": number, "stamp": None}
            return None

        for batch in batches:
            for path in batch["path"]:
                book = open_book(path)
                strings, dates = shared_strings(book), date_styles(book)
                name = path.rsplit("/", 1)[-1]
                positions = None
                rows = []
                with book.open(sheet_path(book)) as f:
                    for _, el in ET.iterparse(f):
                        if el.tag != main + "row":
                            continue
                        r = int(el.get("r"))
                        cells = {col_index(c.get("r")): c for c in el.findall(main + "c")}
                        if r == header_row:
                            names = {}
                            for i, c in cells.items():
                                cell = decode(c, strings, dates)
                                if cell and cell["text"] is not None:
                                    names[cell["text"]] = i
                            missing = [w for w in wanted if w not in names]
                            if missing:
                                raise ValueError(f"{path}: no column {missing[0]!r} in the header")
                            positions = [names[w] for w in wanted]
                        elif r > header_row and positions is not None:
                            values = [decode(cells[i], strings, dates) if i in cells else None for i in positions]
                            rows.append([name, r] + values)
                        el.clear()
                        if len(rows) >= batch_rows:
                            yield pd.DataFrame(rows, columns=["workbook", "sheet_row"] + wanted)
                            rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["workbook", "sheet_row"] + wanted)

    return read


def scan_workbooks(spark: SparkSession, paths: DataFrame | Sequence[str], columns: Sequence[str],
                   sheet: str | int = 0, header_row: int = 1, batch_rows: int = 50_000,
                   partitions: int | None = None) -> DataFrame:
    """Decoded cells of the named ``columns`` of one sheet of every workbook.

    ``paths`` is a DataFrame with a ``path`` column or a list of paths.
    ``sheet`` is a sheet name or index, ``header_row`` the row holding the
    column names (rows above it are skipped). Every row that the sheet holds
    below it is returned, blank ones too.
    """
    if not isinstance(paths, DataFrame):
        paths = spark.createDataFrame([(p,) for p in paths], "path string")
    paths = paths.select("path").distinct()
    n = paths.count()
    schema = StructType(
        [StructField("workbook", StringType()), StructField("sheet_row", IntegerType())]
        + [StructField(c, CELL_TYPE) for c in columns])
    reader = _sheet_reader(columns, sheet, header_row, batch_rows, DATE_FORMAT_IDS)
    rows = paths.repartitionByRange(max(n, 1), "path").mapInPandas(reader, schema)
    return rows.repartition(partitions) if partitions else rows
