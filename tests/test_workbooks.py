"""Workbook scan over small workbooks written by the test."""

import datetime
import tempfile
import zipfile

import pytest

from genosurv.operators.registry import RegistryScheme, harmonize
from genosurv.sources.workbooks import scan_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
P = "http://schemas.openxmlformats.org/package/2006/relationships"


def _book(path, rows, strings):
    """A minimal workbook: a title row, a header row, then ``rows`` of raw cell XML."""
    sheet = "".join(f'<row r="{r}">{cells}</row>' for r, cells in rows)
    sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in strings)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{R}"><sheets>'
                   '<sheet name="Cover" sheetId="1" r:id="rId2"/><sheet name="Data" sheetId="2" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{P}">'
                   '<Relationship Id="rId1" Type="x" Target="worksheets/data.xml"/>'
                   '<Relationship Id="rId2" Type="x" Target="worksheets/cover.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>'
                   '<numFmt numFmtId="165" formatCode="0.0&quot;d&quot;"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="22"/><xf numFmtId="165"/></cellXfs>'
                   '</styleSheet>')
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        z.writestr("xl/worksheets/cover.xml", f"<worksheet {NS}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/data.xml", f"<worksheet {NS}><sheetData>{sheet}</sheetData></worksheet>")


def test_scan_decodes_cells(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    # invented registry rows: name, age, sample date, flag
    strings = ["title", "Last", "Age", "Sampled", " Alpha ", "Flag", "unused"]
    rows = [
        (1, '<c r="A1" t="s"><v>0</v></c>'),
        (2, '<c r="A2" t="s"><v>1</v></c><c r="B2" t="s"><v>2</v></c><c r="C2" t="s"><v>3</v></c>'
            '<c r="D2" t="s"><v>5</v></c><c r="E2" t="s"><v>6</v></c>'),
        (3, '<c r="A3" t="s"><v>4</v></c><c r="B3" s="1"><v>46</v></c><c r="C3"><v>44562</v></c>'
            '<c r="D3" t="b"><v>1</v></c>'),
        (5, '<c r="A5" t="inlineStr"><is><t>Beta</t></is></c><c r="B5" s="3"><v>45.5</v></c>'
            '<c r="C5" s="2"><v>44595.4166666667</v></c>'),
        (6, '<c r="E6"><v>1</v></c>'),
    ]
    _book(f"{folder}/a.xlsx", rows, strings)
    _book(f"{folder}/b.xlsx", rows[:3], strings)
    df = scan_workbooks(spark, [f"file://{folder}/a.xlsx", f"file://{folder}/b.xlsx"],
                        ["Last", "Age", "Sampled", "Flag"], sheet="Data", header_row=2)
    got = sorted((r.workbook, r.sheet_row, r.Last, r.Age, r.Sampled, r.Flag) for r in df.collect())
    alpha = (("text", " Alpha "), ("stamp", datetime.datetime(1900, 2, 14)), ("number", 44562.0), ("text", "TRUE"))

    def cell(kind_value):
        kind, value = kind_value
        return tuple(value if k == kind else None for k in ("text", "number", "stamp"))

    assert [g[:2] for g in got] == [("a.xlsx", 3), ("a.xlsx", 5), ("a.xlsx", 6), ("b.xlsx", 3)]
    blank = got.pop(2)
    assert not any(v for c in blank[2:] for v in c or ())  # a row with no configured cell stays
    assert tuple(tuple(c) for c in got[0][2:]) == tuple(cell(kv) for kv in alpha)
    beta = got[1]
    assert tuple(beta[2]) == ("Beta", None, None) and tuple(beta[3]) == (None, 45.5, None)
    assert beta[4]["stamp"] == datetime.datetime(2022, 2, 3, 10, 0) and beta[5] is None

    scheme = RegistryScheme("gz", read=("Last", "Age", "Sampled"), rename={"Last": "name", "Age": "age",
                                                                          "Sampled": "sample_date"})
    cleaned = sorted(tuple(r) for r in harmonize(df, scheme).collect())
    assert ("gz", None, "Alpha", None, "46", "2022-01-01", None, None) in cleaned


def test_missing_column_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    _book(f"{folder}/a.xlsx", [(1, '<c r="A1" t="s"><v>0</v></c>')], ["Last"])
    with pytest.raises(Exception):
        scan_workbooks(spark, [f"file://{folder}/a.xlsx"], ["Age"], sheet="Data").collect()
