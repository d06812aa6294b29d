"""Test exported files by reading them back independently of the library."""

import re
import zipfile
import zlib
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platewise import analyze_dishes, schema
from platewise.jobs import dashboards
from platewise.operators.charts import CHARTS
from platewise.scaling.checkpoints import checkpoint
from platewise.sinks import pdf
from tests.support.awkward import frame
from tests.support.compare import running
from tests.support.plain import group_records
from tests.support.workbooks import read_cells

LONG_NAME = " ".join(f"word{number}" for number in range(900))


@pytest.fixture(scope="module")
def analysis(spark):
    names = ["Soup (small) \\ cup", "Crème 味噌", LONG_NAME, None, "Tea"]
    dishes = [
        (1, 10 * row, name, 10.0, "Beef Mince", 200.0, 0.03)
        for row, name in enumerate(names, 1)
    ]
    return checkpoint(analyze_dishes(frame(spark, schema.DISHES_SCHEMA, dishes)))


def read_sheet_rows(path):
    cells = read_cells(Path(path).read_bytes())
    values = {
        position: float(text) if is_number else text
        for position, (text, is_number) in cells.items()
    }
    return [
        tuple(values.get((row, column)) for column in range(21))
        for row in range(max(cells)[0] + 1)
    ]


def read_pdf_pages(path):
    """Validate the PDF's cross-reference (xref) table and return the text lines of each page."""
    content = Path(path).read_bytes()
    xref = content[int(re.search(rb"startxref\n(\d+)\n%%EOF\n\Z", content)[1]) :]
    assert (
        content.startswith(b"%PDF-")
        and xref.startswith(b"xref")
        and b"/MediaBox [0 0 612 792]" in content
    )
    for object_number, offset in enumerate(
        re.findall(rb"(\d{10}) 00000 n \n", xref), 1
    ):
        assert content[int(offset) :].startswith(b"%d 0 obj" % object_number)
    streams = re.finditer(rb"/Length (\d+) /Filter /FlateDecode >>\nstream\n", content)
    pages = [
        zlib.decompress(content[match.end() :][: int(match[1])]).decode("cp1252")
        for match in streams
    ]
    return [
        [
            re.sub(r"\\(.)", r"\1", text)
            for text in re.findall(r"\(((?:\\.|[^\\()])*)\) Tj", page)
        ]
        for page in pages
    ]


@pytest.mark.parametrize(
    ("name", "printed"),
    [
        ("½ Roast Chicken™ – “Žito”", "½ Roast Chicken™ – “Žito”"),
        ("Şiş Köfte, Pırasa, Gołąbki, Phở", "Sis Köfte, Pirasa, Golabki, Pho"),
        ("Cafe\N{COMBINING ACUTE ACCENT} ⅓ CO₂", "Café 1/3 CO2"),
        ("Hot 🌶\N{VARIATION SELECTOR-16}\N{ZERO WIDTH SPACE}", "Hot [hot pepper]"),
    ],
)
def test_pdf_text_transliterates_only_unsupported_characters(name, printed):
    assert pdf.paragraph(name).text == printed


def test_exported_reports_are_sorted_by_line_number(analysis, tmp_path):
    dashboards.export_reports(analysis, tmp_path)
    assert pq.read_table(tmp_path)["line_no"].to_pylist() == list(range(1, 13))


def test_exported_chart_tables_are_partitioned_by_chart(analysis, tmp_path):
    dashboards.export_chart_tables(analysis, tmp_path)
    assert {path.name for path in tmp_path.glob("chart=*")} == {
        f"chart={chart}" for chart in CHARTS
    }
