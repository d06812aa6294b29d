"""Hand-built XLSX test workbooks and a minimal reader, both independent of the library's implementation."""

import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class RawCell(str):
    """Raw cell XML, from just after the cell reference attribute up to the closing tag."""


def build_workbook(
    rows: list[list], shared: bool = True, tail: str = "</sheetData></worksheet>"
) -> bytes:
    """Build an XLSX workbook with ``rows`` in its first tab, which is stored as ``sheet2.xml``."""
    strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
        return (
            f' t="s"><v>{len(strings) - 1}</v>'
            if shared
            else f' t="inlineStr"><is>{strings[-1]}</is>'
        )

    def to_column_letters(index: int) -> str:
        return (to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
            65 + index % 26
        )

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_NS}">{"".join(items)}</Relationships>'

    body = ""
    for row_no, row in enumerate(rows, 1):
        cells = (
            f'<c r="{to_column_letters(index)}{row_no}"{render_cell(value)}</c>'
            for index, value in enumerate(row)
            if value is not None
        )
        body += f'<row r="{row_no}">{"".join(cells)}</row>' if row else ""
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="New" sheetId="2" r:id="r1"/><sheet name="Old" sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{body}{tail}',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{"".join(f"<si>{text}</si>" for text in strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def read_cells(content: bytes) -> dict[tuple[int, int], tuple[str, bool]]:
    """Return ``(text, is_number)`` for each non-empty cell in the first tab, keyed by zero-based ``(row, column)``."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def extract_text(node, tag):
        elements = (
            child
            for child in node.getElementsByTagName(tag)
            if child.parentNode.tagName != "rPh"
        )
        text = "".join(part.data for child in elements for part in child.childNodes)
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    targets = {
        e.getAttribute("Id"): e.getAttribute("Target")
        for e in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    strings = (
        [
            extract_text(item, "t")
            for item in find_elements("xl/sharedStrings.xml", "si")
        ]
        if has_shared_strings
        else []
    )

    cells = {}
    for cell in find_elements("xl/" + targets[sheet_rel_id].removeprefix("/xl/"), "c"):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        column = sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        cell_type, text = cell.getAttribute("t") or "n", extract_text(
            cell, "v"
        ) + extract_text(cell, "t")
        text = (
            strings[int(text)]
            if cell_type == "s"
            else "#N/A" if cell_type == "e" else text
        )
        if text:
            cells[int(row) - 1, column - 1] = text, cell_type == "n"
    return cells


HEADERS = [
    "Dish Name",
    "Selling Price (€)",
    "Ingredient 1",
    "Qty 1 (g)",
    "Cost per g 1 (€)",
]
PRICE_HEADERS = ["Ingredient", "Price per g (€)"]
PLAIN = build_workbook(
    [HEADERS, ["Ragu", 10, "Beef Mince", 150], ["Penne", 8, " Pasta ", 100, 0.004]]
)
RICH_TEXT_CELL = RawCell(
    ' t="inlineStr"><is><r><t>Sou</t></r><r><rPr><b/></rPr><t>p</t></r><rPh><t>guide</t></rPh></is>'
)
FORMULA_CELL = RawCell("><f>2*5</f><v>10</v>")
ERROR = RawCell(' t="e"><v>#DIV/0!</v>')

# The corrupt files below are synthetic test data.
DISH_FILES = {
    1: ("plain.xlsx", PLAIN),
    2: ("PLAIN.XLSX", PLAIN),
    3: (
        "untidy.xlsx",
        build_workbook(
            [
                [
                    "Qty 1 (g)",
                    "Notes",
                    None,
                    "Selling Price (€)",
                    "Ingredient 1",
                    "Dish Name",
                    "Qty 1 (g)",
                    "Qty 1 (g)",
                ],
                [
                    "120",
                    "a < b & c",
                    "stray",
                    FORMULA_CELL,
                    "Pasta",
                    RICH_TEXT_CELL,
                    "lots",
                    7,
                ],
                [],
                [
                    RawCell("><v>1.5E2</v>"),
                    "007",
                    None,
                    "-0.5",
                    "Beef Mince",
                    1984,
                    None,
                    None,
                    None,
                    "beyond",
                ],
                [
                    ERROR,
                    "N/A",
                    "",
                    "nan",
                    " ",
                    "line_x000D_\nbreak _x005F_x0041_",
                    *[None] * 22,
                    "n/a",
                ],
                [None, "NULL"],
                [RawCell(">"), ""],
            ],
            shared=False,
        ),
    ),
    4: ("header only.xlsx", build_workbook([HEADERS])),
    5: ("~$plain.xlsx", PLAIN),
    6: ("plain.csv", PLAIN),
    7: ("cut short.xlsx", PLAIN[: len(PLAIN) // 2]),
    8: ("nothing.xlsx", b""),
    9: ("text.xlsx", b"Dish Name,Selling Price"),
    10: (
        "open markup.xlsx",
        build_workbook([HEADERS, *[["Soup", 4]] * 600], tail="<row"),
    ),
    11: (
        "padded header.xlsx",
        build_workbook([["Dish Name ", "Selling Price (€)"], ["Soup", "four"]]),
    ),
    12: ("header too low.xlsx", build_workbook([[], HEADERS, ["Soup", 4]])),
    13: (
        "units.xlsx",
        build_workbook(
            [HEADERS[::-1], [], [None, "80 g", "Egg", "12,50", "Flan"], ["free"]]
        ),
    ),
    14: ("blank.xlsx", build_workbook([])),
    15: ("flipped byte.xlsx", PLAIN.replace(b"Penne", b"Pinne")),
    16: ("again.xlsx", PLAIN),
    17: ("once more.xlsx", PLAIN),
}
PRICE_FILES = {
    1: (
        "prices.xlsx",
        build_workbook(
            [
                PRICE_HEADERS,
                ["Beef Mince", 0.01],
                [],
                ["Beef Mince", "0.03"],
                ["Pasta", 1],
            ]
        ),
    ),
    2: (
        "prices.xlsx",
        build_workbook([PRICE_HEADERS, ["Beef Mince", 0.01], ["Pasta", "0,02"]]),
    ),
    3: (
        "prices.xlsx",
        build_workbook(
            [
                ["Pack", *PRICE_HEADERS],
                ["big", "Pasta", 0.1],
                [1, "Pasta", ERROR],
                [1, "Beef Mince ", 1],
            ]
        ),
    ),
    4: ("prices.xlsx", build_workbook([PRICE_HEADERS])),
    7: ("prices.xlsx", build_workbook([["Ingredient", "Price"], ["Pasta", 1]])),
    16: ("prices.xls", b"old format"),
    30: ("prices.xlsx", b"PK"),
}
