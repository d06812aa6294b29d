"""Render a report as a letter-size PDF, one page at a time.

Only the standard PDF fonts are used. They cover Western European text, which is rendered unchanged.
Other Latin letters are stripped of accents and symbols are replaced by their Unicode names. Remaining
characters, such as Chinese, are rendered as escapes like ``\\u5473``. Long names are wrapped, never truncated.
"""

import operator
import re
import textwrap
import unicodedata
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import zip_longest
from typing import BinaryIO, NamedTuple

_PAGE_WIDTH, _PAGE_HEIGHT, _MARGIN = 612, 792, 48
_FONTS = ["Helvetica", "Helvetica-Bold", "Courier", "Courier-Bold"]

# The table uses 7.5-point Courier (a fixed 4.5 points per character), so widths are character counts.
_COLUMN_WIDTHS = [39, 10, 10, 9, 37]
_ROW_FORMAT = "  ".join(
    f"{{:{align}{width}}}" for align, width in zip("<>>><", _COLUMN_WIDTHS)
)

_UNSUPPORTED_CHAR_PATTERN = re.compile(
    f"[^{re.escape(bytes(range(256)).decode('cp1252', 'ignore'))}]"
)
_LATIN_LETTER_PATTERN = re.compile(
    r"LATIN (SMALL|CAPITAL) LETTER (?:DOTLESS )?([A-Z])\b"
)


class Line(NamedTuple):
    """A line of printable text with its style and line height in points."""

    text: str
    font: str
    size: float
    height: float
    ruled: bool = False


def paragraph(text: str) -> Line:
    """Create a line of body text."""
    return Line(_to_printable(text), "Helvetica", 10, 18)


def heading(text: str, size: int = 13) -> Line:
    """Create a bold heading with extra space above it."""
    return Line(_to_printable(text), "Helvetica-Bold", size, size * 2.5)


def format_table_row(cells: Sequence[str | None], font: str = "Courier") -> list[Line]:
    """Format a table row with a bottom border, wrapping long cells onto additional lines."""
    texts = _to_printable(
        "\n".join([" ".join(cell.split()) if cell else "" for cell in cells])
    ).split("\n")
    if all(map(operator.le, map(len, texts), _COLUMN_WIDTHS)):
        return [Line(_ROW_FORMAT.format(*texts), font, 7.5, 14, True)]
    rows = list(zip_longest(*map(textwrap.wrap, texts, _COLUMN_WIDTHS), fillvalue=""))
    return [
        Line(_ROW_FORMAT.format(*row), font, 7.5, 9 if i else 14, i == len(rows) - 1)
        for i, row in enumerate(rows)
    ]


def write_document(
    stream: BinaryIO, lines: Iterable[Line], table_header: Sequence[Line]
) -> int:
    """Write the lines as a PDF and return the page count. The header is repeated when a table spans pages."""
    offsets: dict[int, int] = {}

    def write_object(object_id: int, body: bytes) -> None:
        offsets[object_id] = stream.tell()
        stream.write(b"%d 0 obj\n%s\nendobj\n" % (object_id, body))

    stream.write(b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n")
    page_refs = []
    for content in _render_pages(lines, table_header):
        object_id, compressed = 3 + 2 * len(page_refs), zlib.compress(content, 1)
        write_object(
            object_id,
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (object_id + 1),
        )
        write_object(
            object_id + 1,
            b"<< /Length %d /Filter /FlateDecode >>\nstream\n%s\nendstream"
            % (len(compressed), compressed),
        )
        page_refs.append(f"{object_id} 0 R")
    fonts = " ".join(
        f"/{font} << /Type /Font /Subtype /Type1 /BaseFont /{font} /Encoding /WinAnsiEncoding >>"
        for font in _FONTS
    )
    page_tree = f"/Kids [{' '.join(page_refs)}] /Count {len(page_refs)} /MediaBox [0 0 {_PAGE_WIDTH} {_PAGE_HEIGHT}]"
    write_object(
        2,
        f"<< /Type /Pages {page_tree} /Resources << /Font << {fonts} >> >> >>".encode(),
    )
    write_object(1, b"<< /Type /Catalog /Pages 2 0 R >>")

    xref_offset = stream.tell()
    xref_size = len(offsets) + 1
    xref_entries = b"".join(
        b"%010d 00000 n \n" % offsets[object_id] for object_id in sorted(offsets)
    )
    stream.write(b"xref\n0 %d\n0000000000 65535 f \n%s" % (xref_size, xref_entries))
    stream.write(
        b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n"
        % (xref_size, xref_offset)
    )
    return len(page_refs)


def _to_printable(text: str) -> str:
    return _UNSUPPORTED_CHAR_PATTERN.sub(
        lambda match: _get_fallback_text(match[0]), unicodedata.normalize("NFC", text)
    )


def _get_fallback_text(character: str) -> str:
    """Return the replacement text for a character that the fonts do not support."""
    category = unicodedata.category(character)
    name = unicodedata.name(character, "")
    if category in ("Mn", "Me", "Cf") or name.startswith("EMOJI MODIFIER"):
        return ""
    if letter_match := _LATIN_LETTER_PATTERN.match(name):
        return (
            letter_match[2].lower() if letter_match[1] == "SMALL" else letter_match[2]
        )
    normalized = unicodedata.normalize("NFKC", character).replace(
        "\N{FRACTION SLASH}", "/"
    )
    if not _UNSUPPORTED_CHAR_PATTERN.search(normalized):
        return normalized
    return (
        f"[{name.lower()}]"
        if category == "So" and name
        else character.encode("unicode_escape").decode()
    )


def _render_pages(
    lines: Iterable[Line], table_header: Sequence[Line]
) -> Iterator[bytes]:
    commands, baseline = [], _PAGE_HEIGHT - _MARGIN
    for line in lines:
        pending_lines = [line]
        if baseline - line.height < _MARGIN:
            yield "\n".join(commands).encode("cp1252")
            commands, baseline = [], _PAGE_HEIGHT - _MARGIN
            pending_lines = (
                [*table_header, line] if line.font == "Courier" else pending_lines
            )
        for text, font, size, height, ruled in pending_lines:
            baseline -= height
            escaped = text.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
            commands.append(
                f"BT /{font} {size:g} Tf {_MARGIN} {baseline:g} Td ({escaped}) Tj ET"
            )
            if ruled:
                commands.append(
                    f"0.7 G 0.4 w {_MARGIN} {baseline - 4:g} m {_PAGE_WIDTH - _MARGIN} {baseline - 4:g} l S"
                )
    yield "\n".join(commands).encode("cp1252")
