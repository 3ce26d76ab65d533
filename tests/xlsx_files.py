"""Writes small .xlsx files for tests: shared, inline and rich-text strings, numbers, booleans,
sparse cells and a first sheet that is not ``sheet1.xml``."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _letters(col: int) -> str:
    s = ""
    while col:
        col, rem = divmod(col - 1, 26)
        s = chr(65 + rem) + s
    return s


def write_xlsx(path: str, rows: dict[int, dict[int, object]], styles: str | None = None) -> None:
    """``rows`` maps sheet row -> {column: value}; str values alternate shared/inline strings,
    a ("rich", [parts]) value is a rich-text inline string and a ("num", value, style) value
    is a number with cell format ``style`` from ``styles`` (the styles.xml body)."""
    shared: list[str] = []
    body = []
    for r in sorted(rows):
        cells = []
        for col in sorted(rows[r]):
            v = rows[r][col]
            ref = f"{_letters(col)}{r}"
            if isinstance(v, bool):
                cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif isinstance(v, tuple) and v[0] == "num":
                cells.append(f'<c r="{ref}" s="{v[2]}"><v>{v[1]}</v></c>')
            elif isinstance(v, tuple):
                runs = "".join(f'<r><t xml:space="preserve">{escape(p)}</t></r>' for p in v[1])
                cells.append(f'<c r="{ref}" t="inlineStr"><is>{runs}</is></c>')
            elif (r + col) % 2:
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{NS}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        zf.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0"?><workbook xmlns="{NS}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="Dados" sheetId="2" r:id="rId5"/><sheet name="Outra" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId5" Type="worksheet" Target="/xl/worksheets/dados.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/dados.xml", sheet)
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{NS}"><sheetData/></worksheet>')
        zf.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{NS}">{sst}</sst>')
        if styles is not None:
            zf.writestr("xl/styles.xml", f'<?xml version="1.0"?><styleSheet xmlns="{NS}">{styles}</styleSheet>')
