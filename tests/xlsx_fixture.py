"""Write tiny .xlsx files for reader tests, with the cell kinds real files use."""

from __future__ import annotations

import zipfile

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_xlsx(path: str, sheets: dict[str, str], shared: list[str]) -> None:
    """``sheets`` maps a sheet name to the XML inside <sheetData>; ``shared`` are shared strings.

    Sheets are stored under part names that do not follow their order, so a
    reader has to resolve them through the workbook relationships.
    """
    names = list(sheets)
    parts = {}
    for i, name in enumerate(names, start=1):
        parts[f"xl/worksheets/part{10 - i}.xml"] = (
            f'<worksheet xmlns="{MAIN}"><sheetData>{sheets[name]}</sheetData></worksheet>'
        )
    sst = "".join(f"<si>{s}</si>" if s.startswith("<r>") else f"<si><t>{s}</t></si>" for s in shared)
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{MAIN}">{sst}</sst>'
    sheet_list = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rel{i}"/>' for i, n in enumerate(names, 1))
    parts["xl/workbook.xml"] = f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{sheet_list}</sheets></workbook>'
    rels = "".join(
        f'<Relationship Id="rel{i}" Type="{REL}/worksheet" Target="/xl/worksheets/part{10 - i}.xml"/>'
        for i in range(1, len(names) + 1)
    )
    parts["xl/_rels/workbook.xml.rels"] = f'<Relationships xmlns="{PKG}">{rels}</Relationships>'
    parts["_rels/.rels"] = (
        f'<Relationships xmlns="{PKG}"><Relationship Id="r1" Type="{REL}/officeDocument" '
        f'Target="xl/workbook.xml"/></Relationships>'
    )
    parts["[Content_Types].xml"] = '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>'
    with zipfile.ZipFile(path, "w") as zf:
        for name, body in parts.items():
            zf.writestr(name, body)
