"""Check that workbook parsing avoids per-cell XPath searches."""

from __future__ import annotations

import io
import zipfile
from xml.etree import ElementPath

import pytest

from stallwise.sources import decoding


@pytest.mark.parametrize("space", ["", ' xmlns="urn:sheet"'])
def test_xpath_search_is_used_only_for_rich_text(monkeypatch, space):
    plain_row = (
        '<row><c><f>1+6</f><v>7</v></c><c r="C1" t="s"><v>0</v></c><other/></row>'
    )
    rich_text_row = (
        '<row><c t="inlineStr"><is><r><t>a</t></r><r><t>_x000A_</t></r></is></c></row>'
    )
    calls = []
    original_iterfind = ElementPath.iterfind
    monkeypatch.setattr(
        ElementPath,
        "iterfind",
        lambda *args: calls.append(args) or original_iterfind(*args),
    )
    with zipfile.ZipFile(io.BytesIO(), "w") as archive:
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst{space}><si><t>ёж</t></si></sst>"
        )
        archive.writestr(
            "tab.xml", f"<sheetData{space}>{plain_row * 50}{rich_text_row}</sheetData>"
        )
        assert list(decoding._rows(archive, "tab.xml", {})) == [
            ["7", "", "ёж"]
        ] * 50 + [["a\n"]]
    assert len(calls) <= 4
