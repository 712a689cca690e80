"""Page extraction on whole pages whose expected results are written out. All people and places are made up."""

from __future__ import annotations

import pytest

from registrar.operators import detail, listing

SITE = "https://registry.example"
HEAD = "<html><head><title>Register</title></head><body><h1>Medical Register</h1><p>Displaying 1 - 2 of 12 records</p>"

# Page, then what the positional, the anchored and the block extractor find, then the page total.
LISTINGS = {
    "a block per practitioner": (
        HEAD + """
        <div><div>ADA BIRCH (M10001A)</div><div><a href="/register/profile?regNo=M10001A">View more details</a></div></div>
        <div><div>CAI O'DELL (M10002B)</div><div><a href="/register/profile?regNo=M10002B">View more details</a></div></div>
        <a href="javascript:gotoPageDEFAULT(2)">Next</a> <a href="javascript:gotoPageDEFAULT(7)">Last</a></body></html>""",
        [("ADA BIRCH", "M10001A", f"{SITE}/register/profile?regNo=M10001A"), ("CAI O'DELL", "M10002B", f"{SITE}/register/profile?regNo=M10002B")],
        [("ADA BIRCH", "M10001A", f"{SITE}/register/profile?regNo=M10001A"), ("CAI O'DELL", "M10002B", f"{SITE}/register/profile?regNo=M10002B")],
        [],  # the nearest block holds the link alone
        7),
    "a name in lower case shifts the positional pairs": (
        HEAD + """<table>
        <tr><td>Dr dara finch (M10003C) <a href="/p/3?regNo=M10003C">View more details</a></td></tr>
        <tr><td>EMI GORSE (M10004D) <a href="/p/4?regNo=M10004D">View more details</a></td></tr></table>""",
        [("EMI GORSE", "M10004D", f"{SITE}/p/3?regNo=M10003C")],
        [("Dr dara finch", "M10003C", f"{SITE}/p/3?regNo=M10003C"), ("EMI GORSE", "M10004D", f"{SITE}/p/4?regNo=M10004D")],
        [("Dr dara finch", "M10003C", f"{SITE}/p/3?regNo=M10003C"), ("EMI GORSE", "M10004D", f"{SITE}/p/4?regNo=M10004D")],
        1),
    "the anchored extractor rebuilds dead links from the license": (
        HEAD + """<div>FAY HOLM (M10005E) <a href="#">View more details</a></div>
        <div>GIL IVES (M10006F) <a href="javascript:void(0)" onclick="open('M10006F')">View more details</a></div>
        <a href="javascript:last()">Last</a>""",
        [("FAY HOLM", "M10005E", "#"), ("GIL IVES", "M10006F", "javascript:void(0)")],
        [("FAY HOLM", "M10005E", f"{SITE}/register/profile/detail.action?regNo=M10005E"),
         ("GIL IVES", "M10006F", f"{SITE}/register/profile/detail.action?regNo=M10006F")],
        [("FAY HOLM", "M10005E", "#"), ("GIL IVES", "M10006F", "javascript:void(0)")],
        1),
    "an icon in the link, a comment and a script with items of their own": (
        HEAD + """<!-- OLD ENTRY (M19999Z) <a href="/x">View more details</a> --><script>var t = "FAKE NAME (M18888Y)";</script>
        <div>HAL JUTE (M10007G) <a href="/p/7?regNo=M10007G"><i class="icon"></i>View more details</a></div>""",
        [("HAL JUTE", "M10007G", f"{SITE}/p/7?regNo=M10007G")],
        [],
        [("HAL JUTE", "M10007G", f"{SITE}/p/7?regNo=M10007G")],
        1),
    "no results": (HEAD.replace("1 - 2 of 12", "0 of 0") + "<p>No practitioner found</p>", [], [], [], 1),
}


@pytest.mark.parametrize("name", LISTINGS)
def test_listing_page(spark, name):
    html, *wanted, total = LISTINGS[name]
    page = spark.createDataFrame([(1, html)], "ingest_seq long, html string")
    extractors = (listing.listing_items_positional, listing.listing_items_anchored, listing.listing_items_block)
    for extractor, want in zip(extractors, wanted):
        rows = extractor(page).orderBy("pos").collect()
        assert [(r["name"], r["license"], r["detail_url"]) for r in rows] == want, extractor.__name__
    assert listing.page_count(page).first()["total_pages"] == total


PROFILE = """<html><head><title>Practitioner Details</title></head><body>
<p>Notice</p><h2>ADA  BIRCH (M10001A)</h2>
<table><tr><td>Qualifications</td><td>MBBS (Westholm) 1999</td></tr>
<tr><td>Tel</td><td>6111 2222</td></tr>
<tr><td>Address of Place of Practice</td><td>1 Elm Road<br>Vantoria 123456</td></tr>
<tr><td>Tel</td><td></td></tr></table></body></html>"""

# Page, then the fields that aren't empty.
DETAILS = {
    "a profile whose second, empty telephone replaces the first": (PROFILE, {
        "page_title": "Practitioner Details", "page_error_flag": "N", "detail_name": "ADA BIRCH", "detail_license": "M10001A",
        "qualifications": "MBBS (Westholm) 1999", "address_of_place_of_practice": "1 Elm Road | Vantoria 123456",
        "practice_address_full": "1 Elm Road | Vantoria 123456", "practice_postal_code": "123456",
        "raw_text_snapshot": "Practitioner Details | Notice | ADA BIRCH (M10001A) | Qualifications | MBBS (Westholm) 1999 | Tel | 6111 2222 | "
                             "Address of Place of Practice | 1 Elm Road | Vantoria 123456 | Tel"}),
    "a bracketed title counts as the header": ("<title>Details (V2)</title><p>CAI DELL (M10002B)</p>", {
        "page_title": "Details (V2)", "page_error_flag": "N", "detail_name": "Details", "detail_license": "V2",
        "raw_text_snapshot": "Details (V2) | CAI DELL (M10002B)"}),
    "a postal code in a text node of its own is not read": (
        "<td>Address of Place of Practice</td><td>2 Oak Lane Vantoria <b>654321</b></td>", {
            "page_error_flag": "N", "address_of_place_of_practice": "2 Oak Lane Vantoria | 654321",
            "practice_address_full": "2 Oak Lane Vantoria | 654321",
            "raw_text_snapshot": "Address of Place of Practice | 2 Oak Lane Vantoria | 654321"}),
    "an empty page": ("", {"page_error_flag": "N"}),
}


@pytest.mark.parametrize("name", DETAILS)
def test_detail_page(spark, name):
    html, want = DETAILS[name]
    page = spark.createDataFrame([(1, "", html)], "ingest_seq long, url string, html string")
    got = detail.detail_parse(page).first().asDict()
    assert {k: v for k, v in got.items() if v not in ("", 1)} == want


def test_header_beyond_the_first_lines_is_not_read(spark):
    page = "".join(f"<p>notice {i}</p>" for i in range(30)) + "<h2>ADA BIRCH (M10001A)</h2>"
    df = spark.createDataFrame([(1, page), (2, page.replace("<p>notice 0</p>", ""))], "ingest_seq long, html string")
    assert sorted(map(tuple, detail.detail_header(df).collect())) == [(1, "", ""), (2, "ADA BIRCH", "M10001A")]
