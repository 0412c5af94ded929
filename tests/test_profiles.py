"""Tests for each site profile's selectors on handwritten HTML with near-miss decoy elements."""

import pytest

from shelfdrift.plans import captures
from tests.support.compare import collect_dicts
from tests.support.tables import card, write_tables

GROCER_HTML = """
<div class="products"><div class="tile product"><div class="names">no</div>
<div class="name">Soap</div><div class="subText">100 gm</div><span class="price">no</span>
<div class="discountedPrice">৳ 45</div><div class="price">৳ 50</div><p class="buyText">Add</p>
</div></div>"""
MARKETPLACE_HTML = """
<div class="gridItem--k3"><div id="id-title2">no</div><div id="id-title">Tea 1kg</div>
<del class="currency--q7">৳ 9</del><span class="currency--q7">8</span>
<div class="voucher-wrapper--m2">Free</div><span class="rating--w4">no</span>
<span class="score--b8 rating--w4">4/5</span><span class="rating__review--z5">(3)</span>
<i style="background: url(/mall.png)"></i><b style="background: url(/mart.png)"></b></div>
<div class="gridItem--k3"><i style="background: url(/mart.png)"></i></div>"""
DARKSTORE_HTML = """
<div class="product-card-attributes">no</div><div class="box-flex product-card-attributes">
<p class="product-card-name">Milk</p><span class="bds-c-tag__label">Sale</span>
<span data-testid="product-card-price-before-discount">Tk 3</span>
<span data-testid="product-card-price">Tk 2</span></div>"""
SOCIAL_HTML = """
<img src="no"><img data-imgperflogname="profileCoverPhoto" src="cover.jpg">
<div role="article"><strong>Rival</strong><a class="lk" href="no">no</a>
<a class="lk ts" href="/1?x" aria-label="5 May">2 d</a>
<div class="tx tag">#new</div><div class="tx cap">Hello</div></div>"""

EXPECTED = {
    captures.extract_grocer_cards: [
        {"sku": "Soap", "quantity": "100 gm", "price": "৳ 50"}
        | {"price_if_discounted": "৳ 45", "buy_option": "Add"}
    ],
    captures.extract_marketplace_cards: [
        {
            "sku": "Tea 1kg",
            "current_price": "8",
            "original_price": "৳ 9",
            "offer": "Free",
        }
        | {"rating": "4/5", "reviews": "(3)", "in_mall": 1, "in_mart": 0},
        {"sku": None, "in_mall": 0, "in_mart": 1},
    ],
    captures.extract_darkstore_cards: [
        {
            "sku": "Milk",
            "current_price": "Tk 2",
            "original_price": "Tk 3",
            "offer": "Sale",
        }
    ],
    captures.extract_posts: [
        {"page": "Rival", "aria_label": "5 May", "link_text": "2 d", "href": "/1?x"}
        | {"caption": "Hello", "tags": "#new"}
    ],
    captures.extract_cover_image: [{"cover_url": "cover.jpg"}],
}


@pytest.mark.parametrize("extract", EXPECTED)
def test_extracts_expected_rows_from_sample_html(spark, tmp_path, extract):
    pages = {
        "grocer": GROCER_HTML,
        "marketplace": MARKETPLACE_HTML,
        "darkstore": DARKSTORE_HTML,
    }
    data_dir = write_tables(
        tmp_path,
        shop_captures=[
            card(profile=profile, html=html) for profile, html in pages.items()
        ],
        social_captures=[card(html=SOCIAL_HTML)],
    )
    rows = sorted(
        collect_dicts(extract(spark, data_dir)), key=lambda row: row.get("pos_in_pg", 0)
    )
    for row, expected in zip(rows, EXPECTED[extract], strict=True):
        assert {name: row[name] for name in expected} == expected
