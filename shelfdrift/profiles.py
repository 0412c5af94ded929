"""Profiles of the monitored site types: their HTML selectors and listing rules."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfdrift.extraction import Field, PageSpec
from shelfdrift.functions.prices import after_sign, second_token, whole_text


@dataclass(frozen=True)
class PriceField:
    """A price column and the function (``style``) that extracts the number from a card's text."""

    column: str
    style: Callable[[Column], Column]


@dataclass(frozen=True)
class ShopProfile:
    """Parsing and comparison settings for one type of shop.

    Attributes:
        list_price_first: Every card shows the list price, plus an offer price only while it is
            discounted. Other shops always show the selling price and sometimes a strikethrough one.
        separate_size: The pack size is in ``quantity`` rather than in the title.
        keeps_repeats: Duplicate listings and changes are kept instead of being deduplicated.
        trusts_search: Search results are not filtered by relevance to the keyword.
        paged: Results are paginated, and a search is cut off once it stops returning new titles.
    """

    name: str
    page: PageSpec
    list_price: PriceField
    offer_price: PriceField
    list_price_first: bool = False
    separate_size: bool = False
    keeps_repeats: bool = False
    trusts_search: bool = False
    paged: bool = False


GROCER = ShopProfile(
    name="grocer",
    page=PageSpec(
        card="div.product",
        fields={
            "sku": Field("div.name"),
            "quantity": Field("div.subText"),
            "price": Field("div.price"),
            "price_if_discounted": Field("div.discountedPrice"),
            "buy_option": Field("p.buyText"),
        },
    ),
    list_price=PriceField("price", second_token),
    offer_price=PriceField("price_if_discounted", second_token),
    list_price_first=True,
    separate_size=True,
    keeps_repeats=True,
)

MARKETPLACE = ShopProfile(
    name="marketplace",
    page=PageSpec(
        card="div.gridItem--k3",
        fields={
            "sku": Field('div[id="id-title"]'),
            "current_price": Field("span.currency--q7"),
            "original_price": Field("del.currency--q7"),
            "offer": Field("div.voucher-wrapper--m2"),
            "rating": Field('span[class="score--b8 rating--w4"]'),
            "reviews": Field("span.rating__review--z5"),
            "in_mall": Field('i[style*="/mall.png"]', flag=True),
            "in_mart": Field('i[style*="/mart.png"]', flag=True),
        },
    ),
    list_price=PriceField("original_price", after_sign),
    offer_price=PriceField("current_price", whole_text),
    paged=True,
)

DARKSTORE = ShopProfile(
    name="darkstore",
    page=PageSpec(
        card='div[class="box-flex product-card-attributes"]',
        fields={
            "sku": Field("p.product-card-name"),
            "current_price": Field('span[data-testid="product-card-price"]'),
            "original_price": Field(
                'span[data-testid="product-card-price-before-discount"]'
            ),
            "offer": Field("span.bds-c-tag__label"),
        },
    ),
    list_price=PriceField("original_price", second_token),
    offer_price=PriceField("current_price", second_token),
    trusts_search=True,
)

SHOPS = {profile.name: profile for profile in (GROCER, MARKETPLACE, DARKSTORE)}
ALL_PROFILES = tuple(SHOPS)

SOCIAL_PAGE = PageSpec(
    card='div[role="article"]',
    fields={
        "page": Field("strong"),
        "aria_label": Field('a[class="lk ts"]', attribute="aria-label"),
        "link_text": Field('a[class="lk ts"]'),
        "href": Field('a[class="lk ts"]', attribute="href"),
        "caption": Field('div[class="tx cap"]'),
        "tags": Field('div[class="tx tag"]'),
    },
    page_fields={
        "cover_url": Field(
            'img[data-imgperflogname="profileCoverPhoto"]', attribute="src"
        ),
    },
)


def get_shop_profiles(names: Iterable[str]) -> list[ShopProfile]:
    """Look up profiles by name; raise ``ValueError`` if a name is unknown or none is given."""
    names = list(dict.fromkeys(names))
    if not names or not set(names) <= set(SHOPS):
        raise ValueError(f"profiles must be some of {list(SHOPS)}, not {names}")
    return [SHOPS[name] for name in names]


def profile_has(flag: str) -> Column:
    """Return a predicate for rows whose ``profile`` has the given :class:`ShopProfile` flag set."""
    conditions = [
        f"profile = '{name}'" for name, shop in SHOPS.items() if getattr(shop, flag)
    ]
    return F.expr(" OR ".join(conditions) or "false")
