"""Generator for a small dataset made up largely of edge cases.

All data, including the corrupted text, is synthetic. Values are drawn from small pools to force
key collisions, price ties and null-to-null comparisons.
"""

import random
from datetime import date, datetime, time, timedelta
from html import escape
from itertools import count, product
from pathlib import Path

from tests.support.tables import write_tables

BRANDS = [
    "Lumos",
    "Nova Wash",
    " ",
    "Arin",
    "Vélos",
    "O'Kay \\ ${x}",
    "Lumos Rose Extra",
]
NAMES = [
    "Lumos Soap Tea",
    "LUMOS soap tea",
    "Lumoz Rose Soap Tea",
    "Vélos  Herbal Soap Tea",
    "Velos\xa0Soap Tea by Lumos",
    "Mandarin Budget Soap Tea",
    "Kiro Fine Green Soap Tea",
    "Kiro Fine Green Soap Tea Jar",
    "Green Kiro Fine Soap Tea Jar Pot",
    'Zesto "Gold" <Soap> & Tea 🔥',
    "Buy 1 Get 1 Nova Soap Tea Wash",
    "Zesto Dr. Gel",
    "Kiro Soap Tea " + " ".join(f"w{letter}" for letter in "abcdefghijklmn"),
    "Kiro Soap Tea " + " ".join(f"w{letter}" for letter in "abcdefghijk"),
]
# Use a small subset so that last week's sheet and this week's pages share many products.
WEEKLY_NAMES = NAMES[:12:3]
EDGE_CASE_TITLES = [
    None,
    "",
    "nan",
    " \t",
    "100g",
    "Soap not found",
    "3 in 1 Lotion Soap\nTea",
    "ab",
]
SIZES = [
    "100g",
    "100g",
    "90g",
    "100 G",
    "80 gm",
    "0.1kg",
    "1 ltr",
    "১০০g",
    "0g",
    "2 pcs",
    "",
    None,
]
AMOUNTS = ["50", "50", "50.00", "45", "47.5", "60", "20", "1,250.005", "0"]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "nan",
    "৫০",
    "50-60",
    "5e1",
    "-5",
    ".5",
    " 50 ",
    "9" * 17,
    "free",
]
EDGE_CASE_AMOUNTS += ["1234567890123456.78", "9999999999999999.99"]
KEYWORDS = ["soap", "soap tea", "", "Tea", "an"]
DATE_LABELS = [
    *[
        "5 h",
        "2 d",
        "1 W",
        "30 m",
        "59 s",
        "1 y",
        "5\xa0h",
        "1000 d",
        "5h",
        "Just now",
        "",
        None,
    ],
    *[
        "5 January at 10:15",
        "28 December 2023",
        "31 November",
        "29 february",
        "1 May 0000",
    ],
]
CAPTIONS = [
    "It's here: a big sale on all our soaps and teas this week only",
    "Its here: a big sale on all our soaps and teas this week only",
    "It's here: a big sale on all our soaps and teas this week too",
    'Win <b>"one"</b> & share #Contest #ছাড় #contest',
    "x" * 64,
    "🔥" * 70,
    "",
    None,
]
PAGE_URLS = [
    f"https://social.example/{name}" for name in ("kiro", "zesto", "quiet", "unwatched")
]
# One source has two profiles. Some runs fall in the same week, while others are far apart.
SOURCES = {
    "grocer": ["g1", "g2", "both"],
    "marketplace": ["m1", "m2"],
    "darkstore": ["d1", "both"],
}
RUN_DAY_OFFSETS = [0, 2, 7, 14, 21, 28, 58, 59]
FIRST_DAY = date(2023, 11, 6)
THIS_WEEK = date(2024, 1, 22)

CARD_MARKUP = {
    "grocer": (
        '<div class="product featured">{}</div>',
        {
            "sku": '<div class="name">{}</div>',
            "quantity": "<DIV class='subText'>{}</DIV>",
            "price_if_discounted": '<div class="discountedPrice">{}<b></div>',
            "price": '<div class="price struck"><!-- 9 -->{}</div><div class="price">৳ 9</div>',
            "buy_option": "<p class=buyText>{}",
        },
    ),
    "marketplace": (
        '<div class="gridItem--k3"><img alt="a > b"/><i style="url(/mall.png)"></i>{}</div></p>',
        {
            "sku": '<div id="id-title"><em>{}</em></span></div>',
            "current_price": '<span class="currency--q7">{}<wbr></span>',
            "original_price": '<del class="currency--q7">{}</del>',
            "reviews": '<span class="rating__review--z5">{}</span>',
        },
    ),
    "darkstore": (
        '<li><div class="box-flex product-card-attributes">{}</div>',
        {
            "original_price": '<span data-testid="product-card-price-before-discount">{}</span>',
            "current_price": '<span data-testid="product-card-price">{}</span>',
            "sku": '<p class="product-card-name small">{}</p>',
        },
    ),
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all input tables and return the path of the data folder."""
    generator = _TableGenerator(seed)
    shops = sorted({source for sources in SOURCES.values() for source in sources})
    targets = [*product([*shops, "idle"], [*KEYWORDS[:4], "never"])]
    targets += product(["social"], PAGE_URLS[:3])
    tables_allowing_duplicates = {
        "watchlist": [
            {"source": source, "target": target} for source, target in targets
        ],
        **{f"{profile}_listings": generator.listings(profile) for profile in SOURCES},
        "previous_listings": generator.sheet(),
        "shop_captures": generator.shop_captures(),
        "raw_posts": [
            article for scan in generator.scans() for article in scan["articles"]
        ],
        "social_captures": [
            scan | {"html": generator.social_page(scan)} for scan in generator.scans()
        ],
        "post_ledger": generator.ledger(),
    }
    return write_tables(
        folder,
        brands=[
            {"priority": priority, "brand": brand}
            for priority, brand in enumerate(BRANDS)
        ],
        match_labels=generator.match_labels(),
        pages=[
            {"page_id": 1, "html": None},
            {
                "page_id": 2,
                "html": "<a>x</a><ARTICLE><article><h1>A&amp;B<article><div class=ad>",
            },
        ],
        **{
            name: generator.with_repeats(rows)
            for name, rows in tables_allowing_duplicates.items()
        },
    )


class _TableGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self._ids = count(1000, 300)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        return self.sample(rows, len(rows))

    def usually(self, default, edge_cases: list):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def price(self, sign: str) -> str | None:
        amount = self.usually(self.choice(AMOUNTS), EDGE_CASE_AMOUNTS)
        return (
            amount
            and self.usually(sign, [sign.strip(), sign.replace(" ", "\xa0")]) + amount
        )

    def card(self, profile: str, sign: str = "৳ ", names: list[str] = NAMES) -> dict:
        name = self.choice(names)
        size = self.choice(SIZES)
        second_price = self.choice([None, None, self.price(sign)])
        if profile == "grocer":
            return {
                "sku": self.usually(name, EDGE_CASE_TITLES),
                "quantity": size,
                "price": self.price(sign),
                "price_if_discounted": second_price,
                "buy_option": self.choice(
                    ["Add", "Out of stock", "\xa0OUT OF STOCK\n", "", None]
                ),
            }
        return {
            "sku": self.usually(f"{name} {size or ''}", EDGE_CASE_TITLES),
            "current_price": self.price("" if profile == "marketplace" else sign),
            "original_price": second_price,
            "offer": self.choice(
                [None, "", " ", "nan", "5% off", " 5% OFF", "Free delivery"]
            ),
            "reviews": self.choice(
                [None, "()", "(3)", "(12)", "[007]", "(2.1k)", "(1234567890)"]
            ),
            "in_mall": self.randrange(2),
            "in_mart": self.randrange(2),
        }

    def fetches(self, profile: str, days: list[date]):
        page_numbers = [1, 1, 2, 3, 4] if profile == "marketplace" else [1, 1]
        for source, day in product(SOURCES[profile], days):
            if len(days) > 1 and self.random() < 0.15:
                continue
            for keyword, pg_no in product(KEYWORDS, page_numbers):
                if self.random() < 0.7:
                    minutes = 10 * self.randrange(9)
                    microseconds = self.randrange(2)
                    delay = timedelta(minutes=minutes, microseconds=microseconds)
                    timestamp = datetime.combine(day, time(17, 30)) + delay
                    yield {
                        "capture_id": next(self._ids),
                        "profile": profile,
                        "source": source,
                        "snapshot_date": day,
                        "keyword": keyword,
                        "pg_no": pg_no,
                        "page_url": f"https://{source}.example/{pg_no}",
                        "report_time": timestamp,
                        "captured_at": timestamp,
                    }

    def listings(self, profile: str) -> list[dict]:
        rows = []
        for fetch in self.fetches(
            profile, [FIRST_DAY + timedelta(days) for days in RUN_DAY_OFFSETS]
        ):
            for position in self.sample(range(1, 9), self.randint(1, 4)):
                rows.append(fetch | self.card(profile) | {"pos_in_pg": position})
            if (fetch["snapshot_date"] - FIRST_DAY).days > 21 and self.random() < 0.1:
                rows[-1]["sku"] = "Zesto Newly Launched Soap Tea 5g"
        return rows

    def sheet(self) -> list[dict]:
        edge_case_times = [
            "nan",
            None,
            "2024-1-15 9:30:05",
            "2024-02-30 09:30:05",
            "2024-01-15T09:30:05",
        ]
        rows = []
        for profile, sources in [*SOURCES.items(), ("kiosk", ["k1"])]:
            for source in self.choices([*sources[-2:], "closed"], k=150):
                row = self.card(profile, sign="", names=WEEKLY_NAMES) | {
                    "profile": profile,
                    "source": source,
                    "keyword": self.usually(
                        self.choice(KEYWORDS[:2]), [None, "nan", ""]
                    ),
                    "relevance": self.usually(
                        "relevant", ["Relevant", "irrelevant", None]
                    ),
                    "own_brand": self.choice([None, "", "nan", "Lumos"]),
                    "report_time": self.usually(
                        f"2024-01-15 09:30:0{self.randrange(3)}", edge_case_times
                    ),
                }
                if profile == "grocer" and row["sku"]:
                    row["sku"] += f" {row['quantity'] or ''}"
                rows.append(row)
        return rows

    def shop_captures(self) -> list[dict]:
        rows = []
        for profile, (card_template, field_templates) in CARD_MARKUP.items():
            card_pool = [self.card(profile, names=WEEKLY_NAMES) for _ in range(30)]
            for fetch in self.fetches(profile, [THIS_WEEK]):
                cards = [
                    card_template.format(_render(field_templates, card))
                    for card in self.choices(card_pool, k=self.choice([0, 1, 12, 12]))
                ]
                body = f"<script>'{''.join(cards[:1])}'</script><main>{''.join(cards)}"
                rows.append(
                    fetch | {"html": self.usually(body, [None, "", "<h1>Blocked</h1>"])}
                )
        return rows

    def article(self, page_url: str) -> dict:
        link = f"{page_url}/{self.randrange(4)}" + self.choice(["", "?a=1&b", "#c"])
        return {
            "page": self.usually(
                f"{page_url.rpartition('/')[2].title()} Club", [None, "", " "]
            ),
            "aria_label": self.choice(DATE_LABELS),
            "link_text": self.choice(DATE_LABELS),
            "href": self.usually(link, [None, "", "?a=1"]),
            "caption": self.choice(CAPTIONS),
            "tags": self.choice([None, None, "#Sale#new_1"]),
        }

    def scans(self):
        for page_url, day_offset in product(PAGE_URLS, [0, 0, 1, 5, 6, 15]):
            timestamp = datetime(2023, 12, 26, 17, 59, 59, 500) + timedelta(
                day_offset, self.randrange(2)
            )
            scan = {
                "capture_id": next(self._ids),
                "page_url": page_url,
                "captured_at": timestamp,
            }
            positions = range(1, self.choice([1, 2, 12]))
            articles = [
                scan | self.article(page_url) | {"pos_in_pg": n} for n in positions
            ]
            yield scan | {"articles": articles}

    def social_page(self, scan: dict) -> str | None:
        attribute_templates = {"aria_label": ' aria-label="{}"', "href": ' href="{}"'}
        field_templates = {
            "page": "<strong>{}</strong>",
            "caption": '<div class="tx cap">{}</div>',
            "tags": '<div class="tx tag">{}</div>',
        }
        cover_photo = (
            '<img data-imgperflogname="profileCoverPhoto" src="/c.jpg?a=1&amp;b=2">'
        )
        body = self.choice(["", cover_photo]) + "<main>"
        for article in scan["articles"]:
            label = article["link_text"] or ""
            link = (
                f'<a class="lk ts"{_render(attribute_templates, article)}>{label}</a>'
            )
            body += f'<div role="article">{link}{_render(field_templates, article)}'
            body += self.usually("</div>", [""])
        return self.usually(body, [None, ""])

    def ledger(self) -> list[dict]:
        post_dates = [None, *(date(2023, 12, day) for day in (17, 24, 26, 28))]
        return [
            {
                "post_text": f"{self.choice(CAPTIONS) or ''}\n".replace("'", ""),
                "post_date": self.choice(DATE_LABELS),
                "post_date_refined": self.choice(post_dates),
                "post_url": f"{page_url}/{self.randrange(6)}",
                "page": self.article(page_url)["page"],
                "page_url": page_url,
                "if_new": self.randrange(2),
                "report_time": datetime(2023, 12, self.randint(20, 21)),
            }
            for page_url in self.choices(
                [*PAGE_URLS[:2], "https://social.example/gone"], k=50
            )
        ]

    def match_labels(self) -> list[dict]:
        titles = [self.card("marketplace")["sku"] or "" for _ in range(120)]
        return [
            {
                "pair_id": n - 7,
                "sku_a": a,
                "sku_b": b,
                "same_product": self.choice([0, 1, 2, None]),
            }
            for n, (a, b) in enumerate(zip(titles[::2], titles[1::2]))
        ]


def _render(templates: dict[str, str], values: dict) -> str:
    pairs = [(template, values[name]) for name, template in templates.items()]
    return "".join(
        template.format(escape(value)) for template, value in pairs if value is not None
    )
