"""Test column expressions with hand-computed cases and against a pure-Python reference."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfdrift.functions import dates, posts, prices, text, titles
from shelfdrift.operators.brands import tag_brands
from tests.support import plain_rules as rules

X, Y = "x", "y"
SEEN = datetime(2024, 1, 11, 2)

few_large_examples = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def text_batches(*fragments: str) -> st.SearchStrategy[list[str]]:
    """Return a strategy for batches of random strings concatenated from the given fragments."""

    def generate_batch(rng) -> list[str]:
        return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(300)]

    return st.randoms(use_true_random=True).map(generate_batch)


def evaluate(spark, build_expr, inputs) -> dict:
    """Evaluate an expression over one or two string columns and map each input to its result."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    columns = [X, Y][: len(rows[0])]
    df = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in columns))
    results = df.select(build_expr(*map(F.col, columns))).collect()
    return {value: result[0] for value, result in zip(inputs, results)}


def assert_cases(spark, build_expr, cases: dict) -> None:
    assert evaluate(spark, build_expr, list(cases)) == cases


def name_and_size(title):
    size = titles.extract_grammage(title)
    return F.struct(titles.derive_basepack(title, size), size)


def resolved(label, seen: datetime = SEEN):
    return dates.resolve_date(label, F.lit(str(seen)).cast("timestamp_ntz"))


def test_pack_size(spark):
    cases = {
        "Lumo Soap 100 gm Rose": ("Lumo Soap Rose", "100 gm"),
        "Shampoo 340ml free Soap 75g": ("Shampoo 340ml free Soap", "75g"),
        "Buy 1 Get 1 Wash 200ml": ("Buy 1 Get 1 Wash", "200ml"),
        "Wash 170±5ml": ("Wash", "170±5ml"),
        "Wipes 20 pcs 2 pack": ("Wipes 2 pack", "20 pcs"),
        "Tissue 4 packs": ("Tissue", "4 packs"),
        "Oil 1 ltr Jar": ("Oil Jar", "1 ltr "),
        "Oil 1 ltr\nJar": ("Oil \nJar", "1 ltr"),
        "Tea 500gms": ("Tea s", "500gm"),
        "3 in 1 Lotion 200ml": ("3 in otion 200ml", "1 L"),
        "Dr. Gel": ("Drel", ". G"),
        "Soap 50g and 150g": ("Soap and 1", "50g"),
        "\xa0Soap ১০০\xa0G\t": ("Soap", "১০০\xa0G"),
        "Plain  Soap": ("Plain Soap", "not found"),
    }
    assert_cases(spark, name_and_size, cases)


def test_very_long_title_is_fully_parsed(spark):
    name = "1" * 200_000 + " x"
    assert_cases(spark, name_and_size, {f"{name} 5ml": (name, "5ml")})
    assert_cases(spark, titles.is_relevant, {("ab", "a" * 200_000 + " b"): True})


@few_large_examples
@given(
    text_batches(
        *"1 20 ৫ . + ± g G k l ml ltr pc set GeT x 🔥".split(), "  ", *" \xa0\n\r"
    )
)
def test_pack_size_matches_python_reference(spark, batch):
    assert_cases(
        spark, name_and_size, {title: rules.pack_size(title) for title in batch}
    )


def test_relevance(spark):
    cases = {
        ("facewash", "Pure Face Wash"): True,
        ("hair oil", "Hair Care Oil"): True,
        ("soap", "Smooth Shampoo"): True,
        ("", ""): True,
        (" ", "x"): True,
        ("é🔥", "CAFÉ 🔥"): True,
        ("soup", "Lumo Soap"): False,
        ("hair oil", "Oil for Hair"): False,
        ("Soap", "Soap"): False,
        ("tt", "Tea"): False,
        (".*", "Tea"): False,
        ("cafe", "Café"): False,
        ("", None): False,
    }
    assert_cases(spark, titles.is_relevant, cases)


@few_large_examples
@given(text_batches("a", "b", "A", " ", "🔥", "İ", "i"))
def test_relevance_matches_python_reference(spark, batch):
    pairs = [(keyword[:3], title) for keyword, title in zip(batch, batch[1:])]
    assert_cases(
        spark, titles.is_relevant, {pair: rules.relevant(*pair) for pair in pairs}
    )


@few_large_examples
@given(
    text_batches("Lumo", "NOVA", "Wash", "Mandarin", "Vélo", "o'k\\", " ", " ", "\xa0")
)
def test_inlined_and_joined_brand_lookups_are_equivalent(spark, batch):
    brand_names = [
        "Lumo",
        "Nova  Wash",
        "",
        "Arin",
        "VÉLO",
        "O'K\\",
        "Lumo Wash Ignored",
    ]
    brand_rows = [
        {"priority": priority, "brand": brand}
        for priority, brand in enumerate(brand_names)
    ]
    brands_df = spark.createDataFrame(brand_rows, "priority bigint, brand string")
    listings_df = spark.createDataFrame(
        [(title,) for title in [None, *batch]], "sku string"
    )
    expected = {title: rules.match_brand(title, brand_rows) for title in [None, *batch]}
    for limit in (100, 2):
        tagged = tag_brands(listings_df, brands_df, max_inline_entries=limit).collect()
        assert len(tagged) == len(batch) + 1
        assert dict(tagged) == expected


def test_known_quantity_is_stripped(spark):
    cases = {
        ("Lumo 100 gm Soap 100 gm", "100 gm"): "Lumo  Soap",
        (" Lumo Soap", ""): "Lumo Soap",
        ("Lumo Soap\xa0", None): "Lumo Soap",
    }
    assert_cases(spark, titles.strip_quantity, cases)


def test_split_at_first_digit(spark):
    cases = {
        "Soap 100g x2": ("Soap ", "100g x2"),
        "x.1x.2": ("x.", "1"),
        "Soap ৫g": ("Soap ", "৫g"),
        "Soap": ("Soap", ""),
        "3 Soaps": ("", ""),
        "": ("", ""),
    }
    assert_cases(
        spark, lambda title: F.struct(*titles.split_at_first_digit(title)), cases
    )


def test_pack_size_unit_normalization(spark):
    cases = {
        "1.5 KG": ("g", Decimal(1500)),
        "1 k.g": ("g", Decimal(1000)),
        "2\xa0litres ": ("ml", Decimal(2000)),
        "999999999.999999kg": ("g", Decimal("999999999999.999")),
        "20 pics": ("pc", Decimal(20)),
        **dict.fromkeys(
            ["170±5ml", "1 ltr.", ". G", "৫g", "4 pack", "each", None], (None, None)
        ),
    }
    assert_cases(
        spark,
        lambda size: F.struct(*titles.parse_pack_size(text.normalize_compact(size))),
        cases,
    )


def test_price_formats(spark):
    second_token_cases = {
        "Tk 1,250": Decimal(1250),
        " ৳\xa00.005 each": Decimal("0.01"),
        "Tk120": None,
    }
    assert_cases(
        spark,
        lambda raw_price: prices.parse_price(prices.second_token(raw_price)),
        second_token_cases,
    )
    currency_sign_cases = {
        "৳ 1,250": Decimal(1250),
        "🔥 7": Decimal(7),
        "৳120": Decimal(20),
        "৳": None,
    }
    assert_cases(
        spark,
        lambda raw_price: prices.parse_price(prices.after_sign(raw_price)),
        currency_sign_cases,
    )


@few_large_examples
@given(
    text_batches("0", "5", "99999999", "99999999", ".", ",", " ", "\n", "e", "-", "৫")
)
def test_parse_price_matches_python_reference(spark, batch):
    assert_cases(
        spark,
        prices.parse_price,
        {number: rules.parse_amount(number) for number in batch},
    )


def test_review_count(spark):
    cases = {
        "(12)": 12,
        "[007]": 7,
        "(2.1k)": None,
        "()": None,
        "(1234567890)": None,
        None: None,
    }
    assert_cases(spark, prices.review_count, cases)


def test_date_labels(spark):
    cases = {
        "1 h": date(2024, 1, 11),
        "3\xa0H": date(2024, 1, 10),
        "2 d": date(2024, 1, 9),
        "999 w": date(2004, 11, 18),
        "5 March 2023": date(2023, 3, 5),
        "5 January at 10:15": date(2024, 1, 5),
        "28 December": date(2024, 12, 28),
        **dict.fromkeys(
            ["5h", "Yesterday at 09:00", "31 November", "29 February 2023", ""]
        ),
    }
    assert_cases(spark, resolved, cases)


@few_large_examples
@given(
    text_batches(
        "1 ",
        "29 ",
        "0 ",
        "9",
        "h",
        "m",
        "y",
        "February",
        "may ",
        " 2023",
        " at 5",
        "\t",
    )
)
def test_date_labels_match_python_reference(spark, batch):
    leap_day = datetime(2024, 2, 29, 0, 20)
    expected = {label: rules.parse_label_date(label, leap_day) for label in batch}
    assert_cases(spark, lambda label: resolved(label, leap_day), expected)


def test_timestamps_are_independent_of_session_time_zone(spark):
    new_york_session = spark.newSession()
    new_york_session.conf.set("spark.sql.session.timeZone", "America/New_York")

    def build_local_times(captured_at):
        local_time = dates.to_local_time(
            captured_at.cast("timestamp_ntz"), timedelta(hours=5, minutes=30)
        )
        truncated = [
            dates.truncate_to_second(local_time),
            dates.truncate_to_minute(local_time),
        ]
        return F.struct(
            *(ts.cast("string") for ts in truncated), dates.to_microseconds(local_time)
        )

    # This local time falls in New York's daylight saving time gap.
    expected = ("2024-03-10 02:30:59", "2024-03-10 02:30:00", 1_710_037_859_999_999)
    assert_cases(
        new_york_session, build_local_times, {"2024-03-09 21:00:59.999999": expected}
    )


def test_parse_report_time_accepts_only_one_format(spark):
    invalid = [
        "2024-01-15",
        "2024-01-15 09:30:05\n",
        "2024-01-15 24:00:00",
        "2024-01-15 23:59:60",
    ]
    cases = {
        "2024-01-15 09:30:05": datetime(2024, 1, 15, 9, 30, 5),
        **dict.fromkeys(invalid),
    }
    assert_cases(spark, dates.parse_report_time, cases)


def test_post_fields(spark):
    assert_cases(
        spark, posts.canonical_url, {"/p/1?a=b#c": "/p/1", "/p/1#c": "/p/1#c", None: ""}
    )
    assert_cases(
        spark,
        posts.compose_post_text,
        {("It's ’", "#a"): "Its ’\n#a", (None, None): "\n"},
    )
    labels = {("1 h", "·"): "1 h", ("", "2 d"): "2 d", (None, None): ""}
    assert_cases(spark, posts.pick_date_label, labels)
    truncated = "🔥" * 65 + " ..."
    assert_cases(
        spark,
        posts.headline,
        {"🔥" * 64: "🔥" * 64, "🔥" * 65: truncated, "🔥" * 200: truncated},
    )
    assert_cases(
        spark,
        posts.hashtags,
        {"a#One#two_2, #ONE # #ছাড়!": ["#one", "#two_2", "#ছাড়"]},
    )


def test_trigrams(spark):
    assert_cases(
        spark,
        text.letter_trigrams,
        {"A b\xa0🔥ab🔥": ["ab🔥", "b🔥a", "🔥ab"], "a b": []},
    )
    assert_cases(
        spark,
        text.word_trigrams,
        {" A b\nc  d a b c": ["a b c", "b c d", "c d a", "d a b"]},
    )
    assert_cases(spark, text.word_trigrams, {"two words": [], "": []})
