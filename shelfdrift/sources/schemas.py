"""Declared schemas of the input tables. ``captured_at`` is UTC and ``report_time`` is local."""

_CARD_SCHEMA = (
    "capture_id bigint, source string, snapshot_date date, keyword string, pos_in_pg int, "
    "sku string, report_time timestamp_ntz"
)

SCHEMAS = {
    "brands": "priority bigint, brand string",
    "watchlist": "source string, target string",
    "shop_captures": (
        "capture_id bigint, profile string, source string, snapshot_date date, keyword string, "
        "pg_no int, page_url string, captured_at timestamp_ntz, html string"
    ),
    "grocer_listings": (
        f"{_CARD_SCHEMA}, quantity string, price string, price_if_discounted string, buy_option string"
    ),
    "marketplace_listings": (
        f"{_CARD_SCHEMA}, pg_no int, current_price string, original_price string, offer string, "
        "rating string, reviews string, in_mall int, in_mart int"
    ),
    "darkstore_listings": f"{_CARD_SCHEMA}, current_price string, original_price string, offer string",
    "previous_listings": (
        "profile string, source string, sku string, quantity string, price string, "
        "price_if_discounted string, current_price string, original_price string, "
        "keyword string, relevance string, own_brand string, report_time string"
    ),
    "social_captures": "capture_id bigint, page_url string, captured_at timestamp_ntz, html string",
    "raw_posts": (
        "capture_id bigint, page_url string, pos_in_pg int, page string, aria_label string, "
        "link_text string, href string, caption string, tags string, captured_at timestamp_ntz"
    ),
    "post_ledger": (
        "post_text string, post_date string, post_date_refined date, post_url string, "
        "page string, page_url string, if_new int, report_time timestamp_ntz"
    ),
    "match_labels": "pair_id bigint, sku_a string, sku_b string, same_product int",
    "pages": "page_id bigint, url string, html string",
}
