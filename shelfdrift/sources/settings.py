"""Settings for the captured sites, loaded from a data folder's optional ``sites.json``.

Sites regenerate their CSS class names often, so selectors can be overridden without a new release::

    {
        "utc_offset_hours": 5.5,
        "marketplace": {"card": "div.tile--x9", "fields": {"sku": "h2.title"}},
        "social": {"page_fields": {"cover_url": {"selector": "img.cover", "attribute": "src"}}}
    }
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession

from shelfdrift.extraction import PageSpec
from shelfdrift.profiles import SHOPS, SOCIAL_PAGE
from shelfdrift.sources import files

# Offset of the sites' local time from UTC, in which captures are timestamped.
DEFAULT_UTC_OFFSET_HOURS = 6


@dataclass(frozen=True)
class SiteSettings:
    """Selectors for each shop profile and for social pages, plus the sites' UTC offset."""

    shop_pages: Mapping[str, PageSpec]
    social_page: PageSpec
    utc_offset: timedelta

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> "SiteSettings":
        """Apply config overrides to the defaults. Raise ``ValueError`` on an unknown setting."""
        _validate_setting_names(config, known=[*SHOPS, "social", "utc_offset_hours"])
        return cls(
            {
                name: _apply_overrides(shop.page, config.get(name, {}))
                for name, shop in SHOPS.items()
            },
            _apply_overrides(SOCIAL_PAGE, config.get("social", {})),
            timedelta(hours=config.get("utc_offset_hours", DEFAULT_UTC_OFFSET_HOURS)),
        )


def read_settings(spark: SparkSession, data_dir: str) -> SiteSettings:
    """Read a data folder's settings, or return the defaults if it has no ``sites.json``."""
    path = f"{data_dir}/sites.json"
    config = (
        json.loads(files.read_text(spark, path)) if files.exists(spark, path) else {}
    )
    return SiteSettings.from_config(config)


def _apply_overrides(spec: PageSpec, overrides: Mapping[str, Any]) -> PageSpec:
    defaults = asdict(spec)
    config = {**defaults, **overrides}
    for section in ("fields", "page_fields"):
        _validate_setting_names(config[section], known=list(defaults[section]))
        config[section] = {**defaults[section], **config[section]}
    return PageSpec.from_config(config)


def _validate_setting_names(config: Mapping[str, Any], known: list[str]) -> None:
    if unknown := sorted(set(config) - set(known)):
        raise ValueError(f"unknown settings {unknown}; expected some of {known}")
