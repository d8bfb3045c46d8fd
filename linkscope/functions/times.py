"""Capture times and half-year labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkscope.profile import DEFAULT_PROFILE, SiteProfile

_PAGE_DT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_SNAPSHOT_NAME = r"^[0-9]{8}_[0-9]{6}\.htm\z"


def parse_page_dt(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (or with 'T') as a naive timestamp; anything else, or an impossible date, is NULL."""
    return F.when(
        text.rlike(_PAGE_DT_TEXT),
        F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"),
    )


def page_dt_text(ts: Column) -> Column:
    """Inverse of ``parse_page_dt`` for whole-second naive timestamps."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def snapshot_name(url: Column) -> Column:
    return F.substring_index(url, "/", -1)


def snapshot_page_dt(url: Column) -> Column:
    """Capture time read from a snapshot URL's file name YYYYMMDD_HHMMSS.htm, else NULL."""
    name = snapshot_name(url)
    text = F.concat_ws(
        "",
        name.substr(1, 4), F.lit("-"), name.substr(5, 2), F.lit("-"), name.substr(7, 2), F.lit(" "),
        name.substr(10, 2), F.lit(":"), name.substr(12, 2), F.lit(":"), name.substr(14, 2),
    )
    return F.when(name.rlike(_SNAPSHOT_NAME), text.try_cast("timestamp_ntz"))


def layout(page_dt: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """'recent' from the layout cut-over on, 'early' before it, NULL without a time."""
    cut = F.lit(profile.cutover_text).cast("timestamp_ntz")
    return F.when(page_dt >= cut, F.lit("recent")).when(page_dt < cut, F.lit("early"))


def half_label(ts: Column) -> Column:
    """'H1Y2017' for January to June, 'H2Y2017' for July to December."""
    return F.when(
        ts.isNotNull(),
        F.format_string("H%dY%d", F.when(F.month(ts) <= 6, 1).otherwise(2), F.year(ts)),
    )


def half_order(half: Column) -> Column:
    """Sort key of a half label: year, then H1 before H2; NULL for other text."""
    return F.substring(half, 4, 4).try_cast("int") * 2 + F.substring(half, 2, 1).try_cast("int") - 1


def is_valid_half(half: Column) -> Column:
    return half.rlike(r"^H[12]Y[0-9]{4}\z")
