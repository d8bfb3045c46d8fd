"""Site constants of the archived front page, kept in one immutable profile."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class SiteProfile:
    """Everything that ties the operators to one archived site.

    Defaults describe the archive the bundled tables come from. Another site
    gets its own profile; no operator hard-codes these values.
    """

    # Day index pages: year, month, day filled in, zero-padded.
    index_url_format: str = "http://www.frontpagearchives.example/data/%d/%02d/%02d/index.htm?s=flag"
    # Snapshot pages live under this prefix (compared ignoring case).
    snapshot_url_prefix: str = "http://www.frontpagearchives.example/data/"
    # First day the archive holds.
    first_day: _dt.date = _dt.date(2001, 11, 18)
    # Last day the archive holds.
    last_day: _dt.date = _dt.date(2018, 12, 31)
    # Logo image whose presence marks a page with content and bounds the early top region.
    logo_file: str = "logo9.gif"
    # From this capture time on, the top stories sit in the top box.
    layout_cutover: _dt.datetime = _dt.datetime(2009, 10, 6, 5, 57, 42)
    # id of the <div> holding the top stories in the recent layout.
    top_box_id: str = "topHeadlines"
    # size attribute of the <font> holding the splash headline.
    splash_font_size: str = "+7"
    # Whether an empty splash font stands for the headline linked right after it.
    adopt_after_empty_font: bool = True
    # Ad and archive hosts; an anchor on one of them ends the early top region.
    stop_domains: tuple[str, ...] = (
        "ads.adgarden.example",
        "a.tribalfx.example",
        "www.medtop.example",
        "www.frontpagearchives.example",
    )
    # Pages with fewer anchors than this are void.
    min_anchors: int = 17
    # A host containing this token points to the site itself or its archive.
    self_token: str = "frontpage"
    # LIKE pattern of URLs whose mixed-case headline may stay long-term.
    keep_long_like: str = "%buycytotec"

    @property
    def cutover_text(self) -> str:
        return self.layout_cutover.strftime("%Y-%m-%d %H:%M:%S")


DEFAULT_PROFILE = SiteProfile()
