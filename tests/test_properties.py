"""Generated inputs: column expressions against plain-Python statements of the same rules."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkscope.functions.times import parse_page_dt
from linkscope.functions.urls import netloc, url_host
from linkscope.operators.anchor_parser import scan_page

PIECES = ["http", "https", "HTTP", "ftp", "file", "mailto", "jar", "rtsp", "url:", ":", "//", "/", "?", "#",
          "@", "[", "]", "::1", "a.example", "B.Example", "8080", "x", " ", "\t", "\n", "\x00", "|", "é", "%20",
          "www.", "tp://", "p://", "hhttp://", ":abc", "_", "-", "."]


def python_host(url):
    """The host rules written out step by step in Python."""
    if url is None:
        return "BAD URL"
    s = url.strip("".join(chr(c) for c in range(0x21)))
    if not re.match(r"(?i)(url:)?(https?|ftp|file|mailto|jar):", s):
        return "BAD URL"
    m = re.match(r"(?i)(?:url:)?(?:https?|ftp|file)://([^/?#]*)", s)
    auth = m.group(1) if m else ""
    if "@" in auth:
        auth = auth.split("@", 1)[1]
        if "@" in auth:
            return ""
    # The head is either a bracketed literal or text without ':'; either reading may succeed.
    candidates = []
    if auth.startswith("[") and "]" in auth:
        close = auth.index("]")
        candidates.append((auth[: close + 1], auth[close + 1:]))
    plain = auth.split(":", 1)[0]
    candidates.append((plain, auth[len(plain):]))
    for head, rest in candidates:
        if not rest or re.fullmatch(r":[0-9]*", rest):
            return head.lower()
    return "BAD URL"


def python_netloc(url):
    m = re.match(r"(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)", url)
    return m.group(1) if m else ""


def test_hosts_and_netlocs_match_python(spark):
    rng = random.Random(7)
    urls = ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 9))) for _ in range(2000)]
    urls += ["http://a.example/x", "https://u:p@Host.example:8080/x", "http://[::1]:80/", "http://[::1", "http://[a]b/", "http://[a]:x/", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = df.select("url", url_host(F.col("url")).alias("h"), netloc(F.col("url")).alias("n")).collect()
    host_diff = [(r.url, r.h, python_host(r.url)) for r in rows if r.h != python_host(r.url)]
    assert not host_diff[:5]
    net_diff = [(r.url, r.n, python_netloc(r.url)) for r in rows if r.url is not None and r.n != python_netloc(r.url)]
    assert not net_diff[:5]


def test_capture_times_match_python(spark):
    import datetime as dt

    rng = random.Random(3)
    texts = []
    for _ in range(1500):
        y, mo, d, h, mi, s = (rng.randint(1999, 2020), rng.randint(0, 13), rng.randint(0, 32),
                              rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61))
        sep = rng.choice([" ", "T", "_", "  "])
        texts.append(f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}" + rng.choice(["", "", "Z", ".0", "\n"]))
    texts += ["NaT", "", None, "2010-1-1 1:1:1"]

    def python_time(t):
        if t is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}", t):
            return None
        try:
            return dt.datetime.strptime(t.replace("T", " "), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_page_dt(F.col("t")).alias("ts")).collect()
    assert not [(r.t, r.ts) for r in rows if r.ts != python_time(r.t)][:5]


MARKUP = st.lists(st.sampled_from([
    "<a href='x'>", "<a>", "</a>", "<A HREF=y>", "<div id=\"topHeadlines\">", "</div>", "<font size=\"+7\">",
    "</font>", "<img src=logo9.gif>", "<script>", "</script>", "<noscript>", "</noscript>", "text", "&amp;",
    "&copy=2", "<b>", "</b>", "<a href href=z>", "<i checked class=c>", "<!-- c -->", "</html>", "<a href=\"", "<", ">", "\xe9", "\n",
]), max_size=60)


@settings(max_examples=300, deadline=None)
@given(MARKUP)
def test_scanner_never_fails(parts):
    page = "".join(parts)
    box, anchors = scan_page(page.encode("utf-8"), "topHeadlines", "+7")
    assert [a["pos"] for a in anchors] == list(range(len(anchors)))
    assert isinstance(box, bool)
    if not box:
        assert not any(a["in_top_box"] for a in anchors)
