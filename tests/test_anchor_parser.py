"""Anchors survive damaged markup; the pages here are made up for the tests."""

import time

import pytest

from linkscope.operators.anchor_parser import PageScanner, scan_page


def hrefs(page: str) -> list[str]:
    return [a["href"] for a in scan_page(page, "top", "+7")[1]]


@pytest.mark.parametrize("section", ["<![foo bar]>", "<![x", "<![ ]>", "<![endif]>", "<![CDATA[x]]>"])
def test_links_after_a_malformed_section_survive(section):
    assert hrefs(f'<a href="1">one</a>{section}<a href="2">two</a><p><a href="3">three</a>') == ["1", "2", "3"]


def test_badly_nested_page_is_quick():
    began = time.process_time()
    assert hrefs("<b>" * 8000 + "</i>" * 8000 + '<a href="1">one</a>') == ["1"]
    assert time.process_time() - began < 1


@pytest.mark.parametrize("broken", ["<a ", '<a href="', "<!--<a href=9>", "</a", "<a href='9' ", "<textarea><a href=9>"])
def test_page_that_breaks_off_is_quick_and_keeps_its_links(broken):
    page = '<a href="1">one</a><a href="2">two</a>' + broken * (1_000_000 // len(broken))
    began = time.process_time()
    assert hrefs(page) == ["1", "2"]
    assert time.process_time() - began < 1


@pytest.mark.parametrize("tag", ["textarea", "title", "xmp", "script", "style", "iframe", "noembed", "noframes"])
def test_links_inside_text_elements_are_text(tag):
    page = f'<a href="1">one <{tag}>&amp;<a href="2">two</a></{tag}></a><{tag}/><a href="3"></{tag}><a href="4">'
    anchors = scan_page(page, "top", "+7")[1]
    assert [a["href"] for a in anchors] == ["1", "4"]
    assert anchors[0]["hed"] == ("one &" if tag in ("textarea", "title") else "one &amp;") + '<a href="2">two</a>'


@pytest.mark.parametrize(
    "tag, href",
    [
        ("<a title='href=x' href=y>", "y"),
        ("<a data-href=x HREF = 'y z'>", "y z"),
        ("<a href=/a/b/>", "/a/b/"),
        ("<a href=?a=1&copy=2&lt;&copy>", "?a=1&copy=2<©"),
        ("<a href=?a&copyx;&#38b&#x26;c>", "?a&copyx;&b&c"),
        ("<a href href=x>", ""),
        ("<a name=x>", None),
    ],
)
def test_href_is_read_as_browsers_do(tag, href):
    assert hrefs(f"{tag}text</a>") == [href]


def test_page_that_cannot_be_read_has_no_anchor_list(monkeypatch):
    def gives_up(self, data):
        raise AssertionError("made up for the test")

    monkeypatch.setattr("linkscope.operators.anchor_parser.PageScanner.feed", gives_up)
    assert scan_page("<a href=1>", "top", "+7") == (False, None)


PLAIN = '<TABLE width="100%"><tr><td valign=top><a name=top></a><A HREF="?a=1&amp;b">one &lt;</A><br><font size="+7"><a href=\'2\'><img src="x.gif" border=0></a></font>'


def test_plain_markup_is_read_in_one_go(monkeypatch):
    def not_needed(self, start):
        raise AssertionError("made up for the test")

    monkeypatch.setattr("html.parser.HTMLParser.parse_starttag", not_needed)
    assert hrefs(PLAIN * 2) == [None, "?a=1&b", "2"] * 2


@pytest.mark.parametrize("odd", ["", "<p/>", "<a href = 3>", "<a\xa0href=4>", "<title>&amp;<a href=5></title>", "</a >", "<a href=6", "<!-- <b> -->", "<a href==7>", "<p a='1'b=2>"])
def test_reading_in_one_go_changes_nothing(monkeypatch, odd):
    page = PLAIN + odd + PLAIN
    found = scan_page(page, "top", "+7")
    monkeypatch.setattr("linkscope.operators.anchor_parser.PageScanner._read_plain", lambda self, start: None)
    assert scan_page(page, "top", "+7") == found


def test_plain_links_are_read_in_one_step_each_and_as_any_other(monkeypatch):
    links = """<a href="1?a&amp;b&copy=2">x &lt; y</a> or<br><A HREF='"2"' ></A><BR>\n<a href="3">a < b</a><a href="4">\x00</a>"""
    page = f'{links}<font size="+7">{links}</font>{links}<div id="top">{links}</div><a href="5"><b>{links}<hr>{links}'
    opened, each = [], PageScanner._open
    monkeypatch.setattr(PageScanner, "_open", lambda self, tag, *rest: (opened.append(tag), each(self, tag, *rest)))
    assert hrefs('<a href="1">one</a> | <a href="2">two</a><br>' * 50) == ["1", "2"] * 50
    assert opened == []
    found = scan_page(page, "top", "+7")
    monkeypatch.setattr(PageScanner, "_read_links", lambda self, at: at)
    assert found == scan_page(page, "top", "+7")
    assert len(found[1]) == 25
