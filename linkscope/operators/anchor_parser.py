"""Tolerant anchor scanner for archived front pages (standard library only).

One pass over a page lists every ``<a>`` in document order with its raw
``href``, decoded text, a markup identity, the ``src`` of a sole child tag,
and whether it sits in the top-stories box or in the first splash font of
the page or of the box. The page-level rules (logo, boundary, regions,
status) are Spark expressions over this list; this module only tokenises.

Recovery rules for broken markup:

* an end tag closes everything opened inside it, so an unclosed splash
  ``<font>`` ends with its enclosing element; unmatched end tags are ignored;
* a new ``<a>`` closes an open one;
* anchors inside scripts, styles, text areas and other elements that hold only
  text are text, anchors in ``<noscript>`` count;
* a tag or comment that the page breaks off is dropped;
* ``href`` is read from the raw tag, because real URLs carry bare ampersands
  such as ``&copy=2``, which are not references;
* bodies are UTF-8, with Windows-1252 as the fallback.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from html.entities import html5
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
#: Elements whose content is text up to their end tag; references count in the first two.
TEXT_WITH_REFERENCES = ("textarea", "title")
TEXT_ELEMENTS = (*TEXT_WITH_REFERENCES, "script", "style", "xmp", "iframe", "noembed", "noframes")
_TAG_NAME = re.compile(r"<[^\s/>]*")
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)")
#: What a page can break off inside: a tag, a comment or a declaration, but not a lone '<'.
_UNFINISHED = re.compile(r"<[A-Za-z!?]|</.").match
#: Tags without any irregularity, as nearly all are: an end tag's name, or a start tag's name and attributes.
_PLAIN_TAG = re.compile(
    r"""</([A-Za-z][A-Za-z0-9]*)>|<([A-Za-z][A-Za-z0-9]*)"""
    r"""((?:[ \t\r\n\f]+[A-Za-z][A-Za-z0-9_:-]*(?:=(?:"[^"]*"|'[^']*'|[^\s>"'=][^\s>]*))?)*)[ \t\r\n\f]*>"""
).match
_PLAIN_ATTRIBUTES = re.compile(r"""([A-Za-z][A-Za-z0-9_:-]*)(?:(=)(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""").findall
#: A whole link that has only a quoted address and text, as most links of a page are.
_PLAIN_LINK = re.compile(r"""<[Aa][ \t\r\n\f]+[Hh][Rr][Ee][Ff]=(?:"([^"]*)"|'([^']*)')[ \t\r\n\f]*>([^<]*)</[Aa]>""").match
#: Text and plain line breaks, which mean nothing between links. Text at the end of the page is left over.
_BETWEEN_LINKS = re.compile(r"(?:[^<]*+<[BbHh][Rr]>)*+(?:[^<]++(?=<))?").match


def _attr_key(attrs) -> str:
    """Attributes in a fixed order; valueless attributes sort as empty values."""
    return repr(sorted((name, value or "") for name, value in attrs))


def _markup_key(markup: str) -> str:
    return hashlib.blake2b(markup.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def decode_body(raw: bytes) -> str:
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return raw.decode("cp1252", errors="replace")


def _attribute_reference(found: re.Match) -> str:
    """Inside attributes a name without ';' is a reference only if no '=' follows it."""
    ref = found.group(0)
    if ref[1] == "#":
        return html.unescape(ref)
    if not ref.endswith(";") and found.string.startswith("=", found.end()):
        return ref
    return html5.get(ref[1:], ref)


def raw_href(tag_text: str | None) -> str | None:
    """The first ``href`` of a start tag with its references decoded; '' without a value, None without ``href``."""
    if not tag_text:
        return None
    for name, *values in _ATTRIBUTE.findall(tag_text, _TAG_NAME.match(tag_text).end()):
        if name.lower() == "href":
            return _decoded_href("".join(values))
    return None


def _decoded_href(value: str) -> str:
    return _REFERENCE.sub(_attribute_reference, value) if "&" in value else value


class _Anchor:
    __slots__ = ("pos", "href", "text", "markup", "children", "last_kind", "child_src",
                 "in_text", "in_box", "in_page_font", "in_box_font")

    def __init__(self, pos, href, attrs, in_box, in_page_font, in_box_font):
        self.pos = pos
        self.href = href
        self.text = []
        self.markup = [_attr_key(attrs)]
        self.children = 0
        self.last_kind = None
        self.child_src = None
        self.in_text = False
        self.in_box = in_box
        self.in_page_font = in_page_font
        self.in_box_font = in_box_font

    def data(self, value: str):
        self.text.append(value)
        if not self.in_text:
            self.markup.append("\x00t")
            self.in_text = True
        self.markup.append(value)

    def token(self, kind: str, value: str):
        self.in_text = False
        self.markup.append("\x00" + kind + value)

    def record(self, page_hit: int | None, box_hit: int | None) -> dict:
        return {
            "pos": self.pos,
            "href": self.href,
            "hed": "".join(self.text),
            "key": _markup_key("".join(self.markup)),
            "sole_img_src": self.child_src if self.children == 1 and self.last_kind == "tag" else None,
            "in_top_box": self.in_box,
            "in_page_splash": self.in_page_font or self.pos == page_hit,
            "in_box_splash": self.in_box_font or self.pos == box_hit,
        }


class _Font:
    """State of one 'first splash font' (of the page, or of the top box)."""

    __slots__ = ("depth", "done", "children", "await_next", "next_depth", "hit")

    def __init__(self):
        self.depth = None
        self.done = False
        self.children = 0
        self.await_next = False
        self.next_depth = None
        self.hit = None

    def watches(self) -> bool:
        """Whether the next tags or texts can still change this state."""
        return self.depth is not None or self.await_next or self.next_depth is not None


_SECTION_END = re.compile("[<>]").search


class PageScanner(HTMLParser):
    CDATA_CONTENT_ELEMENTS = TEXT_ELEMENTS

    def __init__(self, top_box_id: str, splash_size: str):
        super().__init__(convert_charrefs=True)
        self.top_box_id = top_box_id
        self.splash_size = splash_size
        self.stack: list[str] = []
        self.open_tags: Counter[str] = Counter()
        self.anchors: list[_Anchor | dict] = []
        self.open_anchor: _Anchor | None = None
        self.anchor_depth = -1
        self.box_depth = None
        self.box_seen = False
        self.page_font = _Font()
        self.box_font = _Font()
        self.watching: list[_Font] = []

    # -- element bookkeeping -------------------------------------------------
    def _close_from(self, index: int) -> None:
        while len(self.stack) > index:
            depth = len(self.stack) - 1
            tag = self.stack.pop()
            self.open_tags[tag] -= 1
            if self.open_anchor is not None and depth == self.anchor_depth:
                self.open_anchor = None
                self.anchor_depth = -1
            elif self.open_anchor is not None and depth > self.anchor_depth:
                self.open_anchor.token("e", tag)
            if self.box_depth is not None and depth == self.box_depth:
                self.box_depth = None
            if not self.watching:
                continue
            for font in self.watching:
                if font.depth is not None and depth == font.depth:
                    font.depth = None
                    font.done = True
                    font.await_next = font.children == 0
                if font.next_depth is not None and depth == font.next_depth:
                    font.next_depth = None
            self.watching = [font for font in self.watching if font.watches()]

    def _fonts_see_node(self, is_tag: bool, tag: str | None = None) -> None:
        for font in self.watching:
            if font.depth is not None and len(self.stack) == font.depth + 1:
                font.children += 1
            if font.await_next:
                font.await_next = False
                if is_tag and tag not in VOID_TAGS and tag != "a":
                    font.next_depth = len(self.stack)

    def _anchor_sees_child(self, kind: str, src: str | None = None) -> None:
        a = self.open_anchor
        if a is None or len(self.stack) != self.anchor_depth + 1:
            return
        if kind == "text" and a.last_kind == "text":
            return
        a.children += 1
        a.last_kind = kind
        if kind == "tag" and a.children == 1:
            a.child_src = src

    # -- parser callbacks ------------------------------------------------------
    def parse_starttag(self, i):
        """Read plain tags and the text between them in one go; the standard parser reads every other tag."""
        return self._read_plain(i) or super().parse_starttag(i)

    def _read_plain(self, start: int) -> int | None:
        """Read from the tag at ``start`` up to the first one that is not plain, and return where that is."""
        page, at = self.rawdata, start
        while True:
            if self.open_anchor is None and not self.watching:
                at = self._read_links(at)
            if (found := _PLAIN_TAG(page, at)) is None:
                break
            end_tag, tag, attributes = found.groups()
            if end_tag:
                self.handle_endtag(end_tag.lower())
            else:
                tag = tag.lower()
                if tag in TEXT_ELEMENTS:
                    break
                attrs, href = [], None
                for name, has_value, *values in _PLAIN_ATTRIBUTES(attributes) if attributes else ():
                    name, value = name.lower(), "".join(values)
                    if name == "href" and href is None:
                        href = _decoded_href(value)
                    attrs.append((name, html.unescape(value) if has_value else None))
                self._open(tag, attrs, href)
            at = found.end()
            following = page.find("<", at)
            if following < 0:
                break
            if following > at:
                self.handle_data(html.unescape(page[at:following]))
                at = following
        return at if at > start else None

    def _read_links(self, at: int) -> int:
        """Read plain links and what lies between them, and return where the first other tag is.

        Outside anchors and splash fonts, such a link changes nothing but the list of anchors.
        """
        page, anchors, in_box = self.rawdata, self.anchors, self.box_depth is not None
        while True:
            at = _BETWEEN_LINKS(page, at).end()
            if (link := _PLAIN_LINK(page, at)) is None:
                return at
            double, single, text = link.groups()
            href = value = single if double is None else double
            if "&" in value:
                href, value = _decoded_href(value), html.unescape(value)
            if "&" in text:
                text = html.unescape(text)
            markup = f"[('href', {value!r})]"
            anchors.append({
                "pos": len(anchors), "href": href, "hed": text,
                "key": _markup_key(f"{markup}\x00t{text}" if text else markup),
                "sole_img_src": None, "in_top_box": in_box, "in_page_splash": False, "in_box_splash": False,
            })
            at = link.end()

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, raw_href(self.get_starttag_text()) if tag == "a" else None)

    def _open(self, tag: str, attrs: list[tuple[str, str | None]], href: str | None) -> None:
        if tag == "a":
            if self.open_anchor is not None:
                self._close_from(self.anchor_depth)
            self._fonts_see_node(True, tag)
            in_box = self.box_depth is not None
            anchor = _Anchor(
                len(self.anchors), href, attrs, in_box,
                self.page_font.depth is not None,
                in_box and self.box_font.depth is not None,
            )
            for font in self.watching:
                if font.next_depth is not None and font.hit is None:
                    font.hit = anchor.pos
            self.anchors.append(anchor)
            self.stack.append(tag)
            self.open_tags[tag] += 1
            self.open_anchor = anchor
            self.anchor_depth = len(self.stack) - 1
            return
        self._fonts_see_node(True, tag)
        attr = dict(attrs)
        self._anchor_sees_child("tag", attr.get("src"))
        if self.open_anchor is not None:
            self.open_anchor.token("s", tag + _attr_key(attrs))
        if tag in VOID_TAGS:
            if self.open_anchor is not None:
                self.open_anchor.token("e", tag)
            return
        self.stack.append(tag)
        self.open_tags[tag] += 1
        depth = len(self.stack) - 1
        if tag == "div" and not self.box_seen and attr.get("id") == self.top_box_id:
            self.box_seen = True
            self.box_depth = depth
        if tag == "font" and attr.get("size") == self.splash_size:
            if not self.page_font.done and self.page_font.depth is None:
                self.page_font.depth = depth
                self.watching.append(self.page_font)
            if self.box_depth is not None and not self.box_font.done and self.box_font.depth is None:
                self.box_font.depth = depth
                self.watching.append(self.box_font)

    def handle_startendtag(self, tag, attrs):
        """A slash at the end of a start tag means nothing."""
        self.handle_starttag(tag, attrs)
        if tag in TEXT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        if not self.open_tags[tag]:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] == tag:
                self._close_from(i)
                return

    def parse_html_declaration(self, i):
        """Read any ``<![`` section as a comment that ends at its ``>`` or before the next tag."""
        if not self.rawdata.startswith("<![", i):
            return super().parse_html_declaration(i)
        end = _SECTION_END(self.rawdata, i + 3)
        if end is None:
            return -1
        self.handle_comment(self.rawdata[i + 2 : end.start()])
        return end.end() if end[0] == ">" else end.start()

    def handle_data(self, data):
        if not data:
            return
        if self.cdata_elem in TEXT_WITH_REFERENCES:
            data = html.unescape(data)
        for font in self.watching:
            if font.depth is not None and len(self.stack) == font.depth + 1:
                font.children += 1
            if font.await_next:
                font.await_next = False
        self._anchor_sees_child("text")
        if self.open_anchor is not None:
            self.open_anchor.data(data)

    def handle_comment(self, data):
        self._fonts_see_node(False)
        self._anchor_sees_child("comment")
        if self.open_anchor is not None:
            self.open_anchor.token("c", data)

    def close(self):
        """End the page. What it breaks off is settled here: the standard parser would try each '<' in it anew."""
        if self.cdata_elem:
            self.handle_data(self.rawdata)
            self.rawdata = ""
        elif _UNFINISHED(self.rawdata):
            self.rawdata = ""
        super().close()
        self._close_from(0)


def scan_page(
    body: bytes | str, top_box_id: str, splash_size: str, adopt_after_empty_font: bool = True
) -> tuple[bool, list[dict] | None]:
    """Return (has_top_box, anchors) for one page body; the anchors are None when the page cannot be read.

    With ``adopt_after_empty_font`` an empty splash font stands for the headline linked right after it.
    """
    text = body if isinstance(body, str) else decode_body(bytes(body))
    scanner = PageScanner(top_box_id, splash_size)
    try:
        scanner.feed(text)
        scanner.close()
    except (AssertionError, ValueError):  # how the standard parser gives up
        return scanner.box_seen, None
    page_hit = scanner.page_font.hit if adopt_after_empty_font else None
    box_hit = scanner.box_font.hit if adopt_after_empty_font else None
    return scanner.box_seen, [a if isinstance(a, dict) else a.record(page_hit, box_hit) for a in scanner.anchors]
