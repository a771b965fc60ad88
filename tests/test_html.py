"""HTML extraction: tokenizer and tree-construction cases, character references, decoding."""

import pytest

from crawltables.functions.charset import decode_body
from crawltables.functions.html5 import decode_references, extract

CASES = [
    # html, title, text, hrefs
    ('<title>A &amp; B</title><p>x<p>y', "A & B", "A & Bxy", []),
    ("<title>A&amp</title>", "A&", "A&", []),
    ("<title></title>x", "", "x", []),
    ('<a href="http://b.test/">b</a>', None, "b", ["http://b.test/"]),
    ('<title>T</title><a name=n>1</a><a href="/r">2</a>', "T", "T12", [None, "/r"]),
    ("<title>T</title><A HREF=http://b.test/x>1</A><a href='http://b.test/x'>2</a>", "T", "T12",
     ["http://b.test/x", "http://b.test/x"]),
    ('<title>T</title><!-- <a href="http://c.test/"> --><script>s="<a>"</script>', "T", 'Ts="<a>"', []),
    # white space before <head> is dropped, inside head and body it is kept
    ("<!DOCTYPE html>\n<html>\n<head>\n<title>X</title>\n</head>\n<body>\n<p>a</p>\n</body>\n</html>\n",
     "X", "\nX\n\n\na\n\n\n", []),
    # a tag cut off by the end of the body is dropped
    ('<title>T</title>text<a href="http://x', "T", "Ttext", []),
    # RCDATA title: tags inside are text; script text is raw
    ("<title>a<b>c</title><script>x &amp; y</script>", "a<b>c", "a<b>cx &amp; y", []),
    # what a template opens does not go on after it, what was open before does
    ("<template><p><a href=x></p></template>text", None, "text", []),
    ("<a href=x><p>1<template></a><b>2</template>3</p>4</a>", None, "134", ["x"]),
    # an unclosed title runs to the end of the body
    ("<title>open", "open", "open", []),
    # the first title wins, even when a later one is in the body
    ("<title>one</title><body><title>two</title>", "one", "onetwo", []),
    # formatting elements closed by a block are re-opened, cloning the anchor
    ("<p><a href=x>one<p>two</a>", None, "onetwo", ["x", "x"]),
    ("<a href=x><div>text</a>more", None, "textmore", ["x", "x"]),
    # nested anchors: the first is closed, both are elements
    ("<a href=1>x<a href=2>y", None, "xy", ["1", "2"]),
    # comments: '--!>' ends one, '<!-->' is empty
    ("<!-- a --!>b<!-->c", None, "bc", []),
    # NUL is dropped in body text; CR LF becomes LF
    ("a\x00b\r\nc\rd", None, "ab\nc\nd", []),
    # end tag junk and bogus comments
    ("a</ >b<?php x ?>c</>d", None, "abcd", []),
    # escaped script data: '</script>' inside '<!-- <script>' does not end it
    ("<script><!--<script>x</script>y--></script>z", None, "<!--<script>x</script>y-->z", []),
    # textarea drops a leading newline
    ("<textarea>\nab</textarea>", None, "ab", []),
    # template contents are not in the document
    ("<template><a href=t>in</a></template>out", None, "out", []),
    # an SVG title is not the document's title, and SVG text is not raw text
    ('<svg><title>icon &amp;</title><a href="s">x</a><path/></svg><title>T</title>', "T", "icon &xT", ["s"]),
    # CDATA sections are text inside SVG, bogus comments outside
    ("<svg><![CDATA[a<b]]></svg><![CDATA[c]]>d", None, "a<bd", []),
    # an HTML block element breaks out of SVG
    ("<svg><p>x</p></svg>y", None, "xy", []),
    # cells close each other; rows and sections are implied
    ("<table><td>a<td>b<tr><td>c</table>d", None, "abcd", []),
    # text and anchors directly inside a table are moved before it
    ("<table>X<tr><td>a</td></tr></table>", None, "Xa", []),
    ("<table><tr><td><a href=1>1</a></td></tr><a href=2>2</a></table>3", None, "213", ["2", "1"]),
    # white space between table tags stays where it is
    ("<table>\n<tr>\n<td>a</td>\n</tr>\n</table>", None, "\n\na\n\n", []),
    # a table inside a cell
    ("<table><tr><td>a<table><tr><td>b</td></tr></table>c</td></tr></table>", None, "abc", []),
]


@pytest.mark.parametrize("html,title,text,hrefs", CASES)
def test_extract(html, title, text, hrefs):
    t, x, _, h = extract(html)
    assert (t, x, h) == (title, text, hrefs)


def test_page_content_leaves_out_script_and_style():
    _, text, content, _ = extract("<title>T</title><style>s</style><script>j</script><p>b c")
    assert text == "Tsjb c"
    assert content == "Tb c"


def test_attribute_references():
    assert decode_references("?a=1&copy=2&amp;b=&notit;", in_attribute=True) == "?a=1&copy=2&b=&notit;"
    assert decode_references("&copy=2 &notit; &amp", in_attribute=False) == "©=2 ¬it; &"
    assert decode_references("&#x41;&#65;&#0;&#x80;&#xD800;") == "AA�€�"


def test_decoding_order():
    assert decode_body(b"\xef\xbb\xbfhi", "text/html; charset=gbk") == ("utf-8", "hi")
    assert decode_body("中".encode("gbk"), "text/html; charset=GBK") == ("gbk", "中")
    assert decode_body('<meta charset="gbk">中'.encode("gbk"), "text/html")[0] == "gbk"
    assert decode_body(b"\x80\x81", "text/html; charset=ISO-8859-1") == ("windows-1252", "€\x81")
    assert decode_body(b"ab\xe2\x82", None) == ("utf-8", "ab�")
    assert decode_body(b"", None) == ("utf-8", "")
    # a header label wins over the meta tag, even when the bytes disagree
    assert decode_body('<meta charset="gbk">中'.encode("gbk"), "text/html; charset=utf-8")[0] == "utf-8"
    # an unknown header label is ignored
    assert decode_body(b'<meta charset="koi8-r">', "text/html; charset=bogus")[0] == "koi8-r"


def test_script_and_style_in_svg_are_not_content():
    _, text, content, _ = extract("<title>T</title><svg><style>p{}</style><script>f()</script><text>drawn</text></svg>end")
    assert text == "Tp{}f()drawnend" and content == "Tdrawnend"


@pytest.mark.parametrize("charset, body, text", [
    ("windows-1251", b"\x98\xc0", "\x98\u0410"),
    ("windows-1254", b"\x8e\xd0", "\x8e\u011e"),
    ("windows-1253", b"\x81\xd2\xe1", "\x81\ufffd\u03b1"),
    ("windows-1252", b"\x81\x80", "\x81\u20ac"),
    ("koi8-u", b"\xae\xbe\xc1", "\u045e\u040e\u0430"),
    ("gbk", b"a\xff\x80b", "a\ufffd\u20acb"),
    ("gbk", b"\x81\xffb", "\ufffdb"),
    ("gbk", b"\x81 b", "\ufffd b"),
    ("gbk", b"\xc4\xe3\x81\x30", "\u4f60\ufffd"),
])
def test_bytes_the_standard_defines(charset, body, text):
    assert decode_body(body, f"text/html; charset={charset}")[1] == text
