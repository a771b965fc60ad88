"""Byte-to-text decoding of fetched bodies, following the WHATWG Encoding Standard.

The encoding is chosen in this order: a byte-order mark, the ``charset``
parameter of the Content-Type header, a ``<meta>`` declaration found by the
HTML prescan of the first 1024 bytes, then UTF-8.  Invalid or cut-off byte
sequences become U+FFFD.  Spark's own ``decode`` knows only a handful of
charsets and no WHATWG labels, so this runs inside the extraction task.
"""

from __future__ import annotations

import codecs
import re
from functools import cache

__all__ = ["decode_body", "lookup_label", "choose_encoding"]

# WHATWG encoding labels, one line per encoding: canonical name, then the
# labels that select it (the canonical name is itself a label).
_LABELS_TEXT = """
utf-8: unicode-1-1-utf-8 unicode11utf8 unicode20utf8 utf8 x-unicode20utf8
ibm866: 866 cp866 csibm866
iso-8859-2: csisolatin2 iso-ir-101 iso8859-2 iso88592 iso_8859-2 iso_8859-2:1987 l2 latin2
iso-8859-3: csisolatin3 iso-ir-109 iso8859-3 iso88593 iso_8859-3 iso_8859-3:1988 l3 latin3
iso-8859-4: csisolatin4 iso-ir-110 iso8859-4 iso88594 iso_8859-4 iso_8859-4:1988 l4 latin4
iso-8859-5: csisolatincyrillic cyrillic iso-ir-144 iso8859-5 iso88595 iso_8859-5 iso_8859-5:1988
iso-8859-6: arabic asmo-708 csiso88596e csiso88596i csisolatinarabic ecma-114 iso-8859-6-e iso-8859-6-i iso-ir-127 iso8859-6 iso88596 iso_8859-6 iso_8859-6:1987
iso-8859-7: csisolatingreek ecma-118 elot_928 greek greek8 iso-ir-126 iso8859-7 iso88597 iso_8859-7 iso_8859-7:1987 sun_eu_greek
iso-8859-8: csiso88598e csisolatinhebrew hebrew iso-8859-8-e iso-ir-138 iso8859-8 iso88598 iso_8859-8 iso_8859-8:1988 visual
iso-8859-8-i: csiso88598i logical
iso-8859-10: csisolatin6 iso-ir-157 iso8859-10 iso885910 l6 latin6
iso-8859-13: iso8859-13 iso885913
iso-8859-14: iso8859-14 iso885914
iso-8859-15: csisolatin9 iso8859-15 iso885915 iso_8859-15 l9
iso-8859-16:
koi8-r: cskoi8r koi koi8 koi8_r
koi8-u: koi8-ru
macintosh: csmacintosh mac x-mac-roman
windows-874: dos-874 iso-8859-11 iso8859-11 iso885911 tis-620
windows-1250: cp1250 x-cp1250
windows-1251: cp1251 x-cp1251
windows-1252: ansi_x3.4-1968 ascii cp1252 cp819 csisolatin1 ibm819 iso-8859-1 iso-ir-100 iso8859-1 iso88591 iso_8859-1 iso_8859-1:1987 l1 latin1 us-ascii x-cp1252
windows-1253: cp1253 x-cp1253
windows-1254: cp1254 csisolatin5 iso-8859-9 iso-ir-148 iso8859-9 iso88599 iso_8859-9 iso_8859-9:1989 l5 latin5 x-cp1254
windows-1255: cp1255 x-cp1255
windows-1256: cp1256 x-cp1256
windows-1257: cp1257 x-cp1257
windows-1258: cp1258 x-cp1258
x-mac-cyrillic: x-mac-ukrainian
gbk: chinese csgb2312 csiso58gb231280 gb2312 gb_2312 gb_2312-80 iso-ir-58 x-gbk
gb18030:
big5: big5-hkscs cn-big5 csbig5 x-x-big5
euc-jp: cseucpkdfmtjapanese x-euc-jp
iso-2022-jp: csiso2022jp
shift_jis: csshiftjis ms932 ms_kanji shift-jis sjis windows-31j x-sjis
euc-kr: cseuckr csksc56011987 iso-ir-149 korean ks_c_5601-1987 ks_c_5601-1989 ksc5601 ksc_5601 windows-949
replacement: csiso2022kr hz-gb-2312 iso-2022-cn iso-2022-cn-ext iso-2022-kr
utf-16be: unicodefffe
utf-16le: csunicode iso-10646-ucs-2 ucs-2 unicode unicodefeff utf-16
x-user-defined:
"""

_LABELS = {}
for _line in _LABELS_TEXT.strip().splitlines():
    _name, _, _rest = _line.partition(":")
    _LABELS[_name] = _name
    for _label in _rest.split():
        _LABELS[_label] = _name
del _line, _name, _rest

# Python codecs that implement each WHATWG decoder.
_PY_CODEC = {
    "utf-8": "utf-8", "ibm866": "cp866", "iso-8859-2": "iso8859_2", "iso-8859-3": "iso8859_3",
    "iso-8859-4": "iso8859_4", "iso-8859-5": "iso8859_5", "iso-8859-6": "iso8859_6",
    "iso-8859-7": "iso8859_7", "iso-8859-8": "iso8859_8", "iso-8859-8-i": "iso8859_8",
    "iso-8859-10": "iso8859_10", "iso-8859-13": "iso8859_13", "iso-8859-14": "iso8859_14",
    "iso-8859-15": "iso8859_15", "iso-8859-16": "iso8859_16", "koi8-r": "koi8_r",
    "koi8-u": "koi8_u", "macintosh": "mac_roman", "windows-874": "cp874",
    "windows-1250": "cp1250", "windows-1251": "cp1251", "windows-1253": "cp1253",
    "windows-1254": "cp1254", "windows-1255": "cp1255", "windows-1256": "cp1256",
    "windows-1257": "cp1257", "windows-1258": "cp1258", "x-mac-cyrillic": "mac_cyrillic",
    "gbk": "gb18030", "gb18030": "gb18030", "big5": "big5hkscs", "euc-jp": "euc_jp",
    "iso-2022-jp": "iso2022_jp", "shift_jis": "cp932", "euc-kr": "cp949",
    "utf-16be": "utf-16-be", "utf-16le": "utf-16-le",
}

_PY_CODEC["windows-1252"] = "cp1252"
_X_USER_DEFINED = {b: chr(0xF780 + b - 0x80) for b in range(0x80, 0x100)}
# Where the standard's koi8-u has the letters of Belarusian and Python's has box drawings.
_KOI8_U = {0xAE: "\u045e", 0xBE: "\u040e"}


@cache
def _windows_table(enc: str) -> dict[int, str]:
    """Characters of the bytes from 0x80; undefined ones below 0xA0 are the control of the same value."""
    return {
        b: bytes([b]).decode(_PY_CODEC[enc], "ignore") or (chr(b) if b < 0xA0 else "\ufffd") for b in range(0x80, 0x100)
    }


def _gb18030_errors(err: UnicodeDecodeError):
    """One U+FFFD for each invalid sequence; an ASCII byte in it is read again as text of its own."""
    first, rest = err.object[err.start], err.object[err.start + 1 : err.start + 4]
    if first == 0x80:
        return "€", err.start + 1
    length = 1
    if first != 0xFF and rest:
        if not 0x30 <= rest[0] <= 0x39:
            length = 1 if rest[0] < 0x80 else 2
        elif all(low <= b <= high for b, (low, high) in zip(rest[1:], ((0x81, 0xFE), (0x30, 0x39)))):
            length = 1 + len(rest)  # four bytes without a character, or cut off
    return "�", err.start + length


def _gb18030_handler() -> str:
    name = "crawltables-gb18030"
    try:
        codecs.lookup_error(name)
    except LookupError:
        codecs.register_error(name, _gb18030_errors)
    return name


def lookup_label(label: str | None) -> str | None:
    """Canonical encoding name for a label, or None if the label is unknown."""
    if label is None:
        return None
    return _LABELS.get(label.strip("\t\n\f\r ").lower())


_CT_CHARSET_RE = re.compile(r"""charset\s*=\s*(?:"([^"]*)"|'([^']*)'|([^;\s"']+))""", re.I)


def _content_type_label(content_type: str | None) -> str | None:
    if not content_type:
        return None
    for part in content_type.split(";")[1:]:
        m = _CT_CHARSET_RE.match(part.strip())
        if m:
            return next(g for g in m.groups() if g is not None)
    return None


_PRESCAN_WS = b"\t\n\f\r "


def _get_attribute(buf: bytes, pos: int):
    """The prescan's attribute reader: returns (name, value, pos) or None at '>' / end."""
    n = len(buf)
    while pos < n and (buf[pos] in _PRESCAN_WS or buf[pos] == 0x2F):
        pos += 1
    if pos >= n or buf[pos] == 0x3E:
        return None
    name = bytearray()
    while pos < n:
        c = buf[pos]
        if c == 0x3D and name:
            break
        if c in _PRESCAN_WS:
            while pos < n and buf[pos] in _PRESCAN_WS:
                pos += 1
            break
        if c in (0x2F, 0x3E):
            return bytes(name).lower(), b"", pos
        name.append(c)
        pos += 1
    if pos >= n:
        return None
    if buf[pos] != 0x3D:
        return bytes(name).lower(), b"", pos
    pos += 1
    while pos < n and buf[pos] in _PRESCAN_WS:
        pos += 1
    if pos >= n:
        return None
    q = buf[pos]
    if q in (0x22, 0x27):
        end = buf.find(bytes([q]), pos + 1)
        if end < 0:
            return None
        return bytes(name).lower(), buf[pos + 1:end].lower(), end + 1
    if q == 0x3E:
        return bytes(name).lower(), b"", pos
    value = bytearray()
    while pos < n and buf[pos] not in _PRESCAN_WS and buf[pos] != 0x3E:
        value.append(buf[pos])
        pos += 1
    if pos >= n:
        return None
    return bytes(name).lower(), bytes(value).lower(), pos


_META_CHARSET_RE = re.compile(rb"""charset[\t\n\f\r ]*=[\t\n\f\r ]*(?:"([^"]*)"|'([^']*)'|([^\t\n\f\r ;"']+))""")


def _meta_content_label(content: bytes) -> bytes | None:
    m = _META_CHARSET_RE.search(content)
    if not m:
        return None
    return next(g for g in m.groups() if g is not None)


def _is_letter(buf: bytes, pos: int) -> bool:
    return pos < len(buf) and (0x41 <= buf[pos] <= 0x5A or 0x61 <= buf[pos] <= 0x7A)


def _prescan(body: bytes) -> str | None:
    """HTML prescan for a ``<meta>`` charset within the first 1024 bytes."""
    buf = body[:1024]
    n = len(buf)
    pos = 0
    lower = buf.lower()
    while pos < n:
        if buf.startswith(b"<!--", pos):
            end = buf.find(b"-->", pos + 2)
            if end < 0:
                return None
            pos = end + 3
            continue
        if lower.startswith(b"<meta", pos) and pos + 5 < n and (buf[pos + 5] in _PRESCAN_WS or buf[pos + 5] == 0x2F):
            pos += 6
            seen = set()
            got_pragma = False
            need_pragma = None
            charset = None
            while True:
                attr = _get_attribute(buf, pos)
                if attr is None:
                    break
                name, value, pos = attr
                if name in seen:
                    continue
                seen.add(name)
                if name == b"http-equiv" and value == b"content-type":
                    got_pragma = True
                elif name == b"content" and charset is None:
                    label = _meta_content_label(value)
                    if label is not None:
                        charset = lookup_label(label.decode("latin-1"))
                        need_pragma = True
                elif name == b"charset":
                    charset = lookup_label(value.decode("latin-1"))
                    need_pragma = False
            if pos >= n:
                return None
            if need_pragma is None or (need_pragma and not got_pragma) or charset is None:
                pos += 1
                continue
            if charset in ("utf-16le", "utf-16be"):
                charset = "utf-8"
            if charset == "x-user-defined":
                charset = "windows-1252"
            return charset
        if buf[pos] == 0x3C and (_is_letter(buf, pos + 1) or (buf[pos + 1:pos + 2] == b"/" and _is_letter(buf, pos + 2))):
            while pos < n and buf[pos] not in _PRESCAN_WS and buf[pos] != 0x3E:
                pos += 1
            while True:
                attr = _get_attribute(buf, pos)
                if attr is None:
                    break
                pos = attr[2]
            if pos >= n:
                return None
            pos += 1
            continue
        if buf.startswith((b"<!", b"</", b"<?"), pos):
            end = buf.find(b">", pos + 2)
            if end < 0:
                return None
            pos = end + 1
            continue
        pos += 1
    return None


def choose_encoding(body: bytes, content_type: str | None) -> tuple[str, int]:
    """Return (encoding, bytes of byte-order mark to skip)."""
    if body.startswith(b"\xef\xbb\xbf"):
        return "utf-8", 3
    if body.startswith(b"\xfe\xff"):
        return "utf-16be", 2
    if body.startswith(b"\xff\xfe"):
        return "utf-16le", 2
    enc = lookup_label(_content_type_label(content_type))
    if enc is None:
        enc = _prescan(body)
    return (enc or "utf-8"), 0


def _decode_with(enc: str, data: bytes) -> str:
    if enc.startswith("windows-"):
        return data.decode("latin-1").translate(_windows_table(enc))
    if enc == "koi8-u":
        return "".join(_KOI8_U.get(b) or bytes([b]).decode("koi8_u") for b in data)
    if enc == "x-user-defined":
        return data.decode("latin-1").translate(_X_USER_DEFINED)
    if enc == "replacement":
        return "�" if data else ""
    if enc in ("gbk", "gb18030"):
        return data.decode("gb18030", _gb18030_handler())
    return data.decode(_PY_CODEC[enc], "replace")


def decode_body(body: bytes | None, content_type: str | None = None) -> tuple[str | None, str | None]:
    """Decode a body; returns ``(encoding name, text)``, both None for a None body."""
    if body is None:
        return None, None
    body = bytes(body)
    enc, skip = choose_encoding(body, content_type)
    return enc, _decode_with(enc, body[skip:])
