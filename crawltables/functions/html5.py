"""Title, text and anchor extraction that follows the HTML Living Standard.

Spark has no HTML parser, and the extraction jobs need the answers a browser
would give on broken markup: raw-text ``<script>`` and ``<style>``, RCDATA
``<title>``, comments that hide anchors, tags cut off at the end of a body,
implied ``<head>``/``<body>``, re-opened formatting elements, SVG content and
text misplaced inside tables (moved before the table).  This module
tokenizes one document with the standard's tokenizer states and runs the
parts of tree construction that change *which* text nodes and ``<a>``
elements end up in the document and in what order.  It builds no tree.

It is a per-row helper: Spark calls :func:`extract` from an Arrow-batched
pandas UDF (see :mod:`crawltables.functions.udfs`).
"""

from __future__ import annotations

import re
from html.entities import html5 as _NAMED_REFS

__all__ = ["extract", "decode_references"]

# ---------------------------------------------------------------------------
# Character references
# ---------------------------------------------------------------------------

_REF_RE = re.compile(r"&(?:#([0-9]+);?|#[xX]([0-9a-fA-F]+);?|([A-Za-z0-9]+)(;?))")

# Numeric references to C1 controls are read as windows-1252 bytes, except
# the five byte values windows-1252 leaves undefined.
_C1_REPLACEMENTS = {}
for _b in range(0x80, 0xA0):
    try:
        _C1_REPLACEMENTS[_b] = bytes([_b]).decode("cp1252")
    except UnicodeDecodeError:
        pass
del _b


def _numeric(value: int) -> str:
    if value == 0 or value > 0x10FFFF or 0xD800 <= value <= 0xDFFF:
        return "�"
    return _C1_REPLACEMENTS.get(value) or chr(value)


def _digits(text: str, base: int) -> int:
    """The value of a numeric reference; too long a one is out of range, whatever it says."""
    text = text.lstrip("0")
    return int(text or "0", base) if len(text) <= 8 else 0x110000


def _make_replacer(in_attribute: bool):
    def replace(m: re.Match) -> str:
        dec, hexa, name, semi = m.group(1), m.group(2), m.group(3), m.group(4)
        if dec is not None:
            return _numeric(_digits(dec, 10))
        if hexa is not None:
            return _numeric(_digits(hexa, 16))
        if semi and name + ";" in _NAMED_REFS:
            return _NAMED_REFS[name + ";"]
        # Longest legacy name (one without a semicolon) that prefixes the run.
        for k in range(min(len(name), 32), 1, -1):
            legacy = name[:k]
            if legacy in _NAMED_REFS:
                if in_attribute:
                    nxt = name[k] if k < len(name) else (semi or m.string[m.end():m.end() + 1])
                    if nxt == "=" or nxt.isalnum() and nxt.isascii():
                        return m.group(0)
                return _NAMED_REFS[legacy] + name[k:] + semi
        return m.group(0)

    return replace


_TEXT_REPLACER = _make_replacer(False)
_ATTR_REPLACER = _make_replacer(True)


def decode_references(text: str, in_attribute: bool = False) -> str:
    """Decode character references the way the tokenizer does in text or attributes."""
    if "&" not in text:
        return text
    return _REF_RE.sub(_ATTR_REPLACER if in_attribute else _TEXT_REPLACER, text)


# ---------------------------------------------------------------------------
# Element categories used by tree construction
# ---------------------------------------------------------------------------

_WS = "\t\n\f\r "
_SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button caption "
    "center col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form "
    "frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input keygen li link "
    "listing main marquee menu meta nav noembed noframes noscript object ol p param plaintext pre "
    "script search section select source style summary table tbody td template textarea tfoot th "
    "thead title tr track ul wbr xmp".split()
)
_FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
_SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
_CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
    "footer header hgroup main menu nav ol p search section summary ul".split()
)
_BLOCK_END = frozenset(
    "address article aside blockquote button center details dialog dir div dl fieldset figcaption "
    "figure footer header hgroup listing main menu nav ol pre search section summary ul form".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
_VOID = frozenset("area br embed img keygen wbr input param source track hr image".split())
_HEAD_ONLY = frozenset("base basefont bgsound link meta".split())
_TABLE_PARTS = frozenset("caption col colgroup frame tbody td tfoot th thead tr".split())
# Where text and elements cannot go: they are moved ("foster-parented") before the table.
_TABLE_CONTEXT = frozenset("table tbody thead tfoot tr".split())
_SECTIONS = frozenset("tbody thead tfoot".split())
_CELLS = frozenset("td th".split())

# Start tags that leave SVG or MathML content and go back to HTML.
_BREAKOUT = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li "
    "listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
# Foreign elements whose content is parsed as HTML.
_INTEGRATION = frozenset("foreignobject desc title mi mo mn ms mtext annotation-xml".split())

# Raw-text elements whose character references are decoded (RCDATA); the others
# (script, style, xmp, iframe, noembed, noframes, plaintext) keep their text as is.
_RCDATA = frozenset(("title", "textarea"))

_INITIAL, _BEFORE_HEAD, _IN_HEAD, _AFTER_HEAD, _IN_BODY = range(5)

_TAG_NAME_RE = re.compile(r"[^\t\n\f />]*")
_ATTR_NAME_RE = re.compile(r"[^\t\n\f />=]*")
_UNQUOTED_RE = re.compile(r"[^\t\n\f >]*")
_SKIP_WS_RE = re.compile(r"[\t\n\f ]*")
_DATA_STOP_RE = re.compile(r"[<\x00]")
_END_TAG_RE = {}


def _end_tag_re(name: str) -> re.Pattern:
    pat = _END_TAG_RE.get(name)
    if pat is None:
        pat = _END_TAG_RE[name] = re.compile(r"</" + name + r"[\t\n\f />]", re.I)
    return pat


_SCRIPT_NORMAL_RE = re.compile(r"<!--|</script[\t\n\f />]", re.I)
_SCRIPT_ESCAPED_RE = re.compile(r"-->|</script[\t\n\f />]|<script[\t\n\f />]", re.I)
_SCRIPT_DOUBLE_RE = re.compile(r"-->|</script[\t\n\f />]", re.I)


def _script_end(s: str, pos: int) -> int:
    """Index where the script's raw text ends (start of its end tag, or len)."""
    state = 0
    n = len(s)
    while True:
        if state == 0:
            m = _SCRIPT_NORMAL_RE.search(s, pos)
            if m is None:
                return n
            if m.group()[1] == "/":
                return m.start()
            pos = m.end()
            while pos < n and s[pos] == "-":
                pos += 1
            if pos < n and s[pos] == ">":
                pos += 1
            else:
                state = 1
        elif state == 1:
            m = _SCRIPT_ESCAPED_RE.search(s, pos)
            if m is None:
                return n
            g = m.group()
            if g == "-->":
                state = 0
            elif g[1] == "/":
                return m.start()
            else:
                state = 2
            pos = m.end()
        else:
            m = _SCRIPT_DOUBLE_RE.search(s, pos)
            if m is None:
                return n
            state = 0 if m.group() == "-->" else 1
            pos = m.end()


class _Element:
    __slots__ = ("name", "attrs", "foreign", "cursor", "mark")

    def __init__(self, name, attrs, foreign=False, cursor=None):
        self.name = name
        self.attrs = attrs
        self.foreign = foreign
        self.cursor = cursor     # where this element's content goes; None: the end
        self.mark = None         # for a table: the place just before it


class _Cursor:
    """A position in the output lists, for content placed before a table."""

    __slots__ = ("text", "content", "hrefs")

    def __init__(self, text, content, hrefs):
        self.text, self.content, self.hrefs = text, content, hrefs


_MARKER = _Element("#marker", None)


class _Document:
    """Token sink that keeps the text and anchors of the document being built."""

    def __init__(self):
        self.mode = _INITIAL
        self.stack = []          # open elements below <body>
        self.formatting = []     # active formatting elements and markers
        self.text = []
        self.content = []        # text outside script and style
        self.pending = []        # white space between </head> and <body>
        self.title = None
        self.hrefs = []
        self.template = 0
        self.outside = []        # open and formatting elements around each open template
        self.skip_lf = False
        self.cursors = []        # live cursors, shifted when content is inserted before them
        self.foster = False      # the element being created goes before the current table

    # -- output ------------------------------------------------------------
    def _cursor(self):
        """Where content goes now: before the table when fostering, else the current node's place."""
        if self.foster:
            for el in reversed(self.stack):
                if el.name == "table" and not el.foreign:
                    return el.mark
        return self.stack[-1].cursor if self.stack else None

    def _insert(self, kind: str, value, cursor):
        out = getattr(self, kind)
        pos = getattr(cursor, kind)
        out.insert(pos, value)
        for c in self.cursors:
            if c is not cursor and getattr(c, kind) >= pos:
                setattr(c, kind, getattr(c, kind) + 1)
        setattr(cursor, kind, pos + 1)

    def _emit(self, data: str, in_script_or_style: bool = False):
        if self.template or not data:
            return
        cursor = self._cursor()
        if cursor is None:
            self.text.append(data)
            if not in_script_or_style:
                self.content.append(data)
            return
        self._insert("text", data, cursor)
        if not in_script_or_style:
            self._insert("content", data, cursor)

    def _open_template(self):
        """A template's contents are a document of their own: nothing outside is open in it."""
        self.template += 1
        self.outside.append((self.stack, self.formatting))
        self.stack, self.formatting = [], []

    def _close_template(self):
        self.template -= 1
        self.stack, self.formatting = self.outside.pop()

    def _flush_pending(self):
        if self.pending:
            for p in self.pending:
                self._emit(p)
            self.pending = []

    def _new_element(self, name, attrs):
        cursor = self._cursor()
        el = _Element(name, attrs, cursor=cursor)
        if name == "a" and not self.template:
            if cursor is None:
                self.hrefs.append(attrs.get("href"))
            else:
                self._insert("hrefs", attrs.get("href"), cursor)
        return el

    # -- mode changes ------------------------------------------------------
    def _to_body(self):
        if self.mode < _IN_BODY:
            self.mode = _IN_BODY
            self._flush_pending()

    def characters(self, data: str):
        """Character tokens from the data state (NUL kept for tree construction)."""
        if self.skip_lf:
            self.skip_lf = False
            if data.startswith("\n"):
                data = data[1:]
        if not data:
            return
        if self.mode < _IN_HEAD:
            stripped = data.lstrip(_WS)
            if not stripped:
                return
            data = stripped
            self.mode = _IN_HEAD
        if self.mode in (_IN_HEAD, _AFTER_HEAD):
            stripped = data.lstrip(_WS)
            lead = data[: len(data) - len(stripped)]
            if lead:
                if self.mode == _AFTER_HEAD:
                    self.pending.append(lead)
                else:
                    self._emit(lead)
            if not stripped:
                return
            data = stripped
            self._to_body()
        if "\x00" in data:
            data = data.replace("\x00", "�" if self.in_foreign() else "")
            if not data:
                return
        if self.stack and self.stack[-1].name in _TABLE_CONTEXT and data.strip(_WS):
            self.foster = True
            self._reconstruct()
            self._emit(data)
            self.foster = False
            return
        if self.in_foreign():
            # In SVG, script and style are ordinary elements.
            self._emit(data, any(el.foreign and el.name in ("script", "style") for el in self.stack))
            return
        self._reconstruct()
        self._emit(data)

    def text_element(self, name: str, data: str):
        """Contents of a title, textarea, script, style or other raw-text element."""
        if name == "title" and self.title is None and not self.template:
            self.title = data
        if name == "textarea" and data.startswith("\n"):
            data = data[1:]
        self._emit(data, name in ("script", "style"))

    # -- start tags ----------------------------------------------------------
    def in_foreign(self) -> bool:
        """True when the current node is an SVG or MathML element outside an integration point."""
        return bool(self.stack) and self.stack[-1].foreign and self.stack[-1].name not in _INTEGRATION

    def _pop_foreign(self):
        while self.stack and self.stack[-1].foreign and self.stack[-1].name not in _INTEGRATION:
            self.stack.pop()

    def start_tag(self, name: str, attrs: dict, self_closing: bool = False) -> str | None:
        """Process a start tag; returns the name of a text element to enter, if any."""
        self.skip_lf = False
        if self.mode == _IN_BODY and self.in_foreign():
            if name in _BREAKOUT or (name == "font" and ({"color", "face", "size"} & attrs.keys())):
                self._pop_foreign()
            else:
                el = self._new_element(name, attrs)
                el.foreign = True
                if not self_closing:
                    self.stack.append(el)
                return None
        while True:
            mode = self.mode
            if mode == _INITIAL:
                self.mode = _BEFORE_HEAD
                if name == "html":
                    return None
                continue
            if mode == _BEFORE_HEAD:
                if name == "html":
                    return None
                self.mode = _IN_HEAD
                if name == "head":
                    return None
                continue
            if mode in (_IN_HEAD, _AFTER_HEAD):
                if name in ("html", "head"):
                    return None
                if name in _HEAD_ONLY:
                    return None
                if name in ("title", "style", "script", "noframes"):
                    return name
                if name == "template":
                    self._open_template()
                    return None
                if mode == _IN_HEAD:
                    self.mode = _AFTER_HEAD
                    continue
                self._to_body()
                if name == "body":
                    return None
                continue
            return self._body_start(name, attrs, self_closing)

    def _in_table_scope(self, names):
        for el in reversed(self.stack):
            if el.name in names:
                return True
            if el.name in ("table", "template", "html"):
                return False
        return False

    def _close_cell(self):
        while self.stack:
            if self.stack.pop().name in _CELLS:
                break
        while self.formatting:
            if self.formatting.pop() is _MARKER:
                break

    def _clear_to(self, names):
        while self.stack and self.stack[-1].name not in names:
            self.stack.pop()

    def _table_start(self, name, attrs):
        """Table structure tags; returns True when the tag was handled here."""
        if name in _CELLS or name in ("tr", "caption", "col", "colgroup") or name in _SECTIONS:
            if not self._in_table_scope(("table",)):
                return name in _TABLE_PARTS          # stray table parts outside a table are ignored
            if self._in_table_scope(_CELLS):
                self._close_cell()
            if name == "caption":
                self._clear_to(("table",))
                self._push(name, attrs)
                self.formatting.append(_MARKER)
            elif name in ("col", "colgroup"):
                self._clear_to(("table",))
            elif name in _SECTIONS:
                self._clear_to(("table",))
                self._push(name, attrs)
            elif name == "tr":
                self._clear_to(_SECTIONS | {"table"})
                if self.stack[-1].name == "table":
                    self._push("tbody", {})
                self._push(name, attrs)
            else:
                self._clear_to(_SECTIONS | {"table", "tr"})
                if self.stack[-1].name == "table":
                    self._push("tbody", {})
                if self.stack[-1].name in _SECTIONS:
                    self._push("tr", {})
                self._push(name, attrs)
                self.formatting.append(_MARKER)
            return True
        if name == "table" and self._in_table_scope(("table",)) and self.stack[-1].name in _TABLE_CONTEXT:
            self._pop_until(("table",))
            return False
        return False

    def _body_start(self, name, attrs, self_closing=False):
        if self._table_start(name, attrs):
            return None
        if (
            self.stack and self.stack[-1].name in _TABLE_CONTEXT
            and name not in ("style", "script", "template", "table")
        ):
            self.foster = True
            try:
                return self._body_start_inner(name, attrs, self_closing)
            finally:
                self.foster = False
        return self._body_start_inner(name, attrs, self_closing)

    def _body_start_inner(self, name, attrs, self_closing=False):
        if name in ("html", "body", "head") or name in _TABLE_PARTS:
            return None
        if name in _HEAD_ONLY:
            return None
        if name in ("title", "style", "script", "noframes"):
            return name
        if name == "template":
            self._open_template()
            return None
        if name in _CLOSES_P:
            self._close_p_in_button_scope()
            self._push(name, attrs)
        elif name in _HEADINGS:
            self._close_p_in_button_scope()
            if self.stack and self.stack[-1].name in _HEADINGS:
                self.stack.pop()
            self._push(name, attrs)
        elif name in ("pre", "listing"):
            self._close_p_in_button_scope()
            self._push(name, attrs)
            self.skip_lf = True
        elif name == "li" or name in ("dd", "dt"):
            names = ("li",) if name == "li" else ("dd", "dt")
            for el in reversed(self.stack):
                if el.name in names:
                    self._generate_implied_end(exclude=el.name)
                    self._pop_until((el.name,))
                    break
                if el.name in _SPECIAL and el.name not in ("address", "div", "p"):
                    break
            self._close_p_in_button_scope()
            self._push(name, attrs)
        elif name == "plaintext":
            self._close_p_in_button_scope()
            self._push(name, attrs)
            return "plaintext"
        elif name == "button":
            if self._in_scope("button"):
                self._generate_implied_end()
                self._pop_until(("button",))
            self._reconstruct()
            self._push(name, attrs)
        elif name == "a":
            for el in reversed(self.formatting):
                if el is _MARKER:
                    break
                if el.name == "a":
                    self._adoption("a")
                    if el in self.formatting:
                        self.formatting.remove(el)
                    if el in self.stack:
                        self.stack.remove(el)
                    break
            self._reconstruct()
            self._push_formatting(self._push(name, attrs))
        elif name in _FORMATTING:
            self._reconstruct()
            if name == "nobr" and self._in_scope("nobr"):
                self._adoption("nobr")
                self._reconstruct()
            self._push_formatting(self._push(name, attrs))
        elif name in ("applet", "marquee", "object"):
            self._reconstruct()
            self._push(name, attrs)
            self.formatting.append(_MARKER)
        elif name == "table":
            self._close_p_in_button_scope()
            cursor = self._cursor()
            el = self._push(name, attrs)
            el.mark = (
                _Cursor(len(self.text), len(self.content), len(self.hrefs)) if cursor is None
                else _Cursor(cursor.text, cursor.content, cursor.hrefs)
            )
            self.cursors.append(el.mark)
        elif name in _VOID:
            if name == "hr":
                self._close_p_in_button_scope()
            else:
                self._reconstruct()
        elif name == "textarea":
            return "textarea"
        elif name == "xmp":
            self._close_p_in_button_scope()
            self._reconstruct()
            return "xmp"
        elif name in ("iframe", "noembed"):
            return name
        elif name in ("svg", "math"):
            self._reconstruct()
            el = self._push(name, attrs)
            el.foreign = True
            if self_closing:
                self.stack.pop()
        elif name in ("optgroup", "option"):
            if self.stack and self.stack[-1].name == "option":
                self.stack.pop()
            self._reconstruct()
            self._push(name, attrs)
        else:
            self._reconstruct()
            self._push(name, attrs)
        return None

    # -- end tags ------------------------------------------------------------
    def end_tag(self, name: str):
        self.skip_lf = False
        mode = self.mode
        if mode < _IN_BODY:
            if name == "template" and self.template:
                self._close_template()
                return
            if mode == _INITIAL:
                if name in ("head", "body", "html", "br"):
                    self.mode = _BEFORE_HEAD
                    mode = _BEFORE_HEAD
                else:
                    return
            if mode == _BEFORE_HEAD:
                if name in ("head", "body", "html", "br"):
                    self.mode = mode = _IN_HEAD
                else:
                    return
            if mode == _IN_HEAD:
                if name == "head":
                    self.mode = _AFTER_HEAD
                    return
                if name in ("body", "html", "br"):
                    self.mode = mode = _AFTER_HEAD
                else:
                    return
            if mode == _AFTER_HEAD:
                if name in ("body", "html", "br"):
                    self._to_body()
                else:
                    return
        self._body_end(name)

    def _table_end(self, name) -> bool:
        """Table structure end tags; returns True when the tag was handled here."""
        if name in _CELLS:
            if self._in_table_scope((name,)):
                self._generate_implied_end()
                self._close_cell()
            return True
        if name == "caption":
            if self._in_table_scope(("caption",)):
                self._pop_until(("caption",))
                while self.formatting and self.formatting.pop() is not _MARKER:
                    pass
            return True
        if name in ("tr",) or name in _SECTIONS or name == "table":
            if not self._in_table_scope((name,)):
                return name != "table" or not any(el.name == "table" for el in self.stack)
            while self._in_table_scope(_CELLS):
                self._close_cell()
            self._pop_until((name,))
            return True
        if name in ("col", "colgroup") and self._in_table_scope(("table",)):
            return True
        return False

    def _body_end(self, name):
        if self._in_table_scope(("table",)) and self._table_end(name):
            return
        if self.stack and self.stack[-1].foreign:
            if name in ("br", "p") and self.in_foreign():
                self._pop_foreign()
            else:
                for i in range(len(self.stack) - 1, -1, -1):
                    el = self.stack[i]
                    if not el.foreign:
                        break
                    if el.name == name:
                        del self.stack[i:]
                        return
        if name == "template":
            if self.template:
                self._close_template()
            return
        if name in ("body", "html"):
            return
        if name in _BLOCK_END:
            if self._in_scope(name):
                self._generate_implied_end()
                self._pop_until((name,))
        elif name == "p":
            if self._in_scope("p", button=True):
                self._generate_implied_end(exclude="p")
                self._pop_until(("p",))
        elif name == "li":
            if self._in_scope("li", list_item=True):
                self._generate_implied_end(exclude="li")
                self._pop_until(("li",))
        elif name in ("dd", "dt"):
            if self._in_scope(name):
                self._generate_implied_end(exclude=name)
                self._pop_until((name,))
        elif name in _HEADINGS:
            if any(self._in_scope(h) for h in _HEADINGS):
                self._generate_implied_end()
                self._pop_until(_HEADINGS)
        elif name in _FORMATTING:
            self._adoption(name)
        elif name in ("applet", "marquee", "object"):
            if self._in_scope(name):
                self._generate_implied_end()
                self._pop_until((name,))
                while self.formatting:
                    if self.formatting.pop() is _MARKER:
                        break
        elif name == "br":
            self._reconstruct()
        else:
            self._any_other_end(name)

    def _any_other_end(self, name):
        for i in range(len(self.stack) - 1, -1, -1):
            el = self.stack[i]
            if el.name == name:
                self._generate_implied_end(exclude=name)
                del self.stack[i:]
                return
            if el.name in _SPECIAL:
                return

    # -- tree-construction helpers -------------------------------------------
    def _push(self, name, attrs):
        el = self._new_element(name, attrs)
        self.stack.append(el)
        return el

    def _push_formatting(self, el):
        same = 0
        for i in range(len(self.formatting) - 1, -1, -1):
            other = self.formatting[i]
            if other is _MARKER:
                break
            if other.name == el.name and other.attrs == el.attrs:
                same += 1
                if same == 3:
                    del self.formatting[i]
                    break
        self.formatting.append(el)

    def _in_scope(self, name, button=False, list_item=False):
        for el in reversed(self.stack):
            if el.name == name:
                return True
            if el.name in _SCOPE_BOUNDARY:
                return False
            if button and el.name == "button":
                return False
            if list_item and el.name in ("ol", "ul"):
                return False
        return False

    def _close_p_in_button_scope(self):
        if self._in_scope("p", button=True):
            self._generate_implied_end(exclude="p")
            self._pop_until(("p",))

    def _generate_implied_end(self, exclude=None):
        while self.stack and self.stack[-1].name in _IMPLIED_END and self.stack[-1].name != exclude:
            self.stack.pop()

    def _pop_until(self, names):
        while self.stack:
            if self.stack.pop().name in names:
                return

    def _reconstruct(self):
        fmt = self.formatting
        if not fmt:
            return
        last = fmt[-1]
        if last is _MARKER or any(last is el for el in reversed(self.stack)):
            return
        i = len(fmt) - 1
        while i > 0:
            prev = fmt[i - 1]
            if prev is _MARKER or any(prev is el for el in reversed(self.stack)):
                break
            i -= 1
        for j in range(i, len(fmt)):
            old = fmt[j]
            fmt[j] = self._push(old.name, old.attrs)

    def _index(self, seq, el):
        for i, x in enumerate(seq):
            if x is el:
                return i
        return -1

    def _adoption(self, subject):
        stack, fmt = self.stack, self.formatting
        if stack and stack[-1].name == subject and self._index(fmt, stack[-1]) < 0:
            stack.pop()
            return
        for _ in range(8):
            fe = None
            for el in reversed(fmt):
                if el is _MARKER:
                    break
                if el.name == subject:
                    fe = el
                    break
            if fe is None:
                self._any_other_end(subject)
                return
            si = self._index(stack, fe)
            if si < 0:
                fmt.remove(fe)
                return
            if not self._in_scope_element(fe):
                return
            furthest = None
            for el in stack[si + 1:]:
                if el.name in _SPECIAL:
                    furthest = el
                    break
            if furthest is None:
                del stack[si:]
                fmt.remove(fe)
                return
            bookmark = self._index(fmt, fe)
            node = last = furthest
            node_index = self._index(stack, furthest)
            inner = 0
            while True:
                inner += 1
                node_index -= 1
                node = stack[node_index]
                if node is fe:
                    break
                fi = self._index(fmt, node)
                if inner > 3 and fi >= 0:
                    del fmt[fi]
                    if fi < bookmark:
                        bookmark -= 1
                    fi = -1
                if fi < 0:
                    del stack[node_index]
                    continue
                clone = self._new_element(node.name, node.attrs)
                fmt[fi] = clone
                stack[node_index] = clone
                node = clone
                if last is furthest:
                    bookmark = fi + 1
                last = node
            clone = self._new_element(fe.name, fe.attrs)
            fi = self._index(fmt, fe)
            del fmt[fi]
            if fi < bookmark:
                bookmark -= 1
            fmt.insert(min(bookmark, len(fmt)), clone)
            stack.remove(fe)
            stack.insert(self._index(stack, furthest) + 1, clone)

    def _in_scope_element(self, target):
        for el in reversed(self.stack):
            if el is target:
                return True
            if el.name in _SCOPE_BOUNDARY:
                return False
        return False

    def finish(self):
        self._flush_pending()


def _read_tag(s: str, i: int, n: int):
    """Tokenize a tag whose name starts at ``i``.

    Returns ``(name, attrs, end, self_closing)`` or ``None`` when the input
    ends inside the tag, in which case the tag is dropped.
    """
    m = _TAG_NAME_RE.match(s, i)
    name = m.group().lower().replace("\x00", "�")
    j = m.end()
    attrs = {}
    while True:
        j = _SKIP_WS_RE.match(s, j).end()
        if j >= n:
            return None
        c = s[j]
        if c == ">":
            return name, attrs, j + 1, False
        if c == "/":
            j += 1
            if j >= n:
                return None
            if s[j] == ">":
                return name, attrs, j + 1, True
            continue
        # attribute name; a leading '=' belongs to the name
        start = j
        if c == "=":
            j += 1
        j = _ATTR_NAME_RE.match(s, j).end()
        aname = s[start:j].lower().replace("\x00", "�")
        j = _SKIP_WS_RE.match(s, j).end()
        if j >= n:
            return None
        value = ""
        if s[j] == "=":
            j = _SKIP_WS_RE.match(s, j + 1).end()
            if j >= n:
                return None
            q = s[j]
            if q == '"' or q == "'":
                k = s.find(q, j + 1)
                if k < 0:
                    return None
                value = s[j + 1:k]
                j = k + 1
                if j < n and s[j] not in _WS and s[j] not in "/>":
                    pass  # missing white space between attributes: reconsume
            elif q == ">":
                pass
            else:
                k = _UNQUOTED_RE.match(s, j).end()
                value = s[j:k]
                j = k
            if value:
                if "\x00" in value:
                    value = value.replace("\x00", "�")
                value = decode_references(value, in_attribute=True)
        if aname not in attrs:
            attrs[aname] = value


def _comment_end(s: str, i: int) -> int:
    """Given ``i`` just after ``<!--``, return the index after the comment."""
    if s.startswith(">", i):
        return i + 1
    if s.startswith("->", i):
        return i + 2
    j = i
    while True:
        k = s.find("--", j)
        if k < 0:
            return len(s)
        e = k + 2
        while e < len(s) and s[e] == "-":
            e += 1
        if e < len(s) and s[e] == ">":
            return e + 1
        if s.startswith("!>", e):
            return e + 2
        j = k + 1


def extract(html: str | None):
    """Return ``(title, text, page_content, hrefs)`` for one document.

    ``title`` is the first title element's text or ``None``; ``text`` joins
    every text node; ``page_content`` leaves out script and style text;
    ``hrefs`` lists each ``<a>`` element's href (``None`` when absent).
    """
    if html is None:
        return None, None, None, None
    s = html.replace("\r\n", "\n").replace("\r", "\n") if "\r" in html else html
    n = len(s)
    doc = _Document()
    i = 0
    while i < n:
        m = _DATA_STOP_RE.search(s, i)
        j = m.start() if m else n
        if j > i:
            doc.characters(decode_references(s[i:j]))
        if j >= n:
            break
        if s[j] == "\x00":
            doc.characters("\x00")
            i = j + 1
            continue
        # s[j] == '<'
        k = j + 1
        if k >= n:
            doc.characters("<")
            break
        c = s[k]
        if c.isascii() and c.isalpha():
            tag = _read_tag(s, k, n)
            if tag is None:
                break
            name, attrs, i, self_closing = tag
            enter = doc.start_tag(name, attrs, self_closing)
            if enter is not None:
                if enter == "plaintext":
                    doc.text_element("plaintext", s[i:].replace("\x00", "�"))
                    break
                if enter == "script":
                    e = _script_end(s, i)
                else:
                    em = _end_tag_re(enter).search(s, i)
                    e = em.start() if em else n
                data = s[i:e].replace("\x00", "�")
                if enter in _RCDATA:
                    data = decode_references(data)
                doc.text_element(enter, data)
                if e >= n:
                    break
                tag = _read_tag(s, e + 2, n)
                if tag is None:
                    break
                i = tag[2]
            continue
        if c == "/":
            k += 1
            if k >= n:
                doc.characters("</")
                break
            c = s[k]
            if c.isascii() and c.isalpha():
                tag = _read_tag(s, k, n)
                if tag is None:
                    break
                doc.end_tag(tag[0])
                i = tag[2]
            elif c == ">":
                i = k + 1
            else:
                e = s.find(">", k)
                i = n if e < 0 else e + 1
            continue
        if c == "!":
            if s.startswith("--", k + 1):
                i = _comment_end(s, k + 3)
            elif s.startswith("[CDATA[", k + 1) and doc.in_foreign():
                e = s.find("]]>", k + 8)
                doc.characters(s[k + 8:] if e < 0 else s[k + 8:e])
                i = n if e < 0 else e + 3
            else:
                e = s.find(">", k + 1)
                i = n if e < 0 else e + 1
            continue
        if c == "?":
            e = s.find(">", k)
            i = n if e < 0 else e + 1
            continue
        doc.characters("<")
        i = k
    doc.finish()
    return doc.title, "".join(doc.text), "".join(doc.content), doc.hrefs
