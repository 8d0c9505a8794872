"""Field extraction from stored web pages.

Pages are unescaped, often malformed HTML, so they are parsed leniently with
the standard library's tokenizer into a small element tree, once per page, and
every requested field is read from that one tree. The work runs inside
``mapInArrow`` on the executors: each task parses the pages of its own input
split, and only the extracted (small) fields leave the task. Callers select
and filter pages before extraction so that bodies are never shuffled.

Selectors are tuples, not strings. A :class:`Field` walks a path of
:class:`Step` s from the document (``"//"`` any depth, ``"/"`` children), each
naming a tag (or several, or ``"*"``) and optionally one attribute whose whole
value must match, then takes one of:

* ``"text"``    the direct text children of the matched elements
* ``"texts"``   every text node of the elements below the matched ones, not their own
* ``"own_text"`` per matched element, its direct text joined (NULL if none)
* ``"string"``  all text below each matched element, joined
* ``"attr:X"``  attribute ``X`` of the matched elements
* ``"raw"``     the source between the first match's start and end tag with
  tags and comments removed, entities and whitespace as written

``many=False`` gives the first value in document order (or NULL), ``many=True``
all values (``[]`` when none).
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID = frozenset("area base br col embed hr img input link meta param source track wbr keygen command".split())
BLOCK = frozenset(("address article aside blockquote details dialog dd div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section table ul").split())
FORMATTING = frozenset("b i em strong u s small big font tt strike".split())
LIST_SCOPE = frozenset(("ul", "ol"))
# Start tags that close an open element of the listed names within a scope.
IMPLIED_CLOSE = {
    "li": (("li",), LIST_SCOPE),
    "dt": (("dt", "dd"), frozenset(["dl"])),
    "dd": (("dt", "dd"), frozenset(["dl"])),
    "td": (("td", "th"), frozenset(["tr", "table"])),
    "th": (("td", "th"), frozenset(["tr", "table"])),
    "tr": (("tr",), frozenset(["table"])),
    "option": (("option",), frozenset(["select"])),
}
SKIP_LINK_SCHEMES = ("javascript:", "mailto:")


@dataclass(frozen=True)
class Step:
    axis: str                       # "//" or "/"
    tag: str | tuple[str, ...]      # tag name(s) or "*"
    attr: tuple[str, str] | None = None


@dataclass(frozen=True)
class Field:
    name: str
    path: tuple[Step, ...]
    take: str = "text"
    many: bool = False
    resolve_links: bool = False     # resolve attribute values against the page URL


def path(*steps) -> tuple[Step, ...]:
    """Build a path from ``(axis, tag[, (attr, value)])`` tuples."""
    return tuple(Step(*s) for s in steps)


@dataclass(eq=False)
class Element:
    tag: str
    attrs: dict
    parent: "Element | None"
    children: list = field(default_factory=list)
    start: int = 0          # offset just after the start tag
    end: int | None = None  # offset of the tag that closed it
    seq: int = 0            # position in document order
    last: int = 0           # seq of the last element inside it


class _TreeBuilder(HTMLParser):
    def __init__(self, source: str, offsets: bool = True):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.offsets = offsets
        self.line_starts = [0]
        i = source.find("\n") if offsets else -1
        while i != -1:
            self.line_starts.append(i + 1)
            i = source.find("\n", i + 1)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self.open: dict[str, int] = {}  # elements on the stack by tag
        self.after_comment = False
        self.by_tag: dict[str, list[Element]] = {}
        self.count = 0

    def _offset(self) -> int:
        if not self.offsets:
            return 0
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _close_to(self, index: int, at: int) -> None:
        while len(self.stack) > index:
            el = self.stack.pop()
            self.open[el.tag] -= 1
            el.end = at
            el.last = self.count

    def _find(self, tag: str, stop=frozenset()) -> int:
        if not self.open.get(tag):
            return -1
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if t in stop:
                return -1
        return -1

    @staticmethod
    def _local(tag: str) -> str:
        return tag.rsplit(":", 1)[-1] if ":" in tag else tag

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, self.get_starttag_text() or "", void=False)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, self.get_starttag_text() or "", void=True)

    def _start(self, tag, attrs, text, void):
        if ":" in tag:
            tag = self._local(tag)
        at = self._offset()
        stack = self.stack
        if tag in BLOCK and len(stack) > 1:
            # Formatting elements left open (an unclosed <b>) and an open <p> end here.
            i = len(stack) - 1
            while i > 0 and stack[i].tag in FORMATTING:
                i -= 1
            if i > 0 and stack[i].tag == "p":
                i -= 1
            if i < len(stack) - 1:
                self._close_to(i + 1, at)
        rule = IMPLIED_CLOSE.get(tag)
        if rule is not None:
            names, scope = rule
            i = max(self._find(n, scope) for n in names)
            if i > 0:
                self._close_to(i, at)
        parent = stack[-1]
        self.count += 1
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs} if attrs else {}, parent,
                     start=at + len(text), seq=self.count)
        parent.children.append(el)
        bucket = self.by_tag.get(tag)
        if bucket is None:
            self.by_tag[tag] = [el]
        else:
            bucket.append(el)
        if void or tag in VOID:
            el.end = el.start
            el.last = el.seq
        else:
            stack.append(el)
            self.open[tag] = self.open.get(tag, 0) + 1

    def handle_endtag(self, tag):
        tag = self._local(tag)
        i = self._find(tag)
        if i > 0:
            self._close_to(i, self._offset())

    def handle_data(self, data):
        """Add text, joined to the text right before it: a stray '<' reaches the parser in pieces."""
        children = self.stack[-1].children
        if children and isinstance(children[-1], str) and not self.after_comment:
            children[-1] += data
        else:
            children.append(data)
        self.after_comment = False

    def handle_comment(self, data):
        self.after_comment = True

    def finish(self) -> Element:
        self.close()
        self._close_to(1, len(self.source))
        self.root.last = self.count
        self.root.by_tag = self.by_tag
        return self.root


def parse(source: str, offsets: bool = True) -> Element:
    """The element tree of ``source``; ``offsets`` records source positions (for raw text)."""
    builder = _TreeBuilder(source, offsets)
    builder.feed(source)
    return builder.finish()


def _matches(el: Element, step: Step) -> bool:
    if step.tag != "*":
        if isinstance(step.tag, tuple):
            if el.tag not in step.tag:
                return False
        elif el.tag != step.tag:
            return False
    if step.attr is not None:
        name, value = step.attr
        return el.attrs.get(name) == value
    return True


def _descendants(el: Element):
    todo = list(reversed([c for c in el.children if isinstance(c, Element)]))
    while todo:
        node = todo.pop()
        yield node
        todo.extend(reversed([c for c in node.children if isinstance(c, Element)]))


def _inside(seq: int, current: list[Element]) -> bool:
    """Is element ``seq`` strictly inside one of ``current`` (document-ordered)?"""
    if len(current) == 1:
        return current[0].seq < seq <= current[0].last
    starts = [c.seq for c in current]
    i = bisect.bisect_left(starts, seq) - 1
    while i >= 0:
        if current[i].seq < seq <= current[i].last:
            return True
        if current[i].last < seq and current[i].parent is current[0].parent:
            return False
        i -= 1
    return False


def select(root: Element, steps: tuple[Step, ...]) -> list[Element]:
    """Elements matched by ``steps``, in document order, without repeats."""
    index = getattr(root, "by_tag", None)
    current = [root]
    for step in steps:
        if step.axis == "//" and index is not None and step.tag != "*":
            tags = step.tag if isinstance(step.tag, tuple) else (step.tag,)
            pool = [el for t in tags for el in index.get(t, ())]
            if len(tags) > 1:
                pool.sort(key=lambda n: n.seq)
            out = [n for n in pool if _matches(n, step) and _inside(n.seq, current)]
        else:
            seen, out = set(), []
            for el in current:
                cands = _descendants(el) if step.axis == "//" else (c for c in el.children if isinstance(c, Element))
                for node in cands:
                    if id(node) not in seen and _matches(node, step):
                        seen.add(id(node))
                        out.append(node)
            out.sort(key=lambda n: n.seq)
        current = out
    return current


def _text_nodes(el: Element):
    """Text nodes in page order; pages nest deeper than Python calls may."""
    waiting = [iter(el.children)]
    while waiting:
        for c in waiting[-1]:
            if isinstance(c, str):
                yield c
            else:
                waiting.append(iter(c.children))
                break
        else:
            waiting.pop()


class _RawText(HTMLParser):
    """Source text of an element as written, from just after its start tag to its
    matching end tag (same-name elements nest), or to the end of the document.
    Tags, comments and declarations are removed; entities and whitespace stay."""

    def __init__(self, source: str, tag: str):
        super().__init__(convert_charrefs=False)
        self.source = source
        self.tag = tag
        self.depth = 1
        self.stop: int | None = None
        self.events: list[tuple[int, bool]] = []
        self.line_starts = [0]
        i = source.find("\n")
        while i != -1:
            self.line_starts.append(i + 1)
            i = source.find("\n", i + 1)

    def _pos(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _mark(self, keep: bool):
        if self.stop is None:
            self.events.append((self._pos(), keep))

    def handle_starttag(self, tag, attrs):
        if tag == self.tag and tag not in VOID:
            self.depth += 1
        self._mark(False)

    def handle_endtag(self, tag):
        if self.stop is None and tag == self.tag:
            self.depth -= 1
            if self.depth == 0:
                self.stop = self._pos()
                return
        self._mark(False)

    def handle_startendtag(self, tag, attrs): self._mark(False)
    def handle_comment(self, data): self._mark(False)
    def handle_decl(self, decl): self._mark(False)
    def handle_pi(self, data): self._mark(False)
    def unknown_decl(self, data): self._mark(False)
    def handle_data(self, data): self._mark(True)
    def handle_entityref(self, name): self._mark(True)
    def handle_charref(self, name): self._mark(True)

    def text(self) -> str:
        self.feed(self.source)
        if self.stop is None:
            self.close()
        end = self.stop if self.stop is not None else len(self.source)
        out = []
        ev = [e for e in self.events if e[0] < end] + [(end, False)]
        for (pos, keep), (nxt, _) in zip(ev, ev[1:]):
            if keep:
                out.append(self.source[pos:nxt])
        return "".join(out)


def raw_text(source: str, el: Element) -> str:
    """Source text inside element ``el`` with tags and comments removed."""
    return _RawText(source[el.start:], el.tag).text()


def resolve_link(base: str | None, href: str | None) -> str | None:
    """An href made absolute against ``base``; javascript:, mailto: and empty links give None."""
    if href is None:
        return None
    h = href.strip()
    if not h or h.lower().startswith(SKIP_LINK_SCHEMES):
        return None
    try:
        return urljoin(base or "", h)
    except ValueError:
        return None


def evaluate(source: str, root: Element, f: Field, base: str | None = None):
    """The value (or values) of one field over a parsed page."""
    els = select(root, f.path)
    values: list[str] = []
    if f.take == "raw":
        values = [raw_text(source, els[0])] if els else []
    elif f.take == "text":
        for el in els:
            values.extend(c for c in el.children if isinstance(c, str))
            if values and not f.many:
                break
    elif f.take == "texts":
        seen = set()
        for el in els:
            if id(el) in seen:
                continue
            for d in _descendants(el):
                seen.add(id(d))
            for c in el.children:
                if isinstance(c, Element):
                    values.extend(_text_nodes(c))
    elif f.take == "own_text":
        for el in els:
            own = [c for c in el.children if isinstance(c, str)]
            values.append("".join(own) if own else None)
    elif f.take == "string":
        values = ["".join(_text_nodes(el)) for el in els]
    elif f.take.startswith("attr:"):
        name = f.take[5:]
        values = [el.attrs[name] for el in els if name in el.attrs]
        if f.resolve_links:
            values = [v for v in (resolve_link(base, x) for x in values) if v is not None]
    else:
        raise ValueError(f"unknown take {f.take!r}")
    if f.many:
        return values
    return values[0] if values else None


def extract_record(source: str | None, fields: tuple[Field, ...], base: str | None = None) -> list:
    """All fields of one page from a single parse; a missing page gives NULL / [] fields."""
    if source is None:
        return [([] if f.many else None) for f in fields]
    root = parse(source, offsets=any(f.take == "raw" for f in fields))
    return [evaluate(source, root, f, base) for f in fields]


def extract_fields(df, html_col: str, fields, keep=None, base_col: str | None = None):
    """Parse ``html_col`` once per row and add one column per :class:`Field`.

    ``keep`` lists the input columns passed through (default: all but the
    HTML). String fields are ``string``; ``many`` fields are ``array<string>``.
    """
    import pyarrow as pa
    from pyspark.sql.types import ArrayType, StringType, StructField, StructType

    fields = tuple(fields)
    keep = [c for c in (keep if keep is not None else df.columns) if c != html_col]
    needed = list(dict.fromkeys(keep + [html_col] + ([base_col] if base_col else [])))
    src = df.select(*needed)
    out_schema = StructType([src.schema[c] for c in keep] + [
        StructField(f.name, ArrayType(StringType()) if f.many else StringType(), True) for f in fields])
    arrow_types = [pa.list_(pa.string()) if f.many else pa.string() for f in fields]

    def run(batches):
        for batch in batches:
            html = batch.column(html_col).to_pylist()
            bases = batch.column(base_col).to_pylist() if base_col else [None] * len(html)
            cols = [[] for _ in fields]
            for source, base in zip(html, bases):
                for i, v in enumerate(extract_record(source, fields, base)):
                    cols[i].append(v)
            arrays = [batch.column(c) for c in keep] + [pa.array(v, type=t) for v, t in zip(cols, arrow_types)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [f.name for f in fields])

    return src.mapInArrow(run, out_schema)
