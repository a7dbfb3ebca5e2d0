"""Pull the raw text fragments of a fetched match page (the per-row helper of the page pass).

This module only depends on the Python standard library and pyarrow, so it can be
shipped to executors by value. One pass over the page numbers its elements in document
order and files each under the names of the selectors it meets; an element's content is
then a range of numbers, so every later look-up is a search in a short sorted list. Pages of
one site repeat their tags, so a task reads each spelling of a tag once. Interpreting the texts (goal
minutes, substitutions, assist groups, card colours, lineup merging) happens in Spark.

Text helpers follow the usual conventions of HTML text extraction:

* ``text``: all descendant text joined as it stands;
* ``stripped``: every text piece stripped, empty pieces dropped, joined with a
  separator (nothing by default).

Texts that the jobs clean are NFKC-normalised and stripped here, where that is cheap. Assists and
substitutions are only normalised, as the jobs cut them up first. Team names are returned untouched.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"})

# Page selectors. Several hold generated class names and may need replacing when the
# source site changes its markup; they are kept together here.
DATE_CLASS = "ssrcss-1hjuztf-Date ejf0oom1"
VENUE_CLASS_SUFFIX = "Venue"
ATTENDANCE_CLASS = "ssrcss-13d7g0c-AttendanceValue"
HOME_TEAM_CLASS = "ssrcss-bon2fo-WithInlineFallback-TeamHome"
AWAY_TEAM_CLASS = "ssrcss-nvj22c-WithInlineFallback-TeamAway"
TEAM_NAME_CLASS = "ssrcss-1p14tic-DesktopValue"
HOME_SCORE_CLASS = "ssrcss-qsbptj-HomeScore"
AWAY_SCORE_CLASS = "ssrcss-fri5a2-AwayScore"
POSSESSION_CLASSES = ("ssrcss-wtr58o-Value emwj40c0", "ssrcss-1exmi76-Value emwj40c0")
FORMATION_CLASS_PART = "TeamDetailsValue-FormationValue"
MANAGER_VALUE_CLASS_PART = "TeamDetailsValue"
MANAGER_TESTIDS = ("match-lineups-home-manager", "match-lineups-away-manager")
LINEUP_TESTID = "styled-match-lineup"
PLAYER_LIST_TESTID = "player-list"
STARTERS_CLASS_PART = "TeamPlayers"
BENCH_CLASS_PART = "SubstitutesSection"
PLAYER_NAME_CLASS_PART = "-PlayerName"
SHIRT_CLASS_PART = "ShirtNumber"
SUBSTITUTES_CLASS_PART = "PlayerSubstitutes"
WRAPPER_CLASS_PART = "Wrapper"
KEY_EVENTS_CLASS_PARTS = (("home", "KeyEventsHome"), ("away", "KeyEventsAway"))
ACTION_CLASS_PART = "StyledAction"
HIDDEN_CLASS_PART = "VisuallyHidden"
TEXT_BLOCK_CLASS_PART = "TextBlock"
ASSIST_CLASS_PARTS = (("home", "GroupedHomeEvent e1ojeme8"), ("away", "GroupedAwayEvent e1ojeme8"))
TEAM_LABEL_CLASS = "visually-hidden"


# What elements are filed under: name, tag (None for any), how the class is compared, value.
# "is" compares the whole class text, "word" one class name, "part" any part of the text.
CLASS_SELECTORS = (
    ("date", "time", "is", DATE_CLASS),
    ("venue", "div", "word ending", VENUE_CLASS_SUFFIX),
    ("attendance", "div", "word", ATTENDANCE_CLASS),
    ("home team", "div", "word", HOME_TEAM_CLASS),
    ("away team", "div", "word", AWAY_TEAM_CLASS),
    ("team name", "span", "word", TEAM_NAME_CLASS),
    ("home score", "div", "word", HOME_SCORE_CLASS),
    ("away score", "div", "word", AWAY_SCORE_CLASS),
    *(("possession", "div", "is", c) for c in POSSESSION_CLASSES),
    ("formation", None, "part", FORMATION_CLASS_PART),
    ("manager name", None, "part", MANAGER_VALUE_CLASS_PART),
    ("starter", "section", "part", STARTERS_CLASS_PART),
    ("bench", "section", "part", BENCH_CLASS_PART),
    ("player name", "span", "part", PLAYER_NAME_CLASS_PART),
    ("shirt", "div", "part", SHIRT_CLASS_PART),
    ("substitutions", "span", "part", SUBSTITUTES_CLASS_PART),
    ("wrapper", "span", "part", WRAPPER_CLASS_PART),
    *((f"{side} goals", "div", "part", c) for side, c in KEY_EVENTS_CLASS_PARTS),
    ("action", None, "part", ACTION_CLASS_PART),
    ("hidden text", "span", "part", HIDDEN_CLASS_PART),
    ("text block", "span", "part", TEXT_BLOCK_CLASS_PART),
    *((f"{side} assists", "div", "part", c) for side, c in ASSIST_CLASS_PARTS),
    ("team label", "span", "word", TEAM_LABEL_CLASS),
)
TESTID_NAMES = {LINEUP_TESTID: "lineup", PLAYER_LIST_TESTID: "player list",
                MANAGER_TESTIDS[0]: "home manager", MANAGER_TESTIDS[1]: "away manager"}
# All names that are ever looked up: the above, and a few tags and attributes.
NAMES = frozenset({*(name for name, *_ in CLASS_SELECTORS), *TESTID_NAMES.values(), "section", "img", "shown", "label"})
COMPARISONS = {
    "is": lambda classes, value: classes == value,
    "word": lambda classes, value: value in classes.split(),
    "word ending": lambda classes, value: any(c.endswith(value) for c in classes.split()),
    "part": lambda classes, value: value in classes,
}


def class_names(tag: str, classes: str) -> frozenset[str]:
    """Selector names met by a tag with this class text."""
    found = {name for name, wanted, how, value in CLASS_SELECTORS
             if wanted in (None, tag) and COMPARISONS[how](classes, value)}
    return frozenset(found - {"player name"} if "wrapper" in found else found)


# Markup that reads the same wherever it stands: tags whose attribute values, if any, are
# quoted, comments and the document type, all without angle brackets inside.
MARKUP = re.compile(r"(<[^<>]*>)")
START_TAG = re.compile(r"""<([a-zA-Z][a-zA-Z0-9-]*)((?:[ \t\n\r\f]+[a-zA-Z_][\w:.-]*(?:="[^"]*"|='[^']*')?)*)[ \t\n\r\f]*(/?)>""", re.A)
ATTRIBUTE = re.compile(r"""([a-zA-Z_][\w:.-]*)(?:="([^"]*)"|='([^']*)')?""", re.A)
END_TAG = re.compile(r"</([a-zA-Z][a-zA-Z0-9-]*)>")
NO_ELEMENT = re.compile(r"<!--[^<>]*-->|<!doctype[^<>]*>", re.I)
# Elements that hold text only; in the first two, character references stay as they are.
TEXT_ONLY = ("script", "style", "title", "textarea")
# Elements whose content not every parser version reads as markup.
UNUSUAL = frozenset({"iframe", "noembed", "noframes", "noscript", "plaintext", "xmp"})
# The attributes that are ever looked at, and leading ones that are not. Many of those hold
# an id of their own, so that a tag would be new on every page.
ATTRIBUTES = ("class", "data-testid", "aria-hidden", "role", "src")
UNUSED = re.compile(r"""(<[a-z][a-z0-9-]*)(?:[ \t\n\r\f]+(?!(?:%s)=)[a-z_][\w:.-]*="[^"<>]*")+((?:[ \t\n\r\f/][^<>]*)?>)"""
                    % "|".join(ATTRIBUTES), re.A | re.I)
# Spellings of tags that a task remembers at most.
MOST_TAGS = 10_000

# What a piece of markup does.
OPENS, OPENS_TEXT, CLOSES, STANDS_ALONE, NO_TAG = range(5)


def element_names(tag: str, attributes: dict[str, str], by_class: frozenset[str]) -> frozenset[str]:
    """Everything an element is filed under."""
    names = {tag, *by_class}
    if attributes.get("data-testid") in TESTID_NAMES:
        names.add(TESTID_NAMES[attributes["data-testid"]])
    if tag == "span":
        names |= {"shown"} if attributes.get("aria-hidden") == "true" else set()
        names |= {"label"} if attributes.get("role") == "text" else set()
    elif attributes.get("aria-hidden") != "true":
        names.discard("shirt")
    return frozenset(names & NAMES)


def read_markup(markup: str) -> tuple | None:
    """(what it does, tag, names, attributes) of a tag, a comment or a document type; None if its
    meaning depends on what stands around it."""
    if end := END_TAG.fullmatch(markup):
        return CLOSES, end[1].lower(), (), {}
    if start := START_TAG.fullmatch(markup):
        tag = start[1].lower()
        attributes = {name.lower(): unescape(double or single) for name, double, single in ATTRIBUTE.findall(start[2])}
        names = element_names(tag, attributes, class_names(tag, " ".join(attributes.get("class", "").split())))
        does = STANDS_ALONE if start[3] or tag in VOID_TAGS else OPENS_TEXT if tag in TEXT_ONLY else OPENS
        return None if tag in UNUSUAL else (does, tag, names, {k: v for k, v in attributes.items() if k in ATTRIBUTES})
    return (NO_TAG, "", (), {}) if NO_ELEMENT.fullmatch(markup) else None


class PageIndex(HTMLParser):
    """Elements of one page by number, which is the place of their start tag among all markup.

    ``texts`` holds the text before each piece of markup and after the last one, ``pieces`` the
    same without outer white space. ``last`` is the number of the markup that ends an element
    (-1 for what is no start tag), ``filed`` the numbers under each name. ``parent`` and
    ``attributes`` are those of filed elements.

    ``known`` keeps the tags read so far for the next pages. A page with any markup that
    :func:`read_markup` leaves open is read by the standard parser, with the same result.
    """

    def __init__(self, html: str, known: dict[str, tuple | None] | None = None):
        super().__init__(convert_charrefs=True)
        self._clear()
        # A page repeats few pairs of tag and classes. The cache is the page's own: a cached
        # function would be sent to executors by name, and they need not have this package.
        self._names: dict[tuple[str, str], frozenset[str]] = {}
        if not self._read_known(html, {} if known is None else known):
            self._clear()
            self.feed(html)
            self.close()
        self._end(0, len(self.last))
        self.pieces = [text and text.strip() for text in self.texts]

    def _clear(self) -> None:
        self.attributes: dict[int, dict] = {}
        self.parent: dict[int, int] = {}
        self.last: list[int] = []
        self.texts: list[str] = [""]
        self.filed: dict[str, list[int]] = {}
        self._open: list[int] = []
        self._open_tags: list[str] = []

    def _read_known(self, html: str, known: dict[str, tuple | None]) -> bool:
        """Read a page tag by tag; False as soon as that is not sure to be right."""
        parts = MARKUP.split(html)
        texts, tags = parts[::2], parts[1::2]
        if "<" in "".join(texts):
            return False
        if len(known) > MOST_TAGS:
            known.clear()
        for markup in set(tags).difference(known):
            unused = UNUSED.fullmatch(markup)
            short = unused[1] + unused[2] if unused else markup
            if short not in known:
                known[short] = read_markup(short)
            known[markup] = known[short]
        elements = [known[markup] for markup in tags]
        if None in elements:
            return False
        self.texts = [unescape(text) if "&" in text else text for text in texts]
        self.last = last = [-1] * len(tags)
        opened, open_tags = self._open, self._open_tags
        for number, (does, tag, names, attributes) in enumerate(elements):
            if does == CLOSES:
                if open_tags and open_tags[-1] == tag:
                    open_tags.pop()
                    last[opened.pop()] = number
                else:
                    self._close(tag, number)
            elif does != NO_TAG:
                if names:
                    self._file(number, names, attributes)
                if does == STANDS_ALONE:
                    last[number] = number
                    continue
                opened.append(number)
                open_tags.append(tag)
                if does == OPENS_TEXT:
                    if elements[number + 1:number + 2] != [(CLOSES, tag, (), {})]:
                        return False
                    if tag in TEXT_ONLY[:2]:
                        self.texts[number + 1] = texts[number + 1]
        return True

    def _file(self, number: int, names: frozenset[str], attributes: dict[str, str]) -> None:
        self.attributes[number] = attributes
        self.parent[number] = self._open[-1] if self._open else -1
        for name in names:
            if name in self.filed:
                self.filed[name].append(number)
            else:
                self.filed[name] = [number]

    def _end(self, depth: int, at: int) -> None:
        """Close every open element from this depth on."""
        for number in self._open[depth:]:
            self.last[number] = at
        del self._open[depth:], self._open_tags[depth:]

    def _close(self, tag: str, at: int) -> None:
        """Close the innermost open element of this tag and all inside; without any, nothing."""
        depth = next((i for i in range(len(self._open) - 1, -1, -1) if self._open_tags[i] == tag), None)
        if depth is not None:
            self._end(depth, at)

    # The standard parser calls these.

    def _add_markup(self) -> int:
        self.last.append(-1)
        self.texts.append("")
        return len(self.last) - 1

    def handle_startendtag(self, tag, attrs):
        a = {k: v or "" for k, v in attrs}
        key = (tag, " ".join(a.get("class", "").split()))
        if key not in self._names:
            self._names[key] = class_names(*key)
        number = self._add_markup()
        self.last[number] = number
        if names := element_names(tag, a, self._names[key]):
            self._file(number, names, {k: v for k, v in a.items() if k in ATTRIBUTES})

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self._open.append(len(self.last) - 1)
            self._open_tags.append(tag)

    def handle_endtag(self, tag):
        self._close(tag, self._add_markup())

    def handle_comment(self, data):
        self._add_markup()

    def handle_decl(self, decl):
        self._add_markup()

    def handle_data(self, data):
        if self.texts[-1]:
            self._add_markup()
        self.texts[-1] = data

    def inside(self, name: str, box: int | None = -1) -> list[int]:
        """Elements filed under ``name`` below ``box`` (-1: the page, None: nothing)."""
        numbers = self.filed.get(name)
        if box is None or not numbers:
            return []
        return numbers if box < 0 else numbers[bisect_right(numbers, box):bisect_right(numbers, self.last[box])]

    def first(self, name: str, box: int | None = -1) -> int | None:
        numbers = self.filed.get(name)
        if box is None or not numbers:
            return None
        at = bisect_right(numbers, box)
        return numbers[at] if at < len(numbers) and (box < 0 or numbers[at] <= self.last[box]) else None

    def children(self, box: int) -> list[int]:
        """All elements directly below one."""
        found, at = [], box + 1
        while at < min(self.last[box], len(self.last)):
            if self.last[at] >= 0:
                found.append(at)
            at = max(at, self.last[at]) + 1
        return found

    def text(self, number: int | None) -> str | None:
        return None if number is None else "".join(self.texts[number + 1:self.last[number] + 1])

    def stripped(self, number: int | None, separator: str = "", without: int | None = None) -> str | None:
        """The text pieces without outer white space, leaving out one inner element."""
        if number is None:
            return None
        pieces = self.pieces[number + 1:self.last[number] + 1]
        if without is not None:
            del pieces[without - number:self.last[without] - number]
        return separator.join(filter(None, pieces))


def nfkc(s: str | None) -> str | None:
    return None if s is None else unicodedata.normalize("NFKC", s)


def clean(s: str | None) -> str | None:
    return None if s is None else unicodedata.normalize("NFKC", s).strip()


def lineup_entries(page: PageIndex) -> list[dict] | None:
    """Every player of the four lists in page order; None unless all four are there."""
    lineup = page.first("section", page.first("lineup"))
    found = []
    for role in ("starter", "bench"):
        for side, section in zip(("home", "away"), page.inside(role, lineup)):
            players = page.first("player list", section)
            if players is not None:
                found.append((side, role, players))
    if len(found) < 4:
        return None
    labels = set(page.inside("label"))
    return [{"side": side, "list": role, "position": position, **player_texts(page, item, labels)}
            for side, role, players in found for position, item in enumerate(page.children(players))]


def player_texts(page: PageIndex, item: int, labels: set[int]) -> dict:
    name, shirt, shown = page.first("player name", item), page.first("shirt", item), page.inside("shown")
    captain = next((n for n in page.inside("shown", item) if page.parent[n] in labels), None)
    images = []
    for image in page.inside("img", item):
        after = bisect_left(shown, image)
        minute = shown[after] if after < len(shown) else None
        images.append({"src": page.attributes[image].get("src", ""), "minute_text": clean(page.stripped(minute))})
    changes = [page.first("shown", w) or w for w in page.inside("wrapper", page.first("substitutions", item))]
    return {"has_name": name is not None, "name_text": clean(page.stripped(name)),
            "has_shirt": shirt is not None, "shirt_text": clean(page.stripped(shirt)),
            "captain_text": page.stripped(captain), "images": images,
            "subs": [nfkc(page.stripped(c, " ")) for c in changes]}


def goal_texts(page: PageIndex) -> list[dict]:
    out = []
    for side in ("home", "away"):
        for i, item in enumerate(page.inside("action", page.first(f"{side} goals"))):
            scorer = page.first("label", item)
            out.append({"container": side, "item": i, "has_scorer": scorer is not None,
                        "scorer_text": clean(page.stripped(scorer)),
                        "hidden": [page.stripped(n, " ") for n in page.inside("hidden text", item)],
                        "blocks": [page.stripped(n, " ") for n in page.inside("text block", item)]})
    return out


def page_fragments(html: str, known: dict[str, tuple | None] | None = None) -> dict:
    """All fragments of one page, as a dict matching :data:`FRAGMENT_FIELDS`.

    ``known`` carries tags from page to page (see :class:`PageIndex`).
    """
    page = PageIndex(html, known)
    out = {
        "played_on_text": clean(page.text(page.first("date"))),
        "venue_text": clean(page.stripped(page.first("venue"))),
        "attendance_text": clean(page.text(page.first("attendance"))),
        "possession": [clean(page.stripped(n)) for n in page.inside("possession")],
        "formations": [clean(page.stripped(n)) for n in page.inside("formation")],
        "goal_items": goal_texts(page),
    }
    for side in ("home", "away"):
        box, assists = page.first(f"{side} manager"), page.first(f"{side} assists")
        named = page.first("manager name", box)
        out |= {
            f"{side}_name": page.text(page.first("team name", page.first(f"{side} team"))),
            f"{side}_score_text": clean(page.text(page.first(f"{side} score"))),
            f"{side}_manager_text": clean(page.stripped(box if named is None else named)),
            f"{side}_assist_text": nfkc(page.stripped(assists, without=page.first("team label", assists))),
        }
    entries = lineup_entries(page)
    return out | {"lineup_complete": entries is not None, "entries": entries or []}


# Spark DDL of the fragments added to each page row.
FRAGMENT_FIELDS = (
    "played_on_text string, venue_text string, attendance_text string, "
    "home_name string, away_name string, home_score_text string, away_score_text string, "
    "possession array<string>, formations array<string>, "
    "home_manager_text string, away_manager_text string, lineup_complete boolean, "
    "entries array<struct<side:string, list:string, position:int, has_name:boolean, name_text:string, "
    "has_shirt:boolean, shirt_text:string, captain_text:string, "
    "images:array<struct<src:string, minute_text:string>>, subs:array<string>>>, "
    "goal_items array<struct<container:string, item:int, has_scorer:boolean, scorer_text:string, "
    "hidden:array<string>, blocks:array<string>>>, "
    "home_assist_text string, away_assist_text string"
)


# Pages held as Python objects at once, some 10 MB.
PAGES = 256


def fragment_batches(batches, arrow_schema, key_columns):
    """``mapInArrow`` body: page batches in, fragment batches out (one row per page)."""
    import pyarrow as pa

    known: dict[str, tuple | None] = {}
    for whole in batches:
        for start in range(0, len(whole), PAGES):
            batch = whole.slice(start, PAGES)
            keys = batch.select(key_columns).to_pylist()
            rows = [key | page_fragments(html or "", known) for key, html in zip(keys, batch.column("html").to_pylist())]
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
