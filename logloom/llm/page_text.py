"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page becomes a list of text blocks in page order. A block is described by its own word
count and link density, by those of its neighbours, and by the kind of element around it.
A decision tree, fitted to the few labelled pages below, decides which blocks are part of
the article.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.tables import read_table

TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|!--|[!?])")
#: The rest of a tag. Quotes matter only at the start of an attribute's value.
ATTRIBUTES = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?+)*+>""")
#: Elements whose content is no page text at all.
HIDDEN = {"script", "style", "title", "noscript", "template", "textarea", "select", "iframe", "svg",
          "object", "audio", "video", "canvas"}
#: Elements inside a line of text; all others end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr",
          # formulas
          "math", "annotation", "annotation-xml", "maction", "menclose", "merror", "mfenced", "mfrac", "mi",
          "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms",
          "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder",
          "munderover", "none", "semantics"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}
#: Words in class, id and role that mark what surrounds an article.
AROUND_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banners?|cookies?|consent|notices?|sidebars?|widgets?|"
    r"menus?|nav\w*|breadcrumbs?|footers?|headers?|masthead|comments?|replies|disqus|respond|share|sharing|"
    r"social|related|recommended|newsletter|subscribe|popup|modal|login|signup|search|pagination|pager|"
    r"contentinfo|complementary|alert|legal|copyright)(?![a-z])")
ARTICLE = {"article", "main"}
MARKING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Labelled pages, made up: a block that starts with + is part of the article, one with - is not.
LABELLED_PAGES = (
    """<body><nav><ul><li><a href=/>-Home</a></li><li><a href=/n>-News today</a></li></ul></nav>
    <div class="ad">-Buy two lamps and get the third one free until Sunday.</div><article><h1>+Rain
    returns to the valley</h1><p>+After nine dry weeks the first clouds came over the ridge on Monday
    and farmers opened their gates.</p><p>+It poured.</p><p>+<a href=/r>The river</a> rose by a hand.</p>
    </article><footer>-&copy; Valley Post, all rights reserved by the publisher and its partners.</footer>""",
    """<body><header><h1>-The Garden Site</h1><p>-Tips for every season and every soil you may have</p>
    </header><main><h2>+Pruning roses</h2><p>+Cut above a bud.</p><ul><li>+Use sharp shears</li><li>+Clean
    the blades</li></ul><blockquote>+My grandmother cut hers on the first warm day of March, and they
    flowered until the frost.</blockquote></main><aside><h3>-Most read</h3><p>-Ten plants that survive a
    dry summer without any care at all</p><a href=/t>-More</a></aside>""",
    """<body><div id="cookie-notice"><p>-We store small files to remember your settings and to count
    visits; read our policy.</p></div><div><a href=/a>-Sport</a> <a href=/b>-Weather</a></div><div><h1>+The
    bridge reopens</h1><p>+The old bridge carried its first cart again this morning after two years of
    work, and the mayor walked behind it.</p><p>+Tolls stay as they were.</p></div><div class="comments">
    <h3>-2 comments</h3><p>-I crossed it at noon and it still shakes a little when a lorry passes by.</p>
    <p>-Nice!</p></div><form><p>-Leave your name and a reply below, we read all of them.</p></form>""",
    """<body><div><a href=/1>-Start</a></div><div><a href=/2>-Shop</a></div><div><a href=/3>-Help</a></div>
    <p>+Bread needs flour, water, salt and time, and of these time is the one that most people forget to
    buy.</p><p>+Let the dough rest overnight in a cool place and bake it in a very hot oven the next day.
    </p><div><a href=/4>-Older posts</a> <a href=/5>-Newer posts</a></div><div>-<a href=/6>Imprint</a></div>""",
    """<article><header class="menu"><a href=/x>-Sections</a></header><h2>+A short note</h2><p>+Done.</p>
    <p>+See <a href=/y>the list of all stations that we visited</a></p><section class="related"><h3>-Read
    next</h3><p>-A longer note on the same subject that appeared some weeks ago in this place</p></section>
    </article>""",
    """<body><header><a href=/>-The Harbour Times</a></header><div class="content-sidebar-wrap"><div><h1>+Ferry
    timetable changes</h1><p>+From the first of May the early ferry leaves at six and calls at both islands
    before it turns back to the harbour.</p><p>+Dogs travel free.</p><p>+The late ferry keeps its time, but it
    will wait for the last train when that is less than ten minutes behind.</p></div><div class="sidebar"><p>-Sign
    up for our weekly letter about boats and tides</p></div></div><footer>-All rights reserved</footer>""",
    """<body><form id="page"><div class="nav"><a href=/>-Start</a> <a href=/m>-Maps</a></div><h1>+Walking the
    old wall</h1><p>+The wall runs for nine miles over the hills, and most of it can be walked in a day with good
    shoes and an early start.</p><p>+Bring water.</p><p>+There is one inn on the way, and it closes in winter when
    the road is under snow.</p><div class="footer">-Contact and imprint of the walking club</div></form>""",
    """<body><main class="has-sidebar"><h1>+Honey</h1><p>+Bees fill a comb in about two weeks when the lime trees
    are in flower and the nights stay warm.</p><p>+Leave them some.</p></main><div class="comments"><div><p>-We had no honey at all last year because it rained from the middle of May until the end of July.</p>
    </div><article class="comment"><p>-Mine swarmed twice and I never found out where they went, so
    now I keep the second box ready from April on.</p></article></div>""",
    """<body><div><h1>+Lost cat</h1><p>+A grey cat was found near the station.</p></div><div class="comments"><p>-She
    looks like the one that sits on our wall every morning and waits for the milk.</p><p>-Ours is grey too, but she
    has been asleep on the sofa since noon.</p><p>-So sweet!</p><p>-Please ask at the bakery, they know every cat in
    the street by its name.</p></div>""",
    """<article><p>+The shop stays closed until Monday.</p></article>""",
    """<body><div>-Three pairs of socks for the price of one, today only</div><div><h1>+The last lighthouse keeper</h1>
    <p>+He climbed the stairs four times a day for thirty years and never counted them, because counting, he said,
    makes a stair longer.</p><p>+Now a machine does it.</p><p>+The lamp was changed in spring, and since then the light
    turns by itself from dusk to dawn without anybody watching it.</p><ul><li>+Height: forty metres</li><li>+Built by
    hand</li></ul></div><div><div><b>-Ann</b><p>-I visited him once and he gave me tea.</p></div><div><b>-Joe</b><p>-My
    uncle painted that tower.</p></div></div><div>-Made with care in a small town</div>""",
    """<article><header><h1>+Where the salt comes from</h1></header><p>+Most of it is pumped out of the ground as brine
    and boiled until nothing but white crystals is left in the pan.</p><h2>+Sources</h2><ul><li><a href=/s1>+Salt works
    yearbook</a></li><li><a href=/s2>+A short history of brine</a></li></ul><footer>-Filed under food</footer></article>
    <div>-Buy our calendar with twelve pictures of salt mines</div>""",
    """<body><div class="header">-<a href=/>Town news</a></div><div><div>+The market moves to the church square while the
    old hall gets a new roof, and the stalls open an hour earlier than before.</div><div>+Parking is free.</div><div>+The
    fish stall stays at the harbour, where it has been since the first market was held there.</div></div>
    <div class="related"><article><a href=/o>-Old hall to close</a></article></div><div><a href=/p>-Print</a></div>""",
    """<body><div><h1>+A night at the observatory</h1></div><div><p>+The dome opens at nine, and by then the mirror must
    be as cold as the air outside or the stars will dance.</p><p>+Nobody speaks much.</p><p>+At two in the morning the
    clouds came in from the west and we drank soup in the kitchen until they had passed over the hill.</p></div><div><p>+The
    second night was better, and we counted eleven moons around two planets before the wind shook the dome and the
    keeper told us to shut it.</p><p>+Then the moon rose.</p></div>
    <div>-Telescopes for hire, ask at the desk</div><div><div>-Great read!</div><div>-Were you not cold up there?</div></div>""",
    """<body><div>-Fly to the islands for less than a dinner costs</div><div><p>+Every spring the village elects a keeper of
    the well, who cleans the rope, counts the buckets and settles quarrels about the order of the queue.</p><p>+It is an
    honour and a burden.</p><p>+This year nobody wanted it.</p></div>""",
    """<body><div>-Warm coats, fair prices</div><div><div>-Free maps at every station of the northern line</div></div><div
    class="page widget-ready"><p>+Owls hunt by ear, and a barn owl can hear a mouse under a hand of snow from the roof of a
    house.</p><p>+They fly without a sound.</p></div>""",
    """<body><div><p>+The choir sings on Friday in the hall behind the post office, and afterwards there will be soup and
    bread for all who stay.</p><p>+Doors open at seven.</p></div><div>-Hall for rent, also on Sundays</div>""",
    """<body><div><p>+The ferry to the island was built in a yard that no longer exists, by men who had never seen the
    island.</p><p>+It still runs.</p><p>+Its engine has been replaced three times, and each time the old one was sunk in the
    bay, where divers visit it and count the crabs.</p></div><div><div>-My father worked on that engine</div><div>-Does it
    take bicycles on weekends too?</div></div>""",
    """<nav><a href=/>-Home</a></nav><div class="ad">-Fresh paint in forty colours, mixed while you wait, and brushes that last
    for years when they are washed at once after work</div><article><h1>+Closed</h1><p>+Back on Monday.</p></article>
    <footer>-This page is kept by the merchants of the lower town, who meet on the first Thursday of each month in the back
    room of the inn</footer>""",
    """<div class="banner">-Only this week all boots at half their price, and laces for free as long as there are any left</div>
    <div><h1>+Night bus</h1><p>+The night bus stops at the mill again from Friday on, an hour after midnight and an hour before
    dawn, and it waits for the last train when that is late.</p></div><footer><h2>-Lower Valley Transport</h2><p>-Write to us
    at the old depot or ring the bell beside the blue gate, and somebody will come down to you</p></footer>""",
    """<body><main><section><h2>+First steps</h2><p>+Hold the paddle with both hands and keep your back straight while you
    pull it through the water.</p></section><section><h2>+Turning</h2><p>+Lean in.</p><table><tr><td>+Left</td><td>+pull
    right</td></tr></table></section></main><div>-Rent a boat from us and get a map for nothing at all</div>""",
    """<p>+The reading room opens at nine and closes when the last reader has left.</p>""",
)


def _tag_end(page: str, at: int) -> int:
    """Where the tag whose name ends at ``at`` is over; -1 if the page ends before."""
    end = page.find(">", at)
    if end >= 0 and "=" in page[at:end]:  # a quoted value may hold a >
        m = ATTRIBUTES.match(page, at)
        end = m.end() - 1 if m else -1
    return end + 1 or -1


class _Elements:
    """The elements of a page that can hold blocks, by number; 0 is the page itself."""

    def __init__(self) -> None:
        self.parent, self.frame, self.article = [0], [0], [False]
        self.open, self.names, self.counts = [0], ["page"], {}

    def start(self, name: str, frame: int) -> None:
        top = self.open[-1]
        self.parent.append(top)
        self.frame.append(frame)
        self.article.append(name in ARTICLE and not frame or self.article[top])
        self.open.append(len(self.parent) - 1)
        self.names.append(name)
        self.counts[name] = self.counts.get(name, 0) + 1

    def end(self, name: str) -> None:
        """Close the innermost element of that name, and those inside that were left open."""
        while self.counts.get(name):
            closed = self.names.pop()
            self.open.pop()
            self.counts[closed] -= 1
            if closed == name:
                return


def _kind(name: str, marks: str, in_article: bool) -> int:
    """0 for content, 2 for a frame element such as a menu, 1 for one that may just as well wrap the page.

    A name like ``sidebar`` says what an element is, one like ``content-sidebar-wrap`` only hints at it.
    """
    if name in ("nav", "footer", "aside", "button", "menu", "dialog"):
        return 2
    if name in ("body", "main"):
        return 0
    words = [bool(AROUND_WORDS.fullmatch(w)) for w in marks.split()]
    if any(words):
        return 2
    return int(name == "form" or name == "header" and not in_article or bool(AROUND_WORDS.search(marks)))


def text_blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The page's text blocks and one row of features for each.

    Features: words and link density of the block, of the one before and of the one after;
    the size of its section against the main one (1 inside that or an article); 1 in an article
    element, -1 beside one, 0 on a page without; whether it is a title; and whether it lies in
    a frame element, such as a menu. The main section is the element that directly holds most
    words outside links. A frame element around it is a mere wrapper, whatever its name.
    White space in a block is one space, and character references are decoded. The time
    taken grows in proportion to the page, also for broken ones.
    """
    blocks, rows, places = [], [], []
    elements, pieces = _Elements(), []
    in_link = linked = at = 0

    def close_block() -> None:
        nonlocal linked
        words = html.unescape("".join(pieces)).split()
        if words:
            blocks.append(" ".join(words))
            rows.append((len(words), min(1.0, linked / len(words)), elements.names[-1] in ("h1", "h2")))
            places.append(elements.open[-1])
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        linked += len(text.split()) if in_link else 0

    while m := TAG.search(page, at):
        add(page[at:m.start()])
        name = (m[2] or "").lower()
        if not name:
            end = page.find("-->", m.end()) + 2 if m[0] == "<!--" else page.find(">", m.end())
            at = end + 1 if end > 1 else len(page)
            continue
        at = _tag_end(page, m.end())
        if at < 0:
            at = len(page)
            break
        attributes = page[m.end():at - 1]
        if name not in INLINE:
            close_block()
        if m[1]:
            elements.end(name)
            in_link = 0 if name == "a" else in_link
        elif name in HIDDEN and not (name == "svg" and attributes.endswith("/")):
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            in_link = 1
        elif name not in VOID and name not in INLINE and not attributes.endswith("/"):
            if name in ("p", "li") and elements.names[-1] == name:
                elements.end(name)  # the end tag of these may be left out
            marks = " ".join("".join(x) for x in MARKING.findall(attributes)).lower() if "=" in attributes else ""
            elements.start(name, _kind(name, marks, elements.article[elements.open[-1]]))
    add(page[at:].removesuffix("<"))  # the start of a tag that was cut off
    close_block()
    return blocks, _features(np.array(rows, np.float64).reshape(-1, 3), np.array(places, np.int64), elements)


def _features(own: np.ndarray, places: np.ndarray, elements: _Elements) -> np.ndarray:
    parent, kind = np.array(elements.parent), elements.frame
    around = parent[places]
    plain = own[:, 0] * (1 - own[:, 1])
    direct = np.bincount(around, plain, len(parent)).astype(float)
    article, doubt = np.array(elements.article), [0.0] * len(parent)
    for e in range(1, len(parent)):
        doubt[e] = doubt[parent[e]] + (0, 0.4, 9)[kind[e]]
    # what lies in frames, or beside an article, is less likely to be the heaviest part
    likely = direct * 0.3 ** np.minimum(doubt, 99) * np.where(article | (not article[places].any()), 1, 0.3)
    main = e = int(likely.argmax())
    wrapping = {0}
    while e:
        wrapping.add(e)
        e = int(parent[e])
    words = np.bincount(places, plain, len(parent)).tolist()
    for e in range(len(parent) - 1, 0, -1):
        words[parent[e]] += words[e]
    framed, share = [False] * len(parent), [1.0] + [0.0] * (len(parent) - 1)
    for e in range(1, len(parent)):
        up = int(parent[e])
        framed[e] = framed[up] or kind[e] == 2 or kind[e] == 1 and e not in wrapping
    towards = {int(parent[e]): e for e in wrapping if e}  # for each wrapper the part that holds the main section
    for e in range(1, len(parent)):
        up = int(parent[e])
        if up == main or article[e]:
            share[e] = 1.0
        else:  # what lies beside the main section counts as a whole
            share[e] = words[e] / max(1, words[towards[up]]) if up in towards else share[up]
    beside = np.where(article[places], 1, -1 if article.any() else 0)
    near, none = own[:, :2], np.zeros((1, 2))
    return np.column_stack([near, np.vstack([none, near[:-1]])[:len(own)], np.vstack([near[1:], none])[:len(own)],
                            np.minimum(np.array(share)[places], 1), beside, own[:, 2], np.array(framed, float)[places]])


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> tuple:
    """A decision tree by Gini impurity: (feature, limit, tree below, tree above) or (share,)."""
    share = float(labels.mean())
    best = (len(labels) * share * (1 - share) - 1e-9, None, None)
    for k in range(rows.shape[1] if depth else 0):
        for limit in np.unique(rows[:, k])[:-1]:
            low = rows[:, k] <= limit
            cost = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if cost < best[0]:
                best = (cost, k, limit)
    _, k, limit = best
    if k is None:
        return (share,)
    low = rows[:, k] <= limit
    return k, limit, fit_tree(rows[low], labels[low], depth - 1), fit_tree(rows[~low], labels[~low], depth - 1)


def tree_shares(tree: tuple, rows: np.ndarray) -> np.ndarray:
    """For each row, the share of labelled article blocks in its leaf."""
    if len(tree) == 1:
        return np.full(len(rows), tree[0])
    low = rows[:, tree[0]] <= tree[1]
    out = np.empty(len(rows))
    out[low], out[~low] = tree_shares(tree[2], rows[low]), tree_shares(tree[3], rows[~low])
    return out


def train_tree(pages: tuple[str, ...] = LABELLED_PAGES) -> tuple:
    """Fit the tree to labelled pages, whose blocks start with + or -."""
    found = [text_blocks(p) for p in pages]
    labels = np.array([b[0] == "+" for blocks, _ in found for b in blocks], np.float64)
    return fit_tree(np.vstack([rows for _, rows in found]), labels)


def main_text(page: Column) -> Column:
    """The article's blocks in page order, joined by single spaces; null gives an empty text."""
    tree = train_tree()

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        out = []
        for p in pages:
            blocks, rows = text_blocks(p.as_py() or "")
            out.append(" ".join(b for b, share in zip(blocks, tree_shares(tree, rows)) if share >= 0.5))
        return pa.array(out, pa.string())
    return extract(page)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``: the main text of its ``html``.

    Null, empty and article-free pages give an empty text; cut-off pages give what is there.
    """
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text"))


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_pages(read_table(spark, data_dir, "pages")) \
        .withColumn("n_chars", F.length("text").cast("long"))
