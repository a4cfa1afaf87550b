"""Plain-Python versions of the corpus operators, for small inputs."""

import hashlib
import re

SPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def components(nodes, links):
    """Smallest reachable node of each node."""
    near = {n: {n} for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for n in sorted(nodes):
        todo = [] if n in out else [n]
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = n
                todo += near[x]
    return out


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    n = min(size, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def near_documents(docs, size):
    """{doc_id: (set size, component)}"""
    sets = {d: shingle_set(t, size) for d, t in docs}
    ids = sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = components(ids, links)
    return {d: (len(sets[d]), found[d]) for d in ids}


def benchmark_hits(docs, items, size=10):
    """[(doc_id, words, words hit, items found)]"""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= items_here
        out.append((doc, len(w), len(hit), sorted(found)))
    return out


def either_case(word):
    return "".join(f"[{c}{c.upper()}]" for c in word)


WORDS = "|".join([*map(either_case, ("password", "passwd", "secret", "token")),
                  either_case("api") + "_?" + either_case("key")])
BASE_PATTERNS = (
    ("assign", rf"""(?:{WORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]+)", 16),
)


def base_secrets(text):
    found = [(m.start(), k, m.end()) for k, (_, p, least) in enumerate(BASE_PATTERNS)
             for m in re.finditer(p, text or "") if len(m[1]) >= least]
    return [f"{BASE_PATTERNS[k][0]}:{a}:{b}" for a, k, b in sorted(found)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
