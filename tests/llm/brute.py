"""Plain-Python versions of the text operators, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def content_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def contamination(text, items, length=13):
    """(words, hit words, items found, digest, contaminated) of one text; items: [(id, text)]."""
    words, hit, found = content_words(text), set(), set()
    at = {}
    for item_id, item in items:
        tokens = content_words(item)
        for i in range(max(1, len(tokens) - length + 1) if tokens else 0):
            at.setdefault(tuple(tokens[i:i + length]), set()).add(item_id)
    for n in {len(w) for w in at}:
        for i in range(len(words) - n + 1):
            ids = at.get(tuple(words[i:i + n]))
            if ids:
                found |= ids
                hit |= set(range(i, i + n))
    digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)


def quality(text):
    """(words, word characters, symbols, repeated lines, repeated words) of one text."""
    text = text or ""
    words = SPACED.findall(text)
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def shingle_set(text):
    words = SPACED.findall((text or "").translate(ASCII_LOWER))
    if len(words) < 5:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def components(rows):
    """(doc_id, shingles, smallest doc_id of the component) for rows [(doc_id, text)] with distinct ids."""
    sets = {i: shingle_set(t) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                ra, rb = root(a), root(b)
                label[max(ra, rb)] = min(ra, rb)
    return {(i, len(sets[i]), root(i)) for i in ids}


def personal_data(text):
    """Known spans [(kind, start, end)] of one text."""
    text, spans = text or "", []
    formats = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for kind, pattern in zip(("email", "ip", "card", "phone"), formats):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]:
                spans.append((kind, m.start(), m.end()))
    return spans


def alignments(rows, encode_a, encode_b):
    """Measures of rows [(doc_id, text)]; the encoders give [(id, bytes)] of a text read after a space."""
    groups = {}
    for doc_id, text in rows:
        a, b = encode_a(text or ""), encode_b(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            groups[doc_id] = []
            continue
        found, left, right, at, i, j = [], [], [], 0, 0, 0
        while i < len(a) or j < len(b):
            if at <= 0:
                left.append(a[i][0])
                at += len(a[i][1])
                i += 1
            else:
                right.append(b[j][0])
                at -= len(b[j][1])
                j += 1
            if at == 0:
                found.append((left, right))
                left, right = [], []
        groups[doc_id] = found
    links = {d: [(x, y) for left, right in found for x in left for y in right] for d, found in groups.items()}
    held = Counter(pair for found in links.values() for pair in set(found))
    most = {}
    for (x, _), n in held.items():
        most[x] = max(n, most.get(x, 0))
    for d, found in groups.items():
        text = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in found)
        yield (d, sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(links[d]),
               sum(held[p] == most[p[0]] for p in links[d]), sum(held[p] for p in links[d]),
               hashlib.sha256(text.encode()).hexdigest() if found else "")


def source_divergence(rows, min_documents=30, top=50):
    """Rows (lang, source, part, item, value, rank) for rows [(lang, source, text)]."""
    used, held = {}, {}
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
        used.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        held.setdefault(lang, Counter()).update(set(terms))
    for lang, sources in used.items():
        kept = [t for t, n in held[lang].items() if n >= min_documents]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        usual, of = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(sum(abs(of[s][t] - of[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(of[s][t] - usual[t], t) for t in kept if sources[s][t] and of[s][t] > usual[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit], 1):
                    yield lang, s, part, item, value, rank
