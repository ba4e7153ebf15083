"""Plain versions of the corpus operators, for small inputs."""

import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def spaced(text):
    return SPACED.findall(text or "")


def alphanumeric(text):
    return ALPHANUMERIC.findall((text or "").translate(LOWER))


def places(words, phrase):
    return [k for k in range(len(words) - len(phrase) + 1) if words[k : k + len(phrase)] == phrase]


def shingles(text, size=5):
    words = spaced((text or "").translate(LOWER))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def components(texts, same=75):
    """The smallest key that links reach, for texts by key."""
    sets, root = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for _ in texts:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= same * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def without_repeats(texts, span=50):
    """Bytes that stay in each text, by key."""
    data = {k: (t or "").encode() for k, t in texts.items()}
    windows = {k: {d[i : i + span] for i in range(len(d) - span + 1)} for k, d in data.items()}
    kept = {}
    for k, d in data.items():
        gone = set()
        for i in range(len(d) - span + 1):
            if any(o < k and d[i : i + span] in w for o, w in windows.items()):
                gone |= set(range(i, i + span))
        kept[k] = bytes(b for i, b in enumerate(d) if i not in gone)
    return kept
