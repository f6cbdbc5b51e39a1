"""What the corpus operators must return, stated one text at a time in plain Python."""

import hashlib
import re
from collections import Counter

import xxhash

sha = lambda text: hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()
words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        d *= 1 + i % 2
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal(text: str) -> dict[str, list[tuple[int, int]]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return {k: [m.span() for m in re.finditer(p, text or "") if ok(m)] for k, (p, ok) in rules.items()}


def credentials(text: str) -> dict[str, list[tuple[int, int]]]:
    rules = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    return {k: [m.span() for m in re.finditer(p, text or "") if ok(m)] for k, (p, ok) in rules.items()}


def listed(found: dict[str, list[tuple[int, int]]]) -> str:
    order = list(found)
    spans = sorted((a, order.index(k), b) for k, v in found.items() for a, b in v)
    return ",".join(f"{order[k]}:{a}:{b}" for a, k, b in spans)


def measures(text: str) -> dict[str, int]:
    w = words(text)
    windows = list(zip(w, w[1:], w[2:], strict=False))
    often = Counter(windows)
    lines = [x for x in (text or "").split("\n") if words(x)]
    return {
        "n_words": len(w), "word_chars": sum(map(len, w)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + j for i, x in enumerate(windows) if often[x] > 1 for j in range(3)}),
    }


def fingerprint(text: str) -> int:
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fingerprints: dict[int, int], most: int = 3) -> dict[int, int]:
    """The smallest id that each id reaches over fingerprints at most `most` bits apart."""
    smallest = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for a in smallest:
            for b in smallest:
                if smallest[b] < smallest[a] and (fingerprints[a] ^ fingerprints[b]).bit_count() <= most:
                    smallest[a], changed = smallest[b], True
    return smallest


def repeated_bytes(documents: dict[int, str], length: int = 200) -> dict[int, bytearray]:
    """For each document one byte per byte: 1 if a string of `length` that starts twice covers it."""
    starts = Counter()
    data = {i: (t or "").encode() for i, t in documents.items()}
    for b in data.values():
        starts.update(b[j:j + length] for j in range(len(b) - length + 1))
    out = {}
    for i, b in data.items():
        out[i] = bytearray(len(b))
        for j in range(len(b) - length + 1):
            if starts[b[j:j + length]] > 1:
                out[i][j:j + length] = b"\1" * length
    return out


def kept(text: str, mask: bytearray) -> tuple[int, int, int, str]:
    b = (text or "").encode()
    return len(b), sum(mask), len(re.findall(b"\1+", bytes(mask))), sha(bytes(x for x, m in zip(b, mask, strict=True) if not m))


def leaks(text: str, items: list[tuple[int, str]], size: int = 10):
    """(words, hit words, ids of the items found) for one document."""
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    w, hit, found = cut(text), set(), set()
    for item, content in items:
        v = cut(content)
        for k in range(max(1, len(v) - size + 1)) if v else ():
            window = v[k:k + size]
            for i in range(len(w) - len(window) + 1):
                if w[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
    return len(w), len(hit), sorted(map(str, found))


def equal_texts(documents: list[tuple]) -> list[tuple]:
    """(doc_id, keep_id, group_size, kept, digest) for documents (doc_id, text)."""
    groups = {}
    for doc_id, text in documents:
        groups.setdefault("".join(words(text)), []).append((-len(text or ""), doc_id))
    return [(i, min(g)[1], len(g), i == min(g)[1], sha(t)) for t, g in groups.items() for _, i in g]


def climb(digests: list[str], fan: int = 16) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some digests, and for each what stands before and after it on every level."""
    at, ways = list(range(len(digests))), [[] for _ in digests]
    while len(digests) > 1:
        for i, p in enumerate(at):
            run = digests[p // fan * fan:][:fan]
            ways[i].append(("".join(run[:p % fan]), "".join(run[p % fan + 1:])))
            at[i] = p // fan
        digests = [sha("".join(digests[j:j + fan])) for j in range(0, len(digests), fan)]
    return digests[0], ways


def manifest(rows: list[tuple]) -> list[tuple]:
    """(id, leaf, subroot, root, proof, folded root) for rows (group, id, leaf, present digest)."""
    groups = {}
    for group, *row in rows:
        groups.setdefault(group, []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: (sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, r[1])), *climb([r[1] for r in sorted(
        groups[g], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))])) for g in names}
    root, tops = climb([trees[g][1] for g in names])
    found = []
    for g, top in zip(names, tops, strict=True):
        for (i, leaf, node), way in zip(trees[g][0], trees[g][2], strict=True):
            for before, after in way + top:
                node = sha(before + node + after)
            found.append((i, leaf, trees[g][1], root, sha("".join(b + a for b, a in way + top)), node))
    return found


def beginnings(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """One row for every different beginning of the conversations, each a list of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for n, who in members.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += not children[n]
            saved[n[:d]] += (len(who) - 1) * len(words(n[-1][1])) if n else 0
    return [(min(who), len(n), min(members[n[:-1]]) if n else None, len(who), children[n], leaves[n], saved[n],
             sha(",".join(str(c) for c in sorted(who) if len(conversations[c]) == len(n)))) for n, who in members.items()]
