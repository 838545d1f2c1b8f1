"""Plain, slow versions of the corpus operators, to compare results with."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

SPACE = r"[\x20\x09-\x0D]"
TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def contamination(docs, items, window=10):
    """{doc_id: (n_words, n_hit, matched item ids)}"""
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER))

    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[k:k + window])].add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = split(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if (t := tuple(w[k:k + size])) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[t]
        out[doc] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return out


def frequent_lines(docs, min_docs, min_chars=1):
    """{doc_id: (n_lines, n_dropped, kept text)}"""
    def key(line):
        return re.sub(f"^{SPACE}+|{SPACE}+$", "", line).translate(TO_LOWER)

    lines = [(doc, (text or "").split("\n")) for doc, text in docs]
    n = Counter(k for _, own in lines for k in {key(x) for x in own})
    out = {}
    for doc, own in lines:
        kept = [x for x in own if n[key(x)] < min_docs or len(key(x)) < min_chars]
        out[doc] = (len(own), len(own) - len(kept), "\n".join(kept))
    return out


def fingerprint(text, size=3):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))
    shingles = [" ".join(w[k:k + size]) for k in range(max(1, len(w) - size + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(docs, max_bits=2, size=3):
    """{doc_id: (fingerprint, smallest id reachable)}"""
    prints = {doc: fingerprint(text, size) for doc, text in docs}
    root = {doc: doc for doc in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {doc: (prints[doc], top(doc)) for doc in prints}


def quality_counts(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)"""
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    at = defaultdict(list)
    for k in range(len(w) - 4):
        at[tuple(w[k:k + 5])].append(k)
    repeated = {k + j for places in at.values() if len(places) > 1 for k in places for j in range(5)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def backoff_scores(docs, order=3):
    """{doc_id: (n_words, n_backoff, mean log score)} of an n-gram model that leaves the document itself out"""
    def grams(w):
        return Counter(tuple(w[k:k + n]) for n in range(1, order + 1) for k in range(len(w) - n + 1))

    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER)) for doc, text in docs}
    everywhere, size = Counter(), sum(map(len, words.values()))
    for w in words.values():
        everywhere.update(grams(w))
    out = {}
    for doc, w in words.items():
        own, total, missed = grams(w), 0, 0
        for k in range(len(w)):
            for n in range(order, 0, -1):
                gram = tuple(w[k - n + 1:k + 1]) if k >= n - 1 else ()
                count = everywhere[gram] - own[gram]
                missed += n == order and not count
                if n == 1:
                    value = max(count, 1) / max(size - len(w), 1)
                elif count:
                    value = count / (everywhere[gram[:-1]] - own[gram[:-1]])
                if n == 1 or count:
                    total += math.log(0.4 ** (order - n) * value)
                    break
        out[doc] = (len(w), missed, total / len(w) if w else None)
    return out
