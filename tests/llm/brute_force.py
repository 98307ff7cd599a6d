"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def repeated_byte_masks(texts, window_size):
    """Return a mask per text of the bytes covered by a window that repeats in the corpus."""
    windows = [
        [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
        for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    masks = [np.zeros(len(text), bool) for text in texts]
    for mask, text_windows in zip(masks, windows):
        for start, window in enumerate(text_windows):
            if counts[window] > 1:
                mask[start : start + window_size] = True
    return masks


def mask_to_spans(mask):
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def simhash(text):
    words = WORD.findall(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        int(2 * ((hashes >> bit) & 1).sum() > len(hashes)) << bit for bit in range(64)
    )


def _passes_luhn(digits):
    terms = [
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(digits[::-1])
    ]
    return sum(terms) % 10 == 0


def checked_spans(text):
    """Return (PII type, start, end) for each valid email, IP address, card and phone number."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def find_license_names(text):
    """Return the word count and the (word offset, label) of each MIT, Apache or GPL mention."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    names = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    return len(words), [
        (start, label)
        for start in range(len(words))
        for label, name in names.items()
        if words[start : start + name.count(" ") + 1] == name.split()
    ]
