"""Brute-force reference implementations of the operators, computed over (id, text) rows."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby
from os.path import commonprefix


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sorted_distinct_docs(rows):
    """Return the distinct (id, text) pairs, sorted by id with nulls last."""
    return sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    )


def flags_to_spans(flags):
    spans, start = [], 0
    for flag, group in groupby(flags):
        size = len(list(group))
        spans += [(start, start + size)] * bool(flag)
        start += size
    return spans


def exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text)


def repeated_windows(rows, width):
    """Yield each row's words and a mask of those removed as part of a repeated n-gram."""
    tokenized_docs = [words(row[1]) for row in rows]
    counts = Counter(
        window for tokens in tokenized_docs for window in windows(tokens, width)
    )
    for tokens in tokenized_docs:
        removed = [False] * len(tokens)
        for start, window in enumerate(windows(tokens, width)):
            if counts[window] > 1:
                removed[start : start + width] = [True] * width
        yield tokens, removed


def repeated_bytes(rows, length):
    """Return each row's removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted_distinct_docs(rows):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results[doc_id, text] = flags_to_spans(removed), remaining
    return [results[row[:2]] for row in rows]


def is_one_edit_apart(left, right):
    prefix_len = len(commonprefix([left, right]))
    return any(
        left[prefix_len + a :] == right[prefix_len + b :]
        for a, b in [(0, 1), (1, 0), (1, 1)]
    )


def find_duplicate_lines(rows, max_edits=1, min_near_length=20):
    """Return the zero-based line numbers of each row's exact and near-duplicate lines."""
    seen_by_length, results = defaultdict(set), {}
    for doc_id, text in sorted_distinct_docs(rows):
        results[doc_id, text] = removed = []
        for line_no, line in enumerate((text or "").split("\n")):
            line = line.strip(" \t\x0b\x0c\r")
            lengths = [n for n in range(len(line) - 1, len(line) + 2) if max_edits]
            candidates = (
                c
                for n in lengths
                if min(n, len(line)) >= min_near_length
                for c in seen_by_length[n]
            )
            if line:
                if line in seen_by_length[len(line)] or any(
                    is_one_edit_apart(line, c) for c in candidates
                ):
                    removed.append(line_no)
                seen_by_length[len(line)].add(line)
    return [results[row[:2]] for row in rows]


def remove_lines(text, line_numbers):
    return "\n".join(
        line for n, line in enumerate((text or "").split("\n")) if n not in line_numbers
    )


def near_duplicates(rows, threshold="0.8", width=5):
    """Return each row's distinct shingle count and connected component id."""
    tokenized_docs = [
        words(re.sub("[A-Z]+", lambda m: m[0].lower(), row[1] or "")) for row in rows
    ]
    shingle_sets = [
        set(windows(tokens, min(width, len(tokens)))) if tokens else set()
        for tokens in tokenized_docs
    ]
    labels, (numerator, denominator) = (
        list(range(len(rows))),
        Fraction(threshold).as_integer_ratio(),
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and denominator * overlap >= numerator * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            old_label, new_label = labels[a], labels[b]
            labels = [new_label if label == old_label else label for label in labels]
    ids_by_label = defaultdict(list)
    for label, row in zip(labels, rows):
        ids_by_label[label] += [row[0]] * (row[0] is not None)
    return [
        (len(shingles), min(ids_by_label[label], default=None))
        for shingles, label in zip(shingle_sets, labels)
    ]


def text_statistics(text):
    ((tokens, repeated),) = repeated_windows([(0, text)], 3)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        sum(repeated),
    )


def find_base_secrets(text):
    keywords = "password|passwd|secret|token|api_?key"
    keyword_pattern = re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", keywords)
    assignment_pattern = (
        rf"""({keyword_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]
