"""Brute-force reference implementations of the text operators, not intended to scale."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def tokenize_lowercase(text: str) -> list[str]:
    return WORD_PATTERN.findall(text.encode().lower().decode())


def copies(texts: dict[int, str]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(WORD_PATTERN.findall(text))].append((-len(text), doc_id))
    return [
        (doc_id, min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    ]


def counts(text: str) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated trigrams."""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_duplicate_substrings(texts: dict[int, str], window_size: int) -> list[tuple]:
    """Remove repeated byte windows and return (ID, original byte length, removed spans, remaining bytes) per document."""
    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        removed_runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        spans = [
            {"start": offsets[0], "end": offsets[-1] + 1} for offsets in removed_runs
        ]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return result


def edit_distance(source: Sequence, target: Sequence) -> int:
    row = list(range(len(target) + 1))
    for i, source_token in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_token in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_token != target_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def cluster_near_duplicates(texts: dict[int, str]) -> dict[int, int]:
    """Map each document to its connected component's minimum ID, linking pairs with Jaccard and edit similarity >= 0.8."""
    doc_tokens = {doc_id: tokenize_lowercase(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for doc_id, tokens in doc_tokens.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
        and 5 * edit_distance(doc_tokens[a], doc_tokens[b])
        <= max(len(doc_tokens[a]), len(doc_tokens[b]))
    ]
    return components(texts, edges)


def components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for a, b in edges:
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots
