"""Naive reference implementations of the operators. Documents are passed as a ``{doc_id: text}`` dict."""

import hashlib
import math
import os
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from tokenizers import Tokenizer

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_LOWER))


def shingles(tokens, width=5):
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def similar_components(sets, threshold_pct=75):
    inverted_index = defaultdict(list)
    for set_id, shingle_set in sets.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(set_id)
    overlaps = Counter(
        pair for set_ids in inverted_index.values() for pair in combinations(set_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (len(sets[a]) + len(sets[b]) - n)
    ]
    return find_connected_components(sets, edges)


def exact_copies(docs):
    ids_by_text = defaultdict(list)
    for doc_id, text in docs.items():
        ids_by_text[text or ""].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def near_copies(docs, threshold_pct=75):
    sets = {doc_id: shingles(words(text)) for doc_id, text in docs.items()}
    return [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in similar_components(sets, threshold_pct).items()
    ]


def find_duplicate_lines(docs, min_words=20):
    """Return ``(doc_id, line number)`` for each near-duplicate line except the first in its connected component.

    Lines with fewer than ``min_words`` words are ignored.
    """
    lines = {
        (doc_id, n): words(line)
        for doc_id, text in docs.items()
        for n, line in enumerate(text.split("\n"))
    }
    sets = {
        line_key: shingles(line)
        for line_key, line in lines.items()
        if len(line) >= min_words
    }
    return {
        line_key
        for line_key, root in similar_components(sets).items()
        if line_key != root
    }


def benchmark_overlap(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in shingles(words(text, TERM_PATTERN), 13):
            ngram_index[ngram].add("" if item_id is None else str(item_id))
    lengths, rows = set(map(len, ngram_index)), []
    for doc_id, text in docs.items():
        tokens = words(text, TERM_PATTERN)
        matched_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if matched_ids := ngram_index.get(
                    tuple(tokens[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            tokens
        )
        rows.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                len(item_ids),
                sha256(",".join(sorted(item_ids))),
                contaminated,
            )
        )
    return rows


def _extract_digits(match):
    return re.sub(r"\D", "", match[0])


def _passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 16 <= len(_extract_digits(m)) <= 19
        and _passes_luhn(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 8 <= len(_extract_digits(m)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def find_matches(text, rules):
    return [
        (kind, m)
        for kind, (regex, is_valid) in rules.items()
        for m in re.finditer(regex, text or "")
        if is_valid(m)
    ]


def find_base_spans(docs, rules, by_start=False):
    rows = []
    for doc_id, text in docs.items():
        matches = sorted(
            find_matches(text, rules),
            key=lambda span: span[1].start() if by_start else 0,
        )
        counts = Counter(kind for kind, _ in matches)
        digest = sha256(
            ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in matches)
        )
        rows.append((doc_id, *[counts[kind] for kind in rules], digest))
    return rows


def find_revealing_terms(docs, threshold, support):
    """Return the terms and stems (suffixed with ``*``) that are strongly associated with a PII entity.

    The pair must co-occur in at least ``support`` documents, and its pointwise mutual information must exceed
    ``threshold`` times the entity's self-information.
    """
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    for text in docs.values():
        terms = {
            form
            for word in words(text, TERM_PATTERN)
            for form in (word, word[:3] + "*")
        }
        entities = {
            re.sub(r"[ ()-]", "", m[0].lower())
            for _, m in find_matches(text, PII_RULES)
        }
        term_counts.update(terms)
        entity_counts.update(entities)
        pair_counts.update((term, entity) for term in terms for entity in entities)
    return {
        term
        for (term, entity), pair_count in pair_counts.items()
        if pair_count >= support
        and math.log(pair_count * len(docs) / term_counts[term] / entity_counts[entity])
        > threshold * math.log(len(docs) / entity_counts[entity])
    }


def tokenize_documents(docs, file_name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    encodings = tokenizer.encode_batch(
        [text or "" for text in docs.values()], add_special_tokens=False
    )
    return {doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(docs, encodings)}


def pieces(docs, capacity=4096):
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(chunk),
            zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
        )
        for doc_id, token_ids in tokenize_documents(docs).items()
        for start in range(0, len(token_ids), capacity)
        if (chunk := token_ids[start : start + capacity])
    ]


def remove_duplicate_runs(docs, ngram_size):
    """Return each document's words as bytes, dropping n-grams that also occur in a document with a lower ID."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(docs):
        tokens = (docs[doc_id] or "").encode().split()
        ngrams = [
            b" ".join(tokens[start : start + ngram_size]).lower()
            for start in range(len(tokens) - ngram_size + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(tokens) if i not in duplicate_positions
        ]
        seen.update(ngrams)
    return deduplicated
