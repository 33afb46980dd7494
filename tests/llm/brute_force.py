"""Brute-force reference implementations of the corpus operators, on lists of ``(doc_id, text)``."""

import math
import re
import string
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

from stationcast.llm.language_model import estimate_discounts

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def digest(text):
    return sha256(text.encode()).hexdigest()


def sliding_windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(sliding_windows(words, 5))
    repeated_positions = {
        i + k
        for i, w in enumerate(sliding_windows(words, 5))
        if ngram_counts[w] > 1
        for k in range(5)
    }
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_pattern_spans(text):
    def extract_digits(match):
        return [int(c) for c in match if c.isdigit()]

    def is_card_number(match):
        luhn_values = (
            d if i % 2 == 0 else 2 * d
            for i, d in enumerate(extract_digits(match)[::-1])
        )
        return (
            16 <= len(extract_digits(match)) <= 19
            and sum(d - 9 * (d > 9) for d in luhn_values) % 10 == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def remove_duplicate_windows(docs, width):
    """Return each document's words after removing windows that occur under a lower ``doc_id``."""
    first_doc_ids = {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0], reverse=True):
        first_doc_ids.update(
            dict.fromkeys(map(hash, sliding_windows(split_words(text), width)), doc_id)
        )
    deduplicated = []
    for doc_id, text in docs:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, w in enumerate(sliding_windows(words, width))
            if first_doc_ids[hash(w)] < doc_id
        ]
        removed_positions = {i + k for i in duplicate_starts for k in range(width)}
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


def shingles(text):
    words = split_words(lower(text))
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicate_groups(docs, threshold_percent):
    shingle_sets = {doc_id: set(map(hash, shingles(text))) for doc_id, text in docs}

    def is_near_duplicate(a, b):
        if not a or 100 * len(a) < threshold_percent * len(b):
            return False
        return 100 * (n_common := len(a & b)) >= threshold_percent * (
            len(a) + len(b) - n_common
        )

    ids_by_size = sorted(shingle_sets, key=lambda doc_id: len(shingle_sets[doc_id]))
    return components(
        shingle_sets,
        [
            p
            for p in combinations(ids_by_size, 2)
            if is_near_duplicate(*map(shingle_sets.get, p))
        ],
    )


class KneserNey:
    """A Kneser-Ney language model that implements the textbook recursion with dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.successors = defaultdict(list)
        for n, counts in self.counts.items():
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = (
                0,
                *estimate_discounts(*(counts_of_counts[k] for k in (1, 2, 3, 4))),
            )
            for ngram, count in counts.items():
                self.successors[ngram[:-1]].append(count)

    def grams(self, text):
        return sliding_windows(
            [0] * (self.order - 1) + split_words(lower(text)) + [1], self.order
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        successor_counts = self.successors.get(ngram[:-1])
        if not successor_counts:
            return lower_order_prob
        count = self.counts[len(ngram)][ngram]
        discounts = self.discounts[len(ngram)]
        discounted_mass = sum(discounts[min(c, 3)] for c in successor_counts)
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(successor_counts)

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))


def source_divergence(docs, min_documents, most):
    """Return ranked source distances and overused terms for ``(lang, source, text)`` rows."""
    docs = [(lang or "", source or "", terms(text)) for lang, source, text in docs]
    distances, overused = [], []

    def rank_descending(scores):
        sorted_entries = sorted(
            scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [(*entry, rank) for rank, entry in enumerate(sorted_entries, 1)]

    for lang in {doc[0] for doc in docs}:
        lang_docs = [doc[1:] for doc in docs if doc[0] == lang]
        doc_freqs = Counter(
            term for _, doc_terms in lang_docs for term in set(doc_terms)
        )
        vocab = [term for term, n in doc_freqs.items() if n >= min_documents]

        def compute_shares(texts):
            counts = Counter(term for doc_terms in texts for term in doc_terms)
            total = sum(counts[term] + 5 for term in vocab)
            return counts, {
                term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab
            }

        _, q = compute_shares(doc_terms for _, doc_terms in lang_docs)
        by_source = {
            name: compute_shares(
                doc_terms for source, doc_terms in lang_docs if source == name
            )
            for name, _ in lang_docs
        }
        for source, (counts, p) in by_source.items():
            l1_distances = {
                o: sum(abs(p[t] - by_source[o][1][t]) for t in vocab)
                for o in by_source
                if o != source
            }
            excess = {t: p[t] - q[t] for t in vocab if counts[t] and p[t] > q[t]}
            distances += [(lang, source, *row) for row in rank_descending(l1_distances)]
            overused += [(lang, source, *row) for row in rank_descending(excess)[:most]]
    return sorted(distances), sorted(overused)


def group_turns_by_conversation(rows):
    """Group ``(conv_id, turn, role, text)`` rows into ordered ``(role, text)`` lists by ID."""
    sortable_rows = (
        (c, t is not None, t or 0, r or "", x or "")
        for c, t, r, x in rows
        if c is not None
    )
    conversations = defaultdict(list)
    for conv_id, _, _, *turn in sorted(sortable_rows):
        conversations[conv_id].append(tuple(turn))
    return dict(conversations)


def build_prefix_trie(conversations):
    conv_ids = defaultdict(list)
    subtrees = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids[tuple(turns[:depth])].append(conv_id)
    for node in conv_ids:
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].add(node)
    return sorted(
        (
            ids[0],
            len(node),
            conv_ids[node[:-1]][0] if node else None,
            len(ids),
            sum(len(other) == len(node) + 1 for other in subtrees[node]),
            sum(len(subtrees[other]) == 1 for other in subtrees[node]),
            sum(
                (len(conv_ids[other]) - 1) * len(other[-1][1])
                for other in subtrees[node]
                if other
            ),
            digest(",".join(str(i) for i in ids if len(conversations[i]) == len(node))),
        )
        for node, ids in conv_ids.items()
    )


def classify_url(url, rules):
    """Classify a URL by the longest matching ``(verdict, host, path)`` rule, allowing by default."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, tail = host_and_path.partition("/")
    host, path = lower(host), slash + tail
    matches = [
        (len(domain + path_prefix), verdict, len(domain), domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, verdict, _, rule = max(matches, default=(0, "allow", 0, None))
    return host, path, rule, verdict


def remove_shared_lines(rows):
    """Yield each row's ID, remaining text, line count and dropped line count."""

    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    def should_keep(doc_id, line):
        matching_ids = {
            other_id
            for other_id, text in rows
            if normalize(line) in map(normalize, text.split("\n"))
        }
        return (
            len(normalize(line)) < 20
            or len(matching_ids) < 3
            or doc_id == max(matching_ids)
        )

    for doc_id, text in rows:
        lines = text.split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def compute_water_filling_targets(sizes, weights, max_epochs):
    """Bisect for the water-filling level at which the capped targets sum to the corpus size."""
    low, high = 0.0, 1e9
    for _ in range(100):
        level = (low + high) / 2
        targets = {
            name: min(level * weights[name], max_epochs * sizes[name]) for name in sizes
        }
        low, high = (
            (level, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, level)
        )
    return targets
