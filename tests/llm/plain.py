"""Pure Python reference implementations of the operators, written for clarity rather than speed."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash

from tests.brute_force import merge_overlapping_groups


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` of 64-bit integers and byte strings, unsigned. Each hash seeds the next."""
    state = 42
    for value in values:
        data = (
            (value % 2**64).to_bytes(8, "little") if isinstance(value, int) else value
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state


def uniform(*key):
    """Return the pseudo-random value that ``rows.uniform`` produces for ``key`` with seed 0."""
    return ((spark_hash(bytes(4), *key) >> 12) + 0.5) / 2**52


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def similar_documents(rows, width, min_percent):
    """Yield each row's id, shingle count, minimum id in its component and degree, using all-pairs Jaccard similarity."""
    shingle_sets = [set(map(hash, shingles(row[1], width))) for row in rows]
    edges = [
        (left, right)
        for left, right in combinations(range(len(rows)), 2)
        if shingle_sets[left]
        and 100 * len(shingle_sets[left] & shingle_sets[right])
        >= min_percent * len(shingle_sets[left] | shingle_sets[right])
    ]
    component_by_node = {
        node: component
        for component in merge_overlapping_groups(edges)
        for node in component
    }
    degrees = Counter(node for edge in edges for node in edge)
    for i, row in enumerate(rows):
        ids = [
            rows[node][0]
            for node in component_by_node.get(i, [i])
            if rows[node][0] is not None
        ]
        yield row[0], len(shingle_sets[i]), min(ids, default=None), degrees[i]


def tokenize_words(text):
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(word, other):
    short, long = sorted((word, other), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def find_spelling_variants(tokens):
    """Yield (word, preferred form, root, count, neighbour count, preferred form's count) by comparing all pairs."""
    counts = {
        word: n for word, n in Counter(tokens).items() if len(word) >= 5 and n >= 3
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in preferred_forms:
            root = preferred_forms[root]
        yield word, preferred_forms.get(word), root, n, len(
            neighbours[word]
        ), counts.get(preferred_forms.get(word))


def group_ordered_turns(rows):
    """Group ``(conv_id, turn, role, text)`` rows into an ordered list of ``(role, text)`` per conversation."""
    conversations = defaultdict(list)
    sortable_rows = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(
        row for row in sortable_rows if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def trie_report(conversations):
    """Build a prefix trie by inserting conversations one at a time, and yield one report row per node."""
    nodes = []

    def add_node(parent, depth, text):
        nodes.append(
            {
                "parent": parent,
                "depth": depth,
                "text": text,
                "members": [],
                "ends": [],
                "children": {},
            }
        )
        return nodes[-1]

    root = add_node(None, 0, "")
    for conv_id, turns in sorted(conversations.items()):
        node = root
        node["members"].append(conv_id)
        for depth, turn in enumerate(turns, 1):
            if turn not in node["children"]:
                node["children"][turn] = add_node(node, depth, turn[1])
            node = node["children"][turn]
            node["members"].append(conv_id)
        node["ends"].append(str(conv_id))
    for node in reversed(nodes if conversations else []):
        members, children = node["members"], node["children"].values()
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (len(members) - 1) * len(node["text"]) + sum(
            child["saved"] for child in children
        )
        parent_conv_id = node["parent"] and node["parent"]["members"][0]
        terminal_ids_hash = hashlib.sha256(",".join(node["ends"]).encode()).hexdigest()
        yield members[0], node["depth"], parent_conv_id, len(members), len(
            children
        ), node["leaves"], node["saved"], terminal_ids_hash
