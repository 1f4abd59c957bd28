"""Fingerprints and their groups against brute force."""

import random

import pytest
import xxhash

from gridledger.llm.simhash import near_duplicates, similar_groups


def slow_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_roots(prints, radius):
    roots = {p: p for p in prints}
    moved = True
    while moved:
        moved = False
        for a in roots:
            for b in roots:
                if (a ^ b).bit_count() <= radius and roots[b] < roots[a]:
                    roots[a], moved = roots[b], True
    return roots


def signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_links_match_brute_force(spark, radius):
    rng = random.Random(radius)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        changed = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            changed ^= 1 << bit
        prints.append(changed)
    found = {r.print: r.root for r in near_duplicates(spark.createDataFrame([(signed(p),) for p in prints], "print long"), radius).collect()}
    expected = slow_roots(set(prints), radius)
    groups = {}
    for p, root in expected.items():
        groups.setdefault(root, set()).add(signed(p))
    linked = [group for group in groups.values() if len(group) > 1]
    assert linked and len(found) == sum(map(len, linked))
    assert all(found[p] == min(group) for group in linked for p in group)


def test_odd_texts(spark):
    # Made-up texts: empty and null ones, copies, one word, and a changed word in a long text.
    long_text = " ".join(f"w{k}" for k in range(3000))
    rows = [(5, None, 1), (3, "", 1), (9, " \t", 2), (7, "One Two", 0), (8, "one two", 0), (2, "one", 0), (4, long_text, 0),
            (6, long_text.replace("w77 ", "x "), 0), (None, long_text, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, print long")
    found = {r.doc_id: r for r in similar_groups(table).collect()}
    assert len(found) == len(rows)
    assert {k: found[k].component_id for k in found} == {5: 3, 3: 3, 9: 3, 7: 7, 8: 7, 2: 2, 4: 4, 6: 4, None: 4}
    assert all(found[doc].print == signed(slow_print(text)) for doc, text, _ in rows)
    assert similar_groups(table.limit(0)).collect() == []
