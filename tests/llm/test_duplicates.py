import random

import numpy as np
import pytest
import xxhash

from reelvec.llm import line_dedup, simhash
from reelvec.llm.components import components


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def groups_by_brute_force(nodes, linked):
    left, found = set(nodes), set()
    while left:
        reached = [left.pop()]
        for node in reached:
            near = {x for x in left if linked(node, x)}
            left -= near
            reached += near
        found.add(frozenset(reached))
    return found


def groups_of(nodes, links):
    root = {r.node: r.root for r in links.collect()}
    found = {}
    for node in nodes:
        found.setdefault(root.get(node, node), set()).add(node)
    assert all(min(members) == r for r, members in found.items())
    return {frozenset(x) for x in found.values()}


def test_components_of_paths_and_hubs(spark):
    path = [(n, n + 1) for n in range(60)]
    hub = [(200, 100 + n) for n in range(60)]
    links = spark.createDataFrame(path + hub + path[:3] + [(7, 7)], "node long, root long").repartition(5)
    found = groups_of([*range(61), *range(100, 160), 200, 300], components(links))
    assert found == {frozenset(range(61)), frozenset([*range(100, 160), 200]), frozenset([300])}
    assert components(links.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [1 << 14, 20])
def test_near_fingerprints_equal_brute_force(spark, crowded):
    random.seed(5)
    prints = {0}
    for size in (1, 1, 3, 30, 300):
        centre = random.getrandbits(64)
        for _ in range(size):
            bits = random.sample(range(64), random.randrange(7))
            prints.add(signed(centre ^ sum(1 << b for b in bits)))
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    found = groups_of(prints, components(simhash.near_links(table, crowded)))
    assert found == groups_by_brute_force(prints, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The cat  the CAT\nthe cat ran é"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == signed(bits)
    assert simhash.fingerprint("Two  Words") == signed(xxhash.xxh64_intdigest(b"two words", 42))
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_groups_of_documents_with_odd_rows(documents):
    long = " ".join(f"word{n}" for n in range(2000))
    rows = [(5, long), (3, long + " more"), (9, "something else"), (8, None), (7, ""), (None, long), (9, "something else")]
    found = simhash.near_duplicate_groups(documents(rows), "doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [
        (0, 3), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)]
    assert simhash.near_duplicate_groups(documents([]), "doc_id", "text").count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def edited(text):
    letters = list(text)
    for _ in range(random.randrange(4)):
        at = random.randrange(len(letters) + 1)
        letters[at:at + random.randrange(2)] = random.choice(["", "a", "é", "b"])
    return "".join(letters)


def test_banded_distance_equals_the_full_table():
    random.seed(6)
    for _ in range(3000):
        a = "".join(random.choice("abc") for _ in range(random.randrange(12)))
        b = edited(a)
        for edits in range(4):
            assert line_dedup.near(a, b, edits) == (distance(a, b) <= edits)


def test_near_lines_share_a_key():
    random.seed(7)
    for _ in range(500):
        a = "".join(random.choice("abc é") for _ in range(random.randrange(8, 30)))
        b = edited(a)
        for edits in (1, 2, 3):
            lines = line_dedup.Lines([a, b], 4)
            if distance(a, b) <= edits and len(lines.hash) == 2:
                met = {}
                for keys, own, _ in lines.keys(edits):
                    for key, line in zip(keys.tolist(), own.tolist()):
                        met.setdefault(key, set()).add(line)
                assert {0, 1} in met.values()
                assert np.bitwise_count(lines.odd[0] ^ lines.odd[1]) <= 4 * edits
                assert np.bitwise_count((lines.name[0] ^ lines.name[1]) & 0xFFFFFFFF) <= 4 * edits


def may_differ(a, b):
    """Whether two lines are near by the full table of distances."""
    words = [x.split(" ") for x in (a, b)]
    if min(map(len, words)) >= 80:
        return distance(*words) <= 4
    return 0 < distance(a, b) <= min(2, len(a) // 20, len(b) // 20)


def reworded(line):
    words = line.split(" ")
    for _ in range(random.randrange(7)):
        at = random.randrange(len(words))
        words[at:at + random.randrange(2)] = random.choice([[], ["new"], ["other"], ["two words"]])
    return " ".join(words)


def test_long_lines_with_changed_words_equal_brute_force(documents):
    random.seed(9)
    lines = [" ".join(random.choice(["ab", "cde", "é", "", "fghi", "j"]) for _ in range(n)) for n in (78, 80, 82, 90, 130, 300)]
    rows = [(n, reworded(random.choice(lines))) for n in range(90)]
    want = {n for n, a in rows if any(a == b or may_differ(b, a) for _, b in rows[:n])}
    assert 30 < len(want) < 84
    assert {r.doc_id for r in line_dedup.repeated_lines(documents(rows), "doc_id", "text").collect()} == want


def test_repeated_lines_equal_brute_force(documents):
    random.seed(8)
    lines = ["".join(random.choice("abcdefg é") for _ in range(random.randrange(1, 70))) for _ in range(40)] + ["{", "1, 2"]
    rows = [(n, "\n".join(edited(random.choice(lines)) for _ in range(random.randrange(6)))) for n in range(100)]
    rows += [(None, lines[0]), (200, None), (201, ""), (202, "\n\n")]
    first, gone = {}, set()
    for doc, text in rows:
        for place, line in enumerate((text or "").split("\n")) if doc is not None else ():
            if len(line) > 1 and any(x.isalpha() for x in line):
                if line in first or any(may_differ(x, line) for x in first):
                    gone.add((doc, place))
                first.setdefault(line, (doc, place))
    table = documents(rows)
    assert {tuple(r) for r in line_dedup.repeated_lines(table, "doc_id", "text").collect()} == gone
    kept = line_dedup.without_repeated_lines(table, "doc_id", "text")
    assert kept.columns == table.columns
    want = {doc: text and "\n".join(x for p, x in enumerate(text.split("\n")) if (doc, p) not in gone) for doc, text in rows}
    assert {r.doc_id: r.text for r in kept.collect()} == want
    assert line_dedup.without_repeated_lines(table.limit(0), "doc_id", "text").count() == 0
