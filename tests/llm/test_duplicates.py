"""SimHash groups, repeated lines and benchmark passages against brute force."""

import random

import numpy as np
from tests.llm.rows import ODD_TEXTS, SENTENCE, documents

from pitwall.llm import decontamination, simhash
from pitwall.llm.components import connected_components


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == {
        **dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_fingerprints_within_four_bits_link(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(63) for _ in range(30)]
    for start in prints[:20]:  # chains in which neighbours differ in up to six bits
        for _ in range(3):
            for bit in rng.sample(range(63), rng.randint(1, 6)):
                start ^= 1 << bit
            prints.append(start)
    prints = sorted(set(prints))
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    found = {row.node: row.component for row in
             connected_components(simhash.link_fingerprints(nodes, 4)).collect()}
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    assert [found.get(i, i) for i in range(len(prints))] == group


def test_near_duplicates_of_odd_texts(spark):
    rows = simhash.near_duplicates(documents(spark, ODD_TEXTS, node="extra"), 4, 4).collect()
    groups = {row.doc_id: row.component_id for row in rows}
    assert len(rows) == len(ODD_TEXTS)
    assert [groups[i] for i in (0, 1, 2, 3)] == [0] * 4 and groups[10] == groups[9] == 9
    assert simhash.near_duplicates(documents(spark, []), 4, 4).count() == 0


def test_benchmark_passages_are_found_copied_or_reworded(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))  # made-up words
    items = [" ".join(word() for _ in range(30)) for _ in range(12)]
    filler = lambda n: " ".join(word() for _ in range(n))
    reworded = items[3].split()
    for i in range(0, 30, 4):
        reworded[i] = word()
    texts = [f"{filler(77)} {items[1].upper()} {filler(40)}", filler(300), None, "",
             f"{filler(20)} {' '.join(reworded)} {filler(90)}"]
    answer = " ".join(reworded[1:3])
    benchmark = spark.createDataFrame(
        [(i, text, answer if i == 3 else None) for i, text in enumerate(items)] + [(99, None, None)],
        "item_id long, text string, answer string")
    found = decontamination.find_passages(documents(spark, texts), benchmark, answer="answer")
    assert {(r.doc_id, r.item_id, r.copy) for r in found.collect()} == {(0, 1, True), (4, 3, False)}
    assert decontamination.find_passages(documents(spark, []), benchmark).count() == 0
    assert decontamination.find_passages(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_most_items_are_found_with_seven_tenths_of_their_words(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(3000)]  # made-up words
    often = [1 / (rank + 3) for rank in range(3000)]  # as in natural language
    text = lambda n: rng.choices(words, often, k=n)
    items = [text(rng.randint(15, 55)) for _ in range(80)]
    texts = [" ".join(text(300)) for _ in range(300)]
    for n, item in enumerate(items * 2):
        kept = set(rng.sample(range(len(item)), -(-7 * len(item) // 10)))
        part = [word if i in kept else text(1)[0] for i, word in enumerate(item)
                if i in kept or n < 80]  # others are replaced, or left out
        texts.append(" ".join(text(rng.randint(0, 150)) + part + text(rng.randint(0, 150))))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in
             decontamination.find_passages(documents(spark, texts), benchmark).collect()}
    hits = sum((300 + n, n % 80) in found for n in range(160))
    assert hits >= 0.9 * 160
    assert len(found) == hits


def test_a_benchmark_item_that_every_document_holds(spark):
    benchmark = spark.createDataFrame([(1, SENTENCE)], "item_id long, text string")
    for n in (1, 30):
        found = decontamination.find_passages(documents(spark, [SENTENCE] * n), benchmark)
        assert sorted(row.doc_id for row in found.collect() if row.copy) == list(range(n))


def test_a_reworded_passage_before_text_that_repeats_its_words():
    item = decontamination.Item(7, list(range(1, 33)), [2, 31])
    searcher = decontamination.Searcher([item], np.eye(33, dtype=np.float32) * (np.arange(33) > 0))
    reworded = [0 if word % 3 == 1 else word for word in item.words]
    again = item.words[15::-1] + item.words[:15:-1]
    doc = np.array([0] * 64 + reworded + again + [0] * 64)
    assert [(found[0], found[3]) for found in searcher.matches(doc)] == [(7, False)]
