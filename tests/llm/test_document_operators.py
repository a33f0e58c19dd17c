"""Document operators against brute force, on rows that the tests make up."""

import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash

from comanda.llm import crf
from comanda.llm.decontamination import drop_contaminated, find_contamination
from comanda.llm.licenses import find_licenses
from comanda.llm.pii import find_personal_data, fit_shapes, mask_personal_data, passes_luhn, pattern_spans
from comanda.llm.quality import fit_quality, score_quality
from comanda.llm.repeats import repeated_passages
from comanda.llm.simhash import drop_near_duplicates, linked_fingerprints, near_duplicate_groups

DOCS = "doc_id long, text string, id string, score string, `a.b` int"


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "own", "own", 1) for i, t in rows], DOCS)


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice("an or li te so mu ra de qui bo".split()) + draw.choice("ta no re ".split(" ")) for _ in range(n))


def simhash(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    base = prose(1, 400)
    rows = [(20, base), (21, base.upper()), (22, base + " more"), (23, base.replace(" ", "  ", 9)), (3, None), (2, ""), (9, "one"), (8, "One  two")]
    rows += [(i, prose(i, 60)) for i in range(30, 45)] + [(None, base), (31, prose(31, 60)), (50, "é x\x00y z " * 300)]
    found = near_duplicate_groups(table(spark, rows)).collect()
    prints = [simhash(t) for _, t in rows]
    assert sorted((r.id or -1, r.fingerprint % 2**64) for r in found) == sorted((i or -1, f) for (i, _), f in zip(rows, prints))
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    least = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    assert sorted((r.id or -1, r.component_id) for r in found) == sorted((i or -1, least[g]) for (i, _), g in zip(rows, group))
    kept = drop_near_duplicates(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "id", "score", "a.b"] and kept.count() == len(set(group))


def test_personal_data_patterns_match_plain_expressions():
    draw = random.Random(1)
    parts = ["@", "a", "b.", "1", "23", "4.5", ".", "-", " ", "+", "(", ")", "+1 ", "411111111111111", "1 ", "999."]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(3, 22)))
        digits = lambda m: re.sub(r"\D", "", m.group())
        expected = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m.group().split("."))]
        expected += [(2, *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
        expected += [(3, *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
        assert pattern_spans(text) == expected, text


def test_personal_data_is_found_and_masked(spark):
    # Addresses, numbers and keys here are made up for the test.
    rows = [
        (1, "É write to ana.12@mail.example.com, or call +1 (555) 555-0100 now"), (2, None), (3, ""), (4, "version 2.0 of 1999, 12 km"),
        (5, "from 10.0.0.1 with 4111 1111 1111 1111."), (6, "so password=0030ef94f364d8386a as"), (6, "x" * 9000),
    ]
    model = fit_shapes()
    found = {(r.id, len(r.spans)): [(s.kind, s.start, s.end, s.by_pattern) for s in r.spans] for r in find_personal_data(table(spark, rows), model).collect()}
    assert found == {
        (1, 2): [("email", 11, 34, True), ("phone", 44, 61, True)], (2, 0): [], (3, 0): [], (4, 0): [],
        (5, 2): [("ip", 5, 13, True), ("card", 19, 38, True)], (6, 1): [("secret", 3, 30, False)], (6, 0): [],
    }
    masked = mask_personal_data(table(spark, rows), model)
    assert masked.columns == ["doc_id", "text", "id", "score", "a.b"]
    texts = [r.text for r in masked.orderBy("doc_id", "text").collect()]
    assert texts == [
        "É write to [EMAIL], or call [PHONE] now", None, "", "version 2.0 of 1999, 12 km", "from [IP] with [CARD].", "so [SECRET] as", "x" * 9000,
    ]


def test_passwords_of_letters_are_found(spark):
    # Passwords here are made up for the test.
    prose_ = "the password is required to log in, size=large colour: greenish\n" * 40
    rows = [
        (1, "so password=swordfish now"), (2, "login: admin\npassword: correcthorse\nbye"), (3, "token = swordfishes, and more"),
        (4, prose_), (5, prose_.replace("\n", " ") + "passwd:letmeinnow"),
    ]
    found = {r.id: [(s.kind, dict(rows)[r.id][s.start : s.end]) for s in r.spans] for r in find_personal_data(table(spark, rows)).collect()}
    assert found == {
        1: [("secret", "password=swordfish")], 2: [("secret", "password: correcthorse")], 3: [("secret", "token = swordfishes")],
        4: [], 5: [("secret", "passwd:letmeinnow")],
    }


def test_random_field_matches_enumeration():
    draw = np.random.default_rng(2)
    scores, steps, lengths = draw.normal(size=(5, 3)), draw.normal(size=(3, 3)), np.array([1, 0, 4])
    paths = np.stack(np.meshgrid(*[range(3)] * 4, indexing="ij"), -1).reshape(-1, 4)
    totals = np.array([sum(scores[1 + t, p[t]] for t in range(4)) + sum(steps[p[t], p[t + 1]] for t in range(3)) for p in paths])
    weight = np.exp(totals - totals.max())
    expected = np.array([[weight[paths[:, t] == k].sum() for k in range(3)] for t in range(4)]) / weight.sum()
    p, _, _ = crf.marginals(scores, lengths, steps)
    assert np.allclose(p[1:], expected) and np.allclose(p[0], np.exp(scores[0]) / np.exp(scores[0]).sum())
    assert crf.viterbi(scores, lengths, steps).tolist() == [scores[0].argmax(), *paths[totals.argmax()]]


def test_quality_tells_held_out_junk_from_prose(spark):
    junk = lambda s: "\n".join(" ".join(w + "%%%" for w in prose(s + k, 12).split()) for k in range(4))
    good = lambda s: "\n".join(prose(s + k, 15).capitalize() + "." for k in range(4))
    learn = [(good(10 * i), 1.0) for i in range(30)] + [(junk(10 * i), 0.0) for i in range(12)] + [(None, 1.0), ("", None)]
    model = fit_quality(spark.createDataFrame(learn, "text string, label double"))
    rows = [(i, good(1000 + 10 * i)) for i in range(10)] + [(i, junk(1000 + 10 * i)) for i in range(10, 20)] + [(20, None), (21, ""), (22, "\n\n")]
    scores = {r.doc_id: r.score for r in score_quality(table(spark, rows), model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 23
    assert min(scores[i] for i in range(10)) >= 0.7 > max(scores[i] for i in range(10, 20))
    none = fit_quality(spark.createDataFrame([], "text string, label double"))
    assert {r.score for r in score_quality(table(spark, rows), none).collect()} == {0.5}


def test_licenses(spark):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0."), (2, "see the MIT licence; mit license, MIT License"), (3, None), (4, "mité license"),
        (5, "x This work is licensed under the GNU General Public License, version 3. cc-by"), (6, ""),
        (7, "Permission is hereby granted, free of charge, to any person obtaining a copy of that software and associated documentation files"),
    ]
    found = {r.id: r for r in find_licenses(table(spark, rows)).collect()}
    assert {i: r.labels for i, r in found.items()} == {
        1: ["apache", "apache-2.0"], 2: ["mit"], 3: [], 4: [], 5: ["cc-by", "gpl", "gpl-3.0"], 6: [], 7: ["mit"],
    }
    assert (found[2].n_words, found[2].phrase_places, found[3].n_words, found[3].score) == (8, [4, 6], 0, 0)
    assert found[1].score == 1 and 0.8 < found[7].score < 1 and found[7].phrase_labels == []


def test_gnu_file_headers(spark):
    header = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
        "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    ).format
    rows = [
        (1, header("General Public License", 3)), (2, header("General Public License", 2)), (3, header("Lesser General Public License", "2.1")),
        (4, header("Affero General Public License", 3)), (5, header("Library General Public License", 2)), (6, header("Lesser General Public License", 3)),
        (7, "you can modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
        (8, header("General Public License", 2).replace("either ", "")),
    ]
    found = {r.id: r.labels for r in find_licenses(table(spark, rows)).collect()}
    assert found == {
        1: ["gpl", "gpl-3.0"], 2: ["gpl", "gpl-2.0"], 3: ["lgpl"], 4: ["agpl"], 5: ["lgpl"], 6: ["lgpl"], 7: ["gpl", "gpl-2.0"], 8: ["gpl", "gpl-2.0"],
    }


def test_repeated_passages_match_brute_force(spark):
    shared, rows = prose(7, 60), []
    for i in range(12):
        rows.append((i, f"{prose(100 + i, 5 * i)} {shared if i % 3 else shared[:200]} {prose(200 + i, 40)}"))
    rows += [(20, prose(300, 80)), (21, prose(300, 80).upper()), (22, None), (23, ""), (24, f"{prose(400, 55)} {prose(400, 55)}"), (None, shared)]
    owners, words = defaultdict(set), {i: (t or "").lower().split() for i, t in rows if i is not None}
    for i, w in words.items():
        for k in range(len(w) - 49):
            owners[tuple(w[k : k + 50])].add(i)
    expected = {(i, k + j) for i, w in words.items() for k in range(len(w) - 49) if len(owners[tuple(w[k : k + 50])]) > 1 for j in range(50)}
    found = repeated_passages(table(spark, rows)).collect()
    assert {(r.id, k) for r in found for k in range(r.start_word, r.end_word)} == expected


def test_repeated_passages_around_a_common_notice(spark):
    notice, before = prose(500, 40), prose(501, 12)
    rows = [(i, f"{prose(1000 + i, 20)} {before if i in (7, 290) else prose(2000 + i, 12)} {notice} {prose(3000 + i, 20)}") for i in range(300)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        found = {(r.id, r.start_word, r.end_word) for r in repeated_passages(table(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found == {(7, 20, 72), (290, 20, 72)}


def test_contamination_with_other_values(spark):
    item = "In one town Anna has 12 apples and then Anna gives 3 of them to Bob, so how many apples are left?"
    bench = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, prose(9, 30))], "item_id long, text string")
    rows = [
        (1, f"before it. {item} after"), (2, "In one town Maria has 40 apples and then Maria gives 7 of them to John, so how many apples are left?"),
        (3, "In one town Maria has 40 apples and then Peter gives 7 of them to John, so how many apples are left?"),
        (4, None), (5, ""), (6, prose(9, 12)), (7, f"{prose(10, 50)} {prose(9, 30)} {prose(11, 50)}"), (None, item), (8, prose(12, 500)),
    ]
    found = {(r.id, r.item_id): r.reworded for r in find_contamination(table(spark, rows), bench).collect()}
    assert found == {(1, 1): False, (2, 1): True, (7, 4): False, (None, 1): False}
    kept = drop_contaminated(table(spark, rows), bench)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 8] and kept.columns == ["doc_id", "text", "id", "score", "a.b"]


def test_contamination_with_other_names_at_sentence_starts(spark):
    # Questions made up for the test.
    ask = "{0} makes ${1} an hour. {0} works {2} hours every day for 5 days. How much money does {0} make?".format
    trip = "The train from {0} to the coast takes {1} hours, so when does a train that leaves {0} at noon arrive there?".format
    bench = spark.createDataFrame([(1, ask("Tina", 18, 10)), (2, trip("Boston", 3)), (3, "A rose is how much of the bunch if they sell seven?")], "item_id long, text string")
    rows = [
        (1, ask("John", 25, 8)), (2, ask("Rose", 25, 8)), (3, ask("Mary Ann", 25, 8)), (4, trip("New York", 4)),
        (5, ask("John", 25, 8).replace("does John", "does Peter")), (6, f"Before it. {ask('Tina', 18, 10)} After."),
    ]
    found = {(r.id, r.item_id): r.reworded for r in find_contamination(table(spark, rows), bench).collect()}
    assert found == {(1, 1): True, (2, 1): True, (3, 1): True, (4, 2): True, (6, 1): False}


def test_contamination_whatever_the_capitals_and_line_breaks(spark):
    # Passages made up for the test.
    ask = "At noon Anna and Bob met Carla near the Lake, where Dora had left Emil and Frida with seven boats for Gustav and Hanna to row."
    nouns = "Der Hund und die Katze jagen im Garten den Vogel, bis der Mann mit dem Besen aus dem Haus auf die Wiese kommt."
    bench = spark.createDataFrame([(1, ask), (2, nouns)], "item_id long, text string")
    rows = [(1, ask.replace(" ", "\n")), (2, ask.lower()), (3, ask.upper()), (4, nouns.lower()), (5, nouns.replace(" ", " \r\n  ")), (6, prose(5, 90))]
    found = {(r.id, r.item_id): (r.similarity, r.reworded) for r in find_contamination(table(spark, rows), bench).collect()}
    assert found == {(i, 1 if i < 4 else 2): (1.0, False) for i in range(1, 6)}


def test_dropping_rows_of_a_shuffled_table(spark):
    # Made-up texts: 150 groups of four copies, and every tenth group holds the benchmark question.
    ask = "Anna has 12 red apples and gives 3 of them to Bob before lunch."
    rows = [(g * 4 + i, f"{prose(g, 30)} {ask if g % 10 == 0 else ''} {prose(g + 500, 30)}", g) for g in range(150) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_number int").repartition(7)
    kept = drop_near_duplicates(docs).collect()
    assert sorted(r.row_number for r in kept) == list(range(150))
    clean = drop_contaminated(docs, spark.createDataFrame([(1, ask)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in clean) == [i for i, _, g in rows if g % 10]


def test_dropping_from_empty_tables(spark):
    bench = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert drop_near_duplicates(table(spark, [])).count() == drop_contaminated(table(spark, []), bench).count() == 0
    assert find_contamination(table(spark, []), bench).count() == find_contamination(table(spark, [(1, "a b c d e f g")]), bench.limit(0)).count() == 0


@pytest.mark.parametrize("operator", [near_duplicate_groups, find_personal_data, find_licenses, repeated_passages])
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_labelled_sentences_may_be_given():
    # A made-up address teaches nothing but addresses.
    given = pd.DataFrame([("mail a1@b.example c", [("email", 5, 17)]), ("room 12 is free", [])] * 10, columns=["text", "spans"])
    assert fit_shapes(given).weights.shape[1] == 6


def test_pivot_distances_find_every_close_pair(spark):
    draw = random.Random(4)
    prints = {draw.getrandbits(64) for _ in range(40)} | {0, 2**64 - 1, 1 << 63}
    for _ in range(3):
        prints |= {f ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 3))) for f in prints}
    signed = sorted(f - 2**64 if f >= 2**63 else f for f in prints)
    table = spark.createDataFrame([(f,) for f in signed], "fingerprint long")
    for most in (1, 2, 4):
        expected = {(a, b) for a in signed for b in signed if a < b and (a % 2**64 ^ b % 2**64).bit_count() <= most}
        assert {tuple(r) for r in linked_fingerprints(table, most).collect()} == expected
