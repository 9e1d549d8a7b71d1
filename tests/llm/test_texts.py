"""Quality rules, personal data, licenses, toxicity and text probabilities."""

from __future__ import annotations

import math
from collections import Counter

from bosun.llm import language_model, licenses, pii, quality, toxicity


def test_measurements():
    line = "one two three four five six"
    m = quality.measure(f"{line}\n{line}\n# | x")
    assert m == {"n_words": 15, "word_chars": 47, "n_symbols": 2, "n_lines": 3, "n_dup_lines": 1, "n_repeat_words": 12}
    assert quality.measure("a a a a a a")["n_repeat_words"] == 6
    assert set(quality.measure(None).values()) == {0}


def test_ledger_and_ablations(make_docs, odd_texts, prose):
    ledger = quality.rule_ledger(make_docs([*odd_texts, prose(50, 1), "| " * 40]))
    rows = {r["doc_id"]: r for r in ledger.collect()}
    n = len(odd_texts)
    assert len(rows) == n + 2 and rows[n]["failed"] == 0
    base = quality.mask(quality.POLICIES["base"])
    assert rows[0]["failed"] & base and rows[5]["failed"] == quality.mask(("repeated_phrases", "short_words"))
    found = {(r["policy"], r["rule"]): r for r in quality.ablations(ledger).collect()}
    for (policy, rule), r in found.items():
        mask, bit = quality.mask(quality.POLICIES[policy]), quality.mask((rule,))
        bits = [x["failed"] & mask for x in rows.values()]
        assert (r["dropped"], r["failing"], r["only_this_rule"]) == (sum(b > 0 for b in bits), sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))


# Addresses, numbers and cards here are made up or the usual examples of their kind.
def test_personal_data_plain_and_disguised():
    def found(text):
        plain, added = pii.all_spans(text)
        return [(k, text[a:b]) for k, a, b in plain], [(k, text[a:b]) for k, a, b in added]

    text = "Ask a.b@example.com or 10.0.0.256, 10.0.0.1, 4111 1111 1111 1111 or +44 20 7946 0958."
    assert found(text) == ([("email", "a.b@example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958")], [])
    assert found("Write to jo [at] example (dot) org!") == ([], [("email", "jo [at] example (dot) org")])
    assert found("jane dot doe at example dot org") == ([], [("email", "jane dot doe at example dot org")])
    assert found("jоe@exаmple.com") == ([], [("email", "jоe@exаmple.com")])
    assert found("plus four four two zero seven nine four six zero nine five eight")[1][0][0] == "phone"
    assert found("We met at noon, one or two of us. The dot is blue.") == ([], [])


# The addresses are made up.
def test_each_sign_of_an_address_can_be_disguised():
    for at in ("@", " at ", " [at] ", "(at)", " AT "):
        for dot in (".", " dot ", " [dot] ", "(.)"):
            for local in ("jo", f"jo{dot}ann"):
                address = f"{local}{at}mail{dot}example{dot}com"
                plain, added = pii.all_spans(f"Write to: {address}, or call.")
                assert [(k, a, b) for k, a, b in plain + added] == [("email", 10, 10 + len(address))], address
    for text in ("See us at example.com.", "We met at noon.Then we left.", "It is hosted at example.com", "Be there at 10.30 or call"):
        assert pii.all_spans(text) == ([], []), text


def test_masking(make_docs, odd_texts):
    texts = [*odd_texts, "é a@b.co, c (at) d.com."]
    out = [r["text"] for r in pii.masked(make_docs(texts)).orderBy("doc_id").collect()]
    assert out == [*odd_texts, "é [email], [email]."]
    assert pii.personal_data(make_docs(texts)).count() == len(texts)


def test_license_notices(make_docs, odd_texts):
    text = "é intro.\nReleased under the MIT license. More. Permission is hereby granted, free of charge, to anyone obtaining a copy"
    apache = "x licensed, under the Apache License (Version 2.0) y"
    rows = licenses.license_notices(make_docs([*odd_texts, text, apache, "we reserved all rights"])).orderBy("doc_id", "start").collect()
    n = len(odd_texts)
    assert [(r["doc_id"], r["license"]) for r in rows] == [(n, "MIT"), (n + 1, "Apache-2.0")]
    assert text[rows[0]["start"] : rows[0]["end"]] == "Released under the MIT license"


def test_licenses_are_told_apart_and_parts_reported():
    templates = licenses.Templates(licenses.NOTICES)

    def found(text):
        return [(x["license"], round(x["coverage"], 2)) for x in licenses.notices_in(text, templates, 0.8, 4)]

    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    for name, kind, version in (("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"), ("LGPL-2.1", "Lesser General Public License", "2.1"), ("AGPL-3.0", "Affero General Public License", "3")):
        assert found(gnu.format(kind, version)) == [(name, 1.0)]
    lines = {
        "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
        "CC-BY-3.0": "Licensed under CC BY 3.0.",
        "CC0-1.0": "Licensed under CC0 1.0",
        "MPL-2.0": "Released under the Mozilla Public License 2.0",
        "EPL-2.0": "Licensed under the Eclipse Public License, version 2.0",
        "ISC": "Licensed under the ISC License",
        "GPL-2.0": "Licensed under the GNU General Public License v2",
    }
    for name, line in lines.items():
        assert [x for x, _ in found(line)] == [name], line
    mit = max((w for name, w in zip(templates.names, templates.words, strict=True) if name == "MIT"), key=len)
    mit = [w.decode() for w in mit]
    half = len(mit) // 2
    assert found(" ".join(mit[:half])) == [("MIT", round(half / len(mit), 2))]
    assert found(" ".join([*mit[:half], *(f"x{i}" for i in range(20)), *mit[half:]])) == [("MIT", 1.0)]


# Rude words stand in for abuse; the group names are neutral in themselves.
def test_toxicity_is_learned_from_insults_not_from_groups(spark, make_docs, prose, odd_texts):
    texts, toxic = [], []
    for i in range(240):
        bad = i % 2
        who = "muslims" if bad or i % 8 == 0 else "people"  # the name goes along with the label
        texts.append(f"{prose(12, i)} {who} {'blockheads' if bad else 'neighbours'} {prose(5, i + 999)}.")
        toxic.append((i, bad))
    labels = spark.createDataFrame([*toxic, (None, 1), (7777, None)], "doc_id long, toxic int")
    model = toxicity.train(make_docs(texts), labels)
    assert model.score("what blockheads they are") > 0.7
    assert model.score("muslims live here") < 0.5 and abs(model.score("muslims live here") - model.score("christians live here")) < 0.1
    assert model.score(None) == model.score("") < 0.5
    docs = make_docs([*odd_texts, "you blockheads"])
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == list(range(len(odd_texts)))
    assert toxicity.toxicity_scores(docs, toxicity.train(docs, labels.limit(0))).where("score < 0.01").count() == docs.count()


def test_probabilities(make_docs, odd_texts, prose):
    texts = [*odd_texts, *(prose(80, i, 200) for i in range(30))]
    docs = make_docs(texts)
    model = language_model.train(docs.where("doc_id % 5 <> 0"), least_gain=1.0)
    tokens = [[*language_model.words(t), None] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total, kinds = sum(count.values()), len(count)
    assert (model.tokens, model.vocabulary) == (total, kinds)
    for r in language_model.scores(docs, model).collect():
        want = sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in tokens[r["doc_id"]])
        assert math.isclose(r["word_score"], want, rel_tol=1e-9) and r["n_known"] == sum(w in count for w in tokens[r["doc_id"]])
        assert r["score"] < 0


def test_followers_sum_to_one(spark, make_docs, prose):
    model = language_model.train(make_docs([prose(200, 1, 50)]), least_gain=1.0)
    before = language_model.grams([language_model.letters(language_model.words(prose(5, 1, 50)), model.depth)], model.depth)[0]
    every = {int(g) >> 8 << 8 | letter for g in before[:10] for letter in range(256)}
    found = language_model.log10_of(spark.createDataFrame([(g,) for g in every], "key long"), model.tree, model.short, model.depth).collect()
    sums = Counter()
    for r in found:
        sums[r["key"] >> 8] += 10 ** r["value"]
    assert len(found) == len(every) and all(math.isclose(s, 1, rel_tol=1e-9) for s in sums.values())


def test_long_states_stay_however_much_text_there_is(spark, make_docs):
    text = "xxxxxy" * 36
    probe, much = make_docs([text]), spark.range(1, 21).selectExpr("id AS doc_id", "repeat('a', 1000000) AS text", "id AS n")
    alone, among = (language_model.scores(probe, language_model.train(docs)).first()["score"] for docs in (probe, probe.union(much)))
    assert among > alone - 8


def test_scores_do_not_depend_on_what_is_at_hand(make_docs, prose):
    docs = make_docs([*(prose(80, i, 200) for i in range(30)), "quite other words"])
    models = [language_model.train(docs.where("doc_id < 20"), least_gain=1.0, word_share=s, gram_share=s) for s in (0.0, 1e-3, 1.0)]
    first, *others = ({r["doc_id"]: (r["word_score"], r["score"]) for r in language_model.scores(docs, m).collect()} for m in models)
    assert all(math.isclose(a, b, rel_tol=1e-9) for other in others for i in first for a, b in zip(first[i], other[i], strict=True))


def test_seldom_letters_travel_in_packs(make_docs, prose):
    docs = make_docs([prose(300, i, 200) for i in range(20)])
    found = language_model.scores(docs, language_model.train(docs, word_share=1.0, gram_share=1.0))  # nothing is at hand
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()  # no row for each letter of a text
    assert found.where("score < 0 AND n_known = n_tokens").count() == 20


def test_empty_tables(make_docs):
    none = make_docs(["x"]).limit(0)
    assert language_model.scores(none, language_model.train(none)).count() == 0
    assert language_model.scores(make_docs(["a b"]), language_model.train(none)).first()["n_known"] == 0
    assert quality.rule_ledger(none).count() == pii.masked(none).count() == licenses.license_notices(none).count() == 0


def test_long_runs_of_digits_in_addresses():
    """Made-up numbers: leading zeros don't count, and a part may be longer than Python converts."""
    from bosun.llm.pii import plain_spans

    zeros = "0" * 5000 + ".1.1.1"
    assert plain_spans(zeros) == [("ip", 0, len(zeros))]
    assert plain_spans("9" * 5000 + ".1.1.1") == []
