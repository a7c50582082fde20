"""Corpus operators against brute force, exact round trips and the tokenizers library.

All texts here, with their names, numbers and addresses, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from wardspark.llm import (
    byte_pairs, fingerprints, licenses, near_copies, packing, personal_data, quality, token_files, toxicity, url_rules,
)
from wardspark.llm.common import tokenizer_file
from wardspark.llm.token_ids import WordEncoder

ODD = [None, "", "  \n ", "one two", "Ünï cødé 日本語 <|endoftext|> don't  stop.\n\tTabs here…", "word " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(400)]
    base = [" ".join(draw.choices(vocabulary, k=draw.choice([4, 8, 12, 60, 200]))) for _ in range(60)]
    near = []
    for text in base[:40]:
        words = text.split(" ")
        words[draw.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    texts = [*ODD, *base, *near, *base[:10], *ODD]
    # lang clashes with nothing; score, part and kept are also names that operators add.
    return spark.createDataFrame([(k, t, "en", 1.0, 2, "x") for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, score double, part int, kept string").cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def morse_words() -> tuple[str, str]:
    """Two different words of 1,024 letters; sums of letters times powers of any one number agree modulo 2**64."""
    bits = [bin(k).count("1") % 2 for k in range(1024)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_patterned_words_stay_apart(spark):
    one, other = morse_words()
    docs = spark.createDataFrame([(1, one), (2, other), (3, f"{one} {other}")], "doc_id long, text string")
    assert [r.component_id for r in near_copies.near_copy_groups(docs).orderBy("doc_id").collect()] == [1, 2, 3]
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    ids, bounds = WordEncoder(tokenizer_file("word_bpe_49k.json")).encode(pa.array([one, other]))
    assert ids[: bounds[1]].tolist() == tokenizer.encode(one, add_special_tokens=False).ids
    assert ids[bounds[1] :].tolist() == tokenizer.encode(other, add_special_tokens=False).ids


def test_near_copies_match_all_pairs(docs, texts, empty):
    sets = {}
    for k, t in texts.items():
        w = words(t.lower() if t.isascii() else t)
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for _ in range(5):
        for a, b in product(sets, sets):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: r for r in near_copies.near_copy_groups(docs).collect()}
    assert {k: r.component_id for k, r in got.items()} == root
    assert all(r.n_shingles == len(sets[k]) for k, r in got.items() if texts[k].isascii())
    assert near_copies.near_copy_groups(empty).count() == 0


def test_large_clusters_match_all_pairs(spark, monkeypatch):
    """A family of near copies, and others that share its passage, in a cluster of many blocks."""
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    monkeypatch.setattr(near_copies, "PIVOTS", 2)
    draw = random.Random(8)
    passage = [f"p{k}" for k in range(60)]
    texts = []
    for family, size in ((0, 50), (1, 20), (2, 6), (3, 1)):
        base = passage + [f"f{family}w{k}" for k in range(40)]
        for _ in range(size):
            words = list(base)
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = draw.choice("xyz")
            texts.append(" ".join(words))
    sets = [{tuple(t.split(" ")[k : k + 5]) for k in range(96)} for t in texts]
    label = list(range(len(texts)))
    for a, b in product(range(len(texts)), repeat=2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert got == dict(enumerate(label))


def test_quality_measures(docs, texts, empty):
    for r in quality.judge_quality(docs).collect():
        w = words(texts[r.doc_id])
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        covered = {p for i, x in enumerate(windows) if windows.count(x) > 1 for p in range(i, i + 8)} if len(w) < 500 else set(range(3000))
        assert (r.n_words, r.n_repeat_words) == (len(w), len(covered))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
    assert quality.judge_quality(empty).where("kept").count() == 0


def test_boilerplate_is_told_from_prose(spark):
    prose = ["Sie studiert Biologin und Chemie.", "The catalog in the hall lists them.", "They design in the open.",
             "Visitors sign in at the desk before they see the ward.", "Each partner had a share on paper.",
             "The newsletter of the society reported the find in May."]
    boilerplate = ["Sign in", "Log in or register", "Share this on Facebook", "Subscribe to our newsletter", "Privacy Policy",
                   "Click here to read more", "(c) 2024. All rights reserved.", "This site uses cookies."]
    rows = spark.createDataFrame([(1, "\n".join(x for pair in zip(prose, boilerplate) for x in pair)), (2, "\n".join(boilerplate))],
                                 "doc_id long, text string")
    got = {r.doc_id: r.clean_text for r in quality.judge_quality(rows).collect()}
    assert got == {1: "\n".join(prose), 2: ""}


def test_code_and_tables_stay_whole(spark):
    code = "for (i = 0; i < n; i++) {\n    if (a[i] != b[j]) {\n        a[i] = b[j];\n    }\n}"
    table = "| site | beds | open |\n|------|------|------|\n| north | 12 | yes |\n| south | 9 | no |"
    menu = "Home | News | Sport | Weather | Contact"
    noise = "so*** it$$$ went### on&&& and%%% on***"
    prose = "The unit opened in spring and has seen more visits each week since then."
    texts = [f"{prose}\n{code}\n{prose} Again.", f"{prose}\n{table}", f"{menu}\n{prose}\n{noise}\n{noise} still$$$",
             f"{prose}\nAlle Rechte vorbehalten.\nTous droits réservés\nTodos los derechos reservados"]
    rows = quality.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.clean_text for r in rows.orderBy("doc_id").collect()] == [texts[0], texts[1], prose, prose]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, monkeypatch):
    prose = "The unit opened in spring and has seen more visits each week since then , so it hired two nurses and a porter ."
    rows = [(1, prose, 3, "x"), (1, prose, 3, "x"), (2, prose, 3, "x"), (2, prose, 3, "x"), (3, None, None, None), (4, "", 0, "x"),
            (5, f"{prose} Write to Mrs. Anna Lee at anna.lee@clinic.example today .", 3, None), (None, f"{prose} No id here at all , sorry .", 1, "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, score string")
    clean = corpus_pipeline.clean_lines(spark, table, "")
    assert clean.columns == table.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 1, 1, 2, 2, 5]
    single = corpus_pipeline.drop_copies(spark, clean, "")
    assert single.columns == table.columns
    assert sorted(r.doc_id or 0 for r in single.collect()) == [0, 1, 5]
    hidden = {r.doc_id: r for r in corpus_pipeline.hide_personal_data(spark, single, "").collect()}
    assert hidden[1].text == prose and "Anna" not in hidden[5].text and "anna.lee" not in hidden[5].text
    assert hidden[5].n_chars == len(hidden[5].text)
    packed = corpus_pipeline.pack(spark, single, "")
    assert {r.doc_id for r in packed.collect()} == {None, 1, 5}
    for stage in (corpus_pipeline.clean_lines, corpus_pipeline.drop_copies, corpus_pipeline.hide_personal_data, corpus_pipeline.pack):
        assert stage(spark, table.limit(0), "").count() == 0


def test_tokenizers_agree(texts, tmp_path):
    column = pa.array(list(texts.values()))
    for name, encoder in (("byte_bpe_50k.json", byte_pairs.ByteEncoder), ("word_bpe_49k.json", token_files.WordEncoder)):
        spec = tokenizer_file(name)
        ids, at = encoder(spec).encode(column)
        expected = Tokenizer.from_str(spec).encode_batch(column.to_pylist(), add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in expected]


def test_byte_pairs_round_trip(docs, texts):
    rows = byte_pairs.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert {r.doc_id: r.decoded for r in rows} == texts


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    spec = tokenizer_file("word_bpe_49k.json")
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, spec, end_id=1)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    at = 0
    for r in rows:
        assert r.start == at and np.frombuffer(r.ids, "<u4")[-1] == 1
        at += len(r.ids) // 4
    one = token_files.read_token_files(spark, path, [9]).collect()
    assert len(rows) == docs.count() and one == [r for r in rows if r.doc_id == 9]


def test_packing_is_whole_and_tight(docs):
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).toPandas()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 2048
    assert set(rows.doc_id) == {r.doc_id for r in docs.collect()}
    # Best fit needs three sequences here, bin completion two.
    assert sum(n for _, n in packing.complete_bins({6: 1, 5: 1, 4: 1, 3: 1, 2: 1}, 10)) == 2


def test_fingerprints_of_edits(docs, texts):
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for k, after in zip(order, [*order[1:], order[0]]):
        half = len(texts[k]) // 2
        edited = texts[k][: len(texts[k]) - half] + texts[after][:half]
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert len({got[k].fingerprint for k in texts if texts[k] == texts[7]}) == 1


def test_merged_fingerprints_are_those_of_all_shingles(spark):
    draw = random.Random(8)
    # Texts of five words are one shingle, so the shingles of two are those of both.
    texts = [" ".join(draw.choices("abcdefghij", k=5)) for _ in range(24)]
    marks = fingerprints.with_fingerprint(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "marks")
    one = {r.text: r.marks for r in marks.collect()}
    pairs = spark.createDataFrame([(one[a], one[b]) for a, b in product(texts, texts)], "a array<long>, b array<long>")
    below = -(2**63) + 2**64 // fingerprints.ONE_IN
    for r in pairs.withColumn("m", fingerprints.merged(pairs.a, pairs.b)).collect():
        every = sorted({*r.a, *r.b})
        assert r.m == ([h for h in every if h < below] or every[:1])


def test_url_rules():
    index = url_rules.RuleIndex(url_rules.PAGE_RULES)
    judge = lambda url: index.judge(*url_rules.split_url(url))
    assert judge("http://a.Example.com/en/1?x=/") == ("example.com/en/", "block")
    assert judge("http://www.example.com/en/1") == ("www.example.com/en/", "allow")
    assert judge("http://notexample.com/en/1") == ("com/", "allow")
    assert judge("http://x.net/es") is None and judge(None) is None and judge("x.com/en/") is None


def test_personal_data_is_replaced_alike(spark):
    rows = spark.createDataFrame([
        (1, "Mail ann.lee@example.com or call +1 (555) 555-0101, says Mrs. Lee."), (2, "ann.lee@example.com 10.20.30.40"),
        (3, None), (4, "nothing here"), (4, "nothing here")], "doc_id long, text string")
    got = personal_data.replace_personal_data(rows, "key").orderBy("doc_id").collect()
    first, second = got[0].text, got[1].text
    assert "ann.lee" not in first + second and "0101" not in first and "10.20.30.40" not in second and "Lee" not in first
    assert re.search(r"\S+@\S+", first)[0] == re.search(r"\S+@\S+", second)[0]
    assert [r.text for r in got[2:]] == [None, "nothing here", "nothing here"] and got[0].n_entities == 3


def test_secrets_in_capitals_are_replaced(spark):
    # Made-up tokens.
    tokens = ["9233A8ECF7C5B09F" * 2 + "E5", "9233a8ecf7c5b09f" * 2, "9233A8ecF7c5b09f" * 2]
    rows = spark.createDataFrame([(k, f'KEY = "{t}"') for k, t in enumerate(tokens)], "doc_id long, text string")
    got = [r.text[7:-1] for r in personal_data.replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    assert not set(got) & set(tokens) and [len(t) for t in got] == [len(t) for t in tokens]
    assert re.fullmatch("[0-9A-F]+", got[0]) and re.fullmatch("[0-9a-f]+", got[1])


def test_short_addresses_never_run_out_of_surrogates(spark):
    # Made-up addresses and numbers: more of one format than surrogates of that format.
    found = [("email", f"{'ab'[k % 2]}@firm{k}.com") for k in range(200)] + [("phone", f"+1 {k // 100:02} {k % 100:02}") for k in range(6000)]
    rows = spark.createDataFrame([(e, kind, None) for kind, e in found], "entity string, kind string, gender string")
    got = [r.surrogate for r in personal_data.surrogates(rows, "key").collect()]
    assert len(set(got)) == len(found) and not set(got) & {e for _, e in found}


def test_names_and_national_phone_numbers(spark):
    # Made-up people and numbers.
    rows = spark.createDataFrame([
        (1, "Mrs. Anna Lee came. Anna Lee said so; Lee left, and Mrs. Lee's leech stayed."), (2, "Mr. Tom Lee-Smith met Lee-Smith."),
        (3, "Call 555-123-4567, 030 1234567 or 0171/234 56 78."), (4, "On 01.02.2024 12:30 it was 0.123456789 of 2024-01-02."),
        (5, "Lee side.")], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.replace_personal_data(rows, "key").collect()}
    given, family = re.match(r"Mrs\. (\w+) (\w+) came", got[1].text).groups()
    assert {given, family}.isdisjoint({"Anna", "Lee"}) and got[1].n_entities == 4
    assert got[1].text == f"Mrs. {given} {family} came. {given} {family} said so; {family} left, and Mrs. {family}'s leech stayed."
    assert not re.search("Tom|Lee|Smith", got[2].text)
    assert re.fullmatch(r"Call \d{3}-\d{3}-\d{4}, 0\d\d \d{7} or 0\d{3}/\d{3} \d\d \d\d\.", got[3].text) and got[3].n_entities == 3
    assert not re.search("123-4567|1234567|234 56", got[3].text)
    assert [got[k].text for k in (4, 5)] == [r.text for r in rows.collect()[3:]]


def replaced(spark, *texts: str) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in personal_data.replace_personal_data(rows, "key").orderBy("doc_id").collect()]


def test_one_surrogate_for_every_way_of_writing(spark):
    # Made-up numbers, addresses and people.
    phones = replaced(spark, "+1 (555) 123-4567", "555-123-4567", "(555) 123-4567", "+15551234567", "+49 30 1234567", "030 1234567")
    digits = [re.sub(r"\D", "", p) for p in phones]
    assert len({d[-10:] for d in digits[:4]}) == 1 and digits[4][2:] == digits[5][1:] and "5551234567" not in digits[0]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phones[0]) and phones[5][0] == "0"
    mails = replaced(spark, "ann.lee@firm.com", "Ann.Lee@Firm.com", "ANN.LEE@FIRM.COM")
    assert len({m.lower() for m in mails}) == 1 and mails[2].isupper() and "lee" not in mails[0]
    names = replaced(spark, "MRS. LEE came; Lee left.", "Mrs. Lee", "Dr. Jane Roe and Roe", "MR. LEE WENT HOME")
    family = names[1].removeprefix("Mrs. ")
    assert names[0] == f"MRS. {family.upper()} came; {family} left." and names[3] == f"MR. {family.upper()} WENT HOME"
    assert not re.search("Jane|Roe", names[2]) and names[2].split()[2] == names[2].split()[4]


def test_keys_accounts_and_check_digits(spark):
    # Made-up keys and accounts.
    given = ["ghp_" + "a1B2c3" * 6, "AKIA" + "ABCD2345" * 2, "sk-" + "x9Y8z7" * 5, "2001:db8:85a3::8a2e:370:7334",
             "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "4111 1111 1111 1111", "4111111111111111"]
    got = replaced(spark, *[f"it is {x}, yes" for x in given])
    got = [t.removeprefix("it is ").removesuffix(", yes") for t in got]
    assert not set(got) & set(given) and [len(x) for x in got] == [len(x) for x in given]
    assert [x[:2] for x in got[:3]] == ["gh", "AK", "sk"] and got[4] == got[5].replace(" ", "") and got[7] == got[6].replace(" ", "")
    plain = ["The years 2001 2002 2003 2004 were wet.", "std::vector and ab::cd at 12:30:45", "Order 4111111111111112 of 12 parts"]
    assert replaced(spark, *plain) == plain


def test_license_wording(spark):
    rows = spark.createDataFrame([(1, "Text.\nReleased under the MIT License."), (2, "Released under the old MIT License."), (3, None)],
                                 "doc_id long, text string")
    got = [(r.doc_id, r.line, r.license, r.added, r.exact) for r in licenses.scan_licenses(rows).orderBy("doc_id").collect()]
    assert got == [(1, 1, "MIT", "", True), (2, 0, "MIT", "old", False)]


def test_license_notices_within_text():
    matcher = licenses.Matcher(licenses.TEMPLATES)
    wrapped = licenses.TEMPLATES["MIT"][1].replace("copy of", "copy\nof").replace("the rights", "the\nrights")
    for text, expected in {
        "(c) 2024 Example Media Group GmbH. All rights reserved.": [(0, "reserved", True)],
        "Much has been said about this work before.\nMore will be. Released under\nthe MIT License.": [(1, "MIT", True)],
        "Notes\n" + wrapped: [(1, "MIT", True)],
        "Permission is hereby granted, free of charge": [(0, "MIT", True)],
        "Licensed under CC BY-SA 4.0. All rights reserved.": [(0, "CC-BY-SA-4.0", True), (0, "reserved", True)],
        "A table was reserved for all of us.": [],
        "Released under the BSD License.": [(0, "BSD", True)],
        licenses.TEMPLATES["GPL-2.0"][-1]: [(0, "GPL-2.0", True)],
        licenses.TEMPLATES["GPL-3.0"][-1].replace("3", "7"): [],
        "Licensed under CC BY-ND 4.0.": [(0, "CC-BY-ND-4.0", True)],
        "SPDX-License-Identifier: MIT": [(0, "MIT", True)],
        "MIT License": [(0, "MIT", True)],
        "Released under the GNU Lesser General Public License v2.1": [(0, "LGPL-2.1", False)],
        "Licensed under the MIT License or the Apache License, Version 2.0.": [(0, "MIT", True), (0, "Apache-2.0", True)],
        "Licensed under the Apache License, Version 1.1.": [],
        "You need a fishing license to fish.": [],
    }.items():
        assert [(line, name, exact) for line, name, _, _, _, exact, _ in matcher.find(text)] == expected


def test_each_known_wording_is_its_own_license():
    matcher = licenses.Matcher(licenses.TEMPLATES)
    for name, wordings in licenses.TEMPLATES.items():
        for text in (f"SPDX-License-Identifier: {name}", *wordings):
            for around in ("{}", "Some words before.\n{}\n\nand after 3 of it", "Text. It is under the {}. More."):
                assert [(n[1], n[5]) for n in matcher.find(around.format(text))] == [(name, True)], text


def test_toxicity_on_held_out_documents():
    draw = random.Random(5)
    plain = ["".join(draw.choices("aeioulnrst", k=5)) for _ in range(200)]

    def text(rude: bool) -> str:
        return " ".join(draw.choices(plain, k=60) + (["grumblefluff", "snarkwort", "snarkworts"] if rude else []))

    labels = np.array([k % 3 == 0 for k in range(300)])
    model = toxicity.train([text(x) for x in labels], labels.astype(int))
    score = lambda t: np.divide(*model.of_words([w.encode() for w in t.split()]).sum(axis=0)) + model.bias
    # A misspelling that training never saw still counts.
    assert min(score(text(True)) for _ in range(20)) > max(score(text(False)) for _ in range(20))
    assert score(text(False) + " snarkwurts grumbleflufff") > np.median([score(text(False)) for _ in range(20)])


def test_doubtful_documents_are_not_removed_as_toxic(spark, monkeypatch):
    docs = spark.createDataFrame([(1, 0.1), (2, 0.4), (3, 0.9)], "doc_id long, given double")
    monkeypatch.setattr(corpus_pipeline, "corpus_table", lambda *_: None)
    monkeypatch.setattr(toxicity, "train_on", lambda *_: None)
    monkeypatch.setattr(toxicity, "score", lambda docs, _: docs.withColumn("score", docs.given))
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, "").collect()} == {1, 2}
