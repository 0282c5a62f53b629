"""Deduplication, mixing, fingerprints, licenses, packing, token files and quality on small made-up rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kontora.llm import exact_duplicates, fingerprints, licenses, mixing, near_duplicates, packing, quality, token_files, words

SCHEMA = "doc_id long, text string, source string, size long, digest string, key string, label string"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, source, None, "x", None, "y") for i, text, source in rows], SCHEMA)


def prose(seed, count):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(count))


LONG = prose(1, 30_000)
ODD = [(1, "Some text\there", "a"), (2, " Some texthere", "a"), (3, "Sometexthere", None), (4, None, "b"), (5, "", "b"),
       (6, " \n", "b"), (7, LONG, "c"), (8, LONG + " ", "c"), (8, LONG + " ", "c"), (None, "no id", "a"), (9, "é ü", "a")]


def test_exact_duplicates_match_brute_force(spark):
    got = exact_duplicates.group_duplicates(documents(spark, ODD)).collect()
    plain = lambda text: "".join((text or "").split())
    groups = {}
    for doc_id, text, _ in ODD:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc_id is None, doc_id))
    want = sorted(((i, min(groups[plain(t)])[2], len(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest())
                   for i, t, _ in ODD), key=str)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == want
    assert exact_duplicates.group_duplicates(documents(spark, ODD).limit(0)).count() == 0


def test_trie_spills_and_keeps_every_text():
    pick = random.Random(3)
    texts = ["".join(pick.choices("ab", k=pick.randint(0, 40))).encode() for _ in range(3000)]
    trie = exact_duplicates.Trie(budget=40_000)
    for at, text in enumerate(texts):
        trie.insert(text, (len(text), at, 1, b""))
    found = dict(trie.entries())
    assert found.keys() == set(texts)
    assert all(entry[1] == texts.index(text) and entry[2] == texts.count(text) for text, entry in found.items())


def similar_texts():
    base = prose(5, 60).split()
    rows = [(0, " ".join(base).upper(), "a"), (1, "a b", "a"), (2, "A  b", "a"), (3, None, "a"), (4, " ", "a"), (5, " ", "a")]
    pick = random.Random(7)
    for doc_id in range(10, 60):
        text = list(base)
        for _ in range(pick.randint(0, 5)):
            text[pick.randrange(60)] = "changed"
        rows.append((doc_id, " ".join(text), "a"))
    return rows


def test_near_duplicates_match_brute_force(spark):
    rows = similar_texts()
    sets = {}
    for doc_id, text, _ in rows:
        parts = (text or "").lower().split()
        sets[doc_id] = {tuple(parts[k:k + 3]) for k in range(max(len(parts) - 2, min(len(parts), 1)))}
    component = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates.link_similar(documents(spark, rows), width=3, similarity_percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}


@pytest.mark.parametrize("exact", [False, True])
def test_near_duplicates_find_every_link_among_half_similar_texts(spark, exact):
    # Made-up texts of 24 passages with two versions each, most of them just too different to be linked.
    pick, passages = random.Random(1), [(prose(i, 5), prose(100 + i, 5)) for i in range(24)]
    texts = sorted({" ".join(rare if pick.random() < 0.12 else usual for usual, rare in passages) for _ in range(1200)})
    (ids, offsets), component = words.shingle_words(*words.hash_words(pa.array(texts)), 3), np.arange(len(texts))
    known, at = np.unique(ids, return_inverse=True)
    has = np.zeros((len(texts), len(known)), dtype=np.float32)
    has[np.repeat(np.arange(len(texts)), np.diff(offsets)), at] = 1
    common, sizes = has @ has.T, has.sum(axis=1)
    linked = 100 * common >= 80 * (sizes[:, None] + sizes - common)
    for _ in texts:
        component = np.where(linked, component, len(texts)).min(axis=1)
    got = near_duplicates.link_similar(documents(spark, [(i, text, "a") for i, text in enumerate(texts)]), width=3, exact=exact).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(component.tolist()))


def test_near_duplicates_take_odd_rows(spark):
    got = near_duplicates.link_similar(documents(spark, ODD)).collect()
    assert len(got) == len(ODD)
    assert {r.component_id for r in got if r.doc_id in (7, 8)} == {7}
    assert near_duplicates.link_similar(documents(spark, ODD).limit(0)).count() == 0


def test_word_hashes_do_not_depend_on_pieces(monkeypatch):
    texts = pa.array([None, "", "  Aa bB\tcc ", LONG, "aa"])
    whole, offsets = words.hash_words(texts)
    assert np.diff(offsets).tolist() == [0, 0, 3, 30_000, 1]
    assert whole[0] == whole[-1]
    monkeypatch.setattr(words, "PIECE_BYTES", 1000)
    pieces, same = words.hash_words(texts)
    assert (pieces == whole).all() and (same == offsets).all()


def test_mix_meets_targets(spark):
    rows = [(i, None, None if i % 10 == 9 else f"s{i % 10 % 4}") for i in range(4000)]
    sized = documents(spark, rows).withColumn("size", F.when(F.col("doc_id") % 50 != 0, F.col("doc_id") % 97 + 1))
    weights = mixing.cyclic_weights(sized, "source", (5, 2, 1))
    assert {r.source: r.weight for r in weights.collect()} == {"s0": 5, "s1": 2, "s2": 1, "s3": 5, None: 2}
    mixed = mixing.mix_sources(sized, weights).toPandas()
    assert len(mixed) == 4000 and mixed.copies.max() <= 3
    taken = (mixed["size"].fillna(0) * mixed.copies).groupby(mixed.source.fillna("")).sum()
    target = mixed.groupby(mixed.source.fillna("")).target.first()
    assert (abs(taken - target) <= 50).all()
    assert abs(target.sum() - mixed["size"].sum()) < 1
    again = mixing.mix_sources(sized.repartition(7), weights).toPandas()
    assert (again.sort_values("doc_id").copies.values == mixed.sort_values("doc_id").copies.values).all()


def test_preferred_documents_are_drawn_more_often(spark):
    rows = documents(spark, [(i, None, "a" if i % 2 else "b") for i in range(4000)]).withColumns(
        {"size": F.lit(10), "liking": F.when(F.col("doc_id") % 4 < 2, 0.2).otherwise(1.0)})
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    mixed = mixing.mix_sources(rows, weights, preference_column="liking").toPandas()
    share = mixed.groupby(["source", "liking"]).copies.mean()
    assert share["a", 1.0] == pytest.approx(5 * share["a", 0.2], rel=0.2)
    assert mixed[mixed.source == "b"].copies.sum() == pytest.approx(3000, abs=2)


def test_mix_of_empty_table(spark):
    none = documents(spark, ODD).limit(0)
    assert mixing.mix_sources(none, mixing.cyclic_weights(none, "source", (5, 2, 1))).count() == 0


def plain_winnow(text, gram, window):
    """Positions that winnowing chooses, straight from its definition, with hashes from the operator's own runs."""
    runs = [tuple(text.split()[k:k + gram]) for k in range(max(len(text.split()) - gram + 1, 1))] if text.split() else []
    return runs, [range(k, min(k + window, len(runs))) for k in range(max(len(runs) - window + 1, 1))] if runs else []


def test_winnowing_chooses_rightmost_minima(spark):
    texts = ["", " ", "one", "a a a a a a a a a a a a a a a a a a a a a a a a a a a a", " " + prose(9, 300) + "\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    every = fingerprints.winnow(F.col("text"), window=1)  # a window of one chooses every run
    for row in rows.select("text", every.alias("every"), fingerprints.winnow(F.col("text")).alias("chosen")).collect():
        runs, windows = plain_winnow(row.text, fingerprints.GRAM, fingerprints.WINDOW)
        hashes = [value >> 31 for value in row.every]
        assert len(hashes) == len(runs)
        want = sorted({min(window, key=lambda at: (hashes[at], -at)) for window in windows})
        assert [(1 << 31) - 1 - (value & ((1 << 31) - 1)) for value in row.chosen] == want


def test_every_document_has_a_fingerprint(spark):
    got = fingerprints.fingerprint_documents(documents(spark, ODD)).collect()
    assert sorted(((r.doc_id, r.n_chars) for r in got), key=str) == sorted(((i, len(text or "")) for i, text, _ in ODD), key=str)
    assert len({r.fingerprint for r in got if r.doc_id in (7, 8)}) == 1  # only white space differs
    assert {r.fingerprint for r in got if r.doc_id in (4, 5, 6)} == {""}
    assert fingerprints.fingerprint_documents(documents(spark, ODD).limit(0)).count() == 0


def test_licenses(spark):
    notice = licenses.WORDINGS[2][1].replace("Software", "software", 3).replace("without restriction, ", "")
    rows = [(1, f"{prose(2, 500)}\nReleased under the MIT License.", "a"), (2, "Licensed under CC BY-NC 4.0. " + LONG, "a"),
            (3, f"(c) 2020 Someone {notice} {prose(4, 90)} licensed under the Apache License, version 2.0", "a"),
            (4, "the license to use and the software in copies of the work " * 50, "a"), (5, None, "a"), (6, "", "a")]
    found = licenses.find_licenses(documents(spark, rows)).orderBy("doc_id", "first_word").collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "MIT"), (2, "CC-BY-NC-4.0"), (3, "MIT"), (3, "Apache-2.0")]
    assert found[0].first_word == 500 and found[0].last_word == 504 and found[2].coverage < 1


def test_licenses_beside_stray_words_and_other_notices(spark):
    # Made-up texts around usual notices.
    gpl = "This software is licensed under the GNU General Public License, version 3."
    rows = [(1, f"{gpl} {'this is the text and ' * 8} work of this kind", "a"), (2, f"this is the work {'and this is the text ' * 8} {gpl}", "a"),
            (3, "The code is released under the MIT License. Docs are released under the MIT License. See the file", "a")]
    found = licenses.find_licenses(documents(spark, rows)).orderBy("doc_id", "first_word").collect()
    assert [(r.doc_id, r.license, r.first_word, r.last_word) for r in found] == [
        (1, "GPL-3.0", 0, 11), (2, "GPL-3.0", 44, 55), (3, "MIT", 3, 7), (3, "MIT", 10, 14)]


def test_licenses_with_similar_wordings(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published "
              "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    two = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
        the following disclaimer in the documentation and/or other materials provided with the distribution."""
    three = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission."""
    texts = {"GPL-2.0": header.format("General Public", "2"), "GPL-3.0": header.format("General Public", "3"),
             "LGPL-2.1": header.format("Lesser General Public", "2.1"), "LGPL-3.0": header.format("Lesser General Public", "3"),
             "AGPL-3.0": header.format("Affero General Public", "3"), "BSD-2-Clause": two, "BSD-3-Clause": f"{two} {three}",
             "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
                 distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
             "ISC": """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
                 granted, provided that the above copyright notice and this permission notice appear in all copies.""",
             "CC-BY-4.0": "Licensed under CC BY 4.0.", "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0."}
    found = licenses.find_licenses(documents(spark, [(i, text, "a") for i, text in enumerate(texts.values())])).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in found] == list(enumerate(texts))


def test_repeated_licenses_are_all_found(spark):
    whole = next(text for name, text in licenses.WORDINGS if name == "MIT" and len(text) > 100)
    cut = whole.replace("without restriction, ", "")
    found = licenses.find_licenses(documents(spark, [(1, "\n".join([whole, whole, cut, whole]), "a")])).orderBy("first_word").collect()
    assert [(r.license, r.coverage == 1) for r in found] == [("MIT", True), ("MIT", True), ("MIT", False), ("MIT", True)]
    assert licenses.find_licenses(documents(spark, ODD).limit(0)).count() == 0


def test_patience_alignment():
    assert licenses.align(list("abab"), list("bbaa")) in ([(0, 2), (2, 3)], [(1, 0), (3, 1)], [(1, 0), (2, 2)])
    assert licenses.align(list("xabcyd"), list("abczd")) == [(1, 0), (2, 1), (3, 2), (5, 4)]
    assert licenses.align([], [1]) == []


def test_packing_keeps_every_word(spark):
    rows = ODD + [(100 + i, prose(i, 10 + i * 7 % 300), "a") for i in range(300)]
    packed = packing.pack_documents(documents(spark, rows), capacities=(128, 256, 512), with_text=True).toPandas()
    fill = packed.groupby("sequence_id").agg(capacity=("capacity", "first"), used=("n_words", "sum"))
    assert (fill.used <= fill.capacity).all() and fill.used.sum() > 0.95 * fill.capacity.sum()
    assert fill.capacity.isin([128, 256, 512]).all()
    once = packed[packed.doc_id != 8].sort_values("piece").groupby("doc_id").text.apply(lambda parts: "".join(p or "" for p in parts))
    assert all(once[i] == (text or "") for i, text, _ in rows if i not in (8, None))
    for _, one in packed.groupby("sequence_id"):
        one = one[one.n_words > 0].sort_values("position")
        assert (one.position.values[1:] == (one.position + one.n_words).values[:-1]).all()


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 255, 256, 65_535, 65_536, 1 << 24, (1 << 32) - 1, 7], dtype=np.uint32)
    for count in range(len(numbers) + 1):
        assert (token_files.unpack_numbers(*token_files.pack_numbers(numbers[:count]), count) == numbers[:count]).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")
def test_token_files_give_back_every_id(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = token_files.encode_texts(documents(spark, ODD), path)
    token_files.write_token_files(encoded, str(tmp_path / "tokens"))
    got = token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    order = sorted(ODD, key=lambda row: (row[0] is not None, row[0] or 0))
    for row, (doc_id, text, _) in zip(got, order, strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID], dtype="<u4")
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_quality_model_learns_and_scores_odd_texts(spark):
    # Made-up junk: words with marks attached.
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80).replace(" ", "$$$ "), "a") for i in range(400)]
    table = documents(spark, rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(401, None)], "doc_id long, label int")
    model = quality.train(table, labels)
    scored = quality.score_documents(table, model).where(quality.is_held_out(F.col("doc_id"))).toPandas()
    assert len(scored) > 40 and ((scored.score > 0.5) == (scored.doc_id % 2 == 1)).mean() > 0.95
    odd = quality.score_documents(documents(spark, ODD), model).toPandas()
    assert len(odd) == len(ODD) and odd.score.between(0, 1).all()
    assert quality.score_documents(documents(spark, ODD).limit(0), quality.train(table, labels.limit(0))).count() == 0


def test_pairwise_sum_equals_its_definition():
    model = quality.FactorisationMachine(0.1, np.arange(5) / 10, np.arange(10).reshape(5, 2) / 7)
    x = quality.Features(np.array([0, 2, 4]), np.array([1.0, 0.5, 2.0]), np.array([0, 3]))
    want = 0.1 + sum(model.linear[i] * v for i, v in zip(x.columns, x.values)) + sum(
        model.factors[x.columns[a]] @ model.factors[x.columns[b]] * x.values[a] * x.values[b]
        for a in range(3) for b in range(a))
    assert model.score(x)[0] == pytest.approx(1 / (1 + np.exp(-want)))
