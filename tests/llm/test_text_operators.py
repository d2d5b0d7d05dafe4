"""The text operators against plain Python, on small made-up rows with odd ones among them."""

import base64
import os
import random
import re

import numpy as np
import pytest

from staymart.llm import (
    curriculum,
    fuzzy_lines,
    jobs,
    language_id,
    license_notices,
    linking,
    near_duplicates,
    quality_rules,
    repeated_units,
    template_leaks,
    token_attribution,
    warc_archive,
)
from staymart.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORDS = [a + b for a in "ka lo mi nu re".split() for b in "ta so di pu fe gra".split()]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, a near copy, nulls, blanks, a repeated row and one very long text."""
    base = prose(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [
        " ".join(base), " ".join(base).upper(), " ".join(near), None, "", " \n\t", "Одно слово", "two words",
        " ".join(prose(2, 90)) + "\nsame line of text here\nsame line of text here\n### $$$",
        " ".join(prose(3, 30) * 4), " ".join(prose(4, 60_000)), "two words",
    ]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 1, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_quality_counts(docs, empty):
    got = {r["doc_id"]: r for r in quality_rules.apply_rules(docs).collect()}
    for row in docs.collect():
        words, places, lines = split(row["text"]), {}, [x for x in (row["text"] or "").split("\n") if split(x)]
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row["text"] or "")), len(lines) - len(set(lines)), len(repeated))
        r = got[row["doc_id"]]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
    assert quality_rules.apply_rules(empty).count() == 0


def test_near_duplicates(docs, empty):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs, words=4).collect()}
    assert [got[i][1] for i in range(12)] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 9, 10, 7]
    for row in docs.collect():
        words = split(lower(row["text"]))
        assert got[row["doc_id"]][0] == (len({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))}) if words else 0)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_links_very_short_texts(spark):
    texts = [prose(5000 + k, 8 + k % 7) for k in range(1500)]
    rows = [(2 * k + more, " ".join([*t, "more"][: len(t) + more])) for k, t in enumerate(texts) for more in (0, 1)]
    # Texts of n words and the same with one more share n - 4 of n - 3 windows, which is 0.8 or above.
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=5).collect()
    assert [r["doc_id"] for r in got if r["component_id"] != r["doc_id"] // 2 * 2] == []


def test_fuzzy_lines(spark, empty):
    line = " ".join(prose(5, 40))
    rows = [(1, f"{line}\nfirst own line, long enough"), (2, f"short\n{line}x"), (3, line), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = fuzzy_lines.duplicate_lines(docs)
    assert sorted(map(tuple, removed.collect())) == [(2, 1, 1, 0), (3, 0, 1, 0)]
    left = {r["doc_id"]: r["text"] for r in fuzzy_lines.without_lines(docs, removed).collect()}
    assert left == {1: rows[0][1], 2: "short", 4: None, 5: ""}
    assert fuzzy_lines.duplicate_lines(empty).count() == 0


def test_fuzzy_lines_removes_equal_short_lines(spark):
    docs = spark.createDataFrame([(1, "Home\n}\n\nAccept all"), (2, "Home\n}\n\nHomes\nAccept all")], "doc_id long, text string")
    assert sorted(map(tuple, fuzzy_lines.duplicate_lines(docs).collect())) == [(2, 0, 1, 0), (2, 4, 1, 3)]


def test_fuzzy_lines_finds_short_near_copies(spark):
    pairs = []
    for k in range(1500):
        line = " ".join(prose(1000 + k, 8))[: 20 + k % 8]
        pairs.append((line, line + "xyz"[: 1 + k % 3]))
    shingles = lambda x: {x[i : i + 8] for i in range(len(x) - 7)}
    similar = {k for k, (a, b) in enumerate(pairs) if len(shingles(a) & shingles(b)) >= 0.8 * len(shingles(a) | shingles(b))}
    docs = spark.createDataFrame([(k, "\n".join(pair)) for k, pair in enumerate(pairs)], "doc_id long, text string")
    found = {r["doc_id"] for r in fuzzy_lines.duplicate_lines(docs).where("line_no = 1").collect()}
    assert len(similar) > 1000 and len(similar - found) < 0.005 * len(similar)


def test_lines_that_meet_by_chance_are_not_connected(spark):
    # Made-up signatures: 1 is unlike the others, 2 and 3 are alike, 4 differs from 3 in one minhash; 5 is alone.
    rows = [(1, 0, 0, [7]), (2, -1, -1, [7, 8]), (3, -1, -1, [7]), (4, -1, -2, [8]), (5, -1, -1, [9])]
    pairs = linking.alike(spark.createDataFrame(rows, "id long, s long, t long, keys array<long>"))
    assert {tuple(sorted(p)) for p in pairs.collect()} == {(2, 3), (2, 4)}


def test_similar_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(5)
    for _ in range(50):
        bases = [rng.integers(0, 60, 20) for _ in range(4)]
        sets = [np.unique(np.concatenate([bases[k % 4][k % 3 :], rng.integers(0, 60, k % 5)])) for k in range(24)]
        want, got = list(range(24)), list(range(24))
        alike = [(a, b) for a in range(24) for b in range(a) if 5 * len(np.intersect1d(sets[a], sets[b])) >= 4 * len(np.union1d(sets[a], sets[b]))]
        links = linking.similar_links(sets, 0.8)
        assert {(max(p), min(p)) for p in links} <= set(alike)
        for group, pairs in ((want, alike), (got, links)):
            for a, b in pairs:
                group[:] = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
        assert got == want


def test_near_copies_are_linked_to_their_common_source():
    source = np.arange(100)
    copies = [np.concatenate([np.delete(source, k), [1000 + k]]) for k in range(40)]
    assert sorted(linking.similar_links([*copies, source], 0.8)) == [(40, k) for k in range(40)]


def test_repeated_passages(spark, empty):
    passage = ". ".join(" ".join(prose(k, 15)) for k in (6, 7, 8)) + "."
    rows = [(1, f"Own début here. {passage} End one."), (2, f"Ünrelated start. {passage.upper()} Other end."), (3, "Own."), (4, None)]
    got = repeated_units.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 1
    assert rows[1][1][got[0]["start"] : got[0]["end"]] == passage.upper()
    assert (got[0]["doc_id"], got[0]["kept_doc_id"], got[0]["kept_start"], got[0]["n_words"]) == (2, 1, 16, 45)
    assert repeated_units.repeated_passages(empty).count() == 0


def test_repeated_passages_within_long_sentences(spark):
    texts = [prose(40 + k, 300) for k in range(6)]
    for k, n in enumerate((25, 24, 40, 99), 1):
        texts[k][7 * k : 7 * k + n] = texts[k - 1][150 : 150 + n]
    texts[5] = ["ha"] * 70
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    first, want = {}, {}
    for k, words in enumerate(texts):
        for i in range(len(words) - 24):
            seen = first.setdefault(tuple(words[i : i + 25]), (k, i))
            if seen[0] != k or seen[1] + 25 <= i:
                want.setdefault(k, set()).update(range(i, i + 25))
    got = repeated_units.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_words"]) for r in got) == [(k, len(at)) for k, at in sorted(want.items())]
    for r in got:
        assert rows[r["doc_id"]][1][r["start"] : r["end"]] == " ".join(texts[r["doc_id"]][i] for i in sorted(want[r["doc_id"]]))
        assert rows[r["kept_doc_id"]][1][r["kept_start"] :].startswith(rows[r["doc_id"]][1][r["start"] : r["end"]][:60])
    assert len(want) == 4


def test_repeated_passage_of_a_row_stored_twice(spark):
    passage = " ".join(" ".join(prose(k, 12)) + "." for k in range(20, 30))
    rows = [(1, passage), (2, passage), (2, passage)]
    got = repeated_units.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(2, 0, len(passage), 120, 1, 0)]


def test_mixture(docs, empty):
    rows = curriculum.mix(docs).collect()
    assert len(rows) == docs.count() and sorted(rows) == sorted(curriculum.mix(docs).collect())
    total = sum(r["size"] for r in rows)
    sources = {r["source"]: r for r in rows}
    assert sum(r["target"] for r in sources.values()) == pytest.approx(1.5 * total)
    for r in rows:
        assert r["size"] == len(split(r["text"])) and r["taken"] in (0, r["size"], 2 * r["size"])
        assert len(r["positions"]) == (r["taken"] // r["size"] if r["size"] else 0) and all(0 <= p <= 1 for p in r["positions"])
        assert r["target"] <= 2 * r["source_size"] + 1e-6
    for source in sources:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert curriculum.mix(empty).count() == 0


def test_mixture_job_is_in_training_order(spark, docs):
    folder = run_folder(spark, "test-mixture")
    docs.write.parquet(f"{folder}/documents.parquet")
    firsts = [r["positions"][0] if r["positions"] else 2 for r in jobs.source_mixture(spark, folder).collect()]
    assert len(firsts) == docs.count() and firsts == sorted(firsts) and firsts[0] < 2 == firsts[-1]


def test_token_counts_add_up(docs, empty):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=token_attribution.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = docs.dropDuplicates(["doc_id"])
    for rule in token_attribution.RULES:
        sums = {r[0]: r[1:] for r in token_attribution.token_counts(rows, rule).groupBy("doc_id").agg({"n_tokens": "sum", "*": "count"}).collect()}
        for row in rows.collect():
            text = row["text"] or ""
            assert sorted(sums[row["doc_id"]]) == sorted((len(plain.encode_ordinary(text)), text.count("\n") + 1))
    assert token_attribution.token_counts(empty).count() == 0


def test_license_notices(spark, empty):
    texts = ["Été: All rights\nreserved. CC-BY 4.0, cc by", "relased under the MIT Licence today", "scc by, all rights", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_notices.license_notices(rows).collect()}
    assert tuple(got[0][:8]) == (0, 10, 3, 1, 8, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert (got[1]["n_base"], got[1]["labels"], got[1]["first_word"]) == (0, "mit", None)
    assert texts[1][got[1]["notices"][0]["start"] : got[1]["notices"][0]["end"]].startswith("relased under")
    assert [(got[k]["n_words"], got[k]["labels"]) for k in (2, 3)] == [(4, ""), (0, "")]
    assert license_notices.license_notices(empty).count() == 0


def test_template_leaks(spark, empty):
    # An invented question, once as it is, once with new values, once with inconsistent ones.
    ask = "a train leaves at {} and runs {} km but the one at {} waits for all the others, says Anna to her friends"
    items = spark.createDataFrame([(7, ask.format(5, 80, 5)), (8, None)], "item_id long, text string")
    texts = [ask.format(5, 80, 5), "well then " + ask.format(6, 90, 6), ask.format(6, 90, 7), None, "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in template_leaks.leaks(docs, items).collect()}
    assert got[0]["changed"] is False and got[1]["changed"] is True
    assert got[2]["n_windows"] < got[1]["n_windows"]
    assert set(got) == {0, 1, 2} and template_leaks.leaks(empty, items).count() == 0


def test_template_leaks_with_names_at_sentence_starts(spark):
    # An invented question; the documents rename its people, copy it, or mix the people up.
    ask = "{0} picks {2} red apples in the garden. {1} brings {0} another {3} apples. {4} eats three of them after lunch. How many are left now?"
    items = spark.createDataFrame([(1, ask.format("Tom", "Ann", 12, 5, "Tom"))], "item_id long, text string")
    texts = [ask.format("Ben", "Eva", 15, 7, "Ben"), ask.format("Tom", "Ann", 12, 5, "Tom"), "Today " + ask.format("Ben", "Eva", 15, 7, "Eva")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in template_leaks.leaks(docs, items).collect()}
    assert got[0]["changed"] is True and got[1]["changed"] is False
    assert got[0]["n_windows"] == got[1]["n_windows"] > got[2]["n_windows"]


def test_template_leaks_of_short_items(spark, empty):
    # Invented items: a short question, one with few plain words, one of numbers only, and an everyday phrase.
    asks = ["Which river flows through the old town?", "What is 17 times 23?", " ".join(map(str, range(100, 130))), "Thank you", None]
    items = spark.createDataFrame([(k, t, "x") for k, t in enumerate(asks)], "item_id long, text string, doc_id string")
    texts = [f"So: {asks[0]} Nobody knew.", f"Quiz. {asks[1]} Easy!", "Quiz. What is 18 times 23? Easy!", f"{asks[2]} 7", "Thank you. " * 9, "Which river flows through the new town?", None]
    texts.append("12 13 " * 300_000 + asks[0])
    rows = [(k, t, k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, item_id long")
    got = {(r["doc_id"], r["item_id"]): r for r in template_leaks.leaks(docs, items).collect()}
    assert set(got) == {(0, 0), (1, 1), (3, 2), (7, 0)} and not any(r["changed"] for r in got.values())
    assert got[0, 0]["first_word"] == 1 and got[3, 2]["n_windows"] == 19 and got[7, 0]["first_word"] == 600_000
    assert template_leaks.leaks(docs, items.where("false")).count() == 0
    assert [r["doc_id"] for r in template_leaks.without_leaks(docs, items).orderBy("doc_id").collect()] == [2, 4, 5, 6]


def test_template_leaks_reduce_few_documents(spark, monkeypatch):
    # Invented texts: numbers around an item's words, a word with two forms of sigma, an item without two plain words in a row.
    asks = ["12 green apples and 7 small pears cost 9 euros today", "ΟΔΟΣ ΟΔΟΣ ΟΔΟΣ ΟΔΟΣ ΟΔΟΣ ΟΔΟΣ", "one 1 two 2 three 3 four 4 five 5 six 6"]
    items = spark.createDataFrame(list(enumerate(asks)), "item_id long, text string")
    texts = ["so 15 green apples and 8 small pears cost 3 euros today", f"ο {asks[1]}.", f"count {asks[2]} "] + [" ".join(prose(k, 40)) for k in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in template_leaks.leaks(docs, items).collect()} == {(0, 0), (1, 1), (2, 2)}

    reduced, hashed = [], template_leaks._hashed
    monkeypatch.setattr(template_leaks, "_hashed", lambda texts, *rest: reduced.append(texts.count()) or hashed(texts, *rest))
    assert template_leaks.leaks(docs, items.where("item_id = 0")).count() == 1
    assert reduced == [1, 1]


def test_languages(spark, empty):
    # Invented languages, each with letters of its own.
    sounds = {"en": "th wh ing", "de": "sch ung pf", "fr": "eau oi ç", "es": "ción ñ ue"}
    rows = []
    for i in range(160):
        lang = list(sounds)[i % 4]
        pick = random.Random(i)
        rows.append((i, " ".join("".join(pick.choices(sounds[lang].split() + ["a", "e"], k=4)) for _ in range(30)), lang))
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", None)], "doc_id long, text string, lang string")
    machines = language_id.train(table.where("doc_id % 5 != 0"), per_language=20)
    assert sum(m[2] for m in machines) == 1 and len(machines) == 3
    got = {r["doc_id"]: r for r in language_id.identify(table, machines).collect()}
    held = [r for r in rows if r[0] % 5 == 0]
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in held) >= 0.95 * len(held)
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und" and all(0 <= r["score"] <= 1 for r in got.values())
    assert language_id.identify(table, language_id.train(empty)).where("lang_pred != 'und'").count() == 0


def test_archive_round_trip_and_salvage(spark):
    import gzip

    html = "<p>é</p>" * 200
    rows = [(1, "http://a", html), (2, "http://b", html), (3, None, "x\r\n\r\nWARC/1.1\r\n"), (4, "http://d", None)]
    folder = run_folder(spark, "test-warc")
    warc_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r["record_id"]: r for r in warc_archive.read_archive(spark, folder).collect()}
    at = lambda k: got[f"<urn:page:{k}>"]
    assert [at(k)["record_type"] for k in (1, 2, 3, 4)] == ["revisit", "response", "response", "response"]
    assert at(1)["refers_to"] == "<urn:page:2>" and at(1)["payload_bytes"] == len(html.encode())
    assert at(2)["payload"] == html.encode() and at(3)["payload"].decode() == rows[2][2] and at(4)["payload"] == b""

    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    plain = [record % k for k in range(3)]
    # Deliberately corrupted archives: a cut record, and a broken gzip member.
    broken = plain[0] + plain[1][:-7] + plain[2]
    members = [gzip.compress(r) for r in plain]
    torn = members[0] + members[1][:20] + b"\0\0" + members[1][22:] + members[2]
    for data in (broken, torn):
        found = list(warc_archive.salvage(data))
        assert [r.get("record_id", r["record_type"]) for r in found] == ["<0>", "quarantined", "<2>"]
        assert sum(r["length"] for r in found) == len(data)


def test_damage_within_members():
    import gzip

    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: 40\r\n\r\n%s\r\n\r\n"
    rng = random.Random(3)
    plain = [record % (k, rng.randbytes(20).hex().encode()) for k in range(3000)]
    names = lambda rows: [r.get("record_id", r["record_type"]) for r in rows]
    # Deliberately corrupted: a wrong length inside a sound member, a cut file, a damaged middle.
    wrong = gzip.compress(plain[0] + plain[1].replace(b"40", b"39") + plain[2]) + gzip.compress(plain[3])
    found = list(warc_archive.salvage(wrong))
    assert names(found) == ["<0>", "quarantined", "<2>", "<3>"]
    assert (found[1]["member_offset"], found[1]["member_length"]) == (len(plain[0]), len(plain[1]))
    whole = gzip.compress(b"".join(plain))
    cut = names(warc_archive.salvage(whole[:-20]))
    assert len(cut) >= 2990 and cut[-1] == "quarantined" and cut[:-1] == [f"<{k}>" for k in range(len(cut) - 1)]
    half = len(whole) // 2
    torn = list(warc_archive.salvage(whole[:half] + bytes(50) + whole[half + 50 :] + gzip.compress(plain[7])))
    sound = [n for n in names(torn) if n != "quarantined"]
    assert len(sound) > 1300 and sound[:1300] == [f"<{k}>" for k in range(1300)] and sound[-1] == "<7>" and "quarantined" in names(torn)


def test_archive_of_odd_pages(spark):
    import gzip

    long = "long text " * 2_000_000
    rows = [(1, "u", long, 5), (2, "u", None, 5), (3, None, "é", 5), (3, None, "é", 5), (None, "u", "x", 5), (9, "v", long, 5)]
    schema = "page_id long, url string, html string, digest int"
    folder = run_folder(spark, "test-warc")
    warc_archive.write_archive(spark.createDataFrame(rows, schema).coalesce(1), folder)
    found = warc_archive.read_archive(spark, folder).collect()
    assert sorted((r["record_type"], r["payload_bytes"]) for r in found) == sorted(
        [("revisit", len(long)), ("response", len(long)), ("response", 0), ("response", 2), ("response", 2), ("response", 1)]
    )
    files = spark.read.format("binaryFile").load(folder).collect()
    # Any gzip tool can read the files: nothing is left over after the last member.
    heads = b"".join(gzip.decompress(f["content"]) for f in files)
    assert heads.count(b"WARC-Date: ") == len(rows) and heads.count(b"WARC-Profile: ") == 1
    empty = run_folder(spark, "test-warc")
    warc_archive.write_archive(spark.createDataFrame([], schema), empty)
    assert warc_archive.read_archive(spark, empty).count() == 0


def test_language_of_a_text_does_not_depend_on_its_neighbours(spark):
    sample = {"en": "the house with the green door is here", "de": "das haus mit der grünen tür steht hier", "fr": "la maison à la porte verte est ici"}
    rows = [(i, " ".join(random.Random(i).sample(t.split(), 6)), lang) for i, (lang, t) in enumerate(list(sample.items()) * 40)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    machines = language_id.train(labelled)
    short = spark.createDataFrame([(i, t) for i, t in enumerate(["the", "das", "la", "haus", "x", "é", "is"] * 5)], "doc_id long, text string")
    together = {r["doc_id"]: tuple(r)[1:] for r in language_id.identify(short.coalesce(1), machines).collect()}
    turned = {r["doc_id"]: tuple(r)[1:] for r in language_id.identify(short.orderBy(short.doc_id.desc()).repartition(7), machines).collect()}
    assert {k: (v[0], round(v[1], 9)) for k, v in together.items()} == {k: (v[0], round(v[1], 9)) for k, v in turned.items()}
    assert len({together[k] for k in range(0, 35, 7)}) == 1
