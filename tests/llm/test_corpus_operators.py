"""Corpus operators on small rows built here, odd ones included, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from habitus.llm import bpe, decontamination, exact_dedup, language, licenses, near_dedup, quality, sharding, surrogates, urls

# The first two columns are what the operators read; the rest clash with names they use inside.
SCHEMA = "doc_id long, text string, lang string, row long, body string, key string, sketch string, component string, entities string"
WORDS = [f"{a}{b}" for a in ("ba", "ko", "li", "mu", "ne", "sa", "ti", "vo") for b in ("ran", "del", "sto", "vik", "mar", "pen", "lus")]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def table(spark, texts: list[tuple], tmp_path):
    """Documents from (doc_id, text) rows, read from a file as the operators expect."""
    rows = [(i, t, None, 7, "x", "k", "s", "c", "e") for i, t in texts]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


ODD = [(1, None), (2, ""), (3, " \t\n"), (None, "no id here"), (4, "A  b\tc"), (5, "a b c"), (6, "Ab\nc "), (6, "Ab\nc "), (7, "w" * 300_000)]


def test_exact_copies_differ_in_white_space_only(spark, tmp_path):
    found = exact_dedup.with_groups(table(spark, ODD, tmp_path)).select("doc.doc_id", "copies.*").collect()
    assert len(found) == len(ODD)
    by_text = {r.text_sha256: r for r in found if r.kept}
    assert len(by_text) == sum(r.kept for r in found) == 5  # one row of each distinct text
    empty = by_text[hashlib.sha256(b"").hexdigest()]
    assert (empty.keep_id, empty.group_size) == (3, 3)  # the longest of the empty ones
    assert by_text[hashlib.sha256(b"Abc").hexdigest()].group_size == 3


@pytest.mark.parametrize("key_of", [F.xxhash64, lambda body: F.shiftleft(F.length(body).cast("long"), 58)], ids=["hash", "colliding"])
def test_exact_copies_equal_a_plain_grouping(spark, tmp_path, key_of):
    """Also where many different texts share a key and only the chain tells them apart."""
    draw = random.Random(5)
    texts = [*ODD, *((100 + i, "".join(draw.choices("abc \n\t", k=draw.randint(0, 7)))) for i in range(300))]
    groups: dict[str, list] = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    expected = {hashlib.sha256(body.encode()).hexdigest(): (min(g)[2], len(g)) for body, g in groups.items()}
    found = exact_dedup.with_groups(table(spark, texts, tmp_path), key_of=key_of, capacity=4, max_depth=6).select("copies.*").collect()
    assert len(found) == len(texts) and sum(r.kept for r in found) == len(groups)
    assert {r.text_sha256: (r.keep_id, r.group_size) for r in found} == expected


def test_directory_splits_only_overfull_buckets(spark):
    keys = spark.range(0, 64).selectExpr("shiftleft(id, 57) AS key").union(spark.range(0, 40).selectExpr("id AS key"))
    slots = exact_dedup.directory(keys, capacity=8, max_depth=8).collect()
    sizes: dict[int, int] = {}
    for r in slots:
        n = sum((k.key % 2**64) >> 56 == r.slot for k in keys.collect())
        sizes[r.bucket] = sizes.get(r.bucket, 0) + n
    assert sum(sizes.values()) == 104
    assert all(n <= 8 for bucket, n in sizes.items() if bucket)  # only the slot of 40 keys that nothing splits is larger
    assert len(sizes) < len(slots)


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_brute_force(spark, tmp_path):
    texts = list(ODD)
    for group in range(6):
        base = prose(group, 80)
        for copy in range(12):
            words = list(base)
            for at in random.Random(copy).sample(range(80), copy % 5):
                words[at] = f"new{group}x{copy}x{at}"
            texts.append((100 * (group + 1) + copy, " ".join(words)))
    found = {}
    for r in near_dedup.with_near_copies(table(spark, texts, tmp_path)).selectExpr("doc.doc_id AS doc_id", "*").collect():
        found.setdefault(r.doc_id, []).append(r)
    sets = [(i, shingle_set(t)) for i, t in texts]
    lowest = {i: i for i, _ in texts if i is not None}
    for _ in range(4):
        for i, a in sets:
            for j, b in sets:
                if None not in (i, j) and a and b and 100 * len(a & b) >= 75 * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
    assert {i: rows[0].component_id for i, rows in found.items() if i is not None} == lowest
    assert sum(r.kept for rows in found.values() for r in rows) == len(set(lowest.values())) + 1
    assert {r.n_shingles for r in found[1]} == {0}


def test_shingle_hashes_do_not_depend_on_blocks(monkeypatch):
    import numpy as np

    from habitus.llm import words

    data = np.frombuffer(" ".join(prose(1, 400)).encode(), np.uint8)
    whole = words.word_hashes(data)
    monkeypatch.setattr(words, "BLOCK", 100)
    assert len(whole) == 400 and (words.word_hashes(data) == whole).all()


def test_benchmark_passages_are_found_with_replaced_words(spark, tmp_path):
    item = prose(50, 40)
    changed = [w if i % 13 else "other" for i, w in enumerate(item)]
    texts = [*ODD, (20, " ".join(prose(51, 60) + changed + prose(52, 60))), (21, " ".join(prose(53, 200))), (22, " ".join(item[:6]))]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, " ".join(item)), (1, None), (None, "short")], "item_id long, text string")
    found = decontamination.with_overlaps(table(spark, texts, tmp_path), benchmark).where("items IS NOT NULL").collect()
    assert [(r.doc.doc_id, [i.item_id for i in r["items"]]) for r in found] == [(20, [8])]
    assert found[0]["items"][0].n_words == 36


def test_short_benchmark_items_are_found_when_copied_whole(spark, tmp_path):
    items = {n: prose(70 + n, n) for n in (3, 8, 11, 12)}
    texts = [*ODD, *[(n, " ".join(prose(80, 9) + item + ["end"] + item)) for n, item in items.items() if n > 7]]
    texts += [(30, " ".join(items[3])), (31, " ".join(items[8][:7] + ["other"])), (32, " ".join(prose(81, 5) + items[11][1:]))]
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontamination.with_overlaps(table(spark, texts, tmp_path), benchmark).where("items IS NOT NULL").collect()
    assert sorted((r.doc.doc_id, [tuple(i) for i in r["items"]]) for r in found) == [(8, [(8, 8)]), (11, [(11, 11)]), (12, [(12, 12)]), (30, [(3, 3)])]


def test_short_benchmark_items_drop_no_document(spark, tmp_path):
    item = prose(60, 30)
    texts = [*ODD, (20, " ".join(prose(61, 9) + item)), (21, "plain word here"), (22, " ".join(["word", *item]))]
    spark.createDataFrame([(1, "word"), (2, " ".join(item))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, texts, tmp_path)
    kept = decontamination.drop_contaminated(docs, spark.read.parquet(str(tmp_path / "benchmark.parquet")))
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(i) for i, _ in [*ODD, texts[-2]])
    found = {r.doc_id: r[1:] for r in decontamination.contaminated_documents(spark, str(tmp_path)).collect()}
    assert found[20] == (True, 30, [2], None) and found[21] == (False, 0, None, [1]) and found[22] == (True, 30, [2], [1])


@pytest.mark.parametrize("at_once", [1, 3, 500])
def test_overlaps_equal_comparing_every_pair(spark, tmp_path, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
    items = {n: prose(100 + n, 15 + n) for n in range(8)}
    picks = random.Random(3)
    texts = {i: sum((prose(200 + 10 * i + k, 5) + items[k][: picks.randint(8, 40)] for k in picks.sample(range(8), 4)), []) for i in range(12)}

    def longest_run(text: list, item: list) -> int:
        return max(n for n in range(len(item) + 1) for at in range(len(text)) if text[at : at + n] == item[:n])

    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    rows = decontamination.with_overlaps(table(spark, [(i, " ".join(t)) for i, t in texts.items()], tmp_path), benchmark).collect()
    found = {(r.doc.doc_id, i.item_id) for r in rows for i in r["items"] or []}
    assert found == {(i, n) for i, text in texts.items() for n, item in items.items() if longest_run(text, item) >= 12}


def test_copies_of_a_text_enter_the_language_sample_once(spark):
    rows = [("the same text", "en")] * 50 + [("the same text", "de"), ("another text", "en")]
    sample = language.labelled_sample(spark.createDataFrame(rows, "text string, lang string"), 1000)
    assert [r.lang for r in sample] == ["de", "en", "en"]


def test_languages_are_told_apart_and_others_rejected(spark, tmp_path):
    texts = [(("the water and the house of " + " ".join(prose(i, 5))), "en") for i in range(60)]
    texts += [(("das Wasser und der Hügel von " + " ".join(prose(i, 5))), "de") for i in range(60)]
    model = language.train_language_model(spark.createDataFrame([*texts, (None, "en"), ("x", None)], "text string, lang string"))
    rows = [*ODD, (30, "the house and the water"), (31, "der Hügel und das Wasser"), (32, "12 34 !!")]
    docs = table(spark, rows, tmp_path)
    found = {r.doc_id: r.language for r in language.identified(docs, model).collect()}
    assert (found[30].lang_pred, found[31].lang_pred) == ("en", "de")
    assert {found[i].lang_pred for i in (1, 2, 3, 32)} == {"und"}
    kept = language.drop_unidentified(docs, model)
    assert kept.columns == docs.columns and not {1, 2, 3, 32} & {r.doc_id for r in kept.collect()}


def test_without_labels_no_language_is_identified(spark, tmp_path):
    docs = table(spark, ODD, tmp_path)
    model = language.document_model(docs)
    assert {(r.language.lang_pred, r.language.score) for r in language.identified(docs, model).collect()} == {("und", 0.0)}
    assert language.drop_unidentified(docs, model).count() == 0
    assert language.drop_unidentified(docs.limit(0), language.document_model(docs.limit(0))).count() == 0


def test_url_rules_and_model(spark):
    pages = [
        (1, "https://WWW.Example.com/en/a?b#c"), (2, "http://a.example.com/en/"), (3, "http://x.net/fr/1"), (4, "no address"),
        (5, None), (6, "http://cheap-pills.example.org/buy"), (7, "http://museum.example.org/en/birds"), (7, "http://museum.example.org/en/birds"),
    ]
    model = urls.train_url_model(urls.labelled_urls(spark))
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), model).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert (found[2].rule, found[2].verdict, found[3].rule) == ("example.com/en/", "block", "net/fr/")
    assert (found[4].host, found[4].path, found[5].host, found[4].rule) == ("", "", "", None)
    assert (found[6].verdict, found[7].verdict) == ("block", "allow")


def test_license_notices(spark, tmp_path):
    notice = "permission is hereby granted free of charge to any person acquiring a copy of this software"
    texts = [*ODD, (40, "Under the MIT License. CC BY-NC, cc by nc"), (41, notice), (42, "under the license"), (42, "under the license")]
    found = {r.doc_id: r for r in licenses.find_notices(table(spark, texts, tmp_path)).collect()}
    assert (found[40].n_base, found[40].first_word, found[40].last_word, found[40].base_labels) == (3, 0, 7, "cc-by-nc,mit")
    assert (found[41].n_base, found[41].base_labels, found[41].labels) == (0, "", "mit")
    assert (found[42].labels, found[1].n_words, found[1].first_word) == ("", 0, None)


def test_shards_are_even_and_grow_by_moving_to_the_new_one_only():
    weights = [random.Random(i).randrange(1, 1000) for i in range(4096)]
    shard_of = sharding.balanced_map(weights, 40)
    loads = [sum(w for w, s in zip(weights, shard_of) if s == shard) for shard in range(40)]
    assert max(loads) - min(loads) <= 1000
    grown = sharding.grown_map(weights, shard_of)
    assert {new for old, new in zip(shard_of, grown) if old != new} == {40}
    moved = sum(w for w, s in zip(weights, grown) if s == 40)
    assert abs(moved - sum(weights) / 41) <= 1000


def test_a_stored_map_grows_by_one_shard(spark, tmp_path):
    sized = spark.range(2000).select(sharding.slot_of("id", 64).alias("virtual_slot"), (F.col("id") % 90 + 10).alias("size"))
    old = sharding.save_map(spark, sharding.balanced_map(sharding.slot_bytes(sized, 64), 4), str(tmp_path), version=1)
    sharding.add_shard(sized, str(tmp_path), version=1)
    before, after = ({r.virtual_slot: r.shard for r in m.collect()} for m in (old, sharding.load_map(spark, str(tmp_path), 2)))
    assert len(after) == 64 and {after[s] for s in after if after[s] != before[s]} == {4}


def test_every_document_has_a_place_in_its_shard(spark, tmp_path):
    table(spark, ODD, tmp_path)
    found = sharding.shard_documents(spark, str(tmp_path), shards=3).collect()
    for shard in {r.shard for r in found}:
        places = sorted(r.slot for r in found if r.shard == shard)
        assert places == list(range(len(places)))
    assert len(found) == len(ODD) and {r.size for r in found if r.doc_id == 1} == {16}


def test_surrogates_keep_layout_and_stay_distinct(spark, tmp_path):
    # Made-up personal data.
    texts = [*ODD, (50, "Mail ann.7@mail.example.org, call +1 (212) 555-0199."), (51, "ann.7@mail.example.org and Mrs Anna Berg"), (52, "10.1.2.3 4111111111111111")]
    texts += [(60 + i, f"a{i % 10}@x.example.org") for i in range(20)]
    docs = table(spark, texts, tmp_path)
    out = surrogates.without_personal_data(docs, "key")
    found = {r.doc.doc_id: (r.doc.text, r.n_replaced) for r in out.collect()}
    assert out.select("doc.*").columns == docs.columns
    assert re.fullmatch(r"Mail [a-z]{3}\.\d@[a-z]{4}\.[a-z]{7}\.org, call \+1 \(\d{3}\) \d{3}-\d{4}\.", found[50][0])
    assert found[51][0].split(" and ")[0] == re.search(r"\S+@[\w.]+", found[50][0])[0]
    assert re.fullmatch(r"Mrs \p{Lu}\w+a \p{Lu}\w+g".replace(r"\p{Lu}", "[A-Z]"), found[51][0].split(" and ")[1])
    assert "ann" not in found[50][0] + found[51][0] and found[52][1] == 2 and found[1] == (None, 0) and found[5] == ("a b c", 0)
    assert len({found[60 + i][0] for i in range(20)}) == 10


def test_phone_numbers_and_keys_of_many_forms_are_replaced(spark, tmp_path):
    # Made-up numbers and keys; the layout is the expected form of the surrogate.
    forms = {
        "212-555-0143": r"\d{3}-\d{3}-\d{4}", "212.555.0144": r"\d{3}\.\d{3}\.\d{4}", "1-212-555-0145": r"1-\d{3}-\d{3}-\d{4}",
        "020 7946 0958": r"0\d\d \d{4} \d{4}", "06 12 34 56 78": r"0\d( \d\d){4}", "030 1234567": r"0\d\d \d{7}", "0612345678": r"0\d{9}",
        "+33 6 12 34 56 79": r"\+33 \d( \d\d){4}",
        "AKIA" + "Q7ZD2MXK4RTB9WLC": r"AKIA[A-Z0-9]{16}", "ghp_" + "a1B2c3D4e5F6" * 3: r"ghp_[A-Za-z0-9]{36}",
        "0123456789ABCDEF" * 2: r"[0-9A-F]{32}", "9f86d081884c7d65" * 2: r"[0-9a-f]{32}", "sk-" + "Ab3dE6gH" * 4: r"sk-[A-Za-z0-9]{32}",
        "qW3rT7yU" * 5: r"[A-Za-z0-9]{40}", "qW3rT/yU+a" * 4: r"[A-Za-z0-9]{5}/.{34}",
    }
    plain = ["01.02.2023 12:30", "2023-01-02 10", "1,000,000 of 2000", "ISBN 0306406152", "scikit-learn-and-many-other-long-names-1", "https://example.org/A/b1/" + "c/d/" * 9]
    texts = [(i, f"See {form}, or key={form}.") for i, form in enumerate(forms)] + [(100 + i, text) for i, text in enumerate(plain)]
    found = {r.doc.doc_id: (r.doc.text, r.n_replaced) for r in surrogates.without_personal_data(table(spark, texts, tmp_path), "key").collect()}
    for i, (form, layout) in enumerate(forms.items()):
        assert re.fullmatch(rf"See ({layout}), or key=\1\.", found[i][0]) and form not in found[i][0], (form, found[i])
    assert [found[100 + i] for i in range(len(plain))] == [(text, 0) for text in plain]


def test_all_mentions_of_a_person_agree(spark, tmp_path):
    # Made-up people and addresses.
    texts = [(1, "Mr John Smith met Dr Jane Roe. Later Mr Smith and Jane left; John Smith paid. Smithson did not."), (2, "Prof. Dr. Roe wrote. Smith is no name here.")]
    docs = table(spark, texts, tmp_path)
    found = {r.doc.doc_id: r.doc.text for r in surrogates.without_personal_data(docs, "key").collect()}
    name = r"([A-Z][a-z]+)"
    first, last, jane, roe = re.fullmatch(
        rf"Mr {name} {name} met Dr {name} {name}\. Later Mr \2 and \3 left; \1 \2 paid\. Smithson did not\.", found[1]
    ).groups()
    assert len({first, last, jane, roe, "John", "Smith", "Jane", "Roe"}) == 8
    assert found[2] == f"Prof. Dr. {roe} wrote. Smith is no name here."


def test_account_numbers_and_long_addresses(spark, tmp_path):
    # Made-up account numbers with right checksums, and addresses reserved for documentation.
    forms = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "2001:db8::8a2e:370:7334", "2001:0db8:85a3:0000:0000:8a2e:0370:7334"]
    texts = [(i, f"Use {form}.") for i, form in enumerate(forms)] + [(9, "std::add at 12:30:45, DE20 and AB12 CDEF")]
    found = {r.doc.doc_id: r.doc.text for r in surrogates.without_personal_data(table(spark, texts, tmp_path), "key").collect()}
    assert found[9] == texts[-1][1]
    for i, form in enumerate(forms):
        new = found[i][4:-1]
        assert new != form and [c in " :" for c in new] == [c in " :" for c in form], new
        if i < 2:
            compact = new.replace(" ", "")
            assert new[:2] == form[:2] and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def test_numbers_grow_when_their_length_runs_out(spark):
    # Made-up numbers.
    rows = spark.createDataFrame([("phone", "(12) 345-6789"), ("ssn", "123-45-6789"), ("card", "4111111111111111"), ("ip", "10.1.2.3")], "kind string, entity string")
    rows = rows.withColumn("identity", F.col("entity"))
    late = {r.kind: r.new for r in rows.select("kind", surrogates.surrogate_of("kind", "entity", "identity", 11, "key").alias("new")).collect()}
    assert [len(late[k]) for k in ("phone", "ssn", "card")] == [16, 14, 19]
    assert re.fullmatch(r"fd[0-9a-f]{2}(:[0-9a-f]{4}){7}", late["ip"])


def test_short_names_do_not_run_out_of_surrogates(spark):
    # Made-up names.
    names = ["Yu", "Öz", "Ōe", "Ян", *(f"{first}i" for first in "BCDFGHJKLMNPQRSTVWXYZ"), *(f"{first}o" for first in "BCDFGHJKL")]
    found = surrogates.assign_surrogates(spark.createDataFrame([(n,) for n in names], "entity string"), "key").collect()
    assert sorted(r.entity for r in found) == sorted(names)
    assert len({r.surrogate for r in found} | set(names)) == 2 * len(names)
    for r in found:
        assert re.fullmatch(rf"[^\W\d_]+{r.entity[-1]}", r.surrogate) and r.surrogate.istitle()


def test_site_evidence_shrinks_small_sites(spark):
    rows = [(i, "good", "/a/", 0.95) for i in range(50)] + [(100 + i, "bad", "/a/", 0.1) for i in range(50)]
    rows += [(200, "bad", "/b/", 0.5), (201, "good", None, 0.5), (202, None, None, 0.5)]
    found = {r.doc_id: r for r in quality.with_site_evidence(spark.createDataFrame(rows, "doc_id long, host string, path string, text_score double")).collect()}
    assert len(found) == len(rows)
    assert found[200].quality < 0.4 < 0.6 < found[201].quality
    assert 0.3 < found[202].quality < 0.7


def test_quality_is_learnt_from_labels_and_sites_are_given(spark, tmp_path):
    good = [(i, " ".join(prose(i, 60))) for i in range(200)]
    bad = [(1000 + i, f"BUY {i} NOW!!! " * 20) for i in range(200)]
    docs = table(spark, [*good, *bad, *ODD], tmp_path).withColumn("source", F.lit("crawl"))
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad if i % 2] + [(0, None)], "doc_id long, quality int")
    pages = spark.createDataFrame([("https://a.org/x/1", 12), ("https://b.org/y/2", 12), ("no address", None)], "url string, taken long")
    rows = quality.judged(docs, labels, quality.page_sites(pages, F.col("taken"))).collect()
    assert len(rows) == docs.count()
    assert [(r.host, r.path) for r in rows if r.doc_id == 12] == [("a.org", "/x/")]
    held_out = [r for r in rows if r.doc_id and r.doc_id > 7 and r.doc_id % 2 == 0]
    assert sum(r.keep == (r.doc_id < 1000) for r in held_out) >= 0.98 * len(held_out)
    assert quality.judged(docs.limit(0), labels.limit(0), quality.page_sites(pages.limit(0), F.col("taken"))).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(bpe.vocabulary_file())


def test_token_ids_equal_the_tokenizer_and_decode_back(spark, tmp_path, vocabulary):
    signs = "ab Z é ß 12 ½ 漢字 '' 's 'll . !? \t\n\r  \u001c\u0085 \0 😀 é  "
    texts = [*ODD, *[(100 + i, "".join(random.Random(i).choices(signs, k=60))) for i in range(200)]]
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    docs = table(spark, texts, tmp_path).selectExpr("doc_id AS id", "text")
    found = sorted((str(r.id), list(r.ids), bytes(r.bytes)) for r in bpe.decoded(bpe.encoded(docs, vocabulary), vocabulary).collect())
    assert found == sorted((str(i), whole.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts)


@pytest.fixture()
def other_partitions(spark):
    """Call it to have Spark cut the same files into fewer partitions from then on, as after the loss of an executor."""
    settings = {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    yield lambda: [spark.conf.set(k, v) for k, v in settings.items()]
    for k in settings:
        spark.conf.unset(k)


@pytest.mark.parametrize("operator", ["exact", "near", "overlaps", "surrogates", "tokens"])
def test_rows_stay_together_when_partitions_change(spark, tmp_path, vocabulary, other_partitions, operator):
    # Made-up addresses.
    texts = [(i, f"{' '.join(prose(i, 30))} a{i}@x.example.org") for i in range(40)]
    docs = table(spark, texts, tmp_path)
    assert docs.rdd.getNumPartitions() == 3
    if operator == "exact":
        found = exact_dedup.drop_copies(docs).select("doc_id", "text")
    elif operator == "near":
        found = near_dedup.with_near_copies(docs).where("kept").select("component_id", "doc.text")
    elif operator == "overlaps":
        items = spark.createDataFrame(texts, "item_id long, text string")
        found = decontamination.with_overlaps(docs, items).selectExpr("items[0].item_id", "doc.text")
    elif operator == "surrogates":
        found = surrogates.without_personal_data(docs, "key").selectExpr("doc.doc_id", "substring_index(doc.text, ' ', 30)", "n_replaced")
        texts = [(i, t.rsplit(" ", 1)[0], 1) for i, t in texts]
    else:
        found = bpe.decoded(bpe.encoded(docs.selectExpr("doc_id AS id", "text"), vocabulary), vocabulary).selectExpr("id", "string(bytes)")
    other_partitions()
    assert docs.select("*").rdd.getNumPartitions() == 1
    assert sorted(map(tuple, found.collect())) == texts


def test_empty_tables(spark, tmp_path, vocabulary):
    docs = table(spark, [], tmp_path)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.drop_copies(docs).count() == 0
    assert near_dedup.drop_near_copies(docs).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark).count() == 0
    assert licenses.find_notices(docs).count() == 0
    assert surrogates.without_personal_data(docs, "key").count() == 0
    assert bpe.tokenized(docs, vocabulary).count() == 0
    assert sharding.shard_documents(spark, str(tmp_path)).count() == 0
