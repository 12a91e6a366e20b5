"""Training-text operators on small made-up tables with odd rows, against brute force or exact round trips."""

import hashlib
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barhouse.llm import (
    chat, components, decontaminate, language, mixing, personal_data, piecewise, pseudo_likelihood, quality, repeats, simhash,
)
from barhouse.llm.text_blocks import word_blocks

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
RNG = np.random.default_rng(1)
WORDS = ["".join(RNG.choice(list("abcdefghij"), 5)) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, rows):
    """Documents from (id, text) pairs; ``score`` clashes with names that operators use."""
    return spark.createDataFrame([(i, t, None, None if i is None or i % 5 == 0 else f"s{i % 3}", None, "mine") for i, t in rows], DOCS)


LONG = prose(3000, 9)
ODD = [(1, None), (2, ""), (3, "word"), (4, LONG), (5, LONG), (6, LONG[:9000] + " changed " + LONG[9000:]), (7, " \n\t "),
       (8, "é" * 300), (9, "a" * 5000), (9, "a" * 5000), (None, "no key"), *[(20 + i, prose(60, i)) for i in range(6)]]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, []).cache()


def test_words_of_long_and_odd_texts():
    texts = [None, "", "a b", "é x  y\n", LONG * 80]
    counts = np.zeros(len(texts), int)
    for words in word_blocks(texts):
        counts += np.bincount(words.row, minlength=len(texts))
    assert counts.tolist() == [len((t or "").encode().split()) for t in texts]


def test_near_duplicates_match_brute_force(spark, odd, empty):
    found = simhash.near_duplicates(odd).collect()
    assert len(found) == len(ODD)
    for a in found:
        assert a.fp == simhash.fingerprint(next(t for i, t in ODD if i == a.doc_id), 4)
    classes = {a.doc_id: a.component for a in found}
    assert classes[5] == classes[6] == 4 and classes[1] == classes[2] == classes[7] == 1 and classes[3] == 3
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 3, 4, 8, 9, *range(20, 26)]
    assert simhash.near_duplicates(empty).count() == 0


def test_links_join_what_all_pairs_join(spark):
    rng = np.random.default_rng(4)
    prints = set()
    for centre in rng.integers(-2**62, 2**62, 12):
        prints |= {int(np.int64(centre) ^ np.int64(sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 7), False)))) for _ in range(60)}
    prints = np.array(sorted(prints))
    group = np.arange(len(prints))
    while True:
        near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
        new = np.where(near, group[None], len(prints)).min(1)
        if (new == group).all():
            break
        group = new
    frame = spark.createDataFrame([(int(p),) for p in prints], "fp long")
    root = {r.a: r.b for r in components.components(simhash.near_links(frame)).collect()}
    assert [root.get(int(p), int(p)) for p in prints] == prints[group].tolist()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 300)] + [(5, 5), (None, 3)]
    found = {r.a: r.b for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 300)}


def test_repeated_passages_match_brute_force(spark, odd, empty):
    passage = prose(15, 77)
    rows = [(i, t) for i, t in ODD if i] + [(40 + i, prose(20, 50 + i) + " " + passage[i:] + prose(9, 90 + i)) for i in range(12)]
    expected, seen = {}, {}
    for key in sorted({i for i, _ in rows}):
        raw = next(t or "" for i, t in rows if i == key).encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 49):
            gone[at : at + 50] |= seen.setdefault(raw[at : at + 50], key) < key
        expected[key] = (len(raw), np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(gone.sum()))
    found = repeats.without_repeats(table(spark, rows)).collect()
    assert len(found) == len(rows)
    assert all((r.n_bytes, bytes(r.kept), r.n_removed) == expected[r.doc_id] for r in found)
    assert repeats.without_repeats(empty).count() == 0


def test_different_anchors_do_not_pass_for_shared_ones(spark):
    # Random letters, made up for the test: nothing in them repeats.
    letters = np.random.default_rng(7).integers(97, 123, (8, 1 << 20), np.uint8)
    texts = spark.createDataFrame([(bytearray(row.tobytes()),) for row in letters], "text binary")
    assert np.unpackbits(repeats._shared_anchors(texts, 50, repeats.ANCHOR)).sum() <= 4


def test_stretches_restore_the_arrays():
    arrays = [np.array(a) for a in ([5, 5], [5, 5], [1], [1, 2, 2, 1], [1, 1, 1])]
    ends, numbers = repeats._stretches(arrays)
    assert [np.repeat(n, np.diff(e, prepend=0)).tolist() for e, n in zip(ends, numbers, strict=True)] == [a.tolist() for a in arrays]


def test_merged_transforms_sort_by_prefix():
    rng = np.random.default_rng(2)
    shards = [np.append(rng.integers(97, 100, n), 255).astype(np.uint8) for n in (60, 1, 90)]
    positions, block = repeats.common_prefix_blocks(shards, 5)
    ends = np.cumsum([len(s) for s in shards])
    prefixes = []
    for p in positions:
        shard = int(np.searchsorted(ends, p, "right"))
        own = np.roll(shards[shard], -(int(p) - int(ends[shard] - len(shards[shard]))))
        prefixes.append(np.resize(own, 5).tobytes())
    assert prefixes == sorted(prefixes)
    assert [a == b for a, b in zip(prefixes, prefixes[1:])] == (np.diff(block) == 0).tolist()


def test_contamination_matches_brute_force(spark, odd, empty):
    items = [(1, prose(40, 3)), (2, "Short ITEM here"), (3, None), (4, "!!"), (2, "Short ITEM here"), (5, prose(13, 8))]
    planted = [(60, prose(30, 70) + " " + items[0][1][60:200].upper() + " " + prose(30, 71)), (61, "a short item, here!"),
               (62, prose(500, 72) + " " + items[5][1]), (63, " ".join(reversed(items[5][1].split())))]
    rows = [(i, t) for i, t in ODD if i and i != 9] + planted
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, t in items:
        w = words(t)
        for at in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[at : at + 13]), set()).add(str(i))
    expected = {}
    for i, t in rows:
        w, hit, of = words(t), set(), set()
        for window, ids in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    of |= ids
        expected[i] = (len(w), len(hit), sorted(of), 0 < len(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.contamination(table(spark, rows), benchmark).collect()}
    assert {i: (r.n_words, r.n_hit, r["items"], r.contaminated) for i, r in found.items()} == expected
    assert found[63].n_near > 0 and expected[60][3] and expected[61][3]
    assert decontaminate.drop_contaminated(table(spark, rows), benchmark).count() == len(rows) - sum(e[3] for e in expected.values())
    assert decontaminate.contamination(empty, benchmark).count() == 0
    assert decontaminate.contamination(odd, benchmark.limit(0)).where("contaminated").count() == 0


# Made-up personal data.
PRIVATE = ["mail a.b@c.de, x@y_z@w.com a@b@c.com. q@w", "1.2.3.4.5.6.7.8 and 300.1.1.1 or 0001.2.3.255", "4111 1111 1111 1111 and 4111-1111-1111-1112",
           "call +1 (555) 010-9999 or +12 3", "é+49 30 901820\U0001f600 a@b.cc%d@e.ff", 'password="hunter2hunter2hunter2"', None, ""]


def test_strict_spans_match_plain_patterns(spark, odd, empty):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(v - 9 * (v > 9) for v in (int(c) * (1 + i % 2) for i, c in enumerate(reversed(d)))) % 10 == 0
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    rows = [*enumerate(PRIVATE, 100), *((i, t) for i, t in ODD if i)]
    docs = table(spark, rows)
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))
    for r in found.collect():
        expected = [(k, m.start(), m.end()) for k, (p, valid) in plain.items() for m in re.finditer(p, r.text or "") if valid(m[0])]
        assert [tuple(s) for s in r.strict] == expected
        assert set(expected) <= {tuple(s) for s in r.spans}
    redacted = personal_data.redact_personal_data(docs)
    assert redacted.columns == docs.columns
    texts = {r.doc_id: r.text for r in redacted.collect()}
    assert texts[106] is None and texts[103].startswith("call <PHONE> or") and texts[4] == LONG
    assert personal_data.redact_personal_data(empty).count() == 0


EVERY_KEY = personal_data.SpanModel(thresholds={"key": 0.0})


def test_long_keys_are_redacted_whole(spark):
    # Made-up secrets: one longer than usual keys, one with its first digit late.
    secrets = ["aB3/" * 100, "a" * 100 + "1"]
    found = personal_data.find_personal_data(table(spark, [(i, f"token={s} end") for i, s in enumerate(secrets)]), EVERY_KEY)
    assert {r.t for r in found.select(personal_data.redacted(F.col("text"), F.col("spans")).alias("t")).collect()} == {"token=<KEY> end"}


def test_spelled_addresses_do_not_depend_on_other_words(spark):
    # Made-up addresses.
    model = personal_data.SpanModel(thresholds={"email": 0.0})
    docs = table(spark, [(0, "jane at example.org"), (1, "jane at example.org, dot"), (2, "jane (at) example dot org"),
                         (3, "jane at mail.example.org"), (4, "jane (at) example dot photography"), (5, "stayed at home. Then")])
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs, model).collect()}
    assert found == {0: [("email", 0, 19)], 1: [("email", 0, 19)], 2: [("email", 0, 25)],
                     3: [("email", 0, 24)], 4: [("email", 0, 33)], 5: []}


def test_texts_with_very_many_numbers(spark):
    # Made-up phone number.
    docs = table(spark, [(0, "é +49 30 90182012 " * 30000), (1, "1234567 " * 60000)])
    found = personal_data.find_personal_data(docs, personal_data.SpanModel())
    texts = {r.doc_id: r.t for r in found.select("doc_id", personal_data.redacted(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert texts == {0: "é <PHONE> " * 30000, 1: "1234567 " * 60000}


def test_keys_that_nothing_announces(spark):
    # Made-up secrets, most of them announced, among ordinary long words with a digit.
    secret = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    docs = table(spark, [(i, f"token={secret(i)} end" if i % 3 else f"and {secret(i)} end") for i in range(900)] + [
        (1000 + i, f"see chapter-of-the-{WORDS[i]}-{i % 10} end") for i in range(200)])
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))
    keys = {r.doc_id for r in found.where(F.exists("spans", lambda s: s["kind"] == "key")).collect()}
    assert len([i for i in keys if i % 3 == 0 and i < 900]) >= 270 and max(keys) < 1000


def test_candidates_are_counted_in_many_tasks(spark, odd, monkeypatch):
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(personal_data, "materialize", recorded)
    personal_data.fit_spans(odd)
    assert plans and not any("Repartition" in p for p in plans)


def test_mix_meets_its_targets(spark, empty):
    docs = table(spark, [(i, prose(10 + i % 90, i)) for i in range(600)] + [(900, None), (901, "")])
    weights = spark.createDataFrame([("s0", 5.0), ("s1", 2.0), ("s2", 1.0), (None, 1.0)], "source string, weight double")
    size = F.size(F.split("text", " "))
    found = mixing.repetitions(docs, weights, size=F.when(F.length("text") > 0, size), epochs=1.5).collect()
    assert len(found) == 602 and max(r.repeats for r in found) <= 2
    total = sum(r.size for r in found)
    targets = {r.source: (r.target, r.source_size) for r in found}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values())
    for source, (target, _) in targets.items():
        assert abs(sum(r.repeats * r.size for r in found if r.source == source) - target) <= 50
    mix = mixing.mixed(docs, weights, size=size)
    assert mix.count() == mix.distinct().count() > 602
    assert mixing.mixed(empty, weights, size=size).count() == 0


def test_fingerprints_are_stable_under_edits(spark, odd, empty):
    text = prose(800, 5)
    pairs = [(text, text), (text, "new start " + text), (text, prose(800, 6)), (text, None), ("a" * 9000, "a" * 9000 + "b"), ("", None)]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        piecewise.likeness(piecewise.piecewise_hash("a"), piecewise.piecewise_hash("b")).alias("near"))
    near = [r.near for r in rows.collect()]
    assert near[0] == near[5] == 1 and near[1] > 0.9 and near[2] < 0.3 and near[3] == 0 and near[4] > 0.5
    assert odd.select(piecewise.piecewise_hash("text").alias("f")).where("length(f) < 600").count() == len(ODD)
    assert empty.select(piecewise.piecewise_hash("text")).count() == 0


def test_chats_read_back_exactly(spark):
    # Made-up turns that hold the template's own control strings.
    hostile = ["\\### Assistant: </turn> ok", "### ", "\\\\</turn>\n", "", None, "é\U0001f600 \n\n", ":>\n" * 3, "x" * 70_000]
    rows = [(1, i, ["user", "assistant", None, "tool: x"][i % 4], t) for i, t in enumerate(hostile * 2)] + [(2, None, "assistant", "a"), (2, 1, "assistant", "b")]
    template = chat.ChatTemplate.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.formatted(turns, template)
    read = {r.conv_id: r.r for r in done.select("conv_id", chat.read_back(template, "ids", "loss_mask").alias("r")).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [(r or "", t or "") for c, _, r, t in rows if c == 1]
    assert "".join(read[1].learned) == "".join(t or "" for c, _, r, t in rows if c == 1 and r == "assistant")
    assert read[2].learned == ["a", "b"]
    summary = {r.conv_id: r for r in chat.round_trip(turns, template).collect()}
    assert summary[2].loss_sha256 == hashlib.sha256(b"ab").hexdigest() and summary[2].n_turns == 2
    assert chat.formatted(turns.limit(0), template).count() == 0


def test_quality_learns_noise(spark, odd, empty):
    docs = table(spark, [(i, prose(80, i) if i % 3 else " ".join(w.upper() + "!!" for w in prose(80, i).split())) for i in range(400)])
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = quality.fit_quality(docs, labels)
    found = docs.where("doc_id >= 300").select("doc_id", model.score("text").alias("p")).collect()
    assert np.mean([(r.p >= 0.7) == (r.doc_id % 3 != 0) for r in found]) > 0.95
    assert odd.select(model.score("text").alias("p")).where("p between 0 and 1").count() == len(ODD)
    assert odd.select(quality.fit_quality(empty, labels.limit(0)).score("text").alias("p")).where("p = 0.5").count() == len(ODD)


def test_language_is_told_apart(spark, odd, empty):
    kinds = {"aa": "the of and ing tion", "bb": "der die und schein ung", "cc": "que los ción mente"}
    rows = [(i, " ".join(np.random.default_rng(i).choice(kinds[k].split(), 30)), k) for i in range(300) for k in [sorted(kinds)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").select("lang", model.predict("text").alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) > 0.97
    said = [r.p for r in odd.select("text", model.predict("text").alias("p")).where("text is null or trim(text) = ''").collect()]
    assert {(p.lang_pred, p.score) for p in said} == {("und", 0.0)}
    assert odd.select(language.fit_language(empty).predict("text").lang_pred.alias("l")).distinct().collect()[0].l == "und"


def test_languages_of_one_script_differ_by_neighbouring_characters(spark):
    # Made-up languages with the same characters, equally often at the same places of a word.
    kinds = {"aa": ["一丁", "七丂"], "bb": ["一丂", "七丁"]}
    rows = [(i, " ".join(np.random.default_rng(i).choice(kinds[k], 30)), k) for i in range(300) for k in [sorted(kinds)[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").select("lang", model.predict("text").lang_pred.alias("p")).collect()
    assert np.mean([r.lang == r.p for r in found]) > 0.97


def test_pseudo_likelihood_prefers_the_corpus(spark, odd, empty):
    phrase = "one two three four five six seven eight nine ten".split()
    docs = table(spark, [(i, " ".join(phrase[i % 10 :] + phrase * 20)) for i in range(200)])
    model = pseudo_likelihood.fit_window_model(docs, rounds=3)
    mixed_up = " ".join(np.random.default_rng(0).permutation(phrase * 20))
    count, total, _ = model.log_likelihoods([" ".join(phrase * 20), mixed_up, None, ""])
    assert count.tolist() == [200, 200, 0, 0] and total[0] > total[1] and total[2] == total[3] == 0
    assert model.scored(odd).where("log_likelihood <= 0").count() == len(ODD)
    assert len(pseudo_likelihood.fit_window_model(empty).vocabulary.words) == 0


def test_word_probabilities_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "KEPT", 600)
    words = [f"w{i}" for i in range(3961)]
    model = pseudo_likelihood.fit_window_model(table(spark, [(i, " ".join(words[: 1 + i * 40])) for i in range(100)]))
    found = {r.doc_id: r.log_likelihood for r in model.scored(table(spark, [*enumerate(words), (9000, "never")])).collect()}
    # What is missing to 1 belongs to ids without words.
    assert 0.95 < sum(np.exp(found[i]) for i in range(len(words))) <= 1.0001
    assert found[9000] < np.mean([found[i] for i in range(len(words))])


def test_more_words_have_their_own_id_in_a_larger_corpus(spark):
    docs = table(spark, [(i, " ".join(f"w{j}" for j in range(1500) for _ in range(1 + j % 3))) for i in range(300)])
    sides = [pseudo_likelihood.count_words(d)[0].side for d in (docs.limit(3), docs)]
    assert sides[0] < sides[1]


def test_training_predicts_every_word(empty):
    model = pseudo_likelihood.fit_window_model(empty)
    assert pseudo_likelihood._train(model, [pd.DataFrame({"text": [LONG, None, "a b"]})], 0.01)[-1] == 3002


def test_words_are_found_whatever_their_hashes_begin_with():
    # Made-up hashes: many begin alike, others stand at both ends.
    words = np.array([0, *range(7, 90, 3), 1 << 40, 1 << 63, (1 << 64) - 2], np.uint64)
    ids = np.arange(1, len(words) + 1)
    v = pseudo_likelihood.Vocabulary(11, words, ids, np.zeros(len(words)), np.zeros(11**3))
    asked = np.concatenate([words, words + np.uint64(1)])
    place = {w: i for i, w in enumerate(words.tolist())}
    found, at = v.find(asked)
    assert at.tolist() == [place.get(w, -1) for w in asked.tolist()]
    assert found[: len(words)].tolist() == ids.tolist() and found[len(words) :].min() >= v.shared
