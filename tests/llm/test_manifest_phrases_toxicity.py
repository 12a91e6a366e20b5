"""The row manifest, collocations and toxicity on small made-up tables with odd rows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from barhouse.llm import collocations, merkle, toxicity

ROWS = "doc_id long, text string, lang string, source string, key string, digest string, count long"


def table(spark, rows):
    """Rows of (id, text, lang, source); the other columns clash with names that the operators use."""
    return spark.createDataFrame([(*row, "mine", "mine", 7) for row in rows], ROWS)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


# -- manifest ------------------------------------------------------------------------------------


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 256, 257, 300])
def test_log_places_nodes_where_the_formula_says(leaves):
    nodes = [sha(str(i)) for i in range(leaves)]
    levels = merkle.levels_above(leaves)
    log = merkle.postorder_log(nodes, levels)
    expected = tree(nodes)
    assert len(expected) == levels + 1 and len(log) == 64 * sum(map(len, expected))
    for level, row in enumerate(expected):
        for i, node in enumerate(row):
            at = 64 * merkle.log_position(level, i, leaves, levels)
            assert log[at : at + 64] == node
    for i, path in enumerate(merkle.siblings(log, leaves, levels)):
        assert merkle.fold(nodes[i], path) == expected[-1][0]


def test_manifest_matches_a_plain_tree_over_several_tiers(spark):
    # 4,100 rows of one source need two tiers of blocks; 20 sources need two levels over their subroots.
    rows = [(i, f"text {i}", None, "big") for i in range(4100)] + [(5000 + i, None if i % 3 else "é", "fr", f"s{i:02}" if i else None) for i in range(20)]
    docs = table(spark, rows)
    columns = ["doc_id", "source", "text"]
    manifest = merkle.build_manifest(docs, columns, key="doc_id", group="source")
    groups = {}
    for i, text, _, source in sorted(rows):
        groups.setdefault(source, []).append(leaf((i, source, text)))
    order = sorted(groups, key=lambda s: (s is not None, s or ""))
    subroots = [tree(groups[s])[-1][0] for s in order]
    assert manifest.root == tree(subroots)[-1][0]
    copy = docs.where("doc_id != 17").replace({"text 40": "text forty"}, subset="text")
    claims = copy.select(copy.doc_id.cast("string").alias("key"), merkle.row_digest(columns).alias("digest"))
    proofs = {int(r.key): r for r in manifest.proofs(claims).collect()}
    assert len(proofs) == len(rows)
    assert [i for i, r in sorted(proofs.items()) if r.folded_root != manifest.root] == [17, 40]
    assert proofs[17].folded_root is None and proofs[40].folded_root is not None
    assert proofs[0].subroot == subroots[order.index("big")]
    assert len(proofs[0].proof) == 64 * (15 + 15 + 15 + 1 + 15 + 1)  # five levels of its source's tree, then two over the sources


def test_manifest_of_odd_tables(spark):
    columns = ["doc_id", "text"]
    build = lambda rows: merkle.build_manifest(table(spark, rows), columns, key="doc_id", group="source")
    assert build([]).root == sha() and build([]).blocks.count() == 0
    assert build([(1, "a", None, None)]).root == leaf((1, "a"))
    odd = [(None, None, None, None), (3, "x", None, "s"), (3, "x", None, "s"), (3, "y", None, "s"), (2, "", None, "s")]
    manifest = build(odd)
    assert manifest.root == build(odd[::-1]).root
    same = table(spark, odd)
    claims = same.select(same.doc_id.cast("string").alias("key"), merkle.row_digest(columns).alias("digest"))
    found = manifest.proofs(claims).collect()
    # Of the rows that share key 3, only those with the least digest can be confirmed.
    least = min(leaf((3, "x")), leaf((3, "y")))
    assert len(found) == len(odd)
    assert all((r.folded_root == manifest.root) == (r.key != "3" or r.leaf == least) for r in found)


# -- collocations ----------------------------------------------------------------------------------


def plain_collocations(rows, least, top, absorbed):
    counts, words = {}, Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    found = []
    for lang, f in counts.items():
        scored = []
        for p, a in f.items():
            inside = any(len(q) == 3 and b >= least and p in (q[:2], q[1:]) and 100 * b >= absorbed * a for q, b in f.items()) if len(p) == 2 else False
            if len(p) > 1 and a >= least and not inside:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, n, p.decode(), -a, left, right, words[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_collocations_match_plain_counts(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["of", "The", "é", "new", "york", "city", "x\x00y", "UPPER", "lower"]
    texts = [" ".join(rng.choice(vocabulary, 40)) + rng.choice([".", ",\t", "\x0b", " "]) + "New York City new york" for _ in range(80)]
    rows = [(i, t, [None, "en", "fr"][i % 3], None) for i, t in enumerate(texts)] + [(90, None, "de", None), (91, "", "en", None), (92, " \t.", None, None), (93, "aa " * 500, "en", None)]
    found = collocations.collocations(table(spark, rows), min_count=4, top=25, ranges=5)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 4, 25, 50)
    assert collocations.collocations(table(spark, [])).count() == 0


def test_counts_do_not_depend_on_shards(spark, monkeypatch):
    text = ". ".join(" ".join(np.random.default_rng(i).choice(list("abcdef"), 9)) for i in range(300))
    one = Counter()
    monkeypatch.setattr(collocations, "SHARD_BYTES", 500)
    for piece in collocations._pieces(text):
        for _, words, counter in collocations._shard([piece], 3):
            vocabulary = [None, *(w.decode() for w in collocations._unpacked_words(words).to_pylist())]
            phrases, counts = collocations.PhraseCounter.from_bytes(counter).phrases()
            for phrase, n in zip(phrases.tolist(), counts.tolist()):
                one[tuple(vocabulary[w] for w in phrase if w)] += n
    expected = Counter()
    for piece in text.split("."):
        w = piece.split()
        expected.update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    assert one == expected


def test_equal_endings_share_a_state():
    phrases = np.array([[1, 2, 0], [1, 2, 5], [3, 2, 0], [3, 2, 5], [4, 0, 0]])
    counter = collocations.PhraseCounter.build(phrases, np.array([7, 1, 7, 1, 9]))
    assert [len(arcs) for _, arcs in counter.levels] == [3, 1, 1]
    found, counts = counter.phrases()
    assert sorted(zip(map(tuple, found.tolist()), counts.tolist())) == sorted(zip(map(tuple, phrases.tolist()), [7, 1, 7, 1, 9]))


# -- toxicity ------------------------------------------------------------------------------------------


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_finds_what_plain_edit_distances_find():
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcé"), rng.integers(3, 9)))
    terms = {word(): False for _ in range(25)} | {word()[:5]: True for _ in range(6)}
    lexicon = toxicity.Lexicon([(t, stem, 1.0) for t, stem in terms.items()])
    words = [word() for _ in range(1500)] + [*terms, "", "a" * 90]
    found, distance = lexicon.find(words)
    for w, number, d in zip(words, found, distance):
        best = 2
        for t, stem in terms.items():
            near = min(edits(t, w[:k]) for k in range(len(w) + 1)) if stem else edits(t, w)
            best = min(best, near if near == 0 or len(t) >= toxicity.MISSPELT_FROM + stem else 2)
        assert (d, number > 0) == (best, best < 2), w


def test_toxic_documents_are_told_from_quotations(spark):
    rng = np.random.default_rng(6)
    plain = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(200)]
    prose = lambda n: " ".join(rng.choice(plain, n))
    # Made-up insults, for the test only.
    insults = ["zorkling", "murvelous", "quibbert"]
    meant = lambda w: f"{prose(20)} you {w}! {prose(15)}"
    quoted = lambda w: f'{prose(20)} they said "{w}" in the old play {prose(15)}'
    rows, labels = [], []
    for i in range(900):
        w = insults[i % 3]
        kind = i % 4
        rows.append((i, prose(40) if kind > 1 else meant(w) if kind == 0 else quoted(w) if i % 8 == 1 else prose(30), None, None))
        labels.append((i, int(kind == 0)))
    labels += [(1, None), (5000, 1)]
    marked = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs = table(spark, rows)
    model = toxicity.fit_toxicity(docs, marked)
    new = [(1, meant("zorkling"), 1), (2, meant("murvelos"), 1), (3, quoted("quibbert"), 0), (4, prose(60), 0), (5, None, 0), (6, "", 0), (7, prose(90_000), 0)]
    scored = table(spark, [(i, t, None, None) for i, t, _ in new]).select("doc_id", model.score("text").alias("score")).collect()
    assert {r.doc_id: int(r.score >= 0.5) for r in scored} == {i: y for i, _, y in new}
    none = toxicity.fit_toxicity(docs, marked.limit(0))
    assert docs.select(none.score("text").alias("s")).distinct().collect()[0].s == 0.5
    assert toxicity.fit_toxicity(table(spark, []), marked).constant == 0.5


def test_texts_without_words_train_and_score(spark):
    rows = [(i, [None, "", " . ", "a b"][i % 4], None, None) for i in range(40)]
    marked = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    docs = table(spark, rows)
    scores = [r.s for r in docs.select(toxicity.fit_toxicity(docs, marked).score("text").alias("s")).collect()]
    assert len(scores) == 40 and all(0 <= s <= 1 for s in scores)
