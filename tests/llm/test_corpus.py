"""Text operators against plain Python versions, on small invented rows with odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import json
import math
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from monthcast.llm import fuse_filter, length_buckets, mixing, recurrent_model, vector_tree, web_archives
from monthcast.llm.chat_templates import Controls, TemplateError, compiled
from monthcast.llm.conversations import conversation_digests, formatted
from monthcast.llm.exact_duplicates import exact_duplicates
from monthcast.llm.near_duplicates import near_duplicates
from monthcast.llm.token_counts import Counter, Merges, byte_symbols, token_counts
from monthcast.llm.toxicity import fit, toxicity
from monthcast.llm.vector_tree import nearest_neighbours

# Invented texts: copies, near copies, white space, other scripts, nothing at all.
BASE = [f"word{i}" for i in range(60)]
TEXTS = [None, "", "  \n", "One two", "one  TWO", "one two three", " ".join(BASE), " ".join(BASE), " ".join(BASE[:59]),
         "  ".join(BASE), " ".join(BASE[:30] + ["x"] + BASE[31:]), "ñandú 日本 語 x", "a" * 5000, "the end", " ".join(BASE[::-1])]
SCHEMA = "doc_id long, text string, lang string, source string, score string, component string"


def documents(spark, texts=TEXTS):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", "own", "own") for i, t in enumerate(texts)], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("n", [0, 1, 3, 5000])
def test_filter_holds_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys, others = rng.integers(0, 1 << 63, n).astype(np.uint64), rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    built = fuse_filter.build(np.concatenate([keys, keys]))
    assert fuse_filter.holds(built, keys).all()
    assert fuse_filter.holds(built, others).mean() < 0.01


def test_exact_duplicates_within_and_across_deliveries(spark):
    docs = documents(spark)
    same = collections.defaultdict(list)
    for i, text in enumerate(TEXTS):
        same[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in same.items() for i in g}
    assert by_id(exact_duplicates([docs])) == want
    assert by_id(exact_duplicates([docs.where("doc_id % 2 = 1"), docs.where("doc_id % 2 = 0")])) == want
    assert exact_duplicates([docs.limit(0), docs.limit(0)]).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    family = [" ".join(w if rng.random() > 0.04 else "changed" for w in BASE) for _ in range(60)]
    texts = TEXTS + family
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := words(t)) else set() for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = min(label[i], label[j])
    want = {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}
    assert by_id(near_duplicates(documents(spark, texts), k=3, percent=85)) == want
    assert near_duplicates(documents(spark).limit(0)).count() == 0


def test_token_counts_merge_by_rank(spark, tmp_path):
    symbols = byte_symbols()
    vocab = {s: i for i, s in enumerate(symbols.values())}
    merges = [["a", "a"], ["aa", "a"], ["Ġ", "t"], ["h", "e"], ["Ġt", "he"], ["e", "n"]]
    for a, b in merges:
        vocab.setdefault(a + b, len(vocab))
    vocab["<end>"] = len(vocab)
    file = {"model": {"type": "BPE", "vocab": vocab, "merges": merges}, "pre_tokenizer": {"type": "ByteLevel", "use_regex": True},
            "added_tokens": [{"content": "<end>", "id": vocab["<end>"]}]}
    rank = {tuple(m): i for i, m in enumerate(merges)}

    def one_by_one(piece):
        parts = [symbols[b] for b in piece.encode()]
        while pairs := [(rank[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in rank]:
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return len(parts)

    counter = Counter(Merges(file))
    pieces = [p for t in [*TEXTS, "then the end aaaaa aaaaaaa"] for p in counter.split.findall(t or "")]
    assert counter.merges.count([p.encode() for p in pieces]).tolist() == [one_by_one(p) for p in pieces]
    path = tmp_path / "vocabulary.json"
    path.write_text(json.dumps(file))
    got = by_id(token_counts(documents(spark, [None, "", "the<end>the"]), str(path), limit=1))
    assert got == {0: (0, 0, False), 1: (0, 0, False), 2: (11, 1 + 2 * one_by_one("the"), True)}


def test_toxicity_learns_an_invented_insult(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        own = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 40))]
        toxic = i % 3 == 0
        if toxic:
            own.insert(rng.randrange(len(own)), "blorkish" + rng.choice(["", "ly", "ness"]))
        rows.append((i, " ".join(own), "en", int(toxic)))
    all_ = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    detector = fit(all_.where("doc_id < 600").drop("toxic"), all_.select("doc_id", "toxic"))
    got = by_id(toxicity(all_.drop("toxic"), detector).select("doc_id", "score", "toxic"))
    held = [(got[i][1], toxic == 1) for i, _, _, toxic in rows if i >= 600]
    assert sum(a == b for a, b in held) / len(held) > 0.97
    odd = toxicity(documents(spark), detector)
    assert odd.where("score between 0 and 1 and toxic is not null").count() == len(TEXTS)
    assert fit(all_, all_.select("doc_id", "toxic").limit(0)) is None


def test_toxicity_learns_from_every_labelled_text(spark):
    """Each made-up word occurs in three texts only, so a model that left texts out would not know many of them."""
    rows = [(i, f"some {hashlib.sha256(b'%d' % (i // 3)).hexdigest()[:9]} text", "en", i // 3 % 2) for i in range(24_000)]
    all_ = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    docs = all_.drop("toxic")
    got = toxicity(docs, fit(docs, all_.select("doc_id", "toxic"))).select("doc_id", "toxic").toPandas().set_index("doc_id")["toxic"]
    assert sum(got[i] == bool(toxic) for i, _, _, toxic in rows) / len(rows) > 0.95


def test_language_model_base_and_probabilities(spark):
    docs = documents(spark).selectExpr("doc_id", "text", "doc_id % 4 != 1 as learn")
    tokens = [words(t) + [None] for t in TEXTS]
    count = collections.Counter(w for i, own in enumerate(tokens) if i % 4 != 1 for w in own)
    n, v = sum(count.values()), len(count)
    rows = {r["doc_id"]: r for r in recurrent_model.document_scores(docs, "learn").collect()}
    for i, own in enumerate(tokens):
        row = rows[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(count[w] > 0 for w in own), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in own))
        assert row["score"] < 0
    assert recurrent_model.document_scores(docs.where("doc_id = 1"), "learn").count() == 1


def test_language_model_state_runs_through_windows():
    rng = np.random.default_rng(2)
    first = recurrent_model.first_weights(np.ones(1024))
    weights = {k: (x + rng.normal(0, 0.3, x.shape)).astype(np.float32) for k, x in first.items()} | {"starts": first["starts"]}
    text = np.append(rng.integers(1, 1024, 50), recurrent_model.END)
    previous = np.append(recurrent_model.END, text[:-1])
    loss, _, _ = recurrent_model.window_gradients(weights, previous[:, None], text[:, None],
                                                  np.zeros((1, recurrent_model.HIDDEN), np.float32))
    assert recurrent_model.state_scores(weights, [text[-1:], text])[1] == pytest.approx(-loss / math.log(10), rel=1e-4)


def test_language_model_gradients_match_differences():
    rng = np.random.default_rng(4)
    first = recurrent_model.first_weights(1000 / np.arange(1, 41))
    weights = {k: x + rng.normal(0, 0.3, x.shape) for k, x in first.items()} | {"starts": first["starts"]}
    words, previous = rng.integers(0, 40, (2, 6, 3))
    state = rng.normal(0, 0.3, (3, recurrent_model.HIDDEN))
    loss = lambda: recurrent_model.window_gradients(weights, previous, words, state)
    _, back, _ = loss()
    assert back.keys() == weights.keys() - {"starts"}
    for k, gradient in back.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weights[k][at] += 0.01
        above = loss()[0]
        weights[k][at] -= 0.02
        below = loss()[0]
        weights[k][at] += 0.01
        assert gradient[at] == pytest.approx((above - below) / 0.02, rel=0.01)


@pytest.mark.parametrize("doc_id", range(4))
def test_language_model_learns_from_every_document(spark, doc_id):
    # Made-up text: only the order of its two words tells which one follows.
    docs = spark.createDataFrame([(doc_id, "tick tock " * 8000, True)], "doc_id long, text string, learn boolean")
    row = recurrent_model.document_scores(docs, "learn").first()
    assert row["score"] > 0.8 * row["base_score"]


def test_language_model_vocabulary_follows_the_corpus(spark, monkeypatch):
    known = []
    monkeypatch.setattr(recurrent_model, "trained", lambda docs, weights, words, numbers: known.append(len(words)) or weights)
    for n in (500, 3000):
        docs = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(n)), True) for i in range(20)],
                                     "doc_id long, text string, learn boolean")
        assert recurrent_model.document_scores(docs, "learn").count() == 20
    assert known == [500, 3000]


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 8))
    points[100:200] = points[100]
    rows = [(i, p.tolist(), i % 50 == 0) for i, p in enumerate(points)]
    rows += [(9000, None, True), (9001, [0.0] * 8, True), (9002, [float("nan")] * 8, True), (9003, [None] * 8, False)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>, is_query boolean"), "is_query")
    got = collections.defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["score"], r["vec_id"]))
    hits = 0
    for i in range(0, 3000, 50):
        distance = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        true = sorted((d, j) for j, d in enumerate(distance) if j != i)[:10]
        hits += len({j for _, j in true} & {j for _, j in got[i]})
        assert got[i] == sorted(got[i]) and len(got[i]) == 10
    assert set(got) == set(range(0, 3000, 50)) and hits / 600 >= 0.9


def test_templates():
    run = lambda source, **names: "".join(t for t, _ in compiled(source, Controls(["<s>"]))(names))
    assert run("{% for m in ms %}{{ m.a | upper }}{% if not loop.last %}, {% endif %}{% endfor %}", ms=[{"a": "x"}, {"a": "y"}]) == "X, Y"
    assert run("{% if 1 == 2 %}a{% elif x or false %}b{% else %}c{% endif %}{{ 'd' + 'e' }}", x="") == "cde"
    assert list(compiled("a{{ 'b' }}{% generation %}c{% endgeneration %}", Controls([]))({})) == [("ab", False), ("c", True)]
    for bad in ("{{ x.__class__ }}", "{% if x %}", "{{ x | eval }}", "{{ y }}", "{{ x( }}"):
        with pytest.raises(TemplateError):
            run(bad, x="text")


@pytest.mark.parametrize("text", ["", "\\", "<s><s>", "\\<s>\\\\", "<<s>", "aba<s"])
def test_escaped_text_hides_control_strings(text):
    controls = Controls(["<s>", "aba", "[/INST]"])
    assert not any(c in controls.escape(text) for c in controls.strings)
    assert controls.unescape(controls.escape(text)) == text


def test_conversations_are_read_back(spark):
    # Invented turns, some of them made up of control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a\\</s>"), (1, 2, "assistant", "é"), (2, 5, None, None)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = by_id(conversation_digests(df))
    assert got[1][:4] == (3, sha("user\n</s>[INST] ok [/INST]\nassistant\na\\</s>\nassistant\né\n"), 7, sha("a\\</s>é"))
    assert got[2][:4] == (1, sha("\n\n"), 0, sha(""))
    assert got[1][4] == len(formatted(df).where("conv_id = 1").first()["text"])
    assert conversation_digests(df.limit(0)).count() == 0


def test_archives_are_read_back(spark, monkeypatch):
    long = "é\r\n\r\nWARC/1.1\r\n" * 30_000
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", "short"), (4, "", "short"), (5, "http://e", None), (6, "x", "")]
    got = by_id(web_archives.archived(spark.createDataFrame(pages, "page_id long, url string, html string")))
    for i, _, html in pages:
        data = (html or "").encode()
        assert got[i] == (len(data), hashlib.sha1(data).hexdigest(), *(("revisit", 2) if i == 1 else ("response", None)))


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(1, "one two three"), (None, "one two three"), (2, None)], "doc_id long, text string")
    assert corpus_pipeline.without_near_copies(spark, docs, "").count() == 3
    assert set(by_id(recurrent_model.document_scores(docs.withColumn("learn", docs.text.isNotNull()), "learn"))) == {1, 2}
    pages = docs.selectExpr("doc_id as page_id", "text as html", "text as url")
    assert set(by_id(web_archives.archived(pages))) == {1, 2}


def test_shelves_are_copied_only_for_crowds_of_queries(spark, monkeypatch):
    monkeypatch.setattr(vector_tree, "SHELF", 40)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 3))
    rows = [(i, p.tolist(), True) for i, p in enumerate(points)]
    rows += [rows[5], (None, [1.0, 0.0, 0.0], True)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, is_query boolean")
    got = nearest_neighbours(frame, "is_query", k=3).toPandas()
    assert len(got) == 900 and not got.duplicated(["query_id", "vec_id"]).any()
    far = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(far, np.inf)
    true = np.argsort(far, axis=1)[:, :3]
    found = got.groupby("query_id")["vec_id"].apply(set)
    assert np.mean([len(found[i] & set(true[i])) / 3 for i in range(300)]) > 0.9


def test_bucket_lengths_and_batches(spark):
    histogram = {3: 5, 4: 1, 9: 2, 10: 7}
    assert length_buckets.best_lengths(histogram, 2) == [4, 10]
    assert length_buckets.best_lengths({}, 2) == []
    rows = length_buckets.packed(documents(spark), context=16, buckets=3, batch_tokens=32).collect()
    tokens = collections.Counter()
    for r in rows:
        tokens[r["doc_id"]] += r["n_tokens"]
        assert r["n_tokens"] <= r["padded_length"] <= 16 and r["slot"] < 32 // r["padded_length"]
    assert tokens == {i: len(words(t)) + 1 for i, t in enumerate(TEXTS)}
    assert len({(r["padded_length"], r["batch"], r["slot"]) for r in rows}) == len(rows)


def test_budgets_go_to_siblings_first():
    room = {("a", "x"): 10.0, ("a", "y"): 90.0, ("b", "z"): 100.0}
    given = mixing.budgets(room, {}, 100)
    assert given == pytest.approx({("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50})
    assert sum(mixing.budgets(room, {("a",): 3.0}, 180).values()) == pytest.approx(180)


def test_mix_keeps_to_budgets_and_repeats_scarce_sources(spark):
    docs = documents(spark, ["one two three"] * 300)
    mixed = mixing.mixed_sources(docs, ["source"], {("s0",): 6.0, ("s2",): 0.0}, share=0.5, epochs=2)
    count = {(r["source"], r["epoch"]): r["count"] for r in mixed.groupBy("source", "epoch").count().collect()}
    assert count == {("s0", 0): 100, ("s0", 1): pytest.approx(28, abs=1), ("s1", 0): pytest.approx(21, abs=1)}
    assert mixed.columns == [*docs.columns, "epoch"]


def test_pipeline_stages_take_odd_rows(spark, tmp_path):
    spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark)
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    kept = {r["doc_id"] for r in corpus_pipeline.without_copies(spark, docs, str(tmp_path)).collect()}
    assert 6 in kept and not kept & {7, 9}


def test_pipeline_checks_copies_against_a_snapshot(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(corpus_pipeline, "exact_duplicates",
                        lambda parts: sizes.extend(p.count() for p in parts) or exact_duplicates(parts))
    docs = documents(spark, ["same text"] * 20)
    assert [r["doc_id"] for r in corpus_pipeline.without_copies(spark, docs, "").collect()] == [0]
    assert len(sizes) == 2 and min(sizes) > 0 and sum(sizes) == 20


def test_leaves_share_shelves_and_full_ones_have_several():
    size = vector_tree.SHELF
    got = vector_tree.shelves({0: size // 4, 1: size // 2, 2: 2 * size + 1, 3: 5, 4: size})
    assert got == {0: range(1), 1: range(1), 2: range(1, 4), 3: range(4, 5), 4: range(5, 6)}
