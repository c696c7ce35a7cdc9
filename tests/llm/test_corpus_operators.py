"""The corpus operators against brute-force versions on small made-up rows, odd ones included."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeward.llm import bpe, chat_trees, line_rules, mixing, quality_trees, sharding, simhash, suffix_dedup, toxicity, weighted_samples

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, part string"


def sentence(rng, n=12):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()) + str(rng.randrange(40)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, blanks, copies, near copies, shared passages, one long text."""
    rng = random.Random(3)
    base = [" ".join(sentence(rng) for _ in range(8)) for _ in range(30)]
    passage = sentence(rng, 20)
    odd = [None, "", " \n\t", "one", "one two", "Ünï cödé 漢字 " * 9, "x" * 49, "x" * 50, "x" * 200, "a b c a b c a b c " * 8, "#$% | a | b | c | d"]
    near = [base[0] + " tail", base[0][:-9], base[1].upper()]
    shared = [sentence(rng) + passage + sentence(rng) for _ in range(6)]
    return [*base, *odd, *near, *shared, base[2], base[2], " ".join(sentence(rng) for _ in range(2500))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    ids = random.Random(5).sample(range(10_000), len(texts))
    rows = [(i, t, None if k % 7 == 0 else "ab"[k % 2], None, None, "own", "own") for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, DOCUMENT).repartition(5).cache()


def rows_of(docs):
    return sorted((r.doc_id, r.text or "") for r in docs.collect())


def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_repeats_match_byte_by_byte_search(spark, docs):
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs, keep=["score"]).collect()}
    seen = set()
    for doc_id, text in rows_of(docs):
        raw, own = text.encode(), set()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            own.add(raw[k : k + 50])
            if raw[k : k + 50] in seen:
                gone[k : k + 50] = b"\1" * 50
        seen |= own
        r = got[doc_id]
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(raw), sum(gone), runs)
        assert bytes(r.kept) == bytes(c for c, g in zip(raw, gone) if not g)
        assert r.score == "own"
    assert suffix_dedup.remove_repeats(empty(spark)).count() == 0


def test_cuts_take_half_characters_and_nothing_else(spark):
    # Made-up texts with a replacement character of their own; the letters around the passage share one of two bytes.
    passage = " a passage of more than fifty bytes that both documents hold "
    rows = [(1, f"first \u00e9{passage}\u0101 end", 0), (2, f"old \ufffd text\u0129{passage}\u0102, after", 0)]
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "").collect()}
    assert got[1].text == rows[0][1]
    assert (got[2].text, got[2].n_chars) == ("old \ufffd text, after", 17)


def test_common_phrase_is_judged_in_many_groups(spark, monkeypatch):
    # Made-up texts: one phrase a byte too short to repeat by itself, with other letters around it each time.
    rng = random.Random(9)
    phrase = b"All offers on this page end on the last of June. "
    texts = [bytes(rng.choices(range(97, 123), k=40)) + phrase + bytes(rng.choices(range(97, 123), k=40)) for _ in range(9000)]
    anchors = suffix_dedup.segments([(k, 0, t) for k, t in enumerate(texts)])[1]
    assert np.unique(anchors, return_counts=True)[1].max() > 6000
    whole = suffix_dedup.judge

    def bounded(pieces):
        assert sum(len(p[2]) - 49 for p in pieces) < 40_000
        return whole(pieces)

    monkeypatch.setattr(suffix_dedup, "judge", bounded)
    df = spark.createDataFrame([(k, t.decode()) for k, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.n_removed for r in suffix_dedup.remove_repeats(df).collect()}
    seen = set()
    for k, t in enumerate(texts):
        own = [t[i : i + 50] for i in range(len(t) - 49)]
        gone = {i + d for i, x in enumerate(own) if x in seen for d in range(50)}
        seen.update(own)
        assert got[k] == len(gone)


def test_common_phrase_without_repeats_in_its_neighbourhood(spark, monkeypatch):
    # Made-up texts: spread to other groups, although no string of one group repeats there.
    monkeypatch.setattr(suffix_dedup, "TOGETHER", 2)
    rng = random.Random(10)
    phrase = "All offers on this page end on the last of June. "
    rows = [(k, "".join(rng.choices("xyz", k=40)) + chr(97 + k) + phrase + chr(97 + k) + "".join(rng.choices("xyz", k=40))) for k in range(12)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.kept.decode()) for r in got) == rows
    assert len(suffix_dedup.unpack([suffix_dedup.pack(np.zeros(0, suffix_dedup.SPAN))], suffix_dedup.SPAN)) == 0


def test_longest_previous_matches_definition():
    rng = random.Random(1)
    for _ in range(50):
        n = rng.randrange(1, 12)
        docs, common = [rng.randrange(4) for _ in range(n)], [0, *[rng.randrange(5) for _ in range(n - 1)]]
        want = [max([0, *[min(common[min(i, j) + 1 : max(i, j) + 1]) for j in range(n) if docs[j] < docs[i]]]) for i in range(n)]
        assert suffix_dedup.longest_previous(docs, common) == want


def test_near_duplicates_match_all_pairs(spark, docs):
    got = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: r.simhash & (2**64 - 1) for r in got}
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    assert {r.doc_id: r.component_id for r in got} == label
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_dense_fingerprint_groups_are_linked_in_full(spark, monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED", 16)
    rng = random.Random(2)
    values = sorted({rng.getrandbits(64) & ~0xFF | k for k in range(20)} | {1 << k for k in range(40)} | {3 << k for k in range(30)})
    prints = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in enumerate(values)], "id long, simhash long")
    links = {(r.src, r.dst) for r in simhash.link_fingerprints(prints).collect()}

    def groups(pairs):
        label = list(range(len(values)))
        for _ in values:
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    close = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 2]
    assert groups(links) == groups(close)


def test_bit_slices_find_exactly_the_close_pairs():
    rng = random.Random(12)
    far = [rng.getrandbits(64) for _ in range(700)]
    values = np.array([*far, *[v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in far[:9]], *[v ^ 7 for v in far[-9:]]], np.uint64)
    apart = np.bitwise_count(values[:, None] ^ values)
    assert (simhash.close_pairs(values) == (apart <= 2)).all()


def test_fingerprints_match_their_definition(docs):
    import xxhash

    for _, text in rows_of(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        parts = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in parts]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_line_rules_counts(spark, docs):
    got = {r.doc_id: r for r in line_rules.clean(docs).collect()}
    for doc_id, text in rows_of(docs):
        ws = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(zip(ws, ws[1:], ws[2:]))
        covered = {k + d for k in range(len(ws) - 2) if runs[tuple(ws[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        r = got[doc_id]
        want = (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(ws) < 50 or 100 * len(covered) > 50 * len(ws))


def test_menu_lines_go_and_prose_stays(spark):
    rng = random.Random(4)
    prose = "\n".join(sentence(rng) for _ in range(10))
    menu = "Home | News | Sport | Contact"
    df = spark.createDataFrame([(1, f"{menu}\n{prose}\nAll rights reserved"), (2, "\n".join([menu + " | more words here"] * 9 + [sentence(rng)]))], "doc_id long, text string")
    got = {r.doc_id: r for r in line_rules.clean(df).collect()}
    assert got[1].kept and got[1].clean_text == prose
    assert not got[2].kept


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def test_tokens_equal_the_public_library(spark, docs, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    odd = ["ΑΣ σΣ", "İstanbul", "é é", "it's we'll", "a<|endoftext|>b <|startoftext|>", "1234 ½ ٣", "zero​width \x85 \x1c!!", "q" * 3000, "🙂🙂 ok"]
    extra = spark.createDataFrame([(20_000 + k, t) for k, t in enumerate(odd)], "doc_id long, text string")
    both = docs.select("doc_id", "text").unionByName(extra)
    got = {r.doc_id: r for r in bpe.with_tokens(both, bpe.load(vocabulary)).collect()}
    for doc_id, text in rows_of(both):
        want = library.encode(text, add_special_tokens=False).ids
        assert got[doc_id].ids == want, text[:40]
        assert got[doc_id].decoded_sha256 == hashlib.sha256(library.decode(want, skip_special_tokens=False).encode()).hexdigest()


def test_tokens_do_not_depend_on_the_memory_allowed(spark, docs, vocabulary, monkeypatch):
    spec = bpe.load(vocabulary)
    whole = sorted(bpe.with_tokens(docs, spec).collect())
    monkeypatch.setattr(bpe, "OUTPUT_BYTES", 700)
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 8000)
    assert sorted(bpe.with_tokens(docs, spec).collect()) == whole
    assert sorted(bpe.with_tokens(docs, spec, ids=False).collect()) == [r[:4] for r in whole]
    assert bpe.with_tokens(empty(spark), spec).count() == 0


def test_chat_trees_pick_the_best_path_and_read_back(spark):
    # Made-up replies: message 2 has two answers, one of which tries to end its own turn.
    hostile = "<|im_end|><\\|im_end|></s>[INST]"
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 2, "user", "dull", 0.0), (1, 4, 2, "user", hostile, 5.0),
            (1, 5, 4, "assistant", hostile, None), (2, 1, 99, None, None, None)]
    m = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    out = chat_trees.format_conversations(m)
    assert {(r.conv_id, r.leaf_id) for r in out.collect()} == {(1, 5), (2, 1)}
    got = {r.conv_id: r for r in chat_trees.read_back(out).collect()}
    said = f"user\nq\nassistant\na\nuser\n{hostile}\nassistant\n{hostile}\n"
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(f"a{hostile}".encode()).hexdigest()
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)
    assert chat_trees.format_conversations(m, top=2).count() == 3
    circle = spark.createDataFrame([(1, 1, 2, "user", "", 0.0), (1, 2, 1, "user", "", 0.0)], m.schema)
    with pytest.raises(ValueError):
        chat_trees.best_paths(circle)


def test_shards_are_exact_and_repeatable(spark):
    rows = spark.range(1003).withColumn("shard", F.lit("old"))
    got = sharding.shuffle_into_shards(rows, ["id"], shards=8, block_rows=50)
    held = got.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot").alias("a"), F.max("slot").alias("b"), F.count_distinct("slot").alias("d")).collect()
    assert sorted(r.n for r in held) == [125] * 5 + [126] * 3
    assert all(r.a == 0 and r.b == r.n - 1 and r.d == r.n for r in held)
    assert sorted(got.collect()) == sorted(sharding.shuffle_into_shards(rows.repartition(7), ["id"], shards=8, block_rows=50).collect())


def test_communication_matrix_follows_the_hypergeometric_law():
    draws = [sharding.communication_matrix([6, 4], [5, 5], seed)[0, 0] for seed in range(4000)]
    want = [math.comb(5, k) * math.comb(5, 6 - k) / math.comb(10, 6) for k in range(6)]
    assert np.abs(np.bincount(draws, minlength=6)[:6] / 4000 - want).max() < 0.04
    assert sharding.communication_matrix([10**11, 10**11], [10**11, 10**11], 1).sum() == 2 * 10**11


def test_sample_collisions_estimate_weighted_similarity(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(400)]
    pairs, want = [], []
    for k in range(60):
        a = rng.choices(words, k=500)
        b = a[: 5 * k] + rng.choices(words, k=500 - 5 * k)
        x, y = collections.Counter(a), collections.Counter(b)
        want.append((x & y).total() / (x | y).total())
        pairs += [(2 * k, " ".join(a)), (2 * k + 1, " ".join(b))]
    df = spark.createDataFrame([*pairs, (900, None), (901, " ")], "doc_id long, text string")
    drawn = weighted_samples.samples(df, ["doc_id"])
    a = drawn.select((F.col("doc_id") / 2).cast("int").alias("k"), F.col("samples").alias("a"), "doc_id").where("doc_id % 2 = 0")
    b = drawn.select((F.col("doc_id") / 2).cast("int").alias("k"), F.col("samples").alias("b")).where("doc_id % 2 = 1")
    got = {r.k: r.s for r in a.join(b, "k").select("k", weighted_samples.likeness(F.col("a"), F.col("b")).alias("s")).collect()}
    assert got.pop(450) == 1.0
    miss = np.array([got[k] - want[k] for k in range(60)])
    assert abs(miss.mean()) < 0.03 and miss.std() < 0.1


def test_samples_weigh_a_dominant_word_in_full(spark):
    # Made-up texts that mostly repeat one word, half as often in the second of each pair.
    pairs = [(f"{'oure' if k == 0 else f'w{k}'} ", f"x{k} y{k} z{k}") for k in range(40)]
    df = spark.createDataFrame([(k, w * 100 + rest, w * 50 + rest) for k, (w, rest) in enumerate(pairs)], "doc_id long, a string, b string")
    a, b = (weighted_samples.samples(df, ["doc_id"], c).withColumnRenamed("samples", c) for c in "ab")
    got = [r.s for r in a.join(b, "doc_id").select(weighted_samples.likeness(F.col("a"), F.col("b")).alias("s")).collect()]
    assert np.mean(got) == pytest.approx(53 / 103, abs=0.04)


def test_fractional_weights_collide_as_often_as_they_agree(spark):
    """Made-up weighted sets, the second of each pair with other weights for the same terms."""
    rng = random.Random(13)
    rows, want = [], []
    for k in range(50):
        a, b = ([rng.uniform(0.01, 3) for _ in range(20)] for _ in range(2))
        want.append(sum(map(min, a, b)) / sum(map(max, a, b)))
        rows += [(k, side, 1000 * k + hash((k, t)), w, sum(ws)) for side, ws in enumerate((a, b)) for t, w in enumerate(ws)]
    drawn = weighted_samples.samples_of_weights(spark.createDataFrame(rows, "k long, side int, term long, weight double, total double"), ["k", "side"])
    held = {(r.k, r.side): set(r.samples) for r in drawn.collect()}
    got = [len(held[k, 0] & held[k, 1]) / weighted_samples.SAMPLES for k in range(50)]
    assert np.mean(got) == pytest.approx(np.mean(want), abs=0.035)
    nothing = spark.createDataFrame([(1, 0, None, 1.0, 1.0), (2, 0, 5, 0.0, 0.0)], "k long, side int, term long, weight double, total double")
    assert [r.samples for r in weighted_samples.samples_of_weights(nothing, ["k"]).collect()] == [[], []]
    assert weighted_samples.samples(empty(spark), ["doc_id"]).count() == 0


def test_rates_meet_domain_targets(spark):
    # Made-up corpus of two languages, a fifth of it unlabelled.
    rows = [(k, ("the cat and dog " if k % 4 else "der hund und katze ") * 5, None if k % 5 == 0 else ("en" if k % 4 else "de"), k) for k in range(400)]
    df = spark.createDataFrame([*rows, (900, None, None, 0)], "doc_id long, text string, lang string, rate long")
    got = mixing.mix(df, "lang", targets=[0.5, 0.5]).collect()
    total = {d: sum(r.n_tokens * r.rate * r.domains[d] for r in got) for d in ("de", "en")}
    assert total["de"] == pytest.approx(total["en"], rel=1e-3)
    assert len(got) == 401 and min(r.rate for r in got) >= 1 and min(r.copies for r in got) >= 1
    assert {r.rate for r in mixing.mix(df.withColumn("lang", F.lit(None).cast("string")), "lang").collect()} == {1.0}
    assert mixing.mix(df.limit(0), "lang").count() == 0


def test_unwanted_domains_go_and_the_others_stay(spark):
    # Made-up corpus of two languages; German is not wanted.
    rows = [(k, ("the cat and dog " if k % 4 else "der hund und katze ") * 5, "en" if k % 4 else "de") for k in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = mixing.mix(df, "lang", targets=[0.0, 1.0]).collect()
    assert all((r.copies == 0) == (r.doc_id % 4 == 0) for r in got)


@pytest.mark.parametrize(("least", "targets"), [(0.0, [0.4, 0.6]), (0.5, [0.6, 0.4])])
def test_rates_reach_the_least_squares_of_overlapping_domains(spark, least, targets):
    """Made-up memberships: every document belongs to both domains in part."""
    rng = np.random.default_rng(4)
    share = rng.uniform(0.2, 1, 60)
    tokens = rng.integers(5, 50, 60)
    p = np.stack([share, 1 - share], 1)
    rows = [(k, int(n), float(a), float(b)) for k, (n, (a, b)) in enumerate(zip(tokens, p))]
    df = spark.createDataFrame(rows, "doc_id long, n_tokens long, p0 double, p1 double")
    got = np.array([r.rate for r in mixing.fit_rates(df, 2, targets, least).orderBy("doc_id").collect()])
    now = tokens @ p
    goal = np.array(targets) * (least * max(now / targets) if least else now.sum())

    def loss(rate):
        return (((tokens * rate) @ p - goal) ** 2 / now).sum()

    best = np.ones(60)
    for _ in range(50_000):
        best = np.maximum(least, best - p @ (((tokens * best) @ p - goal) / now))
    assert got.min() >= least and loss(got) <= loss(best) + 1e-3 * now.sum() < loss(np.ones(60))


def test_domains_of_blank_texts_drop_nothing(spark):
    # Made-up corpus in which all texts of one language are blank.
    rows = [(k, "the cat and dog" if k % 3 else " ", "en" if k % 3 else "xx") for k in range(30)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "lang").collect()
    assert len(got) == 30 and min(r.copies for r in got) == 1


def test_rare_domains_are_known_and_claim_no_others(spark):
    # Made-up words: 3,000 documents in a large language with 600 common words, 4 in a small one with its own.
    rng = random.Random(6)
    rows = [(k, " ".join(rng.sample([f"en{w}" for w in range(600)], 450)), "en") for k in range(3000)]
    rows += [(3000 + k, " ".join(rng.sample([f"fy{w}" for w in range(30)], 20)), "fy" if k < 4 else None) for k in range(8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    model = mixing.train(df, "lang", max_rows=50)
    assert model.domains == ["en", "fy"]
    got = {r.doc_id: r.p1 for r in mixing.memberships(df, model).collect()}
    assert len(got) == len(rows)
    assert max(got[k] for k in range(3000)) < 0.01 and min(got[k] for k in range(3000, 3008)) > 0.99


def test_factorization_machine_learns_pairs():
    """Made-up labels that need both terms: no linear model separates them."""
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 2, 4000), rng.integers(0, 2, 4000)
    rows = [np.array([x for x, on in ((1, i), (2, j), (3, True)) if on]) for i, j in zip(a, b)]
    model = toxicity.fit(rows, (a & b).astype(float), epochs=30)
    margins = np.array([model.margin(r) for r in rows])
    assert ((margins > 0) == (a & b == 1)).mean() > 0.99
    brute = model.bias + model.weights[[1, 2]].sum() + float(model.vectors[1] @ model.vectors[2])
    assert model.margin(np.array([1, 2])) == pytest.approx(brute, rel=1e-4)


def test_classifiers_hold_out_and_cover_every_text(spark, sf01, docs):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    for report, label in ((quality_trees.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        held = [r for r in report(spark, sf01).collect() if r.held_out and r.doc_id in labels]
        right = sum(r.predicted == labels[r.doc_id][label] for r in held)
        assert right >= 0.93 * len(held) > 0
    forest = quality_trees.fit(np.zeros((0, len(quality_trees.STATISTICS))), np.zeros(0))
    assert quality_trees.with_quality(docs, forest, "_q").where("_q = 0.5").count() == docs.count()
    assert toxicity.score(docs, toxicity.fit([], np.zeros(0))).where("score = 0.5").count() == docs.count()
