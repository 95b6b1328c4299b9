"""Operators on documents, against plain versions over small made-up rows."""

import os
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapmerge.llm import decontamination, labelled, line_rules, packing, page_text, quality_model, sanitising, sharding, simhash, tokens, toxicity
from snapmerge.llm.components import connected_components
from snapmerge.llm.token_counts import with_token_counts

PROSE = "the old mill stood by the water and its wheel turned slowly while a boy with a basket walked along the path to the town where his sister sold bread".split()


def prose(n, seed=0):
    rng = np.random.default_rng(seed)
    return " ".join(f"{PROSE[k]}{k * (seed + 3) % 7}" for k in rng.integers(0, len(PROSE), n))


def odd_documents(spark, *texts):
    """Rows with null ids and texts, repeated rows, and columns named like the operators' own."""
    rows = [(1, None, "x"), (None, "no id here", "x"), (2, "", "x"), (3, " \n\t", "x"), (3, " \n\t", "x"), *((10 + i, t, "x") for i, t in enumerate(texts))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string")


@pytest.fixture(scope="module")
def byte_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_equal_the_library(byte_bpe):
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_file(byte_bpe), tokens.TextTokenizer(byte_bpe)
    odd = ["", " ", "a  b", " a", "\n a", "a \n b  ", "a\xa0 b", "it's <|endoftext|> ok", "½ ²x _a_ 😀 é", "a" * 900 + " b", "x\x1c \x1cy", "a\t b\r\n  c"]
    for text in [*odd, prose(200)]:
        expected = library.encode(text, add_special_tokens=False).ids
        assert own.ids(text).tolist() == expected
        assert own.count(text) == len(expected)


def test_token_counts_of_odd_rows(spark, byte_bpe):
    docs = odd_documents(spark, "one two").withColumn("n_tokens", F.lit("old"))
    counts = with_token_counts(docs, byte_bpe)
    assert counts.columns == docs.columns and counts.count() == docs.count()
    assert {r["doc_id"]: r["n_tokens"] for r in counts.collect()} == {1: 0, None: 3, 2: 0, 3: 3, 10: 2}
    assert with_token_counts(docs.limit(0), byte_bpe).count() == 0


def test_packing_is_a_round_trip(spark, byte_bpe):
    docs = odd_documents(spark, *(prose(n, n) for n in (5, 40, 90, 700, 3000)))
    pieces = packing.pack_documents(docs, byte_bpe, 256).collect()
    own = tokens.TextTokenizer(byte_bpe)
    for doc_id, text in [(r["doc_id"], r["text"]) for r in docs.where("doc_id >= 10 or doc_id = 1").collect()]:
        parts = sorted((r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in pieces if r["doc_id"] == doc_id)
        assert [i for _, ids in parts for i in ids] == [*own.ids(text or "").tolist(), 0]
    places = {}
    for r in pieces:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for at in places.values():
        ends = [0, *(o + n for o, n in sorted(at))]
        assert [o for o, _ in sorted(at)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack_documents(docs.limit(0), byte_bpe).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    sizes = np.random.default_rng(1).integers(1, 101, 400)
    sequence, offset, opened = packing.best_fit_decreasing(sizes, 100)
    rooms = []  # plain version: look through all open sequences
    for size in sorted(sizes.tolist(), reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= size]
        if fits:
            rooms[min(fits, key=lambda k: rooms[k])] -= size
        else:
            rooms.append(100 - size)
    assert opened == len(rooms)
    assert sorted(np.bincount(sequence, sizes)) == sorted(100 - r for r in rooms)


def test_simhash_groups_equal_brute_force(spark):
    base = prose(300, 1).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (3, 90, 200, 299)]
    docs = odd_documents(spark, " ".join(base), *near, *(prose(60, s) for s in range(5, 40)), "one two", "ONE  two")
    for bucket_rows in (simhash.BUCKET_ROWS, 2):  # the small limit splits nearly every bucket
        found = simhash.simhash_groups(docs, bucket_rows=bucket_rows).collect()
        prints = [int(r["fingerprint"], 16) for r in found]
        group = list(range(len(found)))
        for _ in group:
            group = [min(group[j] for j in range(len(found)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(found))]
        for i, r in enumerate(found):
            assert r["component_id"] == min((x["doc_id"] for x, g in zip(found, group) if g == group[i] and x["doc_id"] is not None), default=None)
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark, prose(80), prose(80), prose(80, 9))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 10, 12]


def test_probe_masks_find_every_close_pair():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    for n in (500, 10**7, 10**10):
        masks = simhash.plan_probes(n, bits.T @ bits * n / 500, 4)
        for _ in range(300):
            a = int(rng.integers(0, 1 << 63))
            b = a ^ sum(1 << int(k) for k in rng.choice(64, 4, replace=False))
            assert any(a & m == b & m for m in masks)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)}


def test_passages_with_replaced_words_are_found(spark):
    item = prose(40, 77).split()
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    docs = odd_documents(spark, f"{prose(100)} {' '.join(item).upper()}! {prose(50, 2)}", f"{prose(30)} {' '.join(changed)}", prose(500, 3), " ".join(item[:8]))
    bench = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "too short")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert found.keys() == {(10, 5), (11, 5)}
    assert (found[10, 5]["first_word"], found[10, 5]["n_words"], found[10, 5]["n_equal"]) == (100, 40, 40)
    assert found[11, 5]["n_equal"] >= 30
    assert sorted((r["doc_id"] or 0) for r in decontamination.drop_contaminated(docs, bench).collect()) == [0, 1, 2, 3, 3, 12, 13]
    assert decontamination.benchmark_overlaps(docs, bench.limit(0)).count() == 0
    assert decontamination.benchmark_overlaps(docs.limit(0), bench).count() == 0


@pytest.mark.parametrize("length", [10, 12, 15, 20, 30])
def test_passages_with_a_fifth_replaced_are_found(spark, length):
    rng, docs, items = np.random.default_rng(length), [], []
    for i in range(60):
        passage = [f"w{i}x{k}" for k in range(length)]
        items.append((i, " ".join(passage)))
        for k in rng.choice(np.arange(1, length - 1), length // 5, replace=False):
            passage[k] = f"other{k}"
        docs.append((i, " ".join([prose(30, i), *passage, prose(30, i + 1)])))
    docs.append(docs[0])  # repeated rows each count
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = sorted((r["doc_id"], r["item_id"]) for r in found.collect())
    assert found[:2] == [(0, 0), (0, 0)] and all(d == i for d, i in found)
    assert len(set(found)) >= 0.9 * 60


def test_overlaps_are_the_longest_good_runs():
    item = np.arange(24)
    replaced = np.where((item >= 11) & (item < 14), 99, item)
    assert decontamination._overlap(np.append([50, 51], replaced), item, 2) == (2, 24, 21)
    rng = np.random.default_rng(8)
    for _ in range(300):
        item = np.arange(rng.integers(10, 40))
        words = np.where(rng.random(len(item)) < 0.3, -1, item)
        same = words == item
        runs = [(j - i, same[i:j].sum()) for i in range(len(item)) for j in range(i + 1, len(item) + 1) if same[i] and same[j - 1] and 5 * same[i:j].sum() >= 4 * (j - i)]
        start, n, equal = decontamination._overlap(words, item, 0)
        needed = min(12, 0.8 * len(item))
        assert (equal >= needed) == any(e >= needed for _, e in runs)
        assert equal == same[start : start + n].sum() and 5 * equal >= 4 * n


def test_one_phrase_does_not_condemn_a_long_line():
    text, field = ". ".join(prose(15, s).capitalize() for s in range(6)) + ".", line_rules.trained_field()
    assert all(line_rules.judge(f"{text} {end}".strip(), field)[-1] for end in ("", "She baked cookies.", "The copyright was sold."))
    menu = "Sign in\nSign up\nPrivacy policy\nTerms of use\nAll rights reserved\nSubscribe to our newsletter\n"
    assert not line_rules.judge(menu + "\n".join(f"Read more {i}" for i in range(20)), field)[-1]


def test_line_rules(spark):
    text = ". ".join(prose(15, s).capitalize() for s in range(6)) + "."
    junk = "\n".join(" | ".join(prose(12, s).split()) for s in range(8))
    docs = odd_documents(spark, text, junk, "same three words " * 40)
    rules = {r["doc_id"]: r["rules"] for r in line_rules.with_quality_rules(docs).collect()}
    assert (rules[10]["kept"], rules[11]["kept"], rules[12]["kept"]) == (True, False, False)
    assert not rules[11]["base_failed"] and rules[12]["base_failed"] and rules[12]["n_repeat_words"] == 120
    assert rules[1]["n_words"] == 0 and rules[1]["base_failed"]
    kept = line_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [10]


def test_repeated_words_equal_a_plain_count():
    rng = np.random.default_rng(4)
    for n in (0, 2, 3, 4, 30, 200):
        words = [b"%d" % k for k in rng.integers(0, 6, n)]
        runs = [tuple(words[i : i + 3]) for i in range(n - 2)]
        assert line_rules.repeated_words(words) == len({i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)})


def test_shards_are_even_and_gapless(spark):
    rng = np.random.default_rng(6)
    rows = [(i, int(rng.integers(16, 4000)), "hot" if i % 3 == 0 else str(i)) for i in range(3000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "shard bigint, size bigint, copies string"), 8, "size", "copies").toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 3000 and len(sizes) == 8 and sizes.max() - sizes.min() < 8000
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])
    assert sharding.assign_shards(spark.createDataFrame([], "size bigint, copies string"), 8, "size", "copies").count() == 0


def test_shards_are_whole_when_ranges_stay_overfull(spark, monkeypatch):
    # One more cut each time leaves the lower half of the keys in one range.
    monkeypatch.setattr(sharding, "_splitters", lambda rows, total, ranges, salt: np.array([salt << 59], np.int64))
    placed = sharding.assign_shards(spark.range(20_000).selectExpr("id", "10 as size", "id as copies"), 8, "size", "copies").toPandas()
    assert sorted(placed["id"]) == list(range(20_000))
    assert all(sorted(s) == list(range(2500)) for _, s in placed.groupby("shard")["slot"])


# Made-up contact data.
@pytest.mark.parametrize(
    "text",
    ["mail a@b.com_x@y.com", "1.2.3.4.5.6.7.8 and 256.1.1.1", "+1 (017) 555-7713", "4111 1111 1111 1111 é 4111111111111112", "😀 a@b.cd", "a@b.c@d.e", "..a@b..c", "1" * 9000, None],
)
def test_personal_data_equals_plain_patterns(spark, text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")), "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    expected = ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, text or "") if valid(k, m[0]))
    row = spark.createDataFrame([(text,)], "text string").select(sanitising.span_list(sanitising.form_spans(F.col("text"))).alias("s")).first()
    assert (row["s"] or "") == expected


def test_terms_that_reveal_a_value_are_masked(spark):
    told = [(i, f"{prose(9, i)} Zorbax w{i} joe@site.org v{i} {prose(9, i + 50)}") for i in range(12)]
    plain = [(100 + i, prose(30, 100 + i)) for i in range(300)]
    docs = spark.createDataFrame([*told, *plain, (900, None), (901, "")], "doc_id bigint, text string").withColumn("n_chars", F.lit(7))
    masked = {r["doc_id"]: r for r in sanitising.mask_personal_data(docs).collect()}
    assert all("[email]" in masked[i]["text"] and "Zorbax" not in masked[i]["text"] and masked[i]["n_chars"] == len(masked[i]["text"]) for i in range(12))
    assert all(masked[i]["text"] == t and masked[i]["n_chars"] == 7 for i, t in plain)
    assert masked[900]["text"] is None and len(masked) == docs.count()


def masked_texts(spark, texts):
    plain = [prose(30, 100 + i) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate([*texts, *plain])), "doc_id bigint, text string")
    return [r["text"] for r in sanitising.mask_personal_data(docs).orderBy("doc_id").collect()][: len(texts)]


def test_terms_seen_in_few_places_or_a_fixed_signature_are_masked(spark):
    # Made-up letters.
    few = [f"{prose(9, i)} Zorbax w{i} joe@site.org v{i} {prose(9, i + 50)}" for i in range(3)]
    signed = [f"{prose(25, i + 20)} yours Quimby Ltd ann@site.org office" for i in range(6)]
    copies = [f"{prose(60, 9)} Vantor Ltd bob@site.org office {prose(60, 10)} edit{i}" for i in range(12)]
    masked = masked_texts(spark, [*few, *signed, *copies])
    assert not any("Zorbax" in t or "Quimby" in t for t in masked)
    assert all("Vantor" in t for t in masked[9:])  # near copies of one letter tell nothing


def test_copies_of_a_text_do_not_make_its_terms_common(spark):
    # Made-up letters, one of them copied many times.
    letters = [f"{prose(9, i)} Zorbax w{i} joe@site.org v{i} {prose(9, i + 50)}" for i in range(10)]
    assert not any("Zorbax" in t for t in masked_texts(spark, [*letters, *letters[:1] * 600]))


def test_terms_far_from_a_value_are_masked(spark):
    # Made-up letters with a name at the top and an address at the foot.
    letters = [f"Zorbax writes {prose(60, i)} site {i} joe@site.org" if i else f"Zorbax {prose(60)} joe@site.org" for i in range(6)]
    masked = masked_texts(spark, letters)
    assert not any("Zorbax" in t for t in masked) and all(prose(60, i) in t for i, t in enumerate(masked))


def test_main_text_of_pages(spark):
    html = (
        "<html><head><title>T</title><script>var a='<p>x</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<article><h1>A &amp; B</h1><p><b>First  line\nof text<p>Second paragraph with some more words in it.</article>"
        "<div class=\"comments\"><p>Nice page, thank you very much for it.</p></div><footer>&copy; me"
    )
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<"), (5, "<p" * 50)], "page_id bigint, html string")
    texts = {r["page_id"]: r["text"] for r in page_text.with_main_text(pages).collect()}
    assert texts[1] == "A & B\nFirst line of text\nSecond paragraph with some more words in it."
    assert texts[2] == texts[3] == ""


@pytest.mark.parametrize("start", ["<body>", "", "<body class=x><div>", "<noscript><img src=x></noscript><body>"])
def test_a_head_may_lack_its_closing_tag(start):
    article = "<article><h1>Title</h1><p>First paragraph with some more words in it.<p>Second paragraph with some more words in it.</article>"
    page = f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>\n{start}{article}"
    expected = "Title\nFirst paragraph with some more words in it.\nSecond paragraph with some more words in it."
    assert page_text.main_text(page, page_text.trained_model()) == expected
    assert page_text.Page("<head><title>T</title>Bare text").blocks == [(0, "Bare text")]


def test_element_chances_equal_brute_force():
    page, model = page_text.Page("<div><p>one</p><ul><li>two</li><li class=ad>three</li></ul></div>"), page_text.trained_model()
    n = len(page.parent)
    weights = np.zeros(1 << n)
    for labels in range(1 << n):
        on = [labels >> i & 1 for i in range(n)]
        weights[labels] = np.exp(sum(on[i] * sum(model.weights[f] for f in page.features[i]) for i in range(n)) + sum(model.moves[on[page.parent[i]]][on[i]] for i in range(1, n)))
    expected = [sum(w for labels, w in enumerate(weights) if labels >> i & 1) / weights.sum() for i in range(n)]
    assert np.allclose(model.content(page)[0], expected)


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_quality_scores_on_held_out_rows(spark):
    rows = [(i, prose(60, i) if i % 2 else prose(60, i).replace(" ", "*** "), i % 2) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9000, None), (9001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if not held_out(i)] + [(None, 1), (3, None)], "doc_id bigint, label int")
    scores = {r["doc_id"]: r["score"] for r in quality_model.with_quality(docs, labels).collect()}
    assert np.mean([(scores[i] > 0.5) == (y == 1) for i, _, y in rows if held_out(i)]) > 0.95
    assert 0 <= scores[9000] <= 1 and scores[9000] == scores[9001]


def test_toxic_sentences_are_located(spark):
    # Made-up insults: two stems with many endings.
    def bad(i):
        return f"{'grobble' if i % 3 else 'snark'}{PROSE[i % 20]}"

    rows = [(i, f"{prose(12, i)}. {prose(5, i + 1)} {bad(i)} {prose(5, i + 2)}. {prose(9, i + 3)}." if i % 4 == 0 else f"{prose(12, i)}. {prose(20, i + 9)}.", int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9000, None), (9001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if not held_out(i)], "doc_id bigint, label int")
    found = {r["doc_id"]: r["toxicity"] for r in toxicity.with_toxicity(docs, labels).collect()}
    test = [(found[i], y) for i, _, y in rows if held_out(i)]
    assert np.mean([(r["score"] >= 0.5) == (y == 1) for r, y in test]) > 0.95
    assert np.mean([r["sentences"] == [1] for r, y in test if y]) > 0.9
    assert found[9000]["score"] == found[9001]["score"] == 0


def test_labelled_sample_is_bounded(spark):
    docs = spark.createDataFrame([(i, str(i)) for i in range(50)], "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as label")
    assert labelled.labelled_sample(docs, labels, 20).count() == 20


def test_labelled_sample_is_bounded_when_an_id_repeats(spark):
    docs = spark.range(3000).selectExpr("id % 3 as doc_id", "cast(id as string) as text")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id bigint, label int")
    assert sorted(r["label"] for r in labelled.labelled_sample(docs, labels, 20).collect()) == [0, 1]


def test_short_names_are_masked(spark):
    # Made-up letters with a made-up address.
    letters = [f"{prose(30, i)} 王芳 writes from fang@example.org about {prose(20, 90 + i)}" for i in range(12)]
    masked = masked_texts(spark, letters)
    assert not any("王芳" in t or "@" in t for t in masked) and all(prose(30, i) in t for i, t in enumerate(masked))


def test_very_many_values_in_one_text(spark):
    # Made-up addresses.
    parts = [f"é{'x' * (i % 7)} u{i}@mail{i % 11}.example" for i in range(100_000)]
    text, began = " ".join(parts), time.monotonic()
    docs = spark.createDataFrame([(1, text), (2, text[:4000])], "doc_id long, text string")
    found = sanitising.personal_data(docs).where("doc_id = 1").first()["base"]
    assert [s["value"] for s in found] == [p.split(" ")[1] for p in parts]
    assert all(text[s["start"] : s["end"]] == s["value"] for s in found)
    masked = sanitising.mask_personal_data(docs).where("doc_id = 1").first()["text"]
    assert masked == " ".join(p.split(" ")[0] + " [email]" for p in parts)
    assert time.monotonic() - began < 120
