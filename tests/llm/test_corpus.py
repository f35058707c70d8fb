"""The corpus operators on small texts made up for the tests, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import digests, language, lines, mixing, packing, pages, personal, repeats, simhash, vectors
from gaugeflow.llm.components import components
from gaugeflow.llm.storage import package_on_workers

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, length string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    plain = [" ".join(rng.choices(words, k=rng.randint(1, 250))) for _ in range(30)]
    shared = "A line that several of the documents hold, with more than forty characters"
    odd = [None, "", " \n\t ", "x", "\n", plain[0], plain[0], plain[1] + " end", "ab" * 700, "z" * 30_000]
    return plain + odd + [f"{plain[i]}\n  {shared.upper()} \n{plain[i + 1]}" for i in range(6)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with nulls, ties and columns whose names the operators use themselves."""
    package_on_workers(spark)
    rows = [(i, t, ("en", "de", None)[i % 3], ("b", "a", None)[i % 3], len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_packing_is_gapless_and_whole(docs, texts):
    rows = packing.pack_documents(docs, capacity=64).collect()
    filled = collections.defaultdict(list)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    assert len(filled) <= 1.05 * sum(r["length"] for r in rows) / 64 + 1


def test_plan_places_every_piece_once():
    counts = {64: 3, 40: 5, 24: 7, 10: 100, 1: 9}
    taken = collections.Counter()
    for length, first, n, _, _, _ in packing.plan_slots(counts, 64):
        assert first == taken[length]
        taken[length] += n
    assert taken == counts


def test_word_ids_equal_the_tokenizer(texts):
    import os

    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in [t for t in texts if t] + ["It's İstanbul, don't... <|endoftext|> naïve é a1b2 ΣΑΣ"]:
        ids = b"".join(map(words.__getitem__, text.encode().split()))
        assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_repeats_equal_brute_force(docs, texts):
    length = 100
    data = [(t or "").encode() for t in texts]
    starts = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    got = {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in repeats.drop_repeats(docs, length).collect()}
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for at in range(len(d) - length + 1):
            if starts[d[at:at + length]] > 1:
                gone[at:at + length] = b"\1" * length
        assert got[i] == (sum(gone), bytes(c for c, g in zip(d, gone) if not g))


def test_simhash_groups_equal_brute_force(docs, texts):
    prints = [simhash.fingerprint(t, 4) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got == dict(enumerate(group))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group)


@pytest.mark.parametrize("rows", [1, 3000, 10**6, 10**9, 10**12])
def test_every_close_pair_meets_in_one_shard(rows):
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 3000, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (4, 3000)).astype(np.uint64)
    close = prints ^ flips[0] ^ flips[1] ^ flips[2] ^ flips[3]
    masks = simhash.equal_bits(rows, 4, 100)
    assert np.any([(prints & np.uint64(m)) == (close & np.uint64(m)) for m in masks], axis=0).all()
    # The rows of a shard stay about as many, whatever the size of the table.
    assert all(rows / 2 ** m.bit_count() <= 100 for m in masks)


def test_full_shards_are_compared_in_parts(spark):
    package_on_workers(spark)
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 1 << 62, 40)
    prints = sorted({int(c) ^ (1 << int(i)) ^ (1 << int(j)) for c in centre for i, j in rng.integers(0, 62, (12, 2))})
    table = spark.createDataFrame(list(enumerate(prints)), "node long, simhash long")
    found = {r["node"]: r["component"] for r in components(simhash.close_links(table, 4, shard_size=5), "a", "b").collect()}
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [found.get(i, i) for i in range(len(prints))] == group


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (60, 60), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links, "a", "b").collect()}
    assert got == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_similar_vectors(spark):
    package_on_workers(spark)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 32))
    near = base[:20] + 0.1 * rng.standard_normal((20, 32))
    rows = np.concatenate([base, near, base[:5], 3 * base[5:8]])
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] + [1.0] * 31]
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [got[i]["n_links"] for i in range(len(rows))] == links.tolist()
    assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(len(odd)))


def test_hot_cells_are_compared_in_parts(spark):
    package_on_workers(spark)
    rng = np.random.default_rng(3)
    rows = rng.standard_normal(32) + 0.001 * rng.standard_normal((90, 32))
    table = spark.createDataFrame([(i, 1 + i % 2, r.tolist()) for i, r in enumerate(rows)], "node long, copies long, embedding array<double>")
    found = vectors.similar_vectors(table, 0.9, block=20)
    others = {r["node"]: r["n"] for r in found.groupBy("node").agg(F.sum("others").alias("n")).collect()}
    assert others == {i: 135 - 1 - i % 2 for i in range(90)}
    assert {r["component"] for r in components(found, "node", "low").collect()} == {0}


def test_links_and_groups_of_vectors_equal_brute_force(spark):
    package_on_workers(spark)
    rng = np.random.default_rng(8)
    chain = np.cumsum(0.3 * rng.standard_normal((200, 16)), axis=0) + 3 * rng.standard_normal(16)
    groups = np.repeat(rng.standard_normal((20, 16)), 15, axis=0) + 0.1 * rng.standard_normal((300, 16))
    rows = np.concatenate([chain, groups, rng.standard_normal((200, 16)), groups[:40]])
    table = [(i, r.tolist(), "clash", 1) for i, r in enumerate(rows)]
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, node string, copies int")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    links = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (links <= linked.sum(axis=1) - 1).all() and links.sum() >= 0.98 * (linked.sum() - len(rows))
    group = np.arange(len(rows))
    while ((low := np.where(linked, group, len(rows)).min(axis=1)) != group).any():
        group = low
    assert np.mean([got[i]["component_id"] == group[i] for i in range(len(rows))]) > 0.98


def test_cells_narrow_as_the_table_grows():
    plans = [vectors.plan_tables(rows, 0.9, 8) for rows in (10**4, 10**6, 10**8)]
    assert [width for width, _ in plans] == sorted({width for width, _ in plans}, reverse=True)


def test_personal_data():
    text = "Mail a.b@x.example.org, host 10.2.3.4 not 10.2.3.400, call +1 (602) 555-0417 today. Again: (602) 555-0417. Card 4539 1488 0343 6467."
    spans = personal.certain(text)
    assert [(personal.KINDS[k], text[a:b]) for a, k, b in spans] == [
        ("email", "a.b@x.example.org"), ("ip", "10.2.3.4"), ("phone", "+1 (602) 555-0417"), ("card", "4539 1488 0343 6467"),
    ]
    field = personal.fit([text] * 5 + ["Plain text with 42 numbers and 2024."] * 5)
    assert [text[a:b] for a, _, b in personal.implied(text, spans, field)] == ["(602) 555-0417"]
    assert personal.certain("") == [] and not personal.implied("42 and 42", [], field)


@pytest.mark.parametrize("full, short", [
    ("+1-602-555-0417", "602-555-0417"),
    ("+1-602-555-0417", "(602) 555 0417"),
    ("+1 602 555 0417", "6025550417"),
    ("+44 20 7946 0958", "020 7946 0958"),
    ("+44 20 7946 0958", "0044 20 79460958"),
    ("+33 1 23 45 67 89", "01 23 45 67 89"),
])
def test_phone_numbers_without_their_country_code(full, short):
    """The numbers are made up.  A repeat is found before and after the full form; another number is not one."""
    plain = "Plain text with 42 numbers, 1300 words and 12 pages of 2024. Again 42 numbers, 130000 words, 130000 signs."
    field = personal.fit([f"Call {full} today.", f"Write to {full} or {full} in 2024."] * 3 + [plain] * 20)
    text = f"Ask {short} in May. Call {full} today, not 999-555-0418 or 030 1234 5678. Again: {short}."
    found = personal.implied(text, personal.certain(text), field)
    assert [(personal.KINDS[k], text[a:b]) for a, k, b in found] == [("phone", short)] * 2


def test_personal_data_beside_long_runs():
    """Runs that only look like the start of a mention are read once, and the mentions made up here are still found."""
    run = "z" * 500_000 + " " + "1" * 500_000
    text = f"{run} a@b a@b.c_d@e.f 1.2.3 1.2.3.4.5"
    at = len(run) + 1
    assert [(personal.KINDS[k], text[a:b], a - at) for a, k, b in personal.certain(text)] == [
        ("email", "a@b.c", 4), ("email", "_d@e.f", 9), ("ip", "1.2.3.4", 22),
    ]


def test_personal_data_of_all_rows(docs, texts):
    assert personal.find(docs).filter("base = '' AND spans = ''").count() == len(texts)


@pytest.mark.parametrize("one_range", [True, False])
def test_digests(spark, docs, texts, one_range):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", one_range)
    try:
        rows = {r["doc_id"]: r for r in digests.compare_with_next(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    known = [t or "" for t in texts]
    for i, text in enumerate(known):
        following = known[i - 1]  # the next by descending id; the first one wraps round
        third = len(text) // 3
        new = text[:len(text) - third] + following[:third]
        assert rows[i]["edited_sha256"] == hashlib.sha256(new.encode()).hexdigest()
        assert 0 <= rows[i]["near_next"] <= 1 and (new != text or rows[i]["near_edited"] == 1)
    assert rows[35]["fingerprint"] == rows[36]["fingerprint"] == rows[0]["fingerprint"]
    assert np.mean([r["near_edited"] for r in rows.values()]) > 0.5


def test_shared_lines(docs, texts):
    got = {r["doc_id"]: r for r in lines.drop_shared_lines(docs).collect()}
    last = len(texts) - 1
    assert [got[i]["n_dropped"] for i in range(last - 5, last + 1)] == [1, 1, 1, 1, 1, 0]
    assert got[last - 1]["text"] == "\n".join(texts[last - 1].split("\n")[::2])
    assert got[30]["text"] == "" and got[34]["n_lines"] == 2 and got[0]["text"] == texts[0]


def test_main_text():
    tree = pages.train()
    page = (
        "<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article><h1>Head &amp; tail</h1>"
        "<p>Some  <b>bo</b>ld\n text.<p>More</article><div class='comments'><p>I was here before all of you others.</p></div>"
    )
    assert pages.main_text(page, tree) == "Head & tail Some bold text. More"
    assert pages.main_text(None, tree) == pages.main_text("<script>var a = '<p>x</p>'", tree) == ""


def test_languages(spark):
    package_on_workers(spark)
    rng = random.Random(5)
    kinds = {"en": "the of and ing tion that with from".split(), "de": "der und sch ein nicht auch für über".split()}
    rows = [(i, " ".join(rng.choices(kinds[lang], k=60)), lang) for i in range(80) for lang in [("en", "de")[i % 2]]]
    table = spark.createDataFrame(rows + [(90, None, "en"), (91, "12 !?", None)], "doc_id long, text string, lang string")
    found = language.identify(table, language.learn(table.filter("doc_id < 40"))).collect()
    assert all(r["lang_pred"] == r["lang"] and not r["rejected"] for r in found if r["doc_id"] < 80)
    assert all(r["lang_pred"] == "und" and r["rejected"] for r in found if r["doc_id"] >= 90)


def test_texts_of_no_learned_language_are_rejected():
    """Words and letter noise are made up here."""
    rng = random.Random(5)
    kinds = {"en": "the of and ing tion that with from".split(), "de": "der und sch ein nicht auch für über".split()}
    encoders = language._encoders({lang: " ".join(rng.choices(words, k=5000)).encode() for lang, words in kinds.items()})
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n)) for n in (100, 300, 1000) * 5]
    assert all(language.classify(text, encoders, language.MARGIN)[1] < language.MARGIN for text in noise)
    assert all(language.classify(" ".join(rng.choices(kinds["de"], k=n)), encoders, language.MARGIN)[1] >= language.MARGIN for n in (100, 1000))


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs).collect()
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
        assert 0 <= r["taken"] <= 2 * r["size"] and all(0 <= t["position"] <= 1 for t in r["takes"])
    for group in by_source.values():
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= 0.5
        assert group[0]["source_size"] == sum(r["size"] for r in group)
    assert sum(g[0]["target"] for g in by_source.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert mixing.mixed_documents(docs).columns == docs.columns


@pytest.mark.parametrize("names, schedules", [
    ("a", mixing.SCHEDULES),
    ("ab", mixing.SCHEDULES),
    ("abcd", mixing.SCHEDULES),
    ("ab", ((0.0, 2.0), (1.0, 1.0))),
])
def test_positions_are_shares_of_the_whole_mix(spark, names, schedules):
    """Also where the weights do not add up to the same at all times, or one starts at zero."""
    rows = [(i, "w " * (i % 5), names[i % len(names)]) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    takes = [(t["position"], t["words"], r["source"]) for r in mixing.mix(table, schedules, 1.0).collect() for t in r["takes"]]
    total, before = sum(words for _, words, _ in takes), 0
    for position, words, _ in sorted(takes):
        assert position == pytest.approx((before + words / 2) / total, abs=0.02)
        before += words
    if len(names) > 1:  # the first two sources share the words by their weights, early and late
        for time, part in enumerate([sorted(takes)[:len(takes) // 20], sorted(takes)[-len(takes) // 20:]]):
            given = [sum(words for _, words, source in part if source == name) for name in names[:2]]
            weights = [schedule[time] for schedule in schedules[:2]]
            assert given[0] / sum(given) == pytest.approx(weights[0] / sum(weights), abs=0.08)


def test_a_source_without_words_may_start_at_weight_zero(spark):
    table = spark.createDataFrame([(1, " ", "a"), (2, None, "a"), (3, "w w", "b")], "doc_id long, text string, source string")
    taken = {r["doc_id"]: r["taken"] for r in mixing.mix(table, ((0.0, 2.0), (1.0, 1.0))).collect()}
    assert taken == {1: 0, 2: 0, 3: 3}


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    package_on_workers(spark)
    rng = random.Random(7)
    a, b, c, d = (" ".join(str(rng.random()) for _ in range(50)) for _ in range(4))
    rows = [(3, a, "x"), (5, a, "x"), (5, b, "x"), (None, c, "x"), (None, d, "x"), (7, d + "!", "x"), (8, c[::-1], "x"), (8, c[::-1], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = collections.Counter(map(tuple, simhash.drop_near_duplicates(table).collect()))
    assert kept == collections.Counter(set(rows) - {(5, a, "x")})
    used = collections.Counter(map(tuple, mixing.mixed_documents(table, total_share=2.0).collect()))
    assert used == collections.Counter(rows * 2)


def test_empty_tables(spark, docs):
    none = docs.filter(F.lit(False))
    assert packing.pack_documents(none).count() == 0
    assert repeats.drop_repeats(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert lines.drop_shared_lines(none).count() == 0
    assert digests.compare_with_next(none).count() == 0
    assert personal.find(none).count() == 0
    assert language.identify(none, language.learn(none)).count() == 0
    assert mixing.mix(none).count() == 0
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert pages.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_long_comments_are_not_main_text():
    words = "word " * 60
    page = f"<article><p>Short.</p></article><div class='comments'><p>{words}</p></div><footer>{words}</footer><p>{words}</p>"
    assert pages.main_text(page, pages.train()) == "Short. " + words.strip()


@pytest.mark.parametrize("start", [
    "<html><head><title>T</title><body>",
    "<head><style>p {}</style></head><body><svg class='icon' viewBox='0 0 9 9'/>",
    "<body><svg><path d='M0 0'></svg><svg/><svg-icon name='x'></svg-icon>",
    "<body><template><select>",
])
def test_main_text_after_elements_without_end_tag(start):
    page = f"{start}<article><p>It rained all day.</p></article><svg><text>Logo</text></svg></body></html>"
    assert pages.main_text(page, pages.train()) == "It rained all day."


@pytest.mark.parametrize("wrapper", [
    "<body class='single no-sidebar'><div>", "<body class='sidebar'><div>", "<body><div class='has-sidebar'>", "<body><div id=page class='comments-open ad-free'>",
])
def test_main_text_in_wrappers_named_for_their_layout(wrapper):
    story = "The lake froze over early that winter, and by December the ice carried horses and carts from one shore to the other."
    aside = "Great story, I remember that winter very well because my father worked at the mill in those days."
    others = "".join(f"<div class='{name}'><p>{aside}</p></div>" for name in ("sidebar", "wide site-footer", "ad-300x250", "cookie-notice"))
    page = f"<html>{wrapper}<div><p>{story}</p><p>{story}</p></div>{others}</div></body></html>"
    assert pages.main_text(page, pages.train()) == f"{story} {story}"
