"""Corpus operators on small rows against brute force, round trips and held-out labels.

All texts, labels and vectors are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyloom.llm import alignment, caps, classifier, html_text, lattice_lm, lines, mixing, ngram_quality, pieces, ranked_search, simhash, token_files, toxicity
from keyloom.llm.common import connected_components, read_table

DOCS = "doc_id long, text string, source string, lang string, note string"


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


def odd_docs(spark):
    rows = [(1, None, "a", "en", "x"), (2, "", None, None, None), (3, "word " * 30000, "a", "en", "x"), (4, "one", "b", None, "y"),
            (4, "one", "b", None, "y"), (None, "no id here", "b", "en", "z"), (5, " \n\t", "c", "en", "z")]
    return spark.createDataFrame(rows, DOCS)


def test_components_of_chains_trees_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (95, 100), (7, 7), (201, 200), (200, 201)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 90, 90: 90, 95: 90, 200: 200, 201: 200}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    def plain(text):
        words = text.lower().split()
        grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
        hashes = [xxh64_intdigest(g, 42) for g in grams] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    for text in ("", "One", "a b", "a B c", "a b c a b c a b c d", "x y z " * 50 + "end of it"):
        assert simhash.fingerprint(text.encode()) == plain(text)


def test_near_links_match_all_pairs(spark):
    generator = random.Random(5)
    prints = {generator.getrandbits(64) for _ in range(60)}
    for base in list(prints)[:20]:
        prints |= {base ^ 1 << generator.randrange(64) ^ 1 << generator.randrange(64) for _ in range(4)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fp long"))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = {p: p for p in signed}
    for _ in signed:
        want = {p: min(want[q] for q in signed if bin((p ^ q) & (1 << 64) - 1).count("1") <= 2) for p in signed}
    assert {p: got.get(p, p) for p in signed} == want


def test_one_document_of_each_group_stays(spark):
    texts = ["the quick brown fox jumps over the lazy dog"] * 3 + ["something else entirely, said twice"] * 2 + ["alone here now"]
    docs = spark.createDataFrame([(i, t, "s", "en", "n") for i, t in enumerate(texts)], DOCS)
    assert sorted(r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()) == [0, 3, 5]
    odd = simhash.simhash_components(odd_docs(spark)).collect()
    assert len(odd) == 7 and {r["component_id"] for r in odd if r["fp"] == 0} == {1}
    assert simhash.simhash_components(docs.limit(0)).count() == 0


def test_mix_stays_within_one_block_of_every_weight(spark):
    generator = random.Random(4)
    for weights in ([1 / 3] * 3, [0.5, 0.3, 0.0005, 0.1995], [generator.random() ** 4 + 0.001 for _ in range(300)]):
        total = sum(weights)
        slots = mixing.fair_slots([round(w / total * 200_000) + 1 for w in weights], weights)
        assert sorted(s for part in slots for s in part) == list(range(sum(map(len, slots))))
        end = min(part[-1] for part in slots)  # from there on a source is missing
        for w, part in zip(weights, slots):
            # Its n-th block comes when between n - 1 and n + 1 are due.
            assert all(n * total / w < slot + 1 + 1e-6 and slot < (n + 1) * total / w + 1e-6 for n, slot in enumerate(part) if slot <= end)

    rows = [(i, "t", source, "en", "n") for i, source in enumerate(["big"] * 600 + ["small"] * 90 + [None] * 30)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, DOCS), {"big": 2.0, "small": 1.0}, block_rows=8, bucket_rows=50)
    got = mix.orderBy("mix_position").collect()
    assert sorted(r["doc_id"] for r in got) == list(range(720)) and len({r["mix_position"] for r in got}) == 720
    blocks = Counter((r["source"], r["mix_block"]) for r in got)
    assert all(n == 8 or block in (74, 11, 3) for (_, block), n in blocks.items())
    early = Counter(r["source"] for r in got[:96])
    assert abs(early["big"] - 48) <= 8 and abs(early["small"] - 24) <= 8
    many = spark.range(900).selectExpr("id AS doc_id", "id % 300 AS source", "'kept' AS mix_weight", "0L AS mix_slot")
    for groups in (1000, 40):
        mixed = mixing.mix_sources(many, block_rows=1, max_groups=groups)
        assert mixed.columns == ["doc_id", "source", "mix_weight", "mix_block", "mix_slot", "mix_position"]
        assert sorted(r["mix_position"] for r in mixed.collect()) == list(range(900))
    assert mixing.mix_sources(odd_docs(spark)).count() == 7 and mixing.mix_sources(odd_docs(spark).limit(0)).count() == 0


def test_mix_follows_one_rule_at_any_size(spark):
    """Every block keeps its window, also after sources run out, and neither many rows nor many sources change the rule."""
    generator = random.Random(6)
    for _ in range(60):
        blocks = [generator.choice([1, 2, 5, 50, 300]) for _ in range(generator.randrange(1, 12))]
        schedule, total = mixing.FairSchedule(blocks, [generator.random() ** 6 + 1e-6 for _ in blocks]), sum(blocks)
        whole = list(schedule.slots())
        assert [slot for _, _, slot in whole] == list(range(total)) and len({row[:2] for row in whole}) == total
        assert all(schedule.served(i, n)[0] <= slot < schedule.served(i, n + 1)[1] for i, n, slot in whole)

    found = mixing.block_slots(spark, [40, 3, 17], [5.0, 1.0, 2.0], stretch=8).collect()
    assert sorted(tuple(r) for r in found) == sorted(mixing.FairSchedule([40, 3, 17], [5.0, 1.0, 2.0]).slots())
    docs = spark.range(1_060_000).selectExpr("id AS doc_id", "IF(id < 66000, id, -1) AS source")
    found = mixing.mix_sources(docs, block_rows=1).groupBy("source").agg({"mix_block": "max"}).toDF("source", "last").groupBy("last").count()
    # Each small source has a block of its own, and all blocks have one row, as asked for.
    assert {tuple(r) for r in found.collect()} == {(0, 66_000), (993_999, 1)}


def test_mix_does_not_depend_on_numbers_of_rows_or_sources(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'a' AS source")
    one, many = ([r["doc_id"] for r in mixing.mix_sources(docs, bucket_rows=n).orderBy("mix_position").collect()] for n in (5000, 100))
    assert one == many and sorted(one) == list(range(3000))
    few = spark.range(8).selectExpr("id AS doc_id", "id AS source")
    groups = few.selectExpr("pmod(xxhash64(source), 8)").distinct().count()
    assert mixing.mix_sources(few, block_rows=1, max_groups=8).where("mix_block = 0").count() == groups


def test_corpus_of_very_many_sources_is_mixed_source_by_source(spark):
    import corpus_pipeline

    docs = spark.range(66_000).selectExpr("id AS doc_id", "65999 - id AS source")
    order = [r["source"] for r in corpus_pipeline.mixed_sources(spark, docs, "").select("source").collect()]
    assert order == list(range(66_000))  # equal sources of one block each come in their own order


def test_lines_on_many_sites_stay_once(spark):
    shared, near = "Subscribe to our letter today", "Only two sites say so here"
    rows = [(i, f"own text number {i} of this page\n{shared}\nshort\n" + (near if i < 2 else f"last line of page {i}"),
             f"site{i % 4}", "en", "n") for i in range(12)]
    got = {r["doc_id"]: r for r in lines.remove_spread_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert [i for i in got if shared in got[i]["text"]] == [0] and got[0]["removed_lines"] == 0
    assert got[1]["text"] == f"own text number 1 of this page\nshort\n{near}" and got[1]["note"] == "n"
    odd = lines.remove_spread_lines(odd_docs(spark)).collect()
    assert len(odd) == 7 and sum(r["text"] is None for r in odd) == 1


def test_time_for_shared_lines_grows_with_their_number(spark):
    rows = [(i, "\n".join(f"this line number {k} is everywhere" for k in range(30000)) + f"\nown {i}", f"s{i}", "en", "n") for i in range(4)]
    got = {r["doc_id"]: r for r in lines.remove_spread_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0]["text"] == rows[0][1] and [got[i]["text"] for i in (1, 2, 3)] == ["own 1", "own 2", "own 3"]
    assert lines.remove_spread_lines(odd_docs(spark).limit(0)).count() == 0


def test_pieces_equal_the_models_own_encoding(spark, model):
    from sentencepiece import SentencePieceProcessor
    own, coder = SentencePieceProcessor(model_proto=model), pieces.transducer(model)
    generator = random.Random(3)
    made = ["".join(generator.choices("  aeiotnshr.,01²_\né漢😀\tABC", k=generator.randrange(30))) for _ in range(2000)]
    for text in ["", " ", " " * 17, "x" * 300, "Über  straße", "tion. the,that", *made]:
        assert coder.encode(text) == own.encode(text) and coder.decode(coder.encode(text)) == text
    assert coder.decode(coder.encode("a ▁ b▁c")) == "a ▁ b▁c"
    docs = odd_docs(spark)
    coded = pieces.encode_pieces(docs, model, restored="restored")
    back = pieces.decode_pieces(coded, model, into="again")
    assert coded.where("restored").count() == 7 and back.where(~F.col("again").eqNullSafe(F.col("text"))).count() == 0 and back.count() == 7


def test_quality_measures():
    text = "a b c d e f\n\na b c d e f\nÜb* x\n".encode()
    assert ngram_quality.text_measures(text) == (14, 16, 1, 1, 12)
    assert ngram_quality.text_measures(b"") == (0, 0, 0, 0, 0)
    assert ngram_quality.repeated_words([b"x"] * 7) == 7


def test_every_trusted_document_counts(spark, tmp_path):
    ids = spark.range(0, 45000, 1, 4).withColumnRenamed("id", "doc_id")
    ids.withColumn("text", F.concat_ws(" ", F.lit("one two three four five six seven eight nine"), F.hex(F.xxhash64("doc_id")))
                   ).write.parquet(str(tmp_path / "documents.parquet"))
    ids.where("doc_id % 10 > 0").withColumn("quality", F.lit(1)).write.parquet(str(tmp_path / "labels.parquet"))
    rows = ngram_quality.document_quality(spark, str(tmp_path)).collect()

    found = {r["doc_id"]: ngram_quality.gram_buckets(r["text"].encode())
             for r in read_table(spark, str(tmp_path), "documents").collect()}
    target = [i for i in found if i % 10 and crc32(str(i).encode()) % 2 == 0]
    raw, wanted = (np.bincount(np.concatenate([found[i] for i in part]), minlength=1 << ngram_quality.BITS) for part in (found, target))
    raw, wanted = raw / raw.sum(), wanted / wanted.sum()
    ratios = np.log((wanted + 0.1 * raw)[raw > 0] / 1.1 / raw[raw > 0])
    table = np.zeros(len(raw))
    table[raw > 0] = ratios
    assert len(rows) == 45000 and all(np.isclose(r["ratio"], table[found[r["doc_id"]]].mean()) for r in rows)
    limit = min(r["ratio"] for r in rows if r["kept"])
    held = [r["ratio"] >= limit for r in rows if r["doc_id"] % 10 and crc32(str(r["doc_id"]).encode()) % 2]
    assert len(held) > 20000 and abs(np.mean(held) - 0.99) < 0.001


def test_toxic_words_are_found_in_disguise():
    lexicon = toxicity.Lexicon({"fool": 2.0, "nasty": 1.0}, ("nasty weather",))
    assert lexicon.total(toxicity.fold("You F00L! fооlish".encode())) == 4.0  # zeros; then Cyrillic letters
    assert lexicon.total(toxicity.fold(b"nasty weather, tomfool")) == 0.0
    assert lexicon.total(toxicity.fold(b"")) == 0.0 and toxicity.Lexicon({}, ()).total(" x") == 0.0


def test_words_beside_signs_and_whole_phrases():
    lexicon = toxicity.Lexicon({"fool": 2.0, "trash": 1.0})
    for text, total in (("you \u201cfool\u201d", 2.0), ("you\u2014fool", 2.0), ("f\u0301o\u0301ol", 2.0), ("trash can", 0), ("trash cannot", 1.0),
                        ("trash can trash can, trash", 1.0), ("trash can" * 3, 1.0)):
        assert lexicon.total(toxicity.fold(text.encode())) == total, text


def test_documents_called_toxic_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "with_toxicity", lambda docs, labels: docs.withColumn("__toxicity", F.col("doc_id") / 10))
    assert [r["id"] for r in toxicity.drop_toxic(spark.range(10).select("id", F.col("id").alias("doc_id")), None).collect()] == [0, 1, 2]


@pytest.mark.parametrize("query, label, limit", [(toxicity.document_toxicity, "toxic", 0.85),
                                                 (classifier.document_quality_scores, "quality", 0.85)])
def test_held_out_labels_are_predicted(spark, data_root, query, label, limit):
    folder = os.path.join(data_root, "sf0.01")
    rows = query(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    assert np.mean([r["predicted"] == r[label] for r in rows]) > limit


def test_lattice_sums_over_all_segmentations():
    lattice = lattice_lm.Lattice(["▁", "a", "b", "▁a", "ab"], np.log([0.2, 0.3, 0.1, 0.25, 0.15]))
    want = [0.2 * 0.3 * 0.1 + 0.25 * 0.1 + 0.2 * 0.15, 0.2 * 0.3 + 0.25]
    assert np.allclose(np.exp(lattice.forward([b"ab", b"a"])), want)
    uses = lattice.expected([b"ab"], np.array([10]))
    assert np.isclose(uses[3], 10 * 0.25 * 0.1 / want[0]) and np.isclose(uses[4], 10 * 0.2 * 0.15 / want[0])


def test_document_scores_match_word_counts(spark, model):
    docs = odd_docs(spark).withColumn("train", F.col("doc_id").isin(3, 5))
    rows = {r["doc_id"]: r for r in lattice_lm.score_documents(docs, model, head=2).collect()}
    assert rows[3]["train_tokens"] == 30002 and rows[3]["n_tokens"] == rows[3]["n_known"] == 30001
    assert rows[4]["n_known"] == 1 and np.isclose(rows[4]["base_score"], np.log10(0.5 * 2.5) - 2 * np.log10(30002 + 1.5))
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in rows.values())


@pytest.mark.parametrize("head", [3, 100_000])
def test_document_scores_match_a_plain_sum_over_languages(spark, model, head):
    """Twelve made-up languages, one of them without a name, with words of their own and shared ones."""
    chooser = random.Random(4)
    vocabularies = {lang: [f"{lang or 'x'}word{i}" for i in range(6)] + ["and", "42", "etc"] for lang in [None, *"abcdefghijk"]}
    rows = [(n, " ".join(chooser.choices(vocabularies[lang], k=n % 9)), "s", lang, "n")
            for n, lang in enumerate(chooser.choices(list(vocabularies), k=90))] + [(90, "new and " * 400, "s", "b", "n")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("train", F.col("doc_id") % 4 != 2)
    got = {r["doc_id"]: r["score"] for r in lattice_lm.score_documents(docs, model, head).collect()}

    seen, ends = defaultdict(Counter), Counter()
    for n, text, _, lang, _ in rows:
        if n % 4 != 2:
            seen[lang].update([*text.encode().split(), b"\n"])
            ends[lang] += 1
    every = sum(seen.values(), Counter())
    total, unseen = every.total(), sum(n == 1 for n in every.values()) or 1
    names, logs = lattice_lm.vocabulary(model)
    uses = lattice_lm.Lattice(names, logs).expected(list(every), np.array(list(every.values())))[:len(names)] + 0.01
    lattice = lattice_lm.Lattice(names, np.log(uses / uses.sum()))
    for n, text, _, _, _ in rows:
        words = [*text.encode().split(), b"\n"]
        pieces_of = unseen / total * np.exp(lattice.forward(words))
        by_language = [np.log(ends[lang] / ends.total()) + sum(np.log((1 - unseen / total) * (
            0.95 * found[w] / found.total() + 0.05 * every[w] / total) + p) for w, p in zip(words, pieces_of)) for lang, found in seen.items()]
        assert np.isclose(got[n], np.logaddexp.reduce(by_language) / np.log(10)), n


def test_long_unseen_words_cost_by_their_length(spark, model):
    rows = [(0, "some words to learn from", "s", "en", "n")] + [(n, "\u16a0" * n, "s", "en", "n") for n in (20, 40, 400)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("train", F.col("doc_id") == 0)
    score = {r["doc_id"]: r["score"] for r in lattice_lm.score_documents(docs, model).collect()}
    each = (score[20] - score[40]) / 20
    assert each > 5 and np.isclose(score[40] - score[400], 360 * each)


def test_vector_links_match_all_pairs(spark):
    generator = np.random.default_rng(2)
    centres = generator.standard_normal((12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + 0.05 * generator.standard_normal(16)], i % 2) for i in range(150)]
    rows += [(150, rows[0][1], 0), (151, None, 0), (152, [0.0] * 16, 0), (153, [float("nan")] * 16, 0), (154, rows[0][1], None),
             (155, [None] * 16, 1), (156, [1.0, 2.0], 0), (157, [], 0)]
    got = {r["vec_id"]: r for r in caps.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = [(i, np.array(v, np.float32).astype(float), k) for i, v, k in rows[:151]]
    near = defaultdict(set)
    for i, v, k in usable:
        near[i] |= {j for j, w, m in usable if j != i and m == k and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98}
    assert len(got) == 158 and {i: got[i]["n_links"] for i in got} == {i: len(near[i]) for i in got}
    root = {i: i for i in got}
    for _ in range(20):
        root = {i: min([root[i], *(root[j] for j in near[i])]) for i in got}
    assert {i: got[i]["component_id"] for i in got} == root


def test_article_text():
    page = """<html><head><title>T</title></head><body><header>Site</header><div class="menu"><a href=/>Home</a></div>
      <div><h1>Tea &amp; cake</h1><script>var a = "</p>";</script><p>Short.<p>A longer <b>paragraph</b> with&nbsp;a
      <a href=x>link</a><br>inside.</div><div id="comments"><p>nice post</div></body></html>"""
    assert html_text.main_text(page) == "Tea & cake\n\nShort.\n\nA longer paragraph with a link inside."
    assert html_text.main_text("<nav>x</nav><article><p>Hi</p><div class='ad'>buy</div><p>there</p></article><p>more text outside</p>") == "Hi\n\nthere"
    linked = "<article><h1><a href=/t>Title</a></h1><p>Text.</p>" + "<p><a href=/s>Source</a></p>" * 4 + "</article>"
    assert html_text.main_text(linked) == "\n\n".join(["Title", "Text.", *["Source"] * 4])
    assert html_text.main_text("") == "" and html_text.main_text("<nav>x</nav>") == ""


def test_surges_and_dives_choose_the_text_of_marked_pages_too(monkeypatch):
    page = "<p>Before</p>" * 4 + "<article><h1><a href=/t>Title</a></h1><p>Text.</p></article>" + "<p>Between</p>" * 4 + "<article><p>More</p></article><p>After</p>"
    seen, choose = [], html_text.text_blocks
    monkeypatch.setattr(html_text, "text_blocks", lambda lengths: seen.append(lengths.tolist()) or choose(lengths))
    assert html_text.main_text(page) == "Title\n\nText.\n\nMore"
    assert seen == [[0] * 4 + [5, 5] + [0] * 4 + [4, 0]]


@pytest.mark.parametrize("page, text", [
    ('<div class="layout has-sidebar"><article><p>Hello there</p></article></div>', "Hello there"),
    ('<!-- <script src=x> --><article><p>Hello</p></article>', "Hello"),
    ('<article><p class="alert">Mind this.</p><p class="share-price">It rose.</p><div class="share-buttons">Send</div></article>', "Mind this.\n\nIt rose."),
    ('<div id="header">Site</div><div><p>Text of the page.</p></div><div class="site-footer">End</div>', "Text of the page."),
    ("<main><p>Main part</p></main><article><p>Teaser</p></article>", "Main part"),
    ('<main><p>Post</p><div id="comments"><article class="comment"><p>Nice</p></article></div></main>', "Post"),
])
def test_names_cut_furniture_only(page, text):
    assert html_text.main_text(page) == text


def test_short_sections_of_a_long_unmarked_article_stay():
    long, links = "<p>" + "A long paragraph of the article. " * 200 + "</p>", "<p><a href=/a>More</a></p>" * 4
    advert = "<div class='advert'><p>Buy</p><p>this</p><p>now</p><p>here</p></div>"
    want = [html_text.main_text(long), "Thanks for reading."]
    for between in (advert, links):
        assert html_text.main_text(f"{links}<div>{long}{between}<p>Thanks for reading.</p></div>{links}").split("\n\n") == want
    assert html_text.main_text(long + links + long).count("More") == 4


def write_tables(folder, **tables) -> str:
    for name, rows in tables.items():
        rows.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("rows", [7, 0])
def test_odd_documents_get_a_row_each(spark, tmp_path, rows):
    """Null, empty, repeated and very long texts, and no documents at all."""
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (None, None, None)], "doc_id long, quality int, toxic int")
    folder = write_tables(tmp_path, documents=odd_docs(spark).limit(rows), labels=labels)
    for query in (ngram_quality.document_quality, toxicity.document_toxicity, classifier.document_quality_scores,
                  token_files.document_tokens, alignment.document_alignment, lattice_lm.document_likelihood):
        assert query(spark, folder).count() == rows, query
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (2, "u", ""), (None, "u", "<p>x" * 50000)][:rows], "page_id long, url string, html string")
    assert html_text.extract_text(pages).count() == min(4, rows)


def test_token_blocks_restore_their_ids(spark, tmp_path):
    generator = np.random.default_rng(1)
    for size in (1, 1023, 1024, 300_000):
        ids = (generator.zipf(1.3, size) % 3000).astype(np.uint32)
        coder = token_files.RangeCoder(token_files.share_slots(np.bincount(ids, minlength=3000)))
        data = coder.encode(ids)
        assert (coder.decode(data) == ids).all() and (size < 10**5 or len(data) < 1.2 * size)
        with pytest.raises(ValueError, match="damaged"):
            coder.decode(data[:-9] + bytes([data[-9] ^ 1]) + data[-8:])


def test_token_files_match_the_tokenizer(spark, tmp_path):
    from tokenizers import Tokenizer
    source = token_files.read_tokenizer()
    plain = Tokenizer.from_str(source)
    made = random.Random(2)
    signs = ["a", "The", "it's", "\u00c9", "e\u0301", "\u6f22", "1", "...", ",", " ", "\n", "\x1c", "\u3000", "<|endoftext|>", "-)"]
    rows = [(i * 7 % 400, "".join(made.choices(signs, k=made.randrange(40)))) for i in range(400)] + [(None, "no id"), (3, None), (3, "again")]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), source, str(tmp_path / "t"), block_tokens=500)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r["start"])
    at = 0
    for row in got:
        assert row["start"] == at
        at += len(row["ids"]) // 4
    assert [r["doc_id"] for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    want = Counter((i, tuple([*plain.encode(text or "", add_special_tokens=False).ids, 1])) for i, text in rows)
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in got) == want


def test_galloping_finds_groups_and_overlaps():
    generator = random.Random(8)
    for _ in range(300):
        size = generator.randrange(1, 60)
        a, b = (sorted({size, *generator.sample(range(1, size + 1), generator.randrange(1, size + 1))}) for _ in range(2))
        groups, links = alignment.align(a, b)
        assert groups == [(a.index(e) + 1, b.index(e) + 1) for e in a if e in b]
        spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
        assert sorted(links) == [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]


@pytest.mark.parametrize("sent", [1 << 18, 3])
def test_links_are_weighed_by_documents(spark, tmp_path, sent):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    first, second = alignment.read_tokenizers()
    a_coder, b_coder = Tokenizer.from_str(first), SentencePieceProcessor(model_proto=second)
    a_coder.encode_special_tokens = True
    texts = ["The tokens  overlap.\n\nOverlap", "tokens overlapping", "", None, "\u2581 is changed", "na\u00efve \u6f22 <|endoftext|>", "tokens overlapping"]
    known = alignment.word_alignments(first, second)
    links = []
    for text in texts:
        ids = (a_coder.encode(f" {text}", add_special_tokens=False).ids, b_coder.encode(text)) if text and "\u2581" not in text else ([], [])
        ends = [np.cumsum([len(size[i]) for i in part]).tolist() for part, size in zip(ids, (known.a_bytes, known.b_bytes))]
        links.append([(ids[0][i], ids[1][j]) for i, (s, e) in enumerate(zip([0, *ends[0]], ends[0]))
                      for j, (t, f) in enumerate(zip([0, *ends[1]], ends[1])) if s < f and t < e])
    held = Counter(pair for found in links for pair in set(found))
    best = {a: max(n for (b, _), n in held.items() if b == a) for a, _ in held}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    alignment.align_tokens(docs, first, second).write.parquet(str(tmp_path / "a"))
    for r in alignment.weigh_links(spark.read.parquet(str(tmp_path / "a")), sent).collect():
        found = links[r["doc_id"]]
        assert (r["n_links"], r["count_sum"], r["n_best"]) == (len(found), sum(held[p] for p in found), sum(held[p] == best[p[0]] for p in found))


def test_search_equals_scoring_every_document(spark):
    import math
    generator = random.Random(6)
    words = [f"w{i}" for i in range(60)] + ["\u00dcber"]
    texts = [" ".join(generator.choices(words[:generator.randrange(5, 61)], k=generator.randrange(60))) for _ in range(1500)]
    docs = [*enumerate(texts), (5000, texts[3]), (5001, texts[3]), (5002, None), (None, "W1 w2")]
    queries = [(1, "w1 w2, w2 W59"), (2, "w5"), (3, ""), (4, None), (5, "unseen"), (6, texts[3]), (6, texts[3]), (None, "\u00dcber")]
    got = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(queries, "item long, text string"),
                               "item", 7).collect()
    held = [(i, Counter(w.decode() for w in ranked_search.terms((t or "").encode()))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    count, length = len(held), sum(n for _, _, n in held)
    want = []
    for item, text in dict.fromkeys(queries):
        scores = []
        for i, c, n in held:
            score = 0
            for t in (w.decode() for w in ranked_search.terms((text or "").encode())):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in d for _, d, _ in held) + 1))) if c[t] else 0
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * (25 + 75 * n * count // length)))
            scores.append((-score, i is None, i))
        want += [(item, k, i, -score) for k, (score, _, i) in enumerate(sorted(scores)[:7], 1) if score]
    assert Counter(map(tuple, got)) == Counter(want)
    assert ranked_search.search(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(queries, "item long, text string"), "item").count() == 0


def test_vectors_are_found_through_many_filters(spark):
    """Near pairs among enough vectors for the number of filters of a large table."""
    generator = np.random.default_rng(9)
    base = generator.standard_normal((3000, 32))
    near = base[:400] + 0.1 * generator.standard_normal((400, 32))
    vectors = np.concatenate([base, near]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    want = np.argwhere(np.triu(unit @ unit.T >= 0.98, 1))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got = {r["vec_id"]: r["n_links"] for r in caps.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(want) > 300 and sum(got.values()) >= 0.95 * 2 * len(want)


def test_pipeline_on_odd_tables(spark, data_root):
    import corpus_pipeline
    folder = os.path.join(data_root, "odd")
    before = read_table(spark, folder, "documents")
    after = corpus_pipeline.run(spark, folder)
    assert 0 < after.count() < before.count() and after.columns == [*before.columns, "mix_position", "pieces"]


def test_encoded_corpus_keeps_the_order_of_the_mix(spark, tmp_path):
    import corpus_pipeline
    rows = [(i, "word " * (i % 7) + str(i), "big" if i % 10 else "small", "en", "n") for i in range(3000)]
    mixed = corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, DOCS), "")
    order = [r["doc_id"] for r in mixed.collect()]
    # Files of unequal size, in the order of the mix; the largest comes last.
    ends = [0, 5, 400, 405, 1200, 3000]
    parts = [[rows[i] for i in order[a:b]] for a, b in zip(ends, ends[1:])]
    cut = spark.sparkContext.parallelize(parts, len(parts)).flatMap(lambda part: part)
    spark.createDataFrame(cut, DOCS).write.parquet(str(tmp_path / "mixed"))
    coded = corpus_pipeline.encoded_texts(spark, spark.read.parquet(str(tmp_path / "mixed")), "").collect()
    assert [r["doc_id"] for r in coded] != order
    assert [r["doc_id"] for r in sorted(coded, key=lambda r: r["mix_position"])] == order
    assert sorted(r["mix_position"] for r in coded) == list(range(3000))
