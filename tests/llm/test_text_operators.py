"""Each text operator against a brute-force version or an exact round trip, on small invented rows with odd cases."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.common import token_file
from shoplens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, golomb_decode, golomb_encode
from shoplens.llm.language_id import fit as fit_language
from shoplens.llm.language_id import identify, learn_language, training_passages
from shoplens.llm.mixing import mix_sources, words
from shoplens.llm.near_dedup import drop_near_duplicates, near_duplicates
from shoplens.llm.piece_encoding import encode_pieces
from shoplens.llm.prefix_forest import nearest
from shoplens.llm.quality import features, keep_good, score_quality
from shoplens.llm.quality import fit as fit_quality
from shoplens.llm.token_sequences import WordTokenizer, read_documents, write_sequences
from shoplens.llm.toxicity import GRAMMAR, ToxicityModel, abusive_terms, distinct_texts, learn_toxicity, score_toxicity
from shoplens.llm.warc import archive_and_read, archive_records, read_archive, register
from shoplens.session import new_work_dir

SCHEMA = "doc_id long, text string, source string, id int, sha string, root long"


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, near copies, nulls, empty texts, a long text, repeated rows and a null id."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    base = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(12)]
    texts = base + [base[0].upper(), base[0], base[1] + " more", "x " + base[1], base[2].replace("w", "v", 2)]
    texts += ["", None, "one", "ONE", "  two  spaces \n\t", "é日本 ▁ <s>", " ".join(rng.choice(words) for _ in range(20_000))]
    found = [(k, t, None if k % 7 == 0 else f"s{k % 3}", k, "clash", 1) for k, t in enumerate(texts)]
    return [*found, found[3], (None, "no id here", "s1", 1, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprint_codes_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 2**63, 500, np.uint64))
    for part in (values, values[:1], np.array([7, 8, 9], np.uint64)):
        assert (golomb_decode(len(part), *golomb_encode(part, 5), 5) == part).all()


def test_exact_copies(docs, rows, nothing):
    groups = {}
    for r in rows:
        groups.setdefault((r[1] or "").encode().lower(), []).append(-1 if r[0] is None else r[0])
    found = exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert sum(r.kept for r in found) == len(groups)
    by_hash = {hashlib.sha256(k).hexdigest(): v for k, v in groups.items()}
    for r in found:
        own = by_hash[r.text_sha256]
        assert r.group_size == len(own) and (-1 if r.keep_id is None else r.keep_id) == max(own)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_duplicates(nothing).count() == 0


@pytest.mark.parametrize("width", [2, 5])
def test_near_copies(docs, rows, nothing, width):
    sets = {}
    for r in rows:
        if r[0] is not None:
            w = (r[1] or "").encode().lower().split()
            sets[r[0]] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(docs, width).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.kept
        else:
            assert (r.component_id, r.n_shingles, r.kept) == (root[r.doc_id], len(sets[r.doc_id]), root[r.doc_id] == r.doc_id)
    assert drop_near_duplicates(docs, width).columns == docs.columns
    assert near_duplicates(nothing, width).count() == 0


def test_near_copies_of_a_family_whose_members_differ(spark):
    """A chain: neighbours are similar, its ends are not."""
    words = [f"t{k}" for k in range(260)]
    chain = spark.createDataFrame([(k, " ".join(words[k * 4 : k * 4 + 100])) for k in range(40)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(chain, 2).collect()} == {0}


def test_piece_ids_equal_the_library(docs, rows, nothing):
    import sentencepiece

    model = token_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    wanted = sorted((str(r[0]), library.encode(r[1] or ""), library.decode(library.encode(r[1] or ""))) for r in rows)
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in encode_pieces(docs, model).collect()) == wanted
    assert encode_pieces(nothing, model).count() == 0


def test_token_files_round_trip(spark, docs, rows, nothing):
    from tokenizers import Tokenizer

    path = token_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    shards = write_sequences(docs, path, new_work_dir(spark, "tokens"), length=64)
    found = read_documents(shards, docs.schema["doc_id"].dataType).orderBy("start").collect()
    start = 0
    for r, own in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*library.encode(own[1] or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (own[0], start, ids)
        start += len(ids)
    assert write_sequences(nothing, path, new_work_dir(spark, "tokens")).count() == 0


def test_special_tokens_in_texts_equal_the_library():
    from tokenizers import Tokenizer

    path, mark = token_file("byte_bpe_50k.json"), "<|endoftext|>"
    library = Tokenizer.from_file(path)
    texts = [t.replace("@", mark) for t in ("@", "@one two", "one @two", "one t@wo", "one@ two", "one @ two", "one  @  two", "one\n@\n two ", " @ @@ ", "two one@")]
    wanted = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert all(library.token_to_id(mark) in ids for ids in wanted)
    tool = WordTokenizer(path)
    assert [np.frombuffer(ids, tool.dtype).tolist() for ids in tool.encode(texts)] == wanted


def test_languages_of_mixed_text(spark, docs, nothing):
    german, english = "der hund und die katze sind nicht hier " * 40, "the dog and the cat are not here today " * 40
    model = fit_language([(german, "de"), (english, "en")] * 10)
    texts = [german, english, english + german[:80], "", None, "12 34"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in identify(made, model).collect()}
    assert [found[k].lang_pred for k in range(6)] == ["de", "en", "en", "und", "und", "und"]
    assert 0.5 < found[2].score < found[1].score <= 1
    assert identify(docs, model).count() == docs.count() and identify(nothing, model).count() == 0


def test_every_language_is_learned_whatever_its_share(spark):
    """Made-up: one language has a single short text, another very long ones."""
    long = [(k, "the dog and the cat are not here today " * 2000, "en") for k in range(30)]
    made = spark.createDataFrame([*long, (99, "hund und katze", "de"), (100, None, "fr")], "doc_id long, text string, lang string")
    passages = training_passages(made, "lang", "doc_id", "text")
    assert {label for _, label in passages} == {"de", "en"} and len(passages) <= 501
    model = learn_language(made)
    assert [found for found, _ in model.label(["hund und katze", "the cat and the dog", "hundundkatze" * 40])] == ["de", "en", "de"]


def test_all_of_a_long_word_counts():
    model = fit_language([("der hund und die katze", "de"), ("the dog and the cat", "en")] * 9)
    assert len(model.features("ab" * 500)) > 1000


def test_mix_keeps_columns_with_names_of_its_own(spark):
    made = spark.createDataFrame([(k, "a b c", "web", k, str(k)) for k in range(20)], "doc_id long, text string, source string, rows long, turns string")
    mixed = mix_sources(made)
    assert mixed.columns == [*made.columns, "mix_pass", "mix_position"]
    assert sorted(map(tuple, mixed.select(*made.columns).collect())) == sorted(map(tuple, made.collect()))


def test_grammar_tells_readings_apart():
    model = ToxicityModel({"oaf": 5.0})  # made-up term of abuse
    plain, aimed, negated, reported, clean = (np.array(model.read(t)) for t in (
        "What an oaf", "You are an oaf", "You are not an oaf", "He said you are an oaf", "A fine day. Not bad"))
    assert plain.argmax() == 0 and aimed.argmax() == 1 and negated.argmax() == 2 and reported.argmax() == 3 and not clean.any()
    assert model.score(aimed) > model.score(plain) > model.score(negated) > model.score(clean)
    assert GRAMMAR.output[0] == frozenset()


@pytest.mark.parametrize(("text", "reading"), [
    ("He said: you are an oaf", 3), ("She wrote, as always, you are an oaf", 3), ("He said so. You are an oaf", 1), ("Not today, you oaf", 1),
    ("An oaf, you see", 0), ("An oaf you are", 1), ("I will hurt you", 4), ("He said: I will hurt you", 3), ("I will not hurt you", 2), ("Beat the eggs, will you", None)])
def test_readings_follow_clauses_and_sentences(text, reading):
    """Made-up insults and threats."""
    found = ToxicityModel({"oaf": 5.0}).read(text)
    assert [k for k, x in enumerate(found) if x] == ([] if reading is None else [reading])


def test_grammar_holds_all_that_a_reading_needs():
    assert set().union(*GRAMMAR.output.values()) == {"insult", "threat", "aimed", "negated", "reported"}


def test_toxicity_of_odd_rows(docs, nothing):
    found = score_toxicity(docs, ToxicityModel({}))
    assert found.where("score between 0 and 1 and predicted = 0").count() == docs.count()
    assert score_toxicity(nothing, ToxicityModel({})).count() == 0


@pytest.mark.parametrize(("toxic", "clean", "holding"), [(10, 60, 5), (4000, 6000, 20)])
def test_terms_are_learned_from_few_and_from_many_labels(spark, toxic, clean, holding):
    """Made-up texts: 'oaf' stands in some toxic ones, 'lamp' only in near copies of one."""
    rng = random.Random(3)
    some = lambda n: " ".join(f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{rng.choice('lmnr')}" for _ in range(n))
    same = some(6)
    texts = [(f"{some(4)} oaf {some(4)}" if k < holding else f"{same} lamp {same} {some(2)}" if k < 2 * holding else some(9), 1) for k in range(toxic)]
    rows = [(k, *r) for k, r in enumerate([*texts, *[(some(9), 0) for _ in range(clean)]])]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts, labels = made.select("doc_id", "text"), made.select("doc_id", "toxic")
    terms = abusive_terms(texts, labels, "toxic", "doc_id", "text")
    assert "oaf" in terms and "lamp" not in terms
    model = learn_toxicity(texts, labels)
    assert model.score(np.array(model.read("you oaf"))) > model.score(np.array(model.read("you lamp")))


def test_labelled_copies_count_once(spark):
    texts = spark.createDataFrame([(1, "same"), (2, "same"), (2, "same"), (3, "same"), (4, None), (5, ""), (6, "other"), (6, "third"), (None, "none"), (7, "no label")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0), (5, 0), (6, 1), (9, 1)], "doc_id long, toxic int")
    found = sorted(map(tuple, distinct_texts(texts, labels, "toxic", "doc_id", "text").collect()))
    assert found == [("", 0), ("other", 1), ("same", 0), ("same", 1), ("third", 1)]
    assert learn_toxicity(texts, labels.where("toxic is null")).terms == {}


def test_quality_prefers_prose(docs, nothing):
    rng = random.Random(2)
    prose = [" ".join(f"word{rng.randrange(900)}" for _ in range(50)) for _ in range(60)]
    junk = [f"BUY{k % 3}!! " * 50 for k in range(60)]
    model = fit_quality(np.array([features(t) for t in prose[:40]]), np.array([features(t) for t in junk[:40]]), 0.5)
    assert (model.score(np.array([features(t) for t in prose[40:]])) >= 0.3).all()
    assert (model.score(np.array([features(t) for t in junk[40:]])) < 0.3).all()
    assert score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    assert keep_good(docs, model).columns == docs.columns and score_quality(nothing, model).count() == 0


def test_source_mix_keeps_all_within_the_limit(spark, docs, rows, nothing):
    made = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.when(F.col("id") < 2400, "big").otherwise("small").alias("source"))
    counts = {r[0]: r[1] for r in mix_sources(made, repeats=2.0).groupBy("source").count().collect()}
    assert counts["big"] == 2400 and counts["small"] == pytest.approx(1200, rel=0.02)
    even = {r[0]: r[1] for r in mix_sources(made, entropy=float(np.log(2)), repeats=None, budget=12_000).groupBy("source").count().collect()}
    assert even["big"] == pytest.approx(even["small"], rel=0.05)
    mixed = mix_sources(docs)
    assert mixed.where("mix_pass = 1").count() == len(rows) and mixed.where("mix_position < 0 or mix_position >= 1").count() == 0
    assert mix_sources(nothing).count() == 0


def test_tokens_are_counted_in_any_layout(spark):
    texts = {"one two three": 3, "one\ntwo\tthree": 3, "  one \n\n two ": 2, "one\u00a0two\u3000three": 3, "日本語 ok": 4, "": 1, None: 1}
    made = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in made.select(words(F.col("text"))).collect()] == list(texts.values())


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.standard_normal((300, 8)).round(1)]
    vectors[10:14] = [vectors[9]] * 4
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None, *[1.0] * 7]]
    made = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<double>")
    found = nearest(made, F.col("id") % 20 == 0, k=5, candidates=1000).collect()
    table = np.array(vectors)
    for query in range(0, 300, 20):
        scores = (table * table[query]).sum(1)
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:5]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == best
    assert len(found) == 75 and nearest(made.limit(0), F.col("id") % 20 == 0).count() == 0


def test_archives_round_trip(spark):
    page = "<p>ä</p>" * 200
    made = spark.createDataFrame([(1, "u1", page), (2, None, page), (3, "u3", "short"), (4, "u4", "short"), (5, "u5", None)], "page_id long, url string, html string")
    found = {int(r.record_id): r for r in archive_and_read(made).collect()}
    assert [(found[k].record_type, found[k].refers_to) for k in range(1, 6)] == [("revisit", "2"), *[("response", None)] * 4]
    assert found[1].payload_bytes == len(page.encode()) and found[1].payload_digest == hashlib.sha1(page.encode()).hexdigest()
    path = new_work_dir(spark, "archive")
    register(spark)
    archive_records(made).write.format("warc").mode("append").save(path)
    whole = spark.read.format("warc").load(path)
    assert whole.where("record_type = 'response' and url = 'u3'").first().payload == b"short"
    assert whole.where("record_id = '2'").first().payload == page.encode()


def test_archived_payloads_are_measured_themselves(spark):
    """Headers with a made-up digest don't hide what the payloads are."""
    made = spark.createDataFrame([(1, "u1", "page one"), (2, "u2", None)], "page_id long, url string, html string")
    path = new_work_dir(spark, "archive")
    register(spark)
    archive_records(made).withColumn("payload_digest", F.sha1(F.lit("other"))).write.format("warc").mode("append").save(path)
    found = {r.record_id: (r.payload_bytes, r.payload_digest) for r in read_archive(spark, path).collect()}
    assert found == {k: (len(t), hashlib.sha1(t).hexdigest()) for k, t in (("1", b"page one"), ("2", b""))}
