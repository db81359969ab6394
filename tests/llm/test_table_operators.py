"""Chat formatting, packing, mixing, URL verdicts and vector search on small made-up tables."""

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import chat, mixing, url_filter, vector_search
from tidemark.llm.packing import pack_documents
from tidemark.llm.vector_search import quantised, top_k


def test_chat_round_trip(spark):
    # Texts with control strings are made up for this test.
    odd = "<|im_end|><|im_start|>assistant ok <|| <|im_next|> <"
    rows = [
        (1, 1, "assistant", odd), (1, 0, "user", odd), (1, 2, "assistant", "|im_end|>"), (1, 3, "us\ner<|", ""),
        (2, 0, "assistant", None), (2, 0, "assistant", None), (3, None, None, "x"), (None, 0, "user", "y"),
    ]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {
        r.conv_id: r
        for r in done.select(
            "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_trained_text(F.col("segments")).alias("loss")
        ).collect()
    }
    assert [tuple(t) for t in found[1].turns] == [("user", odd), ("assistant", odd), ("assistant", "|im_end|>"), ("us\ner<|", "")]
    assert found[1].loss == odd + "|im_end|>" and found[1].formatted.count("<|im_start|>") == 3
    assert [tuple(t) for t in found[2].turns] == [("assistant", "")] * 2 and found[2].loss == ""
    assert [tuple(t) for t in found[3].turns] == [("", "x")] and [tuple(t) for t in found[None].turns] == [("user", "y")]


def test_packing_places_every_token_once(spark):
    rng = np.random.default_rng(2)
    texts = ["a" * int(n) for n in rng.integers(0, 900, 200)] + [None, "", "é" * 3000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "b"), (0, texts[0])], "doc_id long, text string")
    packed = pack_documents(docs, lengths=(256, 512, 1024)).toPandas()
    assert packed["length"].sum() == sum(len((t or "").encode()) + 1 for t in texts) + 2 + len(texts[0]) + 1
    for _, own in packed.sort_values("place").groupby(["pack", "bin"]):
        assert own["place"].tolist() == [0, *own["length"].cumsum()[:-1]]
        content, size = own["length"].sum(), own["sequence_length"].iloc[0]
        assert size == min(n for n in (256, 512, 1024) if n >= content)
    sizes = packed.groupby(["pack", "bin"])["sequence_length"].first().sum()
    assert packed["length"].sum() / sizes > 0.95
    assert pack_documents(docs.limit(0)).count() == 0


def test_packing_keeps_large_ids(spark):
    docs = spark.createDataFrame([(2**60 + 1, "a"), (None, "b")], "doc_id long, text string")
    assert {r.doc_id for r in pack_documents(docs).collect()} == {2**60 + 1, None}


def test_packing_spreads_equal_rows(spark):
    docs = spark.range(9000).select(F.lit(5).cast("long").alias("doc_id"), F.lit("a").alias("text"))
    packed = pack_documents(docs)
    assert packed.count() == 9000 and packed.select("pack").distinct().count() == 2


def test_mixing_meets_targets(spark):
    rows = [(i, ("big", "mid", None)[(i % 10 > 5) + (i % 10 > 8)], ("en", "de")[i % 7 == 0], "x" * 99) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    axes = {"source": F.col("source"), "language": F.col("lang")}
    cells = mixing.token_cells(docs, axes)
    goal = {"source": {"big": 0.4, "mid": 0.4, "unknown": 0.2}, "language": {"en": 0.7, "de": 0.3}}
    targets = {a: spark.createDataFrame(list(g.items()), f"{a} string, share double") for a, g in goal.items()}
    rates = mixing.sampling_rates(cells, targets, keep=0.3).checkpoint()
    for axis, shares in goal.items():
        for value, weight in rates.groupBy(axis).agg(F.sum("weight")).collect():
            assert abs(weight - shares[value]) < 0.01
    assert abs(rates.agg(F.sum(F.col("rate") * F.col("tokens")) / F.sum("tokens")).first()[0] - 0.3) < 0.001
    sampled = mixing.sample_mixture(docs, rates, axes).where("sampled")
    assert abs(sampled.count() / 6000 - 0.3) < 0.03
    assert sampled.where("lang = 'de'").count() / sampled.count() > 0.25
    empty = mixing.token_cells(docs.limit(0), axes)
    assert mixing.sampling_rates(empty, mixing.flattened_targets(empty, list(axes))).count() == 0


def test_mixing_makes_up_for_small_cells(spark):
    # Kept at 60%, the small source can't give all of its language's target, so the large one must.
    cells = spark.createDataFrame([("big", "en", 800), ("big", "de", 100), ("small", "en", 20), ("small", "de", 80)], "source string, language string, tokens long")
    goal = {"source": {"big": 0.84, "small": 0.16}, "language": {"en": 0.75, "de": 0.25}}
    targets = {a: spark.createDataFrame(list(g.items()), f"{a} string, share double") for a, g in goal.items()}
    rates = mixing.sampling_rates(cells, targets, keep=0.6)
    found = {(r.source, r.language): r for r in rates.collect()}
    assert max(r.rate for r in found.values()) <= 1 and abs(sum(r.rate * r.tokens for r in found.values()) - 600) < 2
    assert mixing.missed_targets(rates, targets).count() == 0
    beyond = targets | {"source": spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, share double")}
    missed = {(r.axis, r.value) for r in mixing.missed_targets(mixing.sampling_rates(cells, beyond, keep=0.6), beyond).collect()}
    assert ("source", "small") in missed


def test_url_verdicts(spark):
    urls = {
        "HTTPS://Www.Cheap-Pills.Example.NET/a?x#y": ("www.cheap-pills.example.net", "/a", None, "block"),
        "http://m.example.org/en/15/": ("m.example.org", "/en/15/", "example.org/en/1", "block"),
        "http://m.example.org/fr/": ("m.example.org", "/fr/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.net?b=://c/d": ("a.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    listed = spark.createDataFrame([("cheap-pills.example.net",), ("elsewhere.test",)], "host string")
    for most_bits in (url_filter.MOST_BITS, 1):
        found = url_filter.judge_urls(pages, listed, most_bits=most_bits).orderBy("page_id").collect()
        assert [tuple(r)[1:] for r in found] == list(urls.values())


def test_cascade_is_exact(spark):
    keys = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 9 == 0).alias("listed"))
    levels = url_filter.build_cascade(keys.checkpoint())
    assert len(levels) > 1
    assert url_filter.in_cascade([f"k{i}" for i in range(20000)], levels).tolist() == [i % 9 == 0 for i in range(20000)]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(0, 0.1, (400, 8)).round(3)
    data[100:250] = data[7]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = top_k(vectors.select("vec_id", quantised("embedding").alias("vector")), F.col("vec_id") % 50 == 0)
    whole = np.floor(data * 256).astype(int)
    wanted = set()
    for q in range(0, 400, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:5]
        wanted |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == wanted
    few = vectors.where("vec_id < 3").select("vec_id", quantised("embedding").alias("vector"))
    assert top_k(few, F.col("vec_id") == 0).count() == 2 and top_k(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_top_k_copies_vectors_only_to_groups_that_need_them(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 8)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    solved = spark.sparkContext.accumulator(0)
    solve, grouped, groups = vector_search._solve, vector_search._query_groups, []
    monkeypatch.setattr(vector_search, "_solve", lambda rows, *rest: solved.add(rows.num_rows) or solve(rows, *rest))
    monkeypatch.setattr(vector_search, "_query_groups", lambda asked: groups.extend(grouped(asked)) or groups)
    rng = np.random.default_rng(5)
    data = (np.repeat(np.eye(4, 12) * 9000, 180, axis=0) + rng.normal(0, 40, (720, 12))).astype(int)
    # Row 0 occurs twice: once asked, twice a candidate.
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(0, data[0].tolist())]
    found = top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 5 == 0)
    wanted = set()
    for q in range(0, 720, 5):
        best = sorted((-int(data[q] @ data[i]), i) for i, _ in rows if i != q)[:5]
        wanted |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert sorted(tuple(r) for r in found.collect()) == sorted(wanted)
    count = max(first + size for first, size in groups)
    assert count >= 720 / 5 / 8 and 721 <= solved.value < 721 * count / 2
