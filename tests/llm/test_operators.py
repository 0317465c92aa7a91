"""Text-corpus operators against plain Python versions of what they return.

All texts, addresses and numbers here are made up for the tests.
"""

import collections
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import decontamination, language, language_model, lines, near_duplicates, nearest, packing, personal_data, repeated_passages, url_rules

SCHEMA = "doc_id long, text string, lang string, kept string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts():
    """Random prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: "".join(rng.choice(vocabulary).capitalize() + rng.choice([" ", " ", " ", "\n", ", "]) for _ in range(n))
    passage, first = prose(30), prose(120)
    out = [prose(rng.randint(1, 150)) for _ in range(40)]
    out += [first, first, prose(10) + passage + prose(15), passage, prose(40) + "\n" + passage]
    for edits in (1, 4, 8, 12, 20, 40):
        words = first.split(" ")
        for place in rng.sample(range(len(words)), min(edits, len(words))):
            words[place] = rng.choice(vocabulary)
        out.append(" ".join(words))
    out += [None, "", " \n\t", "one", "ONE", "one two", "x " * 60, "a b " * 30, "é ü   ß", prose(5000), "!!! ??? 123"]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else "xx", "clash", None) for i, t in texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, size):
    def shingles(text):
        words = WORD.findall(lower(text))
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: shingles(t) for i, t in texts()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicates(docs, shingle_words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_repeated_passages_match_a_window_scan(docs):
    seen, expected = set(), {}
    for i, text in texts():
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected


def test_repeated_rows_are_not_their_own_repeats(docs):
    once = repeated_passages.remove_repeated_passages(docs).collect()
    twice = repeated_passages.remove_repeated_passages(docs.union(docs)).collect()
    assert sorted(twice) == sorted(once + once)


def test_benchmark_passages_match_a_window_scan(spark, docs):
    rows = texts()
    long, short = PLAIN.findall(lower(rows[49][1])), PLAIN.findall(lower(rows[3][1]))
    items = [("b", " ".join(long[5:40]).upper()), ("a", " ".join(short[:4])), ("c", "never seen words here"), ("d", None), (None, "one two"), ("e", "")]
    windows = collections.defaultdict(set)
    for name, text in items:
        words = PLAIN.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(name)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, benchmark, cut=True).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        words, hit, names = PLAIN.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    names |= owners - {None}
        assert (found[i].n_words, found[i].n_hit, found[i]["items"] or []) == (len(words), len(hit), sorted(names))
        assert PLAIN.findall(lower(found[i].text)) == [w for k, w in enumerate(words) if k not in hit]
        assert hit or found[i].text == text


def test_several_benchmark_blocks_give_the_same_result(docs, spark, monkeypatch):
    items = [(str(k), " ".join((t or "").split()[:15])) for k, t in texts()[:12]]
    benchmark = spark.createDataFrame(items, "item_id string, text string").coalesce(1)
    columns = ["doc_id", "n_words", "n_hit", "items"]
    whole = decontamination.find_passages(docs, benchmark).select(columns).collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    assert sorted(decontamination.find_passages(docs, benchmark).select(columns).collect()) == sorted(whole)


PEOPLE = [
    "mail jo.doe@mail.example.com now, a@b.c_x@d.example or @x.y z@nodot",
    "1.2.3.4.5.6.7.8 and 300.1.1.1 then 010.0.0.255",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and +1 (555) 010-9999 +12",
    "9" * 20000 + " " + "a." * 20000 + "b@c.de",
    "𝔘nicode ü@ü.de ü@example.org",
    None,
    "",
]


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for order, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text or ""):
            digits = [int(d) for d in re.sub("[^0-9]", "", match[0])]
            doubled = sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
            if {
                "email": True,
                "ip": kind != "ip" or max(map(int, match[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and doubled % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[kind]:
                found.append((match.start(), order, match.end()))
    return sorted(found)


def test_strict_personal_data_matches_plain_patterns(spark):
    people = PEOPLE[:3] + ["9" * 3000 + " " + "a." * 300 + "b@c.de"] + PEOPLE[4:]
    frame = spark.createDataFrame(list(enumerate(people)), "doc_id long, text string")
    for row in personal_data.find_personal_data(frame).collect():
        assert [tuple(s) for s in row.base] == plain_spans(people[row.doc_id])
        assert set(row.base) <= set(row.spans)


def test_very_long_runs_are_searched(spark):
    frame = spark.createDataFrame(list(enumerate(PEOPLE)), "doc_id long, text string")
    assert personal_data.find_personal_data(frame).count() == len(PEOPLE)


def test_contexts_discover_numbers_without_a_country_code(spark):
    known = [(k, f"please dial +1 (555) 010-{1000 + k} today") for k in range(60)]
    new = [(100, "please dial 555-010-7777 today"), (101, "serial 555-010-8888 made"), (102, "serial 1 made")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(known + new, "doc_id long, text string")).collect()}
    assert personal_data.KINDS[found[100].spans[0].kind] == "phone" and not found[100].base
    assert (found[100].spans[0].start, found[100].spans[0].end) == (12, 24)
    assert not found[101].spans and not found[102].spans


def test_url_rules(spark):
    urls = {
        "http://A.Example.com/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://m.www.example.com/en/1#t": ("m.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"),
        "http://a.net/esx": ("a.net", "/esx", None, "allow"),
        "a.net/es/1": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", None, "block")]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate([*urls, "http://a.net/es/1"])], "page_id long, url string, rule string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in found)
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_neighbours_are_found_and_measured(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16)) * 4
    vectors = (centres[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 16))).astype(np.float32)
    vectors[500:900] = vectors[500]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [None] * 16), (9003, [float("nan")] * 16), (9004, [1.0, 2.0]), (9005, [])]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for row in nearest.nearest_neighbours(frame, frame.where("vec_id % 100 = 0 OR vec_id > 8999")).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row["rank"], row.vec_id, row.score))
    assert sorted(found) == list(range(0, 6000, 100))
    hits = 0
    for query, rows in found.items():
        gaps = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        best = [k for k in np.lexsort([np.arange(6000), gaps]) if k != query][:10]
        hits += len({r[1] for r in rows} & set(best))
        assert [r[0] for r in rows] == list(range(1, 11))
        assert all(math.isclose(r[2], gaps[r[1]], rel_tol=1e-12, abs_tol=1e-12) for r in rows)
    assert hits >= 0.95 * 10 * len(found)


def test_each_shard_is_searched_in_one_task(spark, monkeypatch, capsys):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 100)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 5)
    vectors = np.random.default_rng(4).normal(size=(400, 4)).astype(np.float32)
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(frame, frame.where("vec_id % 4 = 0"), k=3)
    found.explain()
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out) == ["4"]
    gaps = np.sqrt(((vectors[::4, None].astype(float) - vectors[None].astype(float)) ** 2).sum(2))
    gaps[np.arange(100), np.arange(0, 400, 4)] = np.inf
    expected = {(4 * query, rank + 1, int(k)) for query, row in enumerate(gaps) for rank, k in enumerate(row.argsort()[:3])}
    assert len(expected & {(r.query_id, r["rank"], r.vec_id) for r in found.collect()}) >= 0.95 * len(expected)


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(5)
    parts = {"aa": ["tion", "the", "ing", "wh", "ou"], "bb": ["sch", "über", "ung", "ein", "tz"], "cc": ["ción", "que", "llo", "ñ", "os"]}
    prose = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(n))
    rows = [(k, prose(lang := rng.choice(list(parts)), rng.randint(3, 80)), lang) for k in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.learn_languages(frame.where("doc_id < 400"))
    found = language.predict_language(frame.where("doc_id >= 400"), filters).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found) and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "é")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.predict_language(odd, filters).orderBy("doc_id").collect()] == [True, True, True, False]
    assert {r.lang_pred for r in language.predict_language(odd, language.learn_languages(empty)).collect()} == {"und"}


def test_texts_too_short_to_judge_keep_their_language(spark):
    rows = [(k, "the words of a plain sentence", "en") for k in range(20)] + [(20, "Re.", "fr"), (21, "A.", None), (22, "12", "en")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, frame, "").collect()}
    assert left[20] == "fr" and left[21] is None and 22 not in left


def test_likelihoods_match_plain_counts_and_sum_over_states(spark, docs):
    model = language_model.train_model(docs.where("doc_id % 3 > 0"), states=3, steps=2)
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in texts()}
    counts = collections.Counter(w for i, own in tokens.items() if i % 3 for w in own)
    assert (model.tokens, model.words) == (counts.total(), len(counts))
    for row in language_model.score_texts(docs, model).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own)
        assert (row.n_tokens, row.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
    classes, states = np.array([5, 9, 5, 0]), model.states
    paths = np.ndindex(*[3] * len(classes))
    total = sum(states.start[p[0]] * np.prod([states.emit[c, s] for c, s in zip(classes, p)]) * np.prod([states.move[a, b] for a, b in zip(p, p[1:])]) for p in paths)
    assert math.isclose(states.log10_likelihood(classes, np.array([0, 4]))[0], math.log10(total), rel_tol=1e-9)


def test_patience_alignment():
    assert lines.align([1, 2, 3, 4, 5], [9, 2, 3, 8, 5]) == [(1, 1, 2), (4, 4, 1)]
    assert lines.align([1, 2, 3], [3, 1, 2]) == [(0, 1, 2)]
    assert lines.align([7, 7, 7], [7, 7]) == [(0, 0, 2)]
    assert lines.align([], [1]) == [] and lines.align([1], [2]) == []


def test_lines_stay_in_the_earliest_document(docs):
    found = {r.doc_id: r for r in lines.delete_repeated_lines(docs, least_bytes=20).collect()}
    left = {line for r in found.values() for line in (r.text or "").split("\n")}
    for i, text in texts():
        assert {line for line in (text or "").split("\n") if line} <= left
        assert found[i].n_deleted or found[i].text == text
    assert found[41].n_deleted == found[41].n_lines > 0 and found[40].n_deleted == 0


def test_blocks_are_found_behind_earlier_holders_of_their_lines(spark):
    one, two, long, tail = "first half of a shared block", "second half of a shared block", "a line that is long enough to be deleted on its own", "its tail"
    rows = [(1, f"{one}\nother"), (2, f"else\n{two}"), (3, f"{long}\nalone\n{tail}"), (4, f"x\n{one}\n{two}\n{long}\n{tail}"), (5, f"y\n{one}\n{two}\nz\n{long}\n{tail}")]
    found = {r.doc_id: r.text for r in lines.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {**dict(rows[:3]), 4: f"x\n{one}\n{two}\n{tail}", 5: "y\nz"}


def test_repeated_and_moved_passages_are_deleted(spark):
    p, q = "a passage that one of the texts has more than once, or elsewhere", "another passage,\nin two lines that are long enough together"
    rows = [(1, f"u\n{p}\nv\n{p}\n{q}\nw"), (2, f"x\n{p}\ny"), (3, f"{q}\nx\n{q}\nz\n{p}\nin two lines")]
    found = {r.doc_id: r.text for r in lines.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "x\ny", 3: "x\nz\nin two lines"}


def test_every_token_is_packed_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    own, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for row in packing.pack_documents(docs, capacity=256).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        own[row.doc_id].append((row.start, ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in texts():
        assert sum((ids for _, ids in sorted(own[i])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for pieces in sequences.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and pieces[0][0] == 0
        assert (total := sum(n for _, n in pieces)) <= 256 and total & (total - 1) == 0


def test_related_documents_of_different_partitions_share_sequences(spark):
    # Made-up texts: each partition has one text on each subject.
    chance = random.Random(2)
    subjects = [["".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for _ in range(30)]
    rows = [(part * 30 + i, " ".join(chance.sample(own, 12))) for part in range(8) for i, own in enumerate(subjects)]
    spread = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "doc_id long, text string")
    sequences = collections.defaultdict(set)
    for row in packing.pack_documents(spread, capacity=256).collect():
        sequences[row.sequence_id].add(row.doc_id)
    met = {a for own in sequences.values() for a in own for b in own if a != b and a % 30 == b % 30}
    assert len(met) > 0.8 * len(rows)


def test_words_learned_together_have_their_own_tokens():
    # Made-up words of letters that change their number when normalized, marks,
    # control characters, other white space and special tokens.
    chance = random.Random(1)
    letters = "abZÉİßǅक़ʼn'’std.,%-_09²½ﬁ한ᄀ🙂\u0301\u0085\u2003\x00\x1c|<>"
    word = lambda: "".join(chance.choices(letters, k=chance.choice([1, 2, 3, 8])))
    texts = [" ".join(word() for _ in range(chance.choice([0, 1, 5, 700]))) for _ in range(40)] + ["<|endoftext|> a<|startoftext|>b", None]
    texts += ["Été, (été) ÉTÉ!? well-known Well, 'Well' it's IT'S. don't-", "well .,;. Ünü-- a) \"b\""]
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text, ids in zip(texts, tokenizer.encode(pa.array(texts))):
        assert ids.tolist() == tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


def test_twice_the_text_gives_twice_the_portions():
    token, second = np.zeros(50_000, np.int64), np.arange(50_000) % 997
    groups = [len(np.unique(packing.portions(token, second, share))) for share in (1 / 100, 1 / 200)]
    assert groups == pytest.approx([100, 200], rel=0.02)


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    model = language_model.train_model(empty)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        near_duplicates.near_duplicates(empty),
        repeated_passages.remove_repeated_passages(empty),
        decontamination.find_passages(empty, benchmark),
        lines.delete_repeated_lines(empty),
        packing.pack_documents(empty),
        personal_data.find_personal_data(empty),
        language_model.score_texts(empty, model),
        nearest.nearest_neighbours(vectors, vectors),
    ]
    assert [r.count() for r in results] == [0] * len(results)


CLASHING = ["digest", "hits", "has_letters", "score", "n_words", "n_hit", "items", "n_lines", "n_deleted", "lang_pred", "other_columns"]


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    docs = docs.select("*", *(F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in CLASHING))
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(str(tmp_path / "documents.parquet"))
    passage = " ".join((texts()[5][1] or "").split()[:20])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stage_docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = stage_docs.count()
        stage(spark, stage_docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        after = spark.read.parquet(str(tmp_path / name))
        assert after.columns == stage_docs.columns and 0 < after.count() <= before
        assert after.where("n_chars <> length(text)").count() == 0
        assert after.where(" OR ".join(f"{name} <> concat('{name}', doc_id)" for name in CLASHING)).isEmpty()
        stage_docs = after
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in stage_docs.select("doc_id").collect()}
