"""Corpus operators against brute force, round trips and rows with odd values. All texts are made up."""

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from booktrail.llm import chat, decontaminate, language, lines, main_text, mixing, near_duplicates, personal_data, quality, repeated_spans

SCHEMA = "doc_id long, text string, n_tokens string"
random.seed(5)
WORDS = ["".join(random.choices("abcdefghij", k=5)) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


LONG = prose(120, 1)
DOCS = [(1, LONG, "x"), (2, LONG + " more", "x"), (2, LONG + " more", "x"), (3, None, None), (4, "", "x"), (None, prose(80, 2), "x"),
        (6, prose(90, 3) + "\n" + LONG, None), (7, " \t\n", "x"), (8, "short", "x"), (9, "short", "x"), (10, "w" * 30_000, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {(1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (None, None, False), (6, 6, True), (7, 7, True), (8, 8, True),
                   (9, 8, False), (10, 10, True)}
    kept = near_duplicates.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 6, 8, 10] or kept.count() == 8
    assert near_duplicates.near_duplicates(empty).collect() == []


def test_links_of_a_tile_match_all_pairs():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 2**63, 300, dtype=np.uint64))
    sets = [np.unique(np.concatenate([rng.choice(base, 260, replace=False), rng.integers(0, 2**63, k, dtype=np.uint64)])) for k in range(0, 90, 3)]

    def groups(links):
        up = list(range(len(sets)))
        for a, b in links:
            old, new = up[a], up[b]
            up = [new if x == old else x for x in up]
        return {frozenset(i for i, x in enumerate(up) if x == g) for g in up}

    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))]
    assert groups(near_duplicates.similar_links(sets)) == groups(pairs)


def test_repeated_spans(docs, empty):
    first = {}
    for i, text, _ in DOCS:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(first.get(data[k:k + 50], 2**63), i or 2**62)
    want = set()
    for i, text, _ in DOCS:
        data = (text or "").encode()
        gone = {j for k in range(len(data) - 49) if first[data[k:k + 50]] < (i or 2**62) for j in range(k, k + 50)}
        runs = sum(1 for j in gone if j - 1 not in gone)
        want.add((i, len(data), len(gone), runs, hashlib.sha256(bytes(c for j, c in enumerate(data) if j not in gone)).hexdigest()))
    assert {tuple(r)[:5] for r in repeated_spans.repeated_spans(docs).collect()} == want
    assert repeated_spans.repeated_spans(empty).collect() == []


@pytest.mark.parametrize("shard", [100, 10**6])
def test_shards_match_each_other(shard):
    rng = random.Random(2)
    base = "".join(rng.choices("ab", k=400))
    sizes = [rng.randint(1, 40) for _ in range(12)]
    texts = [base[a:a + n + 49].encode() for n, a in ((n, rng.randint(0, 200)) for n in sizes)]
    rows = np.array([(k, rng.randint(0, 5), 0, n) for k, n in enumerate(sizes)], dtype=repeated_spans.TEXT)
    got = {(r, j) for r, a, b in repeated_spans.earlier_copies(rows, texts, shard) for j in range(a, b)}
    first = {}
    for k, t in enumerate(texts):
        for i in range(len(t) - 49):
            first[t[i:i + 50]] = min(first.get(t[i:i + 50], 99), int(rows["doc"][k]))
    assert got == {(k, j) for k, t in enumerate(texts) for i in range(len(t) - 49) if first[t[i:i + 50]] < rows["doc"][k] for j in range(i, i + 50)}


def test_lines(spark, empty):
    line = prose(20, 9)
    rows = [(2, f"Hi.\n{line}\nend"), (1, line), (3, "Hi.\n" + line[:-6] + " other"), (4, None), (5, "")]
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (line, 0), 2: ("Hi.\nend", 1), 3: ("", 2), 4: (None, 0), 5: ("", 0)}
    assert lines.dedupe_lines(empty).collect() == []


def test_short_lines_stay_once(spark):
    rows = [(1, "Read more\n\nOne.\n  \nTwo."), (2, "One.\n\nThree.\n  \nRead more"), (3, "read more\nTwo")]
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("\nThree.\n  ", 2), 3: ("Two", 1)}


def test_lines_compares_all_of_a_band(spark):
    line = prose(27, 12)
    rows = [(0, line)]
    for k in range(1, 400):  # a run of two characters differs from the line, and most differ too much from each other
        at = 2 * k % 156
        rows.append((k, line[:at] + f"{chr(65 + k // 20)}{chr(75 + k % 20)}" + line[at + 2:]))
    got = lines.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed = 0").collect()
    assert [r.doc_id for r in got] == [0]


def test_long_groups_meet_in_parts():
    n = 3 * lines.TILE
    component = [0] * (2 * lines.TILE) + list(range(1, lines.TILE + 1))
    batches = [pa.RecordBatch.from_pydict({"group": [7] * n, "component": component, "line": list(range(n))}),
               pa.RecordBatch.from_pydict({"group": [7, 9, 9], "component": [n, 4, 5], "line": [n, 4, 5]})]
    tiles = {}
    for batch in lines._tiles(iter(batches)):
        for tile, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            tiles.setdefault(tile, []).append(line)
    assert max(map(len, tiles.values())) < 1.5 * lines.TILE
    met = np.zeros((n + 1, n + 1), dtype=bool)
    for members in tiles.values():
        met[np.ix_(members, members)] = True
    component = np.array([*component, n])
    assert met[component[:, None] != component].all() and [4, 5] in tiles.values()
    assert not met[:lines.TILE // 2, lines.TILE:3 * lines.TILE // 2].any()


def test_lines_match_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for k in range(300):  # chains of changed copies, so that many links do not touch a group's leader
        old = texts[rng.randrange(len(texts))] if texts and k % 10 else prose(14, 500 + k)
        at = rng.randrange(len(old) - 6)
        texts.append(old[:at] + "".join(rng.choices("xyz", k=3)) + old[at + 3:])
    sets = [{t[i:i + lines.SHINGLE] for i in range(len(t) - lines.SHINGLE + 1)} for t in texts]
    up = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= lines.PERCENT * len(sets[i] | sets[j]) and up[i] != up[j]:
                low, high = sorted((up[i], up[j]))
                up = [low if x == high else x for x in up]
    got = lines.dedupe_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("n_removed = 0").collect()
    assert {r.doc_id for r in got} == set(up)


def test_benchmark(spark, docs, empty):
    item = prose(20, 3)
    bench = spark.createDataFrame([(1, item.upper()), (2, item[:30] + "#" + item[31:]), (3, prose(20, 77)), (4, None), (5, "")], "item_id long, text string")
    got = {tuple(r)[:3] for r in decontaminate.benchmark_matches(docs, bench).collect()}
    assert got == {(6, 1, 0), (6, 2, 1)}
    assert decontaminate.drop_contaminated(docs, bench).count() == len(DOCS) - 1
    assert decontaminate.benchmark_matches(empty, bench).collect() == []


def test_quality_counts(spark, docs):
    text = "a b c d e\nx # y\na b c d e\nx # y\n" + prose(60, 4)
    row = quality.judge_quality(spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string")).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (76, 2, 2, 16, True)
    assert quality.judge_quality(docs.selectExpr("*", "string(null) lang")).count() == len(DOCS)


def test_common_words_of_any_length(spark, empty):
    # made-up texts: words of many letters, each of several bytes
    text = "который человек " * 30 + "слово"
    block = next(quality.blocks(pa.array([text])))
    words = quality.word_hashes(block, *block.words()[:2]).view(np.int64)
    _, common, shares = quality.language_references(spark.createDataFrame([(text, "ru")], "text string, lang string"))["ru"]
    assert set(common) == set(words) and sorted(shares)[-2:] == [30 / 61] * 2
    assert quality.judge_quality(empty.selectExpr("*", "string(null) lang")).collect() == []


def test_language(spark, docs):
    labelled = spark.createDataFrame([("en", "the house and the garden with them"), ("de", "das Haus und der Garten mit ihnen")], "lang string, text string")
    got = {r.text: r.lang_pred for r in language.identify_languages(
        spark.createDataFrame([("the garden",), ("der Garten",), ("12 !",), (None,)], "text string"), language.learn_languages(labelled)).collect()}
    assert got == {"the garden": "en", "der Garten": "de", "12 !": "und", None: "und"}


def test_more_languages_than_bits_in_a_word(spark):
    # made-up languages, each with letters of its own; the last has one text, many times over
    texts = [(f"l{k:02d}", "".join(chr(0x4E00 + 40 * k + i) for i in range(30))) for k in range(70)]
    rows = texts + [texts[-1]] * (2 * language.LEARNED_TEXTS)
    filters = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    got = {r.lang: r.lang_pred for r in language.identify_languages(spark.createDataFrame(texts, "lang string, text string"), filters).collect()}
    assert got == {lang: lang for lang, _ in texts}


def test_personal_data(spark):
    # made-up people and numbers; the last of them is in no notation that the fixed patterns know
    rows = [(i, f"{prose(9, i)} hotline +1 (555) 010-{i:04d} {prose(5, i)}") for i in range(8)] + [(8, "mail a.b@example.com, 10.0.0.300"), (9, None)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].n_phone for i in range(8)] == [1] * 8
    assert (got[8].fixed, got[8].n_ip, got[9].fixed) == (["email:5:20"], 0, [])


def test_fixed_patterns_match_a_plain_search():
    # made-up texts of the characters that matter to the patterns
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "@", ".", "b.c", "_", "1", "255", "256", "0", "1.2.3.4", " ", "-", "é", "\n"], k=12))
        want = [("email", *m.span()) for m in personal_data.EMAIL.finditer(text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
        assert [s for s in personal_data.fixed_spans(text) if s[0] in ("email", "ip")] == want


@pytest.mark.parametrize("text", ["1" * 10**6, "1.2.3." + "9" * 5000 + "0001", "字" * 10**6, "a" * 10**6 + "@", "." * 10**6 + "@", "tel 555-0123 " * 50_000,
                                  "+1 555 010 1234, 10.0.0.1; " * 30_000, "7 " * 500_000], ids=range(8))
def test_long_texts_take_seconds(text):
    # made-up texts, each of which is slow to search if every character may begin a match
    start = time.monotonic()
    list(personal_data.instances(text))
    assert time.monotonic() - start < 20


def test_personal_data_in_new_notations(spark):
    # made-up numbers: most after "phone" are international, all after "tel" are local
    numbers = [f"phone +1 (555) 010-{i:04d}" for i in range(20)] + [f"phone 555-01{i}" for i in range(10, 15)] + [f"tel 555-01{i}" for i in range(10, 16)]
    rows = [(i, f"{prose(9, i)} {n} {prose(5, i)}") for i, n in enumerate(numbers)] + [(50 + i, f"{prose(4, i)} on 2024-01-{i + 10} on {prose(4, i)}") for i in range(5)]
    got = {r.doc_id: r.learned for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = {i: [f"phone:{text.index('555-')}:{text.index('555-') + 8}"] if i >= 20 else [] for i, text in rows if i < 31}
    assert got == want | {50 + i: [] for i in range(5)}


def test_main_text():
    body = "<p>" + prose(60, 8) + " &amp; more</p>"
    page = f"<body><nav><a>Home</a></nav><div class='cookie-notice'>{body}</div><article><h1>Head</h1>{body}<ul><li>one<li>two</ul></article><footer>x</footer>"
    assert main_text.main_text(page) == f"Head {prose(60, 8)} & more one two"
    assert main_text.main_text("") == ""


@pytest.mark.parametrize("element", ["article", "main"])
def test_main_text_keeps_what_stands_beside_an_inner_block(element):
    page = f"<body><nav>Home</nav><{element}><h1>Head</h1><div><p>{prose(60, 8)}</p><p>{prose(60, 9)}</p></div><p>End</p></{element}><footer>x</footer>"
    assert main_text.main_text(page) == f"Head {prose(60, 8)} {prose(60, 9)} End"


def test_main_text_in_elements_with_telling_names():
    body, talk = f"<p>{prose(60, 8)}</p>", f"<div id='comments'><article>{prose(70, 9)}</article></div>"
    article = f"<article><div class='post-header'><h1>Head</h1></div>{body}<div class='share'>Tell all</div></article>"
    side = f"<div class='sidebar'>{prose(8, 2)}</div>"
    want = f"Head {prose(60, 8)}"
    assert main_text.main_text(f"<body><div class='layout has-sidebar'>{side}{article}{talk}</div></body>") == want
    assert main_text.main_text(f"<body>{side}{article}{talk}</body>") == want
    assert main_text.main_text(f"<body><div class='layout has-sidebar'>{side}<h1>Head</h1>{body}</div></body>") == want
    assert main_text.main_text(f"<body><main><div class='with-sidebar'><h1>Head</h1>{body}</div>{side}</main></body>") == want


@pytest.mark.parametrize("start", ["<div>", "<div class='ad'>", "<b>", "<b><p>x</p>", "</i><div>"])
def test_many_open_elements_take_seconds(start):
    began = time.monotonic()
    main_text.main_text((start + "text ") * 100_000)
    assert time.monotonic() - began < 30


def test_main_text_of_tables(spark):
    # made-up pages; the table's own text column gives way to the result
    pages = spark.createDataFrame([(1, None, "a", "n"), (2, "", "b", "n"), (3, f"<p>{prose(30, 1)}", "c", None)], "page_id long, html string, text string, url string")
    got = main_text.extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert {tuple(r) for r in got.collect()} == {(1, "n", "", 0), (2, "n", "", 0), (3, None, prose(30, 1), 179)}
    assert main_text.extract_main_text(pages.where("page_id > 3")).collect() == []


def test_chat_round_trip(spark):
    # made-up turns with control strings inside
    for _ in range(2000):
        text = "".join(random.choices(["<", "|", ">", "[INST]", chat.START, "</s>", "s", chat.GUARD, "a"], k=6))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in (*chat.CONTROL, chat.START, chat.END))
    records = ['{"id": 1, "prompt": "hi", "completion": "yo"}', '{"id": 2, "messages": [{"role": "user", "content": "<|end|>"}]}',
               '{"id": 3, "instruction": "add", "input": "1 2", "output": "3"}']
    got = {r.conv_id: (r.n_turns, r.loss_chars, r.turns_sha256) for r in chat.read_back(
        chat.format_chats(spark.createDataFrame([(r,) for r in records], "record string"))).collect()}
    assert got == {1: (2, 2, hashlib.sha256(b"user\nhi\nassistant\nyo\n").hexdigest()), 2: (1, 0, hashlib.sha256(b"user\n<|end|>\n").hexdigest()),
                   3: (2, 1, hashlib.sha256(b"user\nadd\n1 2\nassistant\n3\n").hexdigest())}


def test_mixing(spark, docs, empty):
    rows = [(i, prose(40, i) + (" nasty" * 3 if i % 4 == 0 else "")) for i in range(80)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")
    out = mixing.mix_domains(spark.createDataFrame(rows, "doc_id long, text string"), labels, {"clean": 0.9, "toxic": 0.1}).toPandas()
    assert abs((out.rate * out.n_tokens * out.p_toxic).sum() / out.n_tokens.sum() - 0.1) < 1e-3
    assert mixing.mix_domains(docs, labels).count() == len(DOCS)
    assert mixing.mix_domains(empty, labels).collect() == []
