"""The text-corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

import hashlib
import itertools
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from terrasift.llm import chat_format, decontamination, hidden_markov, line_runs, main_text, near_duplicates, packing, personal_data, quality_rules, sentencepiece_codec

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "ra", "st", "lem", "dor", "vi")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, id int, row int, n_deleted_lines int, component int"


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", None if i == 2 else "host", len(t or ""), "x", 1, 2, 3, 4) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, white-space, repeated, long and near-equal texts, with names that clash with the operators' own."""
    base = prose(1)
    texts = [(1, base), (2, None), (3, ""), (4, " \t\n "), (5, base), (6, base.replace(base.split()[30], "other", 1)), (7, prose(2, 5000)), (8, "one"), (8, "one")]
    return table(spark, texts)


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(5)
    texts = []
    for g in range(12):
        base = prose(100 + g, 80).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(pick.randint(0, 9)):
                copy[pick.randrange(len(copy))] = pick.choice(WORDS)
            texts.append((len(texts), " ".join(copy)))
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in texts}
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    got = near_duplicates.near_duplicate_groups(table(spark, texts), words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == label


def test_exploded_signatures_are_never_broadcast(spark):
    """Made-up signatures: the optimizer takes them for a small table, and 48 rows come out of each."""
    sets = spark.range(200).selectExpr("id AS doc", "transform(sequence(1, 48), i -> CAST(i * (id % 3) AS INT)) AS signature")
    posts = near_duplicates.posting_lists(sets)
    assert posts.count() > 0
    assert "BroadcastHashJoin" not in posts._jdf.queryExecution().executedPlan().toString()


def test_no_table_of_documents_is_broadcast(spark):
    """Small made-up texts: the optimizer would broadcast each side, as it would the small files of millions of rows."""
    groups = near_duplicates.near_duplicate_groups(table(spark, [(i, prose(i % 3, 40)) for i in range(9)]), words=2)
    assert {r["component_id"] for r in groups.collect()} == {0, 1, 2}
    parts = near_duplicates.in_parts(spark.range(9).selectExpr("id % 3 AS block", "id AS doc"), "block", F.col("doc"))
    for df in (groups, parts):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_pieces_equal_the_library(odd):
    codec = sentencepiece_codec.PieceCodec(sentencepiece_codec.model_bytes())
    pick = random.Random(3)
    for _ in range(1500):
        text = "".join(pick.choice("  \n\tabethnisr.,!éß▁日本<s>/0x1🙂AB") for _ in range(pick.randint(0, 40)))
        assert codec.encode(text).tolist() == codec.library.encode(text)
    rows = sentencepiece_codec.encode_and_decode(odd).collect()
    assert all(r["decoded_text"] == (r["text"] or "") and r["token_ids"][-1] == codec.end_id for r in rows)


def test_expected_counts_equal_a_sum_over_all_paths():
    k, classes, pick = hidden_markov.STATES, hidden_markov.CLASSES, np.random.default_rng(1)
    model = hidden_markov.StateModel(pick.dirichlet(np.ones(k)), pick.dirichlet(np.ones(k), k), pick.dirichlet(np.ones(classes), k))
    sequences = [pick.integers(0, classes, n).astype(np.uint16) for n in (3, 1, 3)]
    want, logs = np.zeros((k, 1 + k + classes)), []
    for s in sequences:
        own, total = np.zeros_like(want), 0.0
        for path in itertools.product(range(k), repeat=len(s)):
            p = model.first[path[0]] * model.emits[path[0], s[0]]
            for a, b, x in zip(path, path[1:], s[1:]):
                p *= model.steps[a, b] * model.emits[b, x]
            total += p
            own[path[0], 0] += p
            for a, b in zip(path, path[1:]):
                own[a, 1 + b] += p
            for a, x in zip(path, s):
                own[a, 1 + k + x] += p
        want += own / total
        logs.append(math.log10(total))
    assert np.allclose(model.expected_counts(sequences), want)
    assert np.allclose(model.log_likelihoods(sequences), logs)


def test_packing_loses_no_token(odd):
    rows, pieces = packing.pack(odd, row_length=256).collect(), {}
    for r in rows:
        ids, ends = np.frombuffer(r["token_ids"], "<u2"), r["cumulative_lengths"]
        places = np.frombuffer(r["position_ids"], "<u2")
        for s, a, b in zip(r["segments"], ends, ends[1:], strict=False):
            pieces.setdefault(s["doc_id"], {}).setdefault(s["piece"], []).extend(ids[a:b].tolist())
            assert places[a:b].tolist() == list(range(b - a))
    codec = sentencepiece_codec.PieceCodec(sentencepiece_codec.model_bytes())
    for r in odd.where("doc_id <> 8").collect():
        own = pieces[r["doc_id"]]
        assert sum((own[k] for k in sorted(own)), []) == [*codec.encode(r["text"] or "").tolist(), codec.end_id]


def test_later_copies_of_long_passages_go(spark):
    passage, short = prose(9, 55), prose(10, 8)
    halves = prose(11, 30) + "\n\n" + prose(12, 30)
    texts = [(1, f"a b\n{passage}\n{short}"), (2, f"{short}\nc d\n{passage}\ne"), (3, halves), (4, f"f\n{halves}\ng"), (5, None), (6, "")]
    got = {r["doc_id"]: r["text"] for r in line_runs.without_repeated_runs(table(spark, texts)).collect()}
    assert got == {1: texts[0][1], 2: f"{short}\nc d\ne", 3: halves, 4: "f\n\ng", 5: None, 6: ""}


def test_passages_of_common_lines_go(spark):
    # Every line of the passage also stands alone in an earlier document; its last lines are short.
    lines = [*(prose(20 + i, 9) for i in range(5)), prose(30, 45), prose(31, 6), prose(32, 2)]
    passage = "\n".join(lines)
    texts = [*enumerate(lines), (20, f"a\n{passage}\nb"), (21, f"c\n\n{passage}\nd"), (22, "\n".join(lines[:5]))]
    got = {r["doc_id"]: (r["text"], r["_deleted"]) for r in line_runs.without_repeated_runs(table(spark, texts)).collect()}
    assert got == {**{i: (t, 0) for i, t in texts}, 21: ("c\n\nd", len(lines))}


def test_reparameterised_questions_are_found(spark):
    asked = "If the farmer Anna sells 12 kg of pears for 30 euros, how much does Anna get for 5 kg at the market?"
    other = asked.replace("Anna", "Boris").replace("12", "17").replace("pears", "pears")
    mixed = asked.replace("Anna", "Boris", 1).replace("12", "17")
    texts = [(1, f"{prose(1)}. {other} {prose(2)}"), (2, prose(3)), (3, asked), (4, None), (5, mixed)]
    questions = spark.createDataFrame([(7, asked), (8, None), (9, "too short")], "item_id long, text string")
    found = {r["doc_id"] for r in decontamination.leaked_questions(table(spark, texts), questions).collect()}
    assert {1, 3} <= found and not found & {2, 4}


def test_equal_numbers_may_part(spark):
    asked = "If Anna has 5 apples and 5 pears and buys 3 more apples, how many pieces of fruit does Anna have?"
    other = asked.replace("5 apples", "6 apples").replace("5 pears", "9 pears")
    questions = spark.createDataFrame([(7, asked)], "item_id long, text string")
    found = decontamination.leaked_questions(table(spark, [(1, other), (2, prose(3))]), questions).collect()
    assert [r["doc_id"] for r in found] == [1]


def test_changed_names_that_begin_sentences_are_found(spark):
    asked = "Tom has 12 apples. Tom gives 5 apples to Anna. How many apples does Tom have left?"
    other = "Ben has 17 apples. Ben gives 6 apples to Eva. How many apples does Ben have left?"
    mixed = "Ben has 17 apples. Tim gives 6 apples to Eva. How many apples does Leo have left?"
    texts = [(1, other), (2, f"{prose(1)} {other} {prose(2)}"), (3, asked.replace("How", "how")), (4, mixed), (5, prose(3))]
    found = decontamination.leaked_questions(table(spark, texts), spark.createDataFrame([(7, asked)], "item_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == {1, 2, 3}


def test_short_questions_are_found_as_whole_lines(spark):
    texts = [(1, f"{prose(1)}\nWho wrote Faust?\n{prose(2)}"), (2, f"so who wrote Faust? {prose(3)}"), (3, "who wrote faust"), (4, "Who wrote Emma?")]
    questions = spark.createDataFrame([(7, "Who wrote Faust?"), (8, "")], "item_id long, text string")
    found = decontamination.leaked_questions(table(spark, texts), questions).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 7), (3, 7)}


def test_main_text_follows_its_host(spark):
    page = '<body><nav>Menu</nav><div class="post-{n}"><h1>T &amp; t</h1><p>{text}<br>x<div class="comments">c</div></div><aside>Side</aside><form>f</form></body>'
    rows = [(i, "http://a.b/1", page.format(n=i, text=prose(i))) for i in range(5)] + [(9, None, None), (10, "http://a.b/2", "")]
    got = {r["page_id"]: r["text"] for r in main_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {**{i: f"T & t\n\n{prose(i)} x" for i in range(5)}, 9: "", 10: ""}


@pytest.mark.parametrize(
    "inner",
    [
        "<section><p>{0}</p></section><section><p>{1}</p></section>",
        "<table><tr><th>Year</th><th>Price</th></tr><tr><td>{0}</td><td>{1}</td></tr></table>",
        "<div class='start'><p>{0}</p></div><div class='rest'><p>{1}</p></div>",
    ],
)
def test_text_around_inner_containers_stays(spark, inner):
    long, short = prose(3, 200), prose(4, 40)
    article = f"<h1>Headline</h1><p>{prose(5, 12)}</p>{inner.format(long, short)}<p>{prose(6, 12)}</p>"
    page = f"<body><div><a href='/'>Home</a> <a href='/x'>{prose(7, 9)}</a></div><article>{article}</article><div>© 2020 Example Ltd, all rights reserved everywhere</div></body>"
    got = main_text.extract(spark.createDataFrame([("http://a.b/1", page)] * 2, "url string, html string")).first()["text"].split("\n\n")
    table_head = ["Year", "Price"] if "<th>" in inner else []
    assert got == ["Headline", prose(5, 12), *table_head, long, short, prose(6, 12)]


def test_headline_beside_one_section_stays():
    page = f"<body><article><h1>Headline</h1><section><p>{prose(3)}</p></section></article></body>"
    assert main_text.main_text(page, ["/body/article/section"]) == f"Headline\n\n{prose(3)}"


def test_numbers_run_into_each_other(spark):
    # Invented numbers; the card passes its checksum.
    texts = [(i, f"{prose(i, 9)} +1 (555) 555-{1000 + i} {prose(i, 3)} 4465758382889437 and {prose(i, 4)}") for i in range(300)]
    texts += [(900, "call +1 (555) 555-7777 4465758382889437 now"), (901, None), (902, prose(4))]
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert got[900]["known"] == [] and [(s["start"], s["end"], s["kind"]) for s in got[900]["spans"]] == [(5, 22, 3), (23, 39, 2)]
    assert got[901]["spans"] == [] and got[902]["spans"] == []


def test_numbers_of_many_groups_are_proposed():
    # Invented numbers.
    text = "+33 (0)1 23 45 67 89 4465758382889437"
    spans = {text[c["start"] : c["end"]] for c in personal_data.run_candidates(text, 0, len(text))}
    assert {"+33 (0)1 23 45 67 89", "4465758382889437"} <= spans


def test_rare_kinds_get_a_threshold(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "TRAINING_CANDIDATES", 100)
    rows = [(i, 0, 9, i % 2, 1.0 if i % 100 < 2 else 3.0, float(i % 2)) for i in range(3000)]
    found = spark.createDataFrame(rows, "row long, start int, end int, label int, kind double, plus double")
    found = personal_data.VectorAssembler(inputCols=["kind", "plus"], outputCol="features").transform(found)
    assert set(personal_data.train(found)[1]) == {1, 3}


def test_unconfirmed_formats_are_scored(spark):
    # Invented numbers and addresses.
    texts = [(i, f"{prose(i, 5)} +1 ({200 + i}) 555-{1000 + i} {prose(i, 3)} {WORDS[i % 36]}{i}@mail.example.com and 4465758382889437 {prose(i, 4)}") for i in range(300)]
    odd = {900: "(743) 555-3824", 901: "743-555-3824", 902: "anna@müller.example"}
    plain = {910: "2024-05-12", 911: "1700000000", 912: "2321bac4d15ec8f904339559af9", 913: "a@b", 914: "4465 7583 8288 9438"}
    texts += [(i, f"so {x} now") for i, x in (odd | plain).items()] + [(920, "743-555-3824 843-555-3825")]
    got = {r["doc_id"]: [(s["start"], s["end"], s["kind"]) for s in r["spans"]] for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert {i: got[i] for i in odd} == {900: [(3, 17, 3)], 901: [(3, 15, 3)], 902: [(3, 22, 0)]}
    assert {i: got[i] for i in plain} == dict.fromkeys(plain, [])
    assert got[920] == [(0, 12, 3), (13, 25, 3)]


def test_repeated_windows():
    text = " ".join([*prose(1, 10).split(), *prose(2, 9).split(), "x", *prose(2, 9).split()])
    words = text.split()
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    assert quality_rules.measure_text(text)["n_repeat_words"] == len(inside) == 18
    assert set(quality_rules.measure_text(None).values()) == {0}


def test_chat_text_is_read_back(spark):
    texts = ["<|end|> \\<|", "<\\|turn|>", None, "", "a<"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    from pyspark.sql import functions as F

    got = out.select("valid_order", chat_format.read_turns(F.array_join("segments.text", "")).alias("t")).first()
    assert [(t["role"], t["text"]) for t in got["t"]] == [(r[2], r[3] or "") for r in rows]
    assert got["valid_order"] is False  # it ends with the user


def test_stages_take_odd_and_empty_tables(spark, odd, tmp_path):
    spark.createDataFrame([(1, prose(77, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (odd, odd.where("false")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, str(tmp_path))
            assert kept.columns == docs.columns, name
            ids = {r["doc_id"] for r in kept.collect()}
            assert ids <= {r["doc_id"] for r in docs.collect()}
        hidden_markov.score(docs).collect()
        personal_data.find_personal_data(docs).collect()
        packing.pack(docs).collect()


def test_tokens_are_split_at_ascii_white_space():
    texts = [None, "", " \t\n", "\x0b a\x0c", "A\x1cB é É \x00    x", "one one\r\nTWO"]
    for text, codes in zip(texts, hidden_markov.token_codes(pa.array(texts, pa.string())), strict=True):
        words = (text or "").encode().lower().split()
        assert codes.view(np.uint64).tolist() == [hidden_markov.word_code(w) for w in [*words, b" "]]


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_personal_data_digests_equal_plain_patterns(spark, data_root):
    got = personal_data.personal_data_job(spark, f"{data_root}/odd").collect()
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    assert len(got) == len(texts)
    for r in got:
        text, found = texts[r["doc_id"]], []
        for kind, pattern in enumerate((EMAIL, IP, personal_data.CARD, personal_data.PHONE)):
            digits = lambda m: re.sub("[^0-9]", "", m[0])
            right = (lambda m: True, lambda m: all(int(p) <= 255 for p in m[0].split(".")), lambda m: personal_data.is_card(m[0]), lambda m: 9 <= len(digits(m)) <= 15)[kind]
            found += [(*m.span(), kind) for m in pattern.finditer(text) if right(m)]
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [sum(k == kind for *_, k in found) for kind in range(4)]
        written = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, b, k in sorted(found, key=lambda s: (s[0], s[2])))
        assert r["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()


def test_personal_data_in_text_without_spaces():
    pick = random.Random(2)
    for _ in range(3000):
        text = "".join(pick.choice("ab.@@ -1<é%") for _ in range(pick.randint(0, 30)))
        assert list(personal_data.emails(text)) == [m.span() for m in EMAIL.finditer(text)]
        assert list(personal_data.at_words(text)) == [m.span() for m in re.finditer(r"[^\s@<>]+@[^\s@<>]+", text)]
        numbers = text.translate({97: "2", 98: "3", 64: "."})
        assert [m.span() for m in personal_data.IP.finditer(numbers)] == [m.span() for m in IP.finditer(numbers)]
    began = time.perf_counter()
    for letter in ("a", "長", "1"):
        text = letter * 100_000 + " a@b.example " + letter * 100_000
        assert (text.index("@") - 1, text.index("@") + 10, 0) in personal_data.pattern_spans(text)
        personal_data.candidates(text, [])
    assert time.perf_counter() - began < 3


def plainly_cut(texts: list[tuple[int, str]]) -> dict[int, str]:
    """Texts without later copies of 50 words or more: every run of lines is compared with every earlier place."""
    rows = {i: t.split("\n") for i, t in texts}
    places = {i: [k for k, line in enumerate(rows[i]) if line.split()] for i in rows}
    first, cut = {}, {i: set() for i in rows}
    for i in sorted(rows):
        own = places[i]
        for a in range(len(own)):
            words, run = 0, []
            for b in range(a, len(own)):
                run.append(rows[i][own[b]])
                words += len(run[-1].split())
                if words < 50:
                    continue
                doc, end = first.setdefault(tuple(run), (i, own[b]))
                if (doc, end) != (i, own[b]):
                    cut[i] |= {k for k in own[a : b + 1] if doc != i or k > end}
                if words - len(run[0].split()) >= 50:  # longer runs are covered by shorter ones
                    break
    return {i: "\n".join(line for k, line in enumerate(rows[i]) if k not in cut[i]) for i in rows}


def test_repeated_runs_equal_brute_force(spark):
    pick = random.Random(12)
    lines = [prose(200 + i, pick.choice([1, 4, 9, 15, 60])) for i in range(25)] + [""] * 2
    texts = []
    for i in range(60):
        text = [pick.choice(lines) for _ in range(pick.randint(1, 12))]
        if i > 5 and pick.random() < 0.7:
            other = texts[pick.randrange(len(texts))][1].split("\n")
            at = pick.randrange(len(other))
            text[pick.randrange(len(text)) :] = other[at : at + pick.randint(1, 9)]
        texts.append((i, "\n".join(text)))
    texts.append((60, "\n".join([prose(1, 10)] * 12)))  # the first copy of 50 words stays
    got = {r["doc_id"]: r["text"] for r in line_runs.without_repeated_runs(table(spark, texts)).collect()}
    want = plainly_cut(texts)
    assert got == want and want[60].count("\n") == 4 and sum(want[i] != t for i, t in texts) > 20


def test_many_equal_lines_take_seconds(spark):
    text = "\n".join([prose(1, 10)] * 32_000)
    began = time.perf_counter()
    got = {r["doc_id"]: r["_deleted"] for r in line_runs.without_repeated_runs(table(spark, [(1, text), (2, text)])).collect()}
    assert got == {1: 31_995, 2: 32_000} and time.perf_counter() - began < 30


ARTICLE = f"<h1>Headline</h1><p>{prose(50)}</p><p>{prose(51)}</p>"
ARTICLE_TEXT = f"Headline\n\n{prose(50)}\n\n{prose(51)}"


@pytest.mark.parametrize(
    "page, text",
    [
        (f'<div class="content has-sidebar">{ARTICLE}</div><div class="sidebar">Other pages</div>', ARTICLE_TEXT),
        (f'<div class="elementor-widget">{ARTICLE}</div><footer>The end</footer>', ARTICLE_TEXT),
        (f'<form id="page"><nav>Menu</nav>{ARTICLE}</form>', ARTICLE_TEXT),
        (f'<article>{ARTICLE}</article><div class="comments"><p>{prose(52)}</p><p>{prose(53, 100)}</p></div>', ARTICLE_TEXT),
        (f'<div><img alt="5" tall">{ARTICLE}</div>', ARTICLE_TEXT),
        ("<p>if a <b and c then fine</p>", "if a <b and c then fine"),
        ("<p title='a > b' id=x>kept&nbsp;&lt;b&gt;</p>", "kept <b>"),
        ('<nav><a href="/">Home</a></nav><div class="menu"><a href="/x">More</a></div>', ""),
    ],
)
def test_articles_whatever_their_containers_are_called(page, text):
    assert main_text.main_text(page, []) == text


def test_deeply_nested_pages_take_no_time():
    began = time.perf_counter()
    for start in ("<div>x", "<div class='comments a'>", "<p", '<p a="', "<ul><li>"):
        main_text.main_text(start * 10_000 + ARTICLE, ["/div/div"])
    assert time.perf_counter() - began < 5


def test_frequent_words_by_histogram(spark, monkeypatch):
    counts = spark.createDataFrame([(i, 10_000 - i if i < 50 else 1) for i in range(1000)], "code long, n long")
    assert hidden_markov.frequent_words(counts)["code"].tolist() == list(range(1000))
    monkeypatch.setattr(hidden_markov, "FREQUENT_WORDS", 200)
    few = hidden_markov.frequent_words(counts)["code"].tolist()
    assert few[:50] == list(range(50)) and 150 < len(few) <= 200
    assert len(hidden_markov.frequent_words(counts.limit(0))) == 0


def test_scores_rest_on_plain_counts(spark, odd):
    rows = odd.collect()
    held = {r["doc_id"]: zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2 for r in rows}
    tokens = {r["doc_id"]: [*re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower()), "</end>"] for r in rows}
    counts = Counter(t for r in rows if not held[r["doc_id"]] for t in tokens[r["doc_id"]])
    total, distinct = counts.total(), len(counts)
    for r in hidden_markov.score(odd).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
