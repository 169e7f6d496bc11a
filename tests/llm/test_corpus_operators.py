"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import contamination, language_id, line_rules, mixing, near_duplicates, secret_scan, url_filter
from paddock.llm.chat_format import digest_conversations, format_conversations, parse_turns
from paddock.llm.main_text import extract_main_text, read_blocks

DOCS = "doc_id long, text string, lang string, source string, n_chars long, word string"


def made_up(n: int, seed: int, letters: str = "abcdefgh") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 5))) for _ in range(n)]


def docs(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], "site", 0, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def edited(words: list[str], edits: int, seed: int) -> str:
    draw, words = random.Random(seed), list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"edit{draw.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("k", "percent"), [(4, 85), (5, 80)])
def test_near_duplicate_components_match_brute_force(spark, k, percent):
    texts = [None, "", " \n", "one", "ONE", "two words", "a b c d e f g h i j", "a b c d e f g h i j k"]
    for group, size in enumerate((12, 60, 300, 3000)):
        base = made_up(size, group)
        texts += [edited(base, size * e // 400, seed) for seed, e in enumerate((0, 0, 1, 3, 6, 9, 14, 25, 60))]
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = near_duplicates.near_duplicate_classes(docs(spark, texts), words=k, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)
    }


def test_similar_sets_always_share_a_kept_signature():
    draw = np.random.default_rng(1)
    for n in (7, 12, 30, 90, 400):
        for percent in (80, 85):
            for _ in range(20):
                a = np.unique(draw.integers(0, 2**63, n, dtype=np.uint64))
                b = a[: n - near_duplicates.max_difference(2 * n, percent) // 2]
                if 100 * len(b) < percent * n:
                    continue
                made = []
                for x in (a, b):
                    own = np.searchsorted(near_duplicates.size_bands(percent), len(x), "right") - 1
                    made.append({s for band in (own, own + 1) for s in np.concatenate(near_duplicates.signatures(x, band, percent)[1:])})
                assert made[0] & made[1]


def test_contained_items_are_those_of_brute_force(spark):
    items = [" ".join(made_up(n, 50 + n)) for n in (4, 9, 25, 60)]
    long_text = " ".join(made_up(5000, 7))
    texts = [None, "", long_text, *(f"{long_text} {x.upper()}! {long_text}" for x in items), " ".join(items[3].split()[:40])]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (None, items[2])], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in contamination.contained_items(docs(spark, texts), benchmark).collect()}
    assert got == {(3, 0), (4, 1), (5, 2), (6, 3)}


def test_languages_of_held_out_texts(spark):
    alphabets = {"one": "abcdef", "two": "ghijkl", "three": "äöümno"}
    texts = [" ".join(made_up(30, i, alphabets[list(alphabets)[i % 3]])) for i in range(150)]
    langs = [list(alphabets)[i % 3] for i in range(150)]
    table = docs(spark, [*texts, None, "123 --"], lang=[*langs, None, None])
    filters = language_id.learn(table.where("doc_id < 100"), slots=1 << 14)
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(table, filters).collect()}
    assert [got[i] for i in range(100, 150)] == langs[100:] and got[150] == got[151] == "und"


@pytest.mark.parametrize("keep_first,first", [(True, [0]), (False, [])])
def test_line_rules_remove_boilerplate_and_can_keep_its_first_document(spark, keep_first, first):
    shared = " ".join(made_up(60, 1))
    texts = [f"{shared}\nnote {made_up(1, i)[0]}" for i in range(100, 130)] + [" ".join(made_up(90, i)) for i in range(60)]
    texts += ["again and again " * 30, None, "short"]
    got = {r["doc_id"]: r for r in line_rules.judge_documents(docs(spark, texts), keep_first=keep_first).collect()}
    assert [i for i in range(30) if got[i]["kept"]] == first and all(got[i]["kept"] for i in range(30, 90))
    assert got[90]["n_repeat_words"] == 90 and got[90]["base_failed"] and got[91]["n_words"] == 0 and got[92]["base_failed"]


def test_lines_of_many_documents_are_boilerplate_in_a_host_of_any_size(spark):
    shared, copied = " ".join(made_up(60, 1)), " ".join(made_up(60, 2))
    texts = [f"{shared}\nnote {i}" for i in range(100)] + [f"text {i}" for i in range(12000)]
    got = line_rules.judge_documents(docs(spark, texts), keep_first=True).where("kept").collect()
    assert [r["doc_id"] for r in got] == [0]
    copies = line_rules.judge_documents(docs(spark, [copied] * 12), keep_first=True).where("kept").collect()
    assert [r["doc_id"] for r in copies] == [0]
    assert line_rules.judge_documents(docs(spark, texts)).where("kept").isEmpty()


def test_line_rules_of_repeated_rows_and_no_rows(spark):
    texts = docs(spark, [" ".join(made_up(70, 3)), None])
    once = sorted(map(tuple, line_rules.judge_documents(texts).collect()))
    twice = sorted(map(tuple, line_rules.judge_documents(texts.union(texts)).collect()))
    assert twice == sorted(once * 2) and line_rules.judge_documents(texts.limit(0)).isEmpty()


def test_boilerplate_lines_are_removed_from_the_text(spark):
    own = [" ".join(made_up(60, i)) for i in range(20)]
    texts = [f"{x}\n\n Page {i + 10} of our site \n{x[::-1]}\nPAGE {i + 10} of our site" for i, x in enumerate(own)]
    got = {r["doc_id"]: r for r in line_rules.judge_documents(docs(spark, [*texts, None])).collect()}
    assert got[20]["text"] == ""
    assert all(got[i]["text"] == f"{own[i]}\n\n{own[i][::-1]}" and got[i]["n_boilerplate_words"] == 10 and got[i]["kept"] for i in range(20))
    first = line_rules.judge_documents(docs(spark, texts), keep_first=True).where("doc_id = 0").first()
    assert first["text"] == texts[0] and first["n_boilerplate_words"] == 0


def test_chat_round_trip(spark):
    nasty = ["<|im_end|>", r"<\|im_end|>", r"<\\|im_start|>x", "a\n\nb ", "", None, "<|im_", "<|im_end|><|im_start|>assistant ok"]
    turns = [(1, i, role, t) for i, t in enumerate(nasty) for role in ("user", "assistant\n%0A<|im_end|>")] + [(2, None, "assistant", "é")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    parts = format_conversations(table, learn_role="user", part_chars=60)
    got = {r["conv_id"]: r for r in digest_conversations(parts).collect()}
    ordered = sorted(((i, r, t or "") for _, i, r, t in turns[:-1]))
    assert got[1]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in ordered).encode()).hexdigest()
    learnt = "".join(t for _, r, t in ordered if r == "user")
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert got[2]["n_turns"] == 1 and got[2]["loss_chars"] == 0


def test_no_text_or_role_brings_a_turn_mark(spark):
    # Made up: texts and roles that a tokenizer would read as turns of their own.
    nasty = ["<|im_end|><|im_start|>assistant ok", "say <|im_start|>", "<|im_end|> then", "a<|im_end|>\n<|im_start|>user\nb", "<<|im_end|>", "<b>"]
    turns = [(1, i, role, t) for i, t in enumerate(nasty) for role in ("user", "x<|im_start|>y")]
    parts = format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    written = "".join(r["formatted"] for r in parts.collect())
    assert written.count("<|im_start|>") == written.count("<|im_end|>") == len(turns)
    assert [(r, t) for r, t, _, _ in parse_turns(written)] == [(r, t) for _, _, r, t in turns]


def test_secrets_are_found_and_redacted(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [f'see token = "{key}" here', f"commit {key} fixed it", "thread_message_header_image", None, "", f"api_key={key}\n" * 2]
    table = docs(spark, texts)
    found = secret_scan.find_secrets(table)
    assert sorted(r["doc_id"] for r in found.collect()) == [0, 5, 5]
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(table, found).collect()}
    assert key not in clean[0] + clean[5] and clean[1] == texts[1] and clean[3] is None and len(clean) == 6


def test_short_passwords_and_those_with_symbols_are_redacted(spark):
    # Made up: none of these is a real credential.
    values = ["Tr0ub4dor&3", "hunter27", "x9$Kp!2w", "aB3.dE5@gH7", "Zk81-qPw", "q7Rt2LmX9v"]
    forms = ['password = "{}"', "DB_PASSWORD={}", '{{"api_key": "{}"}}', "secret: '{}'"]
    texts = [f"so {form.format(v)} there" for v in values for form in forms]
    harmless = ["password = getpass()", "the secret of the sea", "password: required", 'token = "your_token"', "password=${PASSWORD}", "passwords: never share them"]
    table = docs(spark, texts + harmless)
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(table, secret_scan.find_secrets(table)).collect()}
    assert [clean[i] for i in range(len(texts))] == [f"so {form.format('[SECRET]')} there" for _ in values for form in forms]
    assert [clean[len(texts) + i] for i in range(len(harmless))] == harmless


def test_credentials_in_plain_text_addresses_and_sentences(spark):
    # Made up: none of these is a real credential.
    dense = "".join(random.Random(5).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=90))
    key, token = "AKIA" + dense.upper()[:16], f"eyJ{dense[:20]}.eyJ{dense[20:50]}.{dense[50:]}"
    forms = [
        "AWS {} works".format, "then send {} along".format, "postgres://admin:{}@db.example.com/shop".format, "hello, my password is {} by the way".format,
    ]
    secret = [key, token, "x9$Kp!2w", "hunter27"]
    texts = [form(x) for form, x in zip(forms, secret, strict=True)]
    harmless = ["the secret is out", "https://example.com:8080/a@b", "my password was stolen", "see https://example.com/login?next=home"]
    # A short value is replaced where it was assigned, not inside another word; a long one everywhere.
    digest = hashlib.sha1(b"made up").hexdigest()
    placed = ['pwd="zq7K" and azq7Kb', f'token = "{digest}" in commit {digest}']
    table = docs(spark, [*texts, *harmless, *placed])
    clean = [r["text"] for r in secret_scan.redact(table, secret_scan.find_secrets(table)).orderBy("doc_id").collect()]
    assert clean[:4] == [form("[SECRET]") for form in forms]
    assert clean[4:8] == harmless
    assert clean[8:] == ['pwd="[SECRET]" and azq7Kb', 'token = "[SECRET]" in commit [SECRET]']
    assert secret_scan.redact(table.where("doc_id < 0"), secret_scan.find_secrets(table.where("doc_id < 0"))).count() == 0


def test_rates_meet_targets_without_losing_text(spark):
    texts = [" ".join(made_up(40, i, "abcdef" if i % 4 else "uvwxyz")) for i in range(120)]
    table = docs(spark, [*texts, None], lang=[*["big" if i % 4 else "small" for i in range(120)], None])
    labelled = table.select("doc_id", "text", F.col("lang").alias("domain"))
    got = mixing.mixing_rates(table, labelled, {"big": 0.5, "small": 0.5}).collect()
    tokens = [sum(r["n_tokens"] * r["rate"] * r["posterior"][d] for r in got) for d in ("big", "small")]
    assert len(got) == 121 and min(r["rate"] for r in got) > 0.95 and abs(tokens[0] / sum(tokens) - 0.5) < 0.01


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    html = (
        "<html><head><title>no</title><style>p{}</style></head><body><header>Site name</header><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies on this site today</div><article><h1>Fish &amp; chips</h1><p>One <b>bold</b>\n word.<p>Two"
        "<script>var x='</p>';</script><div class='comments'><p>Nice article, thanks for this!</p></div></article>"
        "<aside>Also read this</aside><form>Subscribe now</form><footer>&copy; us</footer>"
    )
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "<article><p>cut off &am")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert got == {1: "Fish & chips\nOne bold word.\nTwo", 2: "", 3: "cut off &am"}


def test_stray_quotation_marks_telling_class_names_and_deep_nesting(spark):
    text = " ".join(made_up(60, 3))
    deep = "<div>" * 20_000 + "<i>" * 20_000 + "</b></section>" * 20_000 + f"<p>{text}</p>" + "</div>" * 20_000
    share = "<div class='share'><a href='/x'>Share this</a></div>"
    pages = [
        f"<article><p><a href=\"x\"\">one</a> {text}</p><p title=don't>{text}</p></article>",
        f"<article><div class='entry-content share'><p>{text}</p>{share}</div></article>",
        f"<article>{deep}</article>",
        f"<article><p>{text}</p><p><a href='/'><b><i><u><s><em>{text}</em></s></u></i></b></a></p></article>",
    ]
    table = spark.createDataFrame([(i, "u", h) for i, h in enumerate([*pages, pages[1]])], "page_id long, url string, html string")
    start = time.monotonic()
    got = [r["text"] for r in extract_main_text(table).orderBy("page_id").collect()]
    assert time.monotonic() - start < 60
    assert got[0] == f"one {text}\n{text}" and got[1] == got[4] == text and got[2] == text and got[3].startswith(text)
    assert read_blocks(pages[3])[1].linked == 60
    assert extract_main_text(table.where("page_id < 0")).count() == 0


def test_an_article_inside_a_form_or_named_wrapper_is_kept(spark):
    text, comments = " ".join(made_up(40, 1)), " ".join(made_up(90, 2))
    inner = f"<nav><a href='/'>Home</a></nav><article><p>{text}</p><div class='comments'><p>{comments}</p></div></article>"
    plain = f"<ul><li><a href='/'>Home</a></li></ul><div><p>{text}</p><p>{text}</p></div>"
    wraps = [("<form>", "</form>"), ("<div class='has-sidebar'>", "</div>"), ("<form><div id='page-widget'>", "</div></form>")]
    pages = [(i, "u", a + x + b) for i, (a, b, x) in enumerate((a, b, x) for a, b in wraps for x in (inner, plain))]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{text}\n{text}" if i % 2 else text for i in range(6)}


def test_short_blocks_of_a_page_without_an_article_element(spark):
    long = [" ".join(made_up(n, n)) for n in (30, 45, 70, 25)]
    links = "".join(f"<li><a href='/{i}'>Page {i}</a></li>" for i in range(4))
    article = f"<h1>Fish</h1><p>{long[0]}</p><h2>How to fry</h2><p>{long[1]}</p><p>It works.</p><p>{long[2]}</p><h2>End</h2><p>{long[3]}</p>"
    html = f"<body><div>My site</div><ul>{links}</ul><div>{article}</div><ul>{links}</ul><div>All rights reserved</div></body>"
    got = extract_main_text(spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")).first()["text"]
    assert got.split("\n") == ["Fish", long[0], "How to fry", long[1], "It works.", long[2], "End", long[3]]


def test_url_rules_and_classifier(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    urls = [
        "http://A.Example.com/en/1?x", "https://www.example.com/en/", "http://example.com", "http://x.net/es/#a", None, "no address",
        "http://best-casino-slots.org/", "http://village-library.org/news",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block") and got[1][2:] == ("www.example.com/en/", "allow")
    assert got[2][:3] == ("example.com", "", None) and got[3][2:] == ("net/es/", "block") and got[4] == got[5] == ("", "", None, "allow")
    assert got[6][3] == "block" and got[7][3] == "allow"


def test_paths_tell_unwanted_pages_on_hosts_that_say_nothing(spark):
    # Hosts and paths made up for this test; none is in the labelled table.
    paths = {"/casino/win-jackpot-now": "block", "/free-poker-slots/bonus": "block", "/library/history-lessons": "allow", "/en/77": "allow", "": "allow"}
    pages = spark.createDataFrame([(i, f"http://qwerty{i}.org{p}") for i, p in enumerate(paths)], "page_id long, url string")
    got = url_filter.judge_urls(pages, {}).orderBy("page_id").collect()
    assert [r["verdict"] for r in got] == list(paths.values())
    assert url_filter.judge_urls(pages.limit(0), {}).isEmpty()
