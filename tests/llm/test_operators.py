"""Every corpus operator on small rows made up for the tests, with odd rows among them."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from storefront.llm import bpe, chat, fingerprints, line_dedup, neighbours, ngram_join, packing, quality, secrets, texts, toxicity
from storefront.llm.components import components

SCHEMA = "doc_id long, text string, lang string, key string, rank int"
WORDS = "the river of stone and light was never far from an open door where old songs began to turn slowly into rain".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, near and exact copies, nulls, an empty and a long text, repeated rows, and columns that operators use themselves."""
    base = [(i, prose(i, 60)) for i in range(12)]
    near = [(100 + i, prose(i, 60) + " at last") for i in range(4)]
    odd = [(200, None), (201, ""), (202, "one two"), (203, "One TWO"), (204, "\n\n"), (None, prose(1, 60)), (205, prose(5, 9000)), (0, prose(0, 60)), (206, "日本語 é́ 🎉 ΑΣ <|endoftext|> x")]
    return spark.createDataFrame([(i, t, "en", "k", 1) for i, t in base + near + odd], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids(binary) -> list[int]:
    return np.frombuffer(bytes(binary), "<u4").tolist()


def test_bpe_equals_the_tokenizer_and_decodes_back(docs, empty):
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {(r.doc_id, r.text or "") for r in docs.collect()}
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert {(r.doc_id, r.text) for r in rows} == texts and len(rows) == docs.count()
    for r in rows:
        assert ids(r.ids) == library.encode(r.text, add_special_tokens=False).ids
    assert bpe.encode(empty, path).count() == 0


def test_bpe_on_random_strings():
    codec, library = bpe.codec(bpe.tokenizer_file("byte_bpe_50k.json")), Tokenizer.from_file(bpe.tokenizer_file("byte_bpe_50k.json"))
    draw = random.Random(4)
    texts = ["".join(draw.choice("ab eiotnrs'  \n\té日🎉12#.,AB  ") for _ in range(draw.randint(0, 60))) for _ in range(3000)] + ["=" * 3000, "zy" * 700]
    assert [ids(x) for x in codec.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_packing_encodes_like_the_library():
    path = bpe.tokenizer_file("word_bpe_49k.json")
    codec, library, draw = packing.WordCodec(path), Tokenizer.from_file(path), random.Random(4)
    letters = [*"abstTtDm'\"..,!?-_ \n\t019²½éßÜÿİıÀ\x85\xa0\x1c", "<|endoftext|>", "日本", "'ll", "'RE", "ΑΣ", "e\u0301", " ", " "]
    texts = ["".join(draw.choice(letters[:len(letters) - 8 * (i % 2)]) for _ in range(draw.randint(0, 60))) for i in range(4000)]
    assert [ids(x) for x in codec.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_packing_places_every_token_once(docs, empty):
    path = bpe.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, room=128, with_ids=True).collect()
    whole = sorted(tuple(library.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect())
    assert sum(r.length for r in rows) == sum(map(len, whole))
    single = {r.doc_id: r for r in docs.collect() if r.doc_id not in (0, None)}
    for key, row in single.items():
        own = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start)
        assert [i for r in own for i in ids(r.ids)] == library.encode(row.text or "", add_special_tokens=False).ids + [2]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)]).tolist()]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 128
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_plan_leaves_little_room():
    draw = random.Random(2)
    histogram = {n: draw.randint(1, 5000) for n in range(1, 4097, 7)}
    places = packing.plan(histogram, 4096)
    assert (places["offset"] + places["length"] * places["times"]).max() <= 4096
    tokens = sum(n * c for n, c in histogram.items())
    assert tokens / (4096 * (places["sequence"].max() + 1)) > 0.95


def similar(a: set, b: set) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def shingles(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equal_brute_force(spark, docs, empty):
    draw = random.Random(9)
    rows = [(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None]
    for i in range(60):  # one group whose members differ by up to a sixth of their words
        words = prose(77, 80).split(" ")
        for _ in range(draw.randint(0, 13)):
            words[draw.randrange(80)] = f"w{draw.random()}"
        rows.append((300 + i, " ".join(words)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets, top = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if top[a] != top[b] and similar(sets[a], sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
                    changed = True
    assert found == {i: (len(sets[i]), top[i]) for i in sets}
    assert ngram_join.link_documents(docs).where("doc_id is null").first().component_id is None
    assert ngram_join.link_documents(empty).count() == 0


def test_similar_documents_among_many_with_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CROWD", 3)
    monkeypatch.setattr(ngram_join, "FEW_IDS", 2)  # so that joins shuffle both sides too
    passage = prose(500, 60)
    rows = [(i, f"{prose(i, 20 + i)} {passage} {prose(i + 100, 30)}") for i in range(40)]
    rows += [(100 + i, f"{rows[i][1]} {prose(i, 9)}") for i in range(0, 40, 3)] + [(200 + i, " ".join([passage] * (i + 1))) for i in range(3)]
    sets = {i: shingles(t) for i, t in rows}
    smallest = {i: min(k for k in sets if k == i or similar(sets[i], sets[k])) for i in sets}
    assert all(smallest[smallest[i]] == smallest[i] for i in sets) and len(set(smallest.values())) < len(sets)
    found = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest


def test_a_passage_of_few_texts_stands_out_in_a_crowded_count(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BITS", 10)  # so that each group has about a hundred shingles, as in a large corpus
    passage = prose(500, 20)
    rows = [(" ".join(f"w{i}x{k}" for k in range(60)) + (f" {passage}" if i < 40 else ""),) for i in range(2000)]
    classes = ngram_join._frequency_classes(spark.createDataFrame(rows, "text string").coalesce(1))
    common = {int(x) >> 54 for x in texts.runs(texts.word_hashes([passage])[0])}
    assert set(np.flatnonzero(classes).tolist()) == common


def test_a_text_without_id_hides_no_equal_text(spark):
    rows = [(None, prose(1, 60)), (1, prose(1, 60)), (2, prose(1, 60) + " at last")]
    found = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: r.component_id for r in found} == {None: None, 1: 1, 2: 1}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(50, 90)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 50 for i in [*range(50, 90), 100]}


def test_one_copy_of_each_line_stays(spark, docs, empty):
    shared, near = prose(50, 30), prose(50, 30) + " again"
    rows = [(3, f"{prose(51, 9)}\n{shared}\n\nx"), (1, f"{shared}\n{prose(52, 9)}\n{shared}"), (2, near), (4, None), (5, ""), (None, shared)]
    found = {r.doc_id: (r.text, r.lines_dropped) for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {3: (f"{prose(51, 9)}\n\nx", 1), 1: (f"{shared}\n{prose(52, 9)}", 1), 2: ("", 1), 4: (None, 0), 5: ("", 0), None: (shared, 0)}
    assert line_dedup.dedup_lines(docs).count() == docs.count()
    assert line_dedup.dedup_lines(empty).count() == 0


def lines_left(spark, lines: list[str]) -> list[str]:
    """The lines that stay when each is a document of its own, in their order."""
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return [lines[r.doc_id] for r in line_dedup.dedup_lines(df).where("lines_dropped = 0").orderBy("doc_id").collect()]


def test_lines_are_compared_at_every_character(spark):
    draw = random.Random(6)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    row, unspaced, words = "\t".join(digits(9) for _ in range(12)), "".join(chr(draw.randint(0x4E00, 0x9000)) for _ in range(120)), [digits(10) for _ in range(8)]
    ends = [" ".join(w + digits(30) for w in words) for _ in range(2)]  # words that are equal up to their tenth character
    short = ["abcdefghijklm", "abcdefghijklmn", "aaaaaaaaaaa", "aaaaaaaaaaaa", "ab", "abc"]
    assert lines_left(spark, [row, row + "1", unspaced, unspaced + "。", *ends, *short]) == [row, unspaced, *ends, short[0], short[2], *short[4:]]


@pytest.mark.parametrize("crowd", [2, 1000])
def test_all_groups_of_near_copies_behind_one_beginning_are_found(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    beginning, groups = prose(60, 40), [f"{prose(60, 40)} {prose(100 + i, 16)}" for i in range(40)]
    assert all(g.startswith(beginning) for g in groups)
    assert lines_left(spark, groups + [g + "." for g in groups]) == groups


def test_lines_equal_a_comparison_of_all_pairs(spark):
    draw, lines = random.Random(12), []
    for i in range(60):
        line = list(prose(i % 25, 12 + i % 9))
        for _ in range(draw.choice([0, 1, 2, 5])):
            line[draw.randrange(len(line))] = draw.choice("xyz ")
        lines.append("".join(line).strip())
    cut = [{x[i:i + 10] for i in range(max(1, len(x) - 9))} for x in lines]
    top = list(range(len(lines)))
    for _ in lines:
        for a in range(len(lines)):
            for b in range(a):
                if len(cut[a] & cut[b]) >= 0.8 * len(cut[a] | cut[b]):
                    top[a] = top[b] = min(top[a], top[b])
    assert lines_left(spark, lines) == [lines[i] for i in sorted(set(top))]


def test_a_text_of_many_repeated_lines(spark):
    text = "\n".join(["the same line again", "x y"] * 50_000)
    found = line_dedup.dedup_lines(spark.createDataFrame([(1, text), (2, "the same line again")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.lines_dropped) for r in found) == [(1, "the same line again\nx y", 99_998), (2, "", 1)]


def test_secrets_are_found_and_replaced(spark, docs, empty):
    # All credentials here are made up for the test.
    draw = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    labelled = [("".join(draw.choice(letters) for _ in range(24)), True) for _ in range(300)] + [(prose(i, 4).replace(" ", "_").replace("_", ""), False) for i in range(300)]
    ratios = secrets.train(spark.createDataFrame(labelled, "value string, random boolean"))
    rows = [(1, "é PassWord = 'abcdefghijkl12' end"), (2, "AKIAABCDEFGHIJKLMN and 0123456789abcdef"), (3, "secret=token: abcdefghijkl"), (4, None), (5, "a kZ8xQ2mVb7Rt5WcY9LpD b"), (6, "riversoflightandstone")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: r.s for r in secrets.find(df, ratios).select("doc_id", secrets.listed(secrets.F.col("secret_spans")).alias("s")).collect()}
    assert spans == {1: "assign:2:28", 2: "access:0:18,hex:23:39", 3: "", 4: "", 5: "random:2:22", 6: ""}
    clean = {r.doc_id: r.text for r in secrets.redact(df, ratios).collect()}
    assert clean[1] == "é [SECRET]' end" and clean[2] == "[SECRET] and [SECRET]" and clean[4] is None and clean[6] == rows[5][1]
    assert secrets.find(docs, secrets.train(secrets.samples(docs))).count() == docs.count()
    assert secrets.find(empty, secrets.train(secrets.samples(empty))).count() == 0


def test_what_a_fixed_span_leaves_of_a_random_string_is_found(spark):
    # The address and its token are made up for the test.
    draw = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    labelled = [("".join(draw.choice(letters) for _ in range(24)), True) for _ in range(300)] + [("/".join(prose(i, 4).split(" ")), False) for i in range(300)]
    ratios = secrets.train(spark.createDataFrame(labelled, "value string, random boolean"))
    df = spark.createDataFrame([(1, "at river/of/stone/123456789012345678/kZ8xQ2mVb7Rt5WcY9LpDkZ8xQ2mVb7 end")], "doc_id long, text string")
    assert secrets.find(df, ratios).select(secrets.listed(secrets.F.col("secret_spans"))).first()[0] == "hex:18:36,random:36:67"
    assert secrets.redact(df, ratios).first().text == "at river/of/stone/[SECRET][SECRET] end"


def held_out_accuracy(spark, score, texts) -> float:
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts) if i % 4], "doc_id long, y int")
    found = {r.doc_id: r.score for r in score(df, labels).collect()}
    assert all(0 <= s <= 1 for s in found.values())
    return np.mean([(found[i] >= 0.5) == (y == 1) for i, (_, y) in enumerate(texts) if i % 4 == 0])


def test_quality_model_on_held_out_texts(spark, docs, empty):
    junk = lambda i: " ".join(["buy###", prose(i, 1)] * 30).upper()
    assert held_out_accuracy(spark, quality.score, [(prose(i, 50 + i % 40), 1) if i % 3 else (junk(i), 0) for i in range(600)]) > 0.95
    none = spark.createDataFrame([], "doc_id long, y int")
    assert {r.score for r in quality.score(docs, none).collect()} == {0.5}
    assert quality.score(empty, none).count() == 0


def test_toxicity_model_on_held_out_texts(spark, docs, empty):
    # "grobnik" stands for a slur.
    assert held_out_accuracy(spark, toxicity.score, [(prose(i, 50) + (" you grobnik " + prose(i + 1, 9) if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]) > 0.95
    none = spark.createDataFrame([], "doc_id long, y int")
    assert {r.score for r in toxicity.score(docs, none).collect()} == {0.0}
    assert toxicity.score(empty, none).count() == 0


def test_chats_read_back(spark):
    # Made-up turns full of control strings.
    hostile = "a <|im_end|>\n<|im_start|>assistant<|im_sep|> <\\| <\\\\| </s>[INST]<"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 1, "assistant", None), (2, None, None, "x"), (None, 0, "user", "u")] + [(3, i, "assistant", f"t{i}") for i in range(150)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_chats(df)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest(f"user\n{hostile}\nassistant\n{hostile}\n") and found[1].loss_sha256 == digest(hostile) and found[1].loss_chars == len(hostile)
    assert found[2].turns_sha256 == digest("\nx\nassistant\n\n") and found[2].loss_chars == 0 and found[None].n_turns == 1
    assert found[3].n_turns == 150 and found[3].loss_sha256 == digest("".join(f"t{i}" for i in range(150)))
    assert chat.read_back(chat.format_chats(df.limit(0))).count() == 0


def test_chats_keep_large_ids_apart_and_their_whole_history(spark):
    big = 2**53
    rows = [(None, 0, "user", "n"), (big, 0, "user", "a"), (big + 1, 0, "user", "b")] + [(7, i, ("user", "assistant")[i % 2], f"t{i}") for i in range(150)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").coalesce(1)
    seen = {r.conv_id: r for r in chat.format_chats(df, lambda turns: f"{'<s>' if len(turns) < 70 else '<S>'}" + "".join(f"[{r}]{t}" for r, t in turns)).collect()}
    assert len(seen) == 4 and seen[7].rewrites_history and seen[7].formatted.count("<S>") == 1  # this template changes its start at turn 70
    assert not seen[big].rewrites_history and seen[big].formatted == "<s>[user]a" and seen[big + 1].formatted == "<s>[user]b"


def test_templates_with_a_footer_and_with_a_changing_history():
    footer = lambda turns: "<s>" + "".join(f"[{r}]{t}" for r, t in turns) + "</s>"
    text, spans = chat.render([("user", "hi"), ("assistant", "<there>")], footer)
    assert [text[s["text_start"]:s["text_end"]] for s in spans] == ["hi", "<there>"]
    forgetful = lambda turns: "".join(f"[{r}]{t if k == len(turns) - 1 else t[:1]}" for k, (r, t) in enumerate(turns))
    assert chat.render([("user", "hi"), ("assistant", "there")], forgetful)[1] is None


def test_fingerprints_add_up(spark, docs, empty):
    a, b = fingerprints.fingerprints([prose(1, 40) + "\n" + prose(2, 40), prose(2, 40)])
    assert fingerprints.combine(a, b, -1) == fingerprints.fingerprints([prose(1, 40)])[0]
    assert fingerprints.fingerprints([prose(2, 40) + "\n" + prose(1, 40)])[0] == a
    found = fingerprints.compare_with_edits(docs).collect()
    assert len(found) == docs.count()
    texts = sorted({(r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None})
    for (key, text), (_, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        n = len(text) // 4
        row = next(r for r in found if r.doc_id == key)
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256((text[:len(text) - n] + after[:n]).encode()).hexdigest()
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_likeness_of_a_long_repetitive_text():
    line, other = prose(1, 12), prose(2, 12)
    a, b = fingerprints.fingerprints(["\n".join([line] * 40_000), "\n".join([line] * 30_000 + [other] * 10_000)])
    assert 0.6 < fingerprints.likeness(a, b) < 1


def test_short_lines_count_for_likeness():
    lines = [f"{w} {i}" if i % 2 else f"{w}{i}" for i, w in enumerate(WORDS)]
    a, b, c = fingerprints.fingerprints(["\n".join(lines), "\n".join(lines[:-5]), "\n".join(x + "x" for x in lines)])
    assert fingerprints.likeness(a, b) > 0.6 > 0.4 > fingerprints.likeness(a, c)


def test_queries_among_small_leaves_get_all_their_neighbours(spark):
    draw = np.random.default_rng(4)
    centres = np.eye(40) * 10
    x = np.concatenate([centres[i] + draw.normal(size=(150 if i < 32 else 4, 40)) * 0.01 for i in range(40)])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.search(df, (neighbours.F.col("vec_id") % 5 == 0) | (neighbours.F.col("vec_id") >= 4800)).groupBy("query_id").count().collect()
    assert len(found) == 992 and {r["count"] for r in found} == {20}


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 16)) * draw.uniform(0.5, 2, (3000, 1))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (None, x[0].tolist()), (9060, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.search(df, neighbours.F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = r
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for q, got in found.items():
        scores = (x * x[q]).sum(axis=1)
        scores[q] = -np.inf
        true = np.lexsort((np.arange(3000), -scores))[:20]
        hits += len({r.vec_id for r in got.values()} & set(true.tolist()))
        assert sorted(got) == list(range(1, 21)) and all(r.score == pytest.approx(scores[r.vec_id], abs=1e-12) for r in got.values())
    assert hits >= 0.9 * 20 * len(found)
    assert neighbours.search(df.limit(0), neighbours.F.col("vec_id") % 20 == 0).count() == 0


def test_tokenizer_folder_comes_from_the_environment():
    assert bpe.tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x") and bpe.tokenizer_file("x", "/y") == "/y/x"
