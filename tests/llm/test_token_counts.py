"""Token counts against the tokenizers library, on texts made up for the tests."""

import random

from tokenizers import Tokenizer

from storefront.llm import bpe, token_counts

PATH = bpe.tokenizer_file("byte_bpe_50k.json")


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    words = ["the", "river", "it's", "  ", "\n\n", "日本語", "12.5", "<|endoftext|>", "ΑΣ", "🎉é́", "=" * 50]
    texts = [" ".join(draw.choice(words) + draw.choice(["", "ed", ",", str(draw.random())]) for _ in range(draw.randint(0, 80))) for _ in range(200)]
    return [*texts, None, "", " ", "one", "<|endoftext|>", "long " * 300_000, "x" * 50_000]


def counted(spark, texts, share):
    rows = [(i % 190, t, "a", 7, "b") for i, t in enumerate(texts)] + [(None, "no id", "a", 7, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, word string, row int, n string").repartition(3)
    found = token_counts.count_tokens(df, PATH, share)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens"]
    return sorted(tuple(-1 if x is None else x for x in r) for r in found.collect()), rows


def test_counts_equal_the_library_whatever_share_of_words_is_frequent(spark):
    library = Tokenizer.from_file(PATH)
    for share in (1, 40, token_counts.SHARE):
        found, rows = counted(spark, made_up_texts(), share)
        assert found == sorted((-1 if i is None else i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows)


def test_no_texts(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id string, text string"), PATH).count() == 0
    assert [r.n_tokens for r in token_counts.count_tokens(spark.createDataFrame([("a", None)], "doc_id string, text string"), PATH).collect()] == [0]
