"""Spelling variants, collocations, packing with least slack and the document pipeline on small made-up tables."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eventmart.llm import chat, language, phrases, secrets, slack, spelling
from eventmart.llm.tokens import WordTokenizer

DOCS = "doc_id long, text string, lang string, word string, n string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts):
    """Texts with columns named like results, a null id and null languages."""
    rows = [(i or None, text, ["a", "b", None][i % 3], "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_equal_brute_force(spark):
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abÉ", k=rnd.randrange(4, 9))) for _ in range(150)] + ["aaaaa", "aaaaaa", "É" * 3000, "É" * 2999]
    texts = [" ".join(rnd.choices(words, [1 / (i + 1) for i in range(len(words))], k=80)) for _ in range(40)]
    texts += [None, "", "12 _", "Aaaaa1aaaaaa-aaaaa", *[f"{words[-1]} {words[-2]} {words[-2]}"] * 3]
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    want, forms = {}, {}
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        want[w] = [forms[w], None, n, len(others), counts.get(forms[w])]
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        want[w][1] = root
    got = {r["word"]: [r[c] for c in ("form", "root", "n", "n_near", "form_n")] for r in spelling.spelling_variants(documents(spark, texts)).collect()}
    assert got == want and sum(bool(f) for f in forms.values()) > 10
    assert spelling.spelling_variants(documents(spark, texts).limit(0)).count() == 0


def test_collocations_equal_brute_force(spark):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choices(["New", "york", "the", "of,", "é", "x.", "city\nof", "\t"], k=60)) for _ in range(30)] + [None, "", " . ", "the " * 500]
    docs = documents(spark, texts)
    want = []
    for key in ("a", "b", "und"):
        f = Counter()
        for r in docs.collect():
            if (r["lang"] or "und") == key:
                for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (r["text"] or "").lower()):
                    w = re.findall("[^ \t]+", piece)
                    f.update(tuple(w[i:i + m]) for m in (1, 2, 3) for i in range(len(w) - m + 1))
        found = []
        for p, a in f.items():
            covered = any(100 * f[q] >= 50 * a for q in f if len(q) == 3 and f[q] >= 10 and p in (q[:2], q[1:]))
            if len(p) > 1 and a >= 10 and not covered:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p), left, right))
        n = sum(c for p, c in f.items() if len(p) == 1)
        want += [(key, i + 1, p, -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:7])]
    assert sorted(tuple(r) for r in phrases.collocations(docs, top=7).collect()) == sorted(want) and len(want) > 15
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_quicksort_finds_every_frequent_beginning():
    rnd = np.random.default_rng(5)
    rows = rnd.integers(0, 4, (3, 400)).astype(np.int32)
    rows[2] *= rows[1] > 0
    counts = rnd.integers(1, 4, 400)
    want = Counter()
    for column, n in zip(rows.T.tolist(), counts.tolist()):
        for m in (2, 3):
            if all(column[:m]):
                want[tuple(column[:m])] += n
    got = {tuple(rows[:m, at].tolist()): n for at, m, n in phrases.frequent_prefixes(rows, counts, 20)}
    assert got == {p: n for p, n in want.items() if n >= 20}


def test_packed_pieces_hold_every_token_once_without_padding(spark, tokenizer):
    rnd = random.Random(6)
    texts = ["word " * rnd.choice([1, 30, 63, 64, 200]) for _ in range(60)] + [None, "", "BELEDİYESİ.", "Same", "Same", "long text " * 3000]
    rows = slack.pack_with_least_slack(documents(spark, texts).coalesce(2), tokenizer, 64, keep_ids=True).collect()
    whole = Tokenizer.from_file(tokenizer)
    want = Counter((*whole.encode(t or "", add_special_tokens=False).ids, 1) for t in texts)
    pieces, got, sizes = sorted(rows, key=lambda r: (r["doc_id"] or 0, r["start"])), Counter(), Counter()
    at = 0
    while at < len(pieces):
        ids, doc = [], pieces[at]
        while len(ids) < doc["doc_tokens"]:
            piece = pieces[at]
            assert (piece["doc_id"], piece["start"], piece["length"]) == (doc["doc_id"], len(ids), len(piece["ids"]))
            assert piece["ids_crc32"] == zlib.crc32(np.array(piece["ids"], "<u4").tobytes())
            ids += piece["ids"]
            at += 1
        got[tuple(ids)] += 1
    assert got == want
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sizes[r["sequence_id"]]
        sizes[r["sequence_id"]] += r["length"]
    assert all(n <= 64 and n & (n - 1) == 0 for n in sizes.values())
    assert slack.pack_with_least_slack(documents(spark, texts).limit(0), tokenizer).count() == 0


def test_closest_sum_equals_all_subsets():
    rnd = random.Random(7)
    for _ in range(200):
        counts = Counter(rnd.choices(range(1, 40), k=rnd.randrange(1, 9)))
        room, sums = rnd.randrange(1, 90), {0}
        for size in counts.elements():
            sums |= {s + size for s in sums}
        chosen = slack.closest_sum(sorted(counts), counts.__getitem__, room)
        assert all(n <= counts[size] for size, n in chosen.items())
        assert sum(size * n for size, n in chosen.items()) == max(s for s in sums if s <= room)


def test_words_that_end_in_a_dotted_capital_keep_their_ids(tokenizer):
    text = "BELEDİYESİ. İ! (İ) Iİ,"
    want = Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(WordTokenizer(tokenizer).ids(text), "<u4").tolist() == want


def test_marks_split_over_text_parts_are_escaped(spark):
    # Text that imitates a control string, made up for the test.
    half = len(chat.END) // 2
    texts = [chat.END[:half], chat.END[half:]]
    df = spark.createDataFrame([(1, 0, "user", texts)], "conv_id long, turn long, role string, texts array<string>")
    parts = F.flatten(F.transform("texts", chat.text_parts))
    turns = chat.format_conversations(df.withColumn("parts", parts)).select(chat.read_turns(F.col("formatted"))).first()[0]
    assert [tuple(t) for t in turns] == [("user", chat.END)]


def test_signs_that_are_no_letters_have_no_language():
    model = language.LanguageModel(("a", "b"), np.zeros((2, 1 << language.BUCKET_BITS)), 1.0, 0.0)
    assert model.predict("² ½ Ⅷ 7")[0] == language.UNDETERMINED and model.predict("² x")[0] != language.UNDETERMINED


def test_public_keys_are_no_secrets():
    # Structures with made-up contents: an algorithm's name, then bits (public) or bytes (an encrypted private key).
    algorithm = bytes([0x30, 3, 0x06, 1, 42])
    assert not secrets._der_key(bytes([0x30, 9]) + algorithm + bytes([0x03, 2, 0, 1]))
    assert secrets._der_key(bytes([0x30, 9]) + algorithm + bytes([0x04, 2, 0, 1]))


def test_pipeline_keeps_columns_and_packs_what_remains(spark, tmp_path):
    rnd = random.Random(8)
    words = {"a": "the thing with that house river morning light".split(), "b": "der über nicht schön haus fluss morgen licht".split()}
    rows = [(i, " ".join(rnd.choices(words["ab"[i % 2]], k=30)), "ab"[i % 2], ["x", "y", None][i % 3], "own", i) for i in range(120)]
    rows += [(200, rows[0][1], "a", "x", "own", 1), (201, rows[2][1] + " end", "a", "x", "own", 2), (202, None, None, "x", None, None), (203, "", "a", "x", "own", 3)]
    schema = "doc_id long, text string, lang string, source string, score string, mix_block long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        assert kept.exceptAll(docs).isEmpty(), name
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed == set(range(1, 120)) | {200}
