"""Jobs on texts, compared with plain versions over made-up rows, odd ones included."""

import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vellum.llm import bpe, chat, language, mixing, near_duplicates, secret_scan, sharding, token_files
from vellum.llm.queries import tokenizer_definition

ODD = [None, "", " \t\n", "one", "Two words", "x" * 5000, "it's <|endoftext|>  A É", "0 " * 3000]


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=120)) for _ in range(12)]
    copies = []
    for text in texts[:6]:
        for changed in (0, 1, 2, 6):
            part = text.split()
            for i in draw.sample(range(120), changed):
                part[i] = "other"
            copies.append(" ".join(part).upper() if changed == 1 else " ".join(part))
    rows = [(i, t, "en" if i % 5 else None, f"s{i % 3}" if i % 7 else None, "extra") for i, t in enumerate(texts + copies + ODD)]
    rows += [rows[3], (None, texts[0], None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(documents, percent):
    rows = documents.where("doc_id is not null").collect()
    sets = [shingles(r.text) for r in rows]
    component = {i: r.doc_id for i, r in enumerate(rows)}
    for _ in rows:
        for i, j in itertools.combinations(range(len(rows)), 2):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                component[i] = component[j] = min(component[i], component[j])
    wanted = sorted((r.doc_id, len(sets[i]), component[i], r.doc_id == component[i]) for i, r in enumerate(rows))
    found = near_duplicates.near_duplicates(documents.where("doc_id is not null"), percent).collect()
    assert sorted(map(tuple, found)) == wanted


def test_documents_link_from_a_similarity_of_four_fifths(spark):
    words = [f"w{i}" for i in range(54)]
    texts = [" ".join(words), " ".join([*words[:20], "other", *words[21:]])]
    assert 0.81 < len(shingles(texts[0]) & shingles(texts[1])) / len(shingles(texts[0]) | shingles(texts[1])) < 0.83
    pair = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(pair).collect()} == {0}
    assert [r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, pair, "").collect()] == [0]


def test_near_duplicates_without_a_key_are_linked(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [(7, " ".join(words)), (None, " ".join(["other", *words[1:]])), (None, " ".join([*words[:-1], "other"])), (9, "something else")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [(0, 7, False), (0, 7, False), (7, 7, True), (9, 9, True)]


def test_near_duplicates_of_an_empty_table(documents):
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_bpe_equals_the_tokenizers_library(spark, documents):
    from tokenizers import Tokenizer

    definition = tokenizer_definition()
    library = Tokenizer.from_str(definition)
    ids = documents.select("text", bpe.encode(F.col("text"), definition).alias("ids"))
    for row in ids.withColumn("decoded", bpe.decode(F.col("ids"), definition)).collect():
        wanted = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == wanted
        assert row.decoded == library.decode(wanted, skip_special_tokens=False)


def test_token_files_give_back_every_document(documents):
    from tokenizers import Tokenizer

    definition = tokenizer_definition()
    library = Tokenizer.from_str(definition)
    files = token_files.write_token_files(documents, definition, 1)
    found = token_files.read_documents(files, token_files.find_documents(files, documents)).orderBy("start").collect()
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    assert len(found) == len(rows)
    for row, wanted in zip(found, rows, strict=True):
        ids = [*library.encode(wanted.text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (wanted.doc_id, start, ids)
        start += len(ids)


def test_known_pieces_cost_less_than_splitting_texts_twice():
    words = [b"w%d" % i for i in range(1000)]
    texts = [b" ".join(words[i:] + words[:i]) for i in range(1000)]
    known = {word: word[-1:] for word in words}
    column = pa.array([*texts, None, b"", b" \t\n w1\x0b\x0cw2\r "])
    assert list(bpe.encode_each(column, known, list)) == [b"".join(known[w] for w in t.split()) for t in texts] + [b"", b"", b"12"]

    def seconds(work):
        times = []
        for _ in range(5):
            start = time.process_time()
            work()
            times.append(time.process_time() - start)
        return min(times)

    assert seconds(lambda: list(bpe.encode_each(column, known, list))) < seconds(lambda: [(t.split(), t.split()) for t in texts])


def test_pieces_encoded_together_equal_the_library():
    from tokenizers import Tokenizer

    library, encode = Tokenizer.from_str(tokenizer_definition()), token_files.piece_encoder(tokenizer_definition(), 2)
    plain = ["Unheard", "UNHEARD", "caf\u00c9", "\u65e5\u672c", "x"]
    odd = ["it's.", "x9", "<|EndOfText|>", "a<|endoftext|>b", "J\u030c,", "K\u2605", "\u2605"]
    for pieces in (plain, [*plain, "\u0130stanbul"], plain * 50 + odd):  # the dotted capital becomes a letter and a mark
        found = [np.frombuffer(x, "<u2").tolist() for x in encode([p.encode() for p in pieces])]
        assert found == [library.encode(p, add_special_tokens=False).ids for p in pieces]


def test_few_documents_are_looked_up_by_narrower_keys(spark):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id int, text string")
    files = token_files.write_token_files(texts, tokenizer_definition(), 1)
    everything = {r.doc_id: r for r in token_files.read_documents(files, token_files.find_documents(files, texts)).collect()}
    for kind in ("int", "long"):
        wanted = spark.createDataFrame([(0,), (7,), (8,), (39,), (99,)], f"doc_id {kind}")
        found = token_files.read_documents(files, token_files.find_documents(files, wanted)).collect()
        assert sorted(r.doc_id for r in found) == [0, 7, 8, 39]
        assert all(r == everything[r.doc_id] for r in found)


def test_reads_span_only_adjacent_documents():
    numbers = np.array([0, 1, 2, 9, 11, 12, *range(50, 650)])
    runs = [numbers[run] for run in token_files.adjacent(numbers)]
    assert np.concatenate(runs).tolist() == numbers.tolist()
    assert all((np.diff(run) == 1).all() and len(run) <= token_files.TOGETHER_READ for run in runs)


def test_equal_hashes_are_refused():
    with pytest.raises(ValueError, match="same 64-bit hash"):
        token_files.build_hash(np.array([5, 5], np.uint64))


def test_rules_with_small_letter_sets_use_the_index():
    demands = {r.kind: secret_scan.demanded(r.pattern) for r in secret_scan.RULES}
    assert ["ghp", "hp_"] in demands["github"]
    assert [kind for kind, found in demands.items() if not all(found)] == ["hex"]


def test_minimal_perfect_hash():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 5000, dtype=np.uint64))
    found = token_files.slots(keys, *token_files.build_hash(keys))
    assert sorted(found) == list(range(len(keys)))


# Made-up credentials.
SECRETS = [
    "password = hunter2hunter2 and Token:'abcd' secret=token=aaaaaaaa",
    "é\U0001f600 AKIA" + "Q" * 16 + " then " + "0af" * 12,
    "api_key: " + "Z" * 9 + " xoxb-" + "1" * 20,
    "passwords and secrets without any value",
    None,
    "",
]


def test_secrets_equal_a_plain_search(spark):
    rows = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    assign = re.compile(secret_scan.BASE_RULES[0].pattern, re.A)
    for row in secret_scan.report_secrets(rows).collect():
        text = SECRETS[row.doc_id] or ""
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        line = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(line.encode()).hexdigest()
        assert set(filter(None, line.split(","))) <= set(row.spans.split(","))


def test_secrets_are_masked(spark):
    rows = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(secret_scan.find_secrets(rows)).collect()}
    assert masked[1] == "é\U0001f600 [access] then [hex]"
    assert masked[3] == SECRETS[3]
    assert masked[4] is None


def test_chats_are_read_back(spark):
    # Made-up turns that hold the marks themselves.
    marks = "\\### user: </turn></part>\\t\\\\b"
    turns = [(1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, "assistant", "more"), (1, None, "a: b", None), (2, 0, None, ""), (2, 0, None, "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table)
    found = {r.conv_id: r for r in formatted.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", marks), ("assistant", marks), ("assistant", "more"), ("a: b", "")]
    assert found[1].loss == marks + "more"
    assert found[1].formatted.count("### assistant") == 1
    assert [tuple(t) for t in found[2].turns] == [("", ""), ("", "")]


def test_mix_meets_its_targets(documents):
    rows = mixing.mix_sources(documents).collect()
    assert len(rows) == documents.count()
    total, longest = sum(r.size for r in rows), max(r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert all(0 <= r.copies <= 3 for r in own) and target <= 3 * own[0].source_size
        assert abs(sum(r.copies * r.size for r in own) - target) <= longest
    copied = mixing.take_copies(documents.where("doc_id is not null"), mixing.mix_sources(documents.where("doc_id is not null")))
    assert copied.columns == documents.columns


def test_shards_are_contiguous_and_even(documents):
    rows = sharding.assign_shards(documents, 4).collect()
    order = sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.size))
    assert [r.shard for r in order] == sorted(r.shard for r in rows)
    target, longest = sum(r.size for r in rows) / 4, max(r.size for r in rows)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - target) <= longest


def test_languages_of_held_out_texts(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 3 == 0
    model = language.learn_languages(table.where(~held_out))
    found = table.where(held_out).select("lang", language.predict(F.col("text"), model).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in found]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",)], "text string").select(language.predict(F.col("text"), model)["lang"])
    assert [r[0] for r in odd.collect()] == ["und"] * 3
