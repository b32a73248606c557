"""Scans, encodings, chat windows and packing on made-up texts, checked by round trips and by hand."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patchwise.llm import language_id
from patchwise.llm.chat_windows import escape, format_conversations, read_turns, unescape
from patchwise.llm.language_id import fit_profiles, identify_languages
from patchwise.llm.license_scan import NOTICES, PHRASES, prepare, scan_licenses, scan_text
from patchwise.llm.piece_encoding import CharacterMap, PieceEncoder
from patchwise.llm.queries import documents, tokenizer_file
from patchwise.llm.secret_scan import find_secrets, guess_cost, redact, spans_text, word_ranks
from patchwise.llm.sequence_packing import WordTokenizer, pack_documents, plan_sequences
from tests.conftest import data_dir

ODD = ["", " ", "a", "  two  spaces ", "line\nbreak\t", "▁mark", "é漢😀", "<|endoftext|> 's İΣ", "x" * 5000, "\x00\x1c"]


def test_secrets_of_known_and_guessed_shape():
    # Made-up credentials.
    text = "é password = hunter22x; AKIA" + "Q7" * 8 + " token: abc; passphrase is vK9$wq2!Lz7; pwd dragon; " + "0f" * 12
    spans = find_secrets(text, {"dragon": 5})
    assert [(s.kind, text[s.value : s.end]) for s in spans] == [
        ("assign", "hunter22x"), ("access", "AKIA" + "Q7" * 8), ("guess", "vK9$wq2!Lz7"), ("hex", "0f" * 12),
    ]
    assert spans_text(spans).startswith("assign:2:22,access:24:44,")
    assert redact(text, spans).count("[REDACTED]") == 4 and redact("plain", []) == "plain" and redact(None, []) is None
    assert find_secrets(None, {}) == []


def test_guess_cost_takes_the_cheapest_cut():
    ranks = {"dragon": 9, "summer": 99}
    assert guess_cost("dragon", ranks) == pytest.approx(1 + np.log10(2))
    assert guess_cost("a", {}) == pytest.approx(np.log10(26))
    assert guess_cost("Dr4gon", ranks) < guess_cost("dragonsummer", ranks) < guess_cost("vK9$wq2!Lz7", ranks)


def test_planted_secrets_are_found_and_clean_sentences_left_alone(spark):
    docs = documents(spark, data_dir("sf0.01"))
    ranks = word_ranks(docs)
    rng = random.Random(4)
    # Made-up credentials: twelve characters of four kinds.
    secrets = ["".join(rng.sample("abcdefkmxz", 4) + rng.sample("QWRTZKLP", 3) + rng.sample("23456789", 3) + rng.sample("!#$%", 2)) for _ in range(300)]
    places = ["password {} works", "the token is {} today", "login {}, then wait", "credentials: {}", "bearer {}"]
    found = sum(bool(find_secrets(rng.choice(places).format(secret), ranks)) for secret in secrets)
    words = ["internationalization", "Liechtensteiner", "https://example.com/account/settings", "www.example.com/help", "counter-revolutionary"]
    words += [word for word in ranks if len(word) > 7]
    words += [a + b for a, b in zip(words[9:400], words[10:401])]  # compounds, as in German
    clean = [place.format(word) for word in words for place in ("the token {} is", "his secret {} bank", "login {} or leave", "the password is {}")]
    alarms = sum(bool(find_secrets(text, ranks)) for text in clean)
    assert found == len(secrets) and alarms == 0 and len(clean) > 1000


def test_long_values_are_priced_in_linear_time():
    # A made-up token, longer than any password.
    token = ".".join("".join(random.Random(i).choices("abcXYZ0189_-", k=150)) for i in range(3))
    assert redact(f"Authorization: Bearer {token} end", find_secrets(f"Authorization: Bearer {token}", {})) == (
        "Authorization: Bearer [REDACTED] end"
    )
    assert guess_cost("a" * 20_000, {}) == pytest.approx(np.log10(26 * 20_000))
    assert guess_cost("ab" * 10_000, {}) == pytest.approx(np.log10(124 * 20_000))
    assert find_secrets("token " + "-" * 20_000, {}) == []


def test_credential_word_before_another_one():
    # Made-up credentials.
    ranks = {"password": 1, "token": 2}
    for text in ("login password: p@ss#W0rd!9x", "secret token is p@ss#W0rd!9x.", "token=password=p@ss#W0rd!9x"):
        spans = find_secrets(text, ranks)
        assert sum(span.kind == "guess" for span in spans) == 1 and "W0rd" not in redact(text, spans)
    assert len(find_secrets("token=%" * 20_000, ranks)) == 1


def test_word_ranks_count_every_document(spark):
    docs = spark.range(12_000).selectExpr("concat('common ', if(id % 4000 = 7, 'seldom', 'often'), ' ', id) as text")
    assert word_ranks(docs.union(spark.sql("select null"))) == {"common": 1, "often": 2, "seldom": 3}
    assert word_ranks(docs, words=2) == {"common": 1, "often": 2}


def test_license_notices_with_errors(spark):
    ready = prepare(NOTICES, 2)
    text = "All rights reserved. Licenced under teh Apache License."
    n_words, n_base, first, last, base, labels, score, spans = scan_text(text, PHRASES, ready)
    assert (n_words, n_base, first, last, base, labels, score) == (8, 1, 0, 0, "reserved", "reserved", 1.0)
    assert scan_text("Licenced under the Apache License.", PHRASES, ready)[5:] == ("apache", 1 - 1 / 33, "apache:0:5:1")
    rows = scan_licenses(spark.createDataFrame([(1, None), (2, "CC-BY cc by")], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word) for r in rows} == {1: (0, 0, None, None), 2: (4, 2, 0, 2)}


def test_held_out_languages(spark):
    docs = documents(spark, data_dir("sf0.01"))
    found = identify_languages(docs.filter("doc_id % 3 = 0"), fit_profiles(docs.filter("doc_id % 3 > 0")))
    right = found.join(docs, "doc_id").selectExpr("avg(cast(lang = lang_pred as int)) as share").first().share
    assert right > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_languages(odd, fit_profiles(docs)).collect()} == {("und", 0.0)}


def test_long_texts_are_counted_in_steps(monkeypatch):
    for text in ("", "a", "ab cd, ef", "no" * 40, " é 1 ü " * 9):
        whole = language_id.ngram_counts(text)
        with monkeypatch.context() as small:
            small.setattr(language_id, "STEP", 5)
            assert all((a == b).all() for a, b in zip(whole, language_id.ngram_counts(text), strict=True))


def test_rare_languages_have_a_profile(spark):
    texts = spark.range(3000).selectExpr("if(id = 5, 'καλημέρα κόσμε', concat('good morning ', id)) as text", "if(id = 5, 'el', 'en') as lang")
    repeated = spark.range(900).selectExpr("'доброе утро' as text", "'ru' as lang")
    assert fit_profiles(texts.union(repeated), fit_rows=20).languages == ["el", "en", "ru"]


def test_pieces_are_those_of_the_library_and_cover_the_text():
    model = tokenizer_file("piece_bpe_32k.model")
    encoder, library = PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(" \n.,abAB▁é漢😀'-<s>0123", k=rng.randrange(15))) for _ in range(500)]
    for text, ids in zip(texts, encoder.encode(texts)):
        starts, ends = encoder.spans(text, ids)
        assert ids.tolist() == library.encode(text)
        assert int((ends - starts).sum()) == len(text.encode()) and (starts[1:] == ends[:-1]).all()


def test_character_map_takes_the_longest_rule():
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name="nfkc")
    proto = sentencepiece.sentencepiece_model_pb2.ModelProto.FromString(normalizer.serialized_model_proto())
    rules = CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for text in ("ﬁne", "Å é x", "①２", "plain"):
        normal, source = rules.normalise(text.encode())
        assert normal.decode() == normalizer.normalize(text).replace("▁", " ").strip()
        assert source[0] == 0 and source[-1] == len(text.encode()) and (np.diff(source) >= 0).all()


def test_word_by_word_ids_are_those_of_whole_texts():
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    words, whole = WordTokenizer(tokenizer), Tokenizer.from_str(tokenizer)
    for text in ODD + ["The quick, brown. FOX isn't (here)... 12.5%", "Straße ÉLAN é"]:
        assert np.frombuffer(words.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_plans_hold_exactly_the_counted_pieces():
    rng = random.Random(2)
    for counts in ({}, {64: 3}, {1: 1000}, Counter(rng.randrange(1, 65) for _ in range(3000))):
        plan, _ = plan_sequences(dict(counts), 64, rounds=20)
        held = Counter()
        for filling, times in plan:
            assert times > 0 and sum(length * n for length, n in filling.items()) <= 64
            for length, n in filling.items():
                held[length] += n * times
        assert held == Counter(counts)
        assert sum(times for _, times in plan) <= 1 + 1.02 * sum(length * n for length, n in counts.items()) / 64


def test_the_program_plans_most_sequences():
    rng = random.Random(3)
    counts = Counter(min(4095, 1 + int(rng.expovariate(1 / 900))) for _ in range(5000))
    plan, planned = plan_sequences(counts)
    total, least = sum(times for _, times in plan), -(-sum(length * n for length, n in counts.items()) // 4096)
    assert planned > 0.85 * total and total <= 1.005 * least


def test_packed_pieces_fill_sequences_without_gaps(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 40)) for i in range(200)] + [(7, None)], "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode(), capacity=32).collect()
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 32 and sum(ends.values()) == sum(i % 40 + 1 for i in range(200)) + 1


@given(st.text(alphabet="<[|/\\sINST]> a"))
def test_escaping_is_reversible_and_hides_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(mark in escape(text) for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_long_conversations_keep_every_turn_once(spark):
    # Made-up turns.
    turns = [(1, 0, "system", "Be brief."), *((1, i, ("assistant", "user")[i % 2], f"turn {i} " * 9) for i in range(1, 30)), (2, 0, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    rows = sorted(format_conversations(frame, tokenizer, budget=200, history=60).collect(), key=lambda r: (r.conv_id, r.window))
    first = [r for r in rows if r.conv_id == 1]
    assert len(first) > 3 and all(r.n_tokens <= 200 and read_turns(r.formatted)[0][0] == "system" for r in first)
    assert [turn for r in first for turn in read_turns(r.formatted)[r.n_context :]] == [(role, text) for _, _, role, text in turns[:-1]]
    targets = [r.formatted[a:b] for r in first for a, b in zip(r.loss_starts, r.loss_ends)]
    assert targets == [text for _, _, role, text in turns if role == "assistant"]
    assert read_turns(rows[-1].formatted) == [("", "")]
