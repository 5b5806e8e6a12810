"""Quality rules, license notices, personal data and chat formatting on small made-up texts."""

from __future__ import annotations

import re

import pytest

from salesgrid.llm.chat_format import format_conversations, read_back
from salesgrid.llm.license_scan import bands_for, scan_licenses
from salesgrid.llm.personal_data import find_personal_data, mask_personal_data, personal_data_report
from salesgrid.llm.quality_rules import keep_good_documents, score_quality

PROSE = " ".join(f"word{i}" for i in range(80))
# made-up addresses and numbers, to test the formats
PERSONAL = ["x a.b@c-d.example e", "at 10.0.0.1 and 300.0.0.1", "4111 1111 1111 1111", "+1 (301) 555-0346 .", "a@b.c_d@e.fg", "é 1.2.3.4.5.6.7.8", None, ""]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def repeated_words(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return len(inside)


def test_quality_counts_match_plain_python(spark):
    texts = [PROSE, "a b c a b c\nx #1\nx #1\n \n ", "é ü ñ", "same line here now\n" * 30, "", None, "a b " * 200]
    rows = {r.doc_id: r for r in score_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        got = rows[i]
        assert (got.n_words, got.word_chars) == (len(words), sum(map(len, words)))
        assert got.n_symbols == len(re.findall("[#*$%&|<>]", text or ""))
        assert got.n_dup_lines == len(lines) - len(set(lines))
        assert got.n_repeat_words == repeated_words(words)
        assert got.base_failed == (len(words) < 50 or 100 * got.n_repeat_words > 50 * len(words))
        assert got.kept == (i == 0)


def test_quality_filter_keeps_rows_and_columns(spark):
    frame = documents(spark, [PROSE, PROSE, "short"]).selectExpr("*", "1 AS kept", "2 AS m")
    assert [tuple(r)[2:] for r in keep_good_documents(frame).collect()] == [(1, 2), (1, 2)]
    assert keep_good_documents(frame.limit(0)).count() == 0


def test_license_notices(spark):
    found = scan_licenses(documents(spark, [
        PROSE + "\nReleased under the MIT License. All rights reserved.", "LICENSED UNDER CC BY-NC 4.0!", PROSE, None, "",
        PROSE + " This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later release."]))
    names = {r.doc_id: [n.notice for n in r.notices] for r in found.collect()}
    assert names == {0: ["MIT-mention", "all-rights-reserved"], 1: ["CC-BY-NC-4.0-mention"], 2: [], 3: [], 4: [], 5: ["GPL-3.0-or-later"]}


def test_each_copy_of_a_notice_is_reported(spark):
    notice = " ".join(f"term{i}" for i in range(39))  # 35 shingles, and windows of 128
    swapped = " ".join(notice.split()[20:] + notice.split()[:20])
    stray = " ".join(notice.split()[10:16])
    texts = [f"{notice} {notice}", f"{notice} some code {notice} {notice} more", f"{stray} and then {notice}", swapped, f"{PROSE} {notice} " * 9,
             " ".join(notice.split()[3:]) + " " + notice]
    found = {r.doc_id: [n.first_word for n in r.notices] for r in scan_licenses(documents(spark, texts), {"made-up": notice}).collect()}
    step = len(f"{PROSE} {notice}".split())
    assert found == {0: [0, 39], 1: [0, 41, 80], 2: [8], 3: [0], 4: [step * i + step - 39 for i in range(9)], 5: [0, 36]}


def test_bands_reach_the_promised_probability():
    for similarity in (0.2, 0.5, 0.8):
        assert (1 - similarity) ** bands_for(similarity) <= 0.001


def test_personal_data_formats(spark):
    spans = {r.doc_id: r.spans for r in personal_data_report(documents(spark, PERSONAL)).collect()}
    assert spans == {0: "email:2:17", 1: "ip:3:11", 2: "card:0:19", 3: "phone:0:17", 4: "email:0:5,email:5:12",
                     5: "ip:2:9,ip:10:17", 6: "", 7: ""}


def test_identifiers_are_learned_from_their_context(spark):
    # made-up secrets: six in the seed format, one in capitals, and a version that is none
    texts = [f"key: api_token = {i}{'0a1b2c3d4e5f6a7b'} end" for i in range(6)] + ["key: api_token = ZZ99XX88YY77 end", "release build-20240101 end"]
    rows = {r.row.doc_id: [s.kind for s in r.spans] for r in find_personal_data(documents(spark, texts)).collect()}
    assert rows == {i: [4] for i in range(7)} | {7: []}


def test_few_secrets_are_found_too(spark):
    # made-up secrets: one without a word before it, and two behind one context with a third in capitals
    texts = ["0a1b2c3d4e5f6a7b", "pin: 1a1b2c3d4e5f6a7b", "pin: 2a1b2c3d4e5f6a7b", "pin: 3a1b2c3d4e5f6a7b", "pin: ZZ99XX88YY77", "release build-20240101 end"]
    rows = {r.doc_id: r.text for r in mask_personal_data(documents(spark, texts)).collect()}
    assert rows == {0: "[IDENTIFIER]", 1: "pin: [IDENTIFIER]", 2: "pin: [IDENTIFIER]", 3: "pin: [IDENTIFIER]", 4: "pin: [IDENTIFIER]", 5: texts[5]}


def test_masking_keeps_other_columns(spark):
    frame = documents(spark, ["mail a@b.cd now", None, "none"]).selectExpr("*", "'x' AS spans", "doc_id AS row")
    masked = {r.doc_id: r for r in mask_personal_data(frame).collect()}
    assert [masked[i].text for i in range(3)] == ["mail [EMAIL] now", None, "none"]
    assert masked[0].spans == "x" and masked[2]["row"] == 2


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "\\[\\INST] \\\\", " spaced \n", ""])
def test_chat_round_trip(spark, text):
    # made-up chat events: an edited question, and a reply that is generated twice
    log = [(1, 1, 0, "user", 1, "delta", "old"), (1, 1, 0, "user", 2, "edit", text), (1, 2, 1, "assistant", 3, "delta", "bad"),
           (1, 2, 1, "assistant", 4, "regenerate", None), (1, 2, 1, "assistant", 5, "delta", text), (1, 2, 1, "assistant", 6, "delta", "!")]
    events = spark.createDataFrame(log, "conv_id bigint, message_id bigint, turn bigint, role string, sequence bigint, kind string, text string")
    read = read_back(format_conversations(events)).first()
    assert [tuple(t) for t in read.turns] == [("user", text), ("assistant", text + "!")]
    assert read.loss_text == text + "!"
