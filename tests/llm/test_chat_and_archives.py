"""Exact round trips of formatted chats and of web archives, damaged ones included."""

import base64
import gzip
import hashlib

from hypothesis import given
from hypothesis import strategies as st

from starledger.llm.chat import END, START, digest_chats, format_chat, format_turn, read_turn
from starledger.llm.chat import PARTS
from starledger.llm.warc import parse_record, read_archives, resolve_pages, salvage, write_archives

# Made-up texts, rich in pieces of control strings.
PIECES = st.lists(st.sampled_from(["<", "|", "\\", "<|", "<|im_end|>", "<|im_start|>", "n", "\n", "é", ">"])).map("".join)


@given(PIECES, PIECES, PIECES)
def test_any_turn_reads_back(role, one, two):
    turn = format_turn(role, [{"type": "text", "text": one}, {"type": "text", "text": two}])
    assert read_turn(turn.text) == (role, one + two)
    assert turn.text.count(START) == turn.text.count(END) == 1


def test_parts_become_placeholders_in_order():
    parts = [{"type": "text", "text": "see "}, {"type": "image", "ref": "a.png", "size": 28.0 * 28 * 10},
             {"type": "audio", "ref": "b.wav", "size": 2.0}, {"type": "text", "text": None},
             {"type": "document", "ref": None, "size": None}, {"type": "text", "text": "!"}]
    turn = format_turn("assistant", parts)
    assert turn.text == "<|im_start|>assistant\nsee <|image|><|audio|><|document|>!<|im_end|>\n"
    assert [(a["type"], a["ref"], a["tokens"]) for a in turn.attachments] == [
        ("image", "a.png", 10), ("audio", "b.wav", 50), ("document", None, 1)]
    assert [turn.text[a["position"]:].startswith(f"<|{a['type']}|>") for a in turn.attachments] == [True] * 3
    assert [turn.text[s["start"]:s["end"]] for s in turn.loss] == ["see ", "!"]


def test_digests_follow_turn_order(spark):
    part = lambda t: [("text", t, None, None)]
    rows = [(1, 2, "assistant", part("b")), (1, 1, "user", part("a")), (None, None, None, None)]
    turns = spark.createDataFrame(rows, f"c long, n int, role string, parts {PARTS}")
    found = {r.c: r for r in digest_chats(format_chat(turns, "role", "parts"), "c", ["n"]).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\n").hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[None].n_turns, found[None].loss_chars) == (2, 1, 1, 0)
    assert digest_chats(format_chat(turns.limit(0), "role", "parts"), "c", ["n"]).count() == 0


def archive(spark, tmp_path, rows):
    path = str(tmp_path / "archive")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    write_archives(pages, path, "page_id", "url", "html", "2024-01-01T00:00:00Z")
    return path


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "u\r\nWARC-Type: x", "same"), (2, None, "same"), (3, "w", None), (4, "w", ""), (5, "é", "WARC/1.1\r\n\r\n\r\né")]
    path = archive(spark, tmp_path, rows)
    found = resolve_pages(read_archives(spark, path), "bigint").orderBy("page_id").collect()
    assert [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found] == [
        (1, 4, "revisit", 2), (2, 4, "response", None), (3, 0, "revisit", 4), (4, 0, "response", None),
        (5, 16, "response", None)]
    assert found[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_damage_costs_only_the_damaged_records(spark, tmp_path):
    path = archive(spark, tmp_path, [(i, "u", f"page {i} " * 20) for i in range(6)])
    data = next((tmp_path / "archive").glob("part-*")).read_bytes()
    places = [(a, b) for a, b, record in salvage(data) if record]
    assert len(places) == 6 and places[-1][1] == len(data)
    members = [data[a:b] for a, b in places]
    packed = [gzip.compress(m) for m in members]
    # Deliberately corrupted: a changed payload, a lost middle, a cut end, noise, a broken compressed member.
    broken = [members[0], members[1].replace(b"page", b"PAGE"), members[2][:80], members[3], b"noise", packed[4],
              packed[5][:60] + b"\0\0" + packed[5][62:], packed[0], members[5][:-9]]
    found = list(salvage(b"".join(broken)))
    starts = [sum(map(len, broken[:i])) for i in range(len(broken) + 1)]
    assert [a for a, _, record in found if record] == [starts[i] for i in (0, 3, 5, 7)]
    assert [(a, b) for a, b, record in found if not record] == [
        (starts[1], starts[3]), (starts[4], starts[5]), (starts[6], starts[7]), (starts[8], starts[9])]
    assert list(salvage(b"")) == []


def test_digests_in_any_spelling_and_folded_headers():
    payload = b"made up"
    sha = hashlib.sha1(payload).digest()
    for digest in (sha.hex(), sha.hex().upper(), base64.b32encode(sha).decode(), base64.b32encode(sha).decode().lower()):
        head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: a\r\n b\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: 7"
        record = parse_record(head.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n", 0)
        assert record.payload == payload and record.headers["warc-target-uri"] == "a b"
        assert parse_record(head.encode() + b"\r\n\r\nchanged\r\n\r\n", 0) is None
