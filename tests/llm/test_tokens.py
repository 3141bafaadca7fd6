import binascii
import glob
import hashlib
import os
import random
from array import array

import numpy as np
from tokenizers import Tokenizer

from wagelens.llm.byte_bpe import read_spec
from wagelens.llm.chunked_encoding import ChunkEncoder, chunk_cuts, decode, encode
from wagelens.llm.token_counts import character_classes, count_tokens, token_counts
from wagelens.llm.training_order import places, write_training_order

PIECES = ["aa", "bb", " ", "  ", "the", "ing", " \n", "\n", "\t", "'s", "'ll", "12", "²", "é", "漢", "🙂", ".", "!", "\u00a0", "\x1c", "\0"]
ODD = [None, "", "a" * 20_000, " " * 3_000, "x<|endoftext|> y " * 200, "I'll they've 're're"]


def made_up_texts(n, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 600))) for _ in range(n)]


def test_counts_match_the_tokenizer():
    spec, texts = read_spec(), [t or "" for t in made_up_texts(500) + ODD]
    expected = [len(e.ids) for e in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    assert count_tokens(texts, spec, character_classes(spec)).tolist() == expected


def test_chunks_and_repaired_joins_match_the_whole_text():
    spec, texts = read_spec(), [t or "" for t in made_up_texts(300, 2) + ODD]
    whole, chunks = Tokenizer.from_str(spec), ChunkEncoder(spec)
    for text, cuts in zip(texts, chunk_cuts(texts), strict=True):
        assert chunks.encode(text, cuts) == array("I", whole.encode(text, add_special_tokens=False).ids).tobytes()


def test_a_repeated_chunk_is_encoded_once():
    chunks, (text,) = ChunkEncoder(read_spec()), [" ".join(made_up_texts(30, 3))]
    cuts = chunk_cuts([text])[0]
    chunks.encode(text, cuts)
    before = chunks.encoded
    chunks.encode(text, cuts)
    assert len(cuts) > 5 and chunks.encoded - before < before / 2


def test_encode_decode_round_trip_keeps_rows(spark):
    rows = [(k % 5 or None, text, "x") for k, text in enumerate(made_up_texts(20) + ODD + ["same", "same"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    out = decode(encode(docs)).collect()
    assert sorted(r.text for r in out) == sorted(text or "" for _, text, _ in rows)
    counts = token_counts(docs, limit=3).collect()
    assert sorted(r.n_tokens for r in counts) == sorted(r.n_tokens for r in out)
    assert all(r.over_limit == (r.n_tokens > 3) for r in counts)
    assert encode(docs.limit(0)).count() == token_counts(docs.limit(0)).count() == 0


def test_places_are_a_permutation():
    for total in (1, 2, 5, 1000, 4097):
        assert sorted(places(np.arange(total), total, key=7).tolist()) == list(range(total))
    assert places(np.arange(1000), 1000, 7).tolist() != places(np.arange(1000), 1000, 8).tolist()


def test_shards_hold_every_sequence_at_its_offset(spark, scratch_dir):
    texts = made_up_texts(60, 4) + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    out = write_training_order(docs, scratch_dir, key=3, length=32, shard_size=50).collect()
    assert sorted(r.place for r in out) == list(range(len(out)))
    tokens = 0
    for row in out:
        (path,) = glob.glob(os.path.join(scratch_dir, "shards", f"shard={row.shard}", "part-*"))
        with open(path, "rb") as shard:
            shard.seek(row.offset)
            record = shard.read(65)
        assert binascii.crc32(record[:-1]) == row.crc and record.endswith(b"\n")
        tokens += int((np.frombuffer(record[:-1], "<u2") != 50256).sum())
    whole = Tokenizer.from_str(read_spec())
    assert tokens == sum(i != 50256 for t in texts for i in whole.encode(t or "", add_special_tokens=False).ids)
    assert {d for r in out for d in r.doc_ids} == set(range(len(texts)))


def test_ids_digest_is_of_little_endian_words(spark):
    (row,) = encode(spark.createDataFrame([(1, "the end")], "doc_id long, text string")).collect()
    expected = b"".join(i.to_bytes(4, "little") for i in Tokenizer.from_str(read_spec()).encode("the end").ids)
    assert hashlib.sha256(bytes(row.ids)).digest() == hashlib.sha256(expected).digest()
