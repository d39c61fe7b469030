"""Token ids against the tokenizers library, and record files read back."""

import os
import subprocess
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeloader.llm.bpe import decode_documents, encode_documents
from lakeloader.llm.token_records import frame, read_token_records, record_index, unframe, write_token_records

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids(rows):
    tokenizer = Tokenizer.from_file(PATH)
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows}


def test_round_trip(docs, rows, ids):
    found = {r["doc_id"]: r for r in decode_documents(encode_documents(docs, PATH), PATH, keep_ids=True).collect()}
    assert {k: list(r["token_ids"]) for k, r in found.items()} == ids
    assert {k: r["text"] for k, r in found.items()} == {r[0]: r[1] or "" for r in rows}


def test_special_tokens_and_white_space(spark):
    tokenizer = Tokenizer.from_file(PATH)
    texts = ["<|endoftext|>a  <|endoftext|> b", "a \n\n b", "\n", " a ", "tab\t x", "it's I'LL 12½ x²", "\x1c\x1d \x00"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: list(r["token_ids"]) for r in encode_documents(rows, PATH).collect()}
    assert found == {k: tokenizer.encode(t, add_special_tokens=False).ids for k, t in enumerate(texts)}


def test_records(spark, docs, ids, scratch):
    folder = f"{scratch}/records"
    write_token_records(docs, PATH, folder)
    index = record_index(spark, folder)
    found = sorted(read_token_records(index, folder).collect())
    start = 0
    for r, k in zip(found, sorted(ids)):
        assert (r["doc_id"], r["start"], list(r["token_ids"])) == (k, start, ids[k] + [0])
        start += r["n_tokens"]
    some = read_token_records(index.where("doc_id % 5 = 2").orderBy("length"), folder, with_ids=False)
    assert {r["doc_id"] for r in some.collect()} == {k for k in ids if k % 5 == 2}


def test_records_of_odd_rows(spark, odd_docs, no_docs, rows, scratch):
    write_token_records(odd_docs, PATH, f"{scratch}/odd")
    assert read_token_records(record_index(spark, f"{scratch}/odd"), f"{scratch}/odd").count() == len(rows) + 4
    write_token_records(no_docs, PATH, f"{scratch}/none")
    assert read_token_records(record_index(spark, f"{scratch}/none"), f"{scratch}/none").count() == 0


def test_damaged_record():
    record = bytearray(frame(np.arange(9, dtype="<u2").tobytes()))
    assert unframe(bytes(record)) == np.arange(9, dtype="<u2").tobytes()
    record[15] ^= 1  # damaged on purpose
    with pytest.raises(ValueError):
        unframe(bytes(record))


def test_words_are_encoded_without_further_threads():
    code = """if True:
        import os, sys
        from lakeloader.llm.token_records import _memory, read_vocabulary
        memory = _memory(read_vocabulary(sys.argv[1]))
        before = len(os.listdir("/proc/self/task"))
        memory.encode([" ".join(map(str, range(5000)))])
        print(len(os.listdir("/proc/self/task")) - before)"""
    own = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    assert subprocess.run([sys.executable, "-c", code, PATH], env=own, capture_output=True, text=True).stdout.strip() == "0"
