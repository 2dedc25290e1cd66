"""Token files: exact round trips and random access."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from transitlake.llm import token_files, tokens
from transitlake.session import scratch_dir

SCHEMA = "doc_id long, text string, start long, ids string, _row long"


@pytest.fixture(scope="module")
def definition():
    return tokens.read_definition(tokens.tokenizer_path())


def expected(definition, rows):
    library = Tokenizer.from_str(definition)
    return {(doc_id, text): library.encode(text or "", add_special_tokens=False).ids + [2] for doc_id, text, *_ in rows}


def test_documents_come_back_whole_and_in_order(spark, definition):
    texts = ["", None, "Café  tram\n\n", "a" * 3000, "line " * 9000, " " * 700_000 + "x", "<|endoftext|> 漢字"]
    rows = [(i * 7 % 101, f"{texts[i % 7] or ''}{i}" if i % 7 > 1 else texts[i % 7], 0, "x", 0) for i in range(100)]
    rows += [(None, "no id", 0, "x", 0)] * 20 + [(500, "twice", 0, "x", 0), (500, "other text", 0, "x", 0), (500, "twice", 0, "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    files = token_files.write_token_files(docs, scratch_dir(spark, "token-files"), definition, length=64, file_tokens=20_000)
    assert files.count() > 1
    found = token_files.read_documents(files).orderBy("start").collect()
    want = expected(definition, rows)
    assert len(found) == len(rows)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    at, left = 0, sorted(((r[0], tuple(want[r[0], r[1]])) for r in rows), key=str)
    for r in found:
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        at += r.n_tokens
    assert sorted(((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found), key=str) == left


def test_any_sequence_is_a_view_of_its_file(spark, definition):
    rows = [(i, "tram line " * i, 0, "x", 0) for i in range(300)]
    files = token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).coalesce(1), scratch_dir(spark, "token-files"), definition, length=32)
    want = expected(definition, rows)
    for file in files.orderBy("part", "nth").collect():
        sequences = token_files.SequenceFile(file.sequences)
        assert len(sequences) == -(-file.n_tokens // 32)
        for i in (len(sequences) - 1, 0, len(sequences) // 2):
            ids, mask = sequences[i]
            assert not ids.flags.owndata and len(ids) == 32
            assert sum(mask.to_pylist()) == min(32, file.n_tokens - 32 * i)
            assert ids[:sum(mask.to_pylist())].tolist() == sequences.tokens(32 * i, min(32 * i + 32, file.n_tokens)).tolist()
    stream = np.concatenate([token_files.SequenceFile(f.sequences).tokens(0, f.n_tokens) for f in files.orderBy("part", "nth").collect()])
    assert stream.tolist() == [t for r in rows for t in want[r[0], r[1]]]


def test_no_documents_give_no_files(spark, definition):
    files = token_files.write_token_files(spark.createDataFrame([], SCHEMA), scratch_dir(spark, "token-files"), definition)
    assert files.count() == 0 and token_files.read_documents(files).count() == 0


def test_registered_job_equals_the_tokenizers_library(spark, odd):
    import zlib

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    want, start = {}, 0
    for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect():
        ids = np.array(library.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4")
        want[r.doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    found = token_files.document_token_files(spark, odd).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == want and len(found) == len(want)
