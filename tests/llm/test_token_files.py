"""Token files: exact round trips, and ids equal to the tokenizers library's for whole texts."""

import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from gale.llm import rans, token_files

TEXTS = [None, "", "a  b", "  x", " ", "a \n b", "x\n y", " a\n\n  b c's it's it'll ½x a1b", "日本 語 です。 x", "tab\t x\t\ty z ",
         "a\xa0b \xa0c d\x1c e \x1cf", "<|endoftext|> a", "End. Next, one;two (three)", "word " * 30_000, "é" * 5000]


def _definition():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


@pytest.mark.parametrize("count", [0, 1, 2, 127, 300, 5000, 300_000])
def test_coding_round_trip(count):
    rng = np.random.default_rng(count)
    ids = np.minimum(rng.geometric(0.01, count), 60_000).astype(np.uint32)
    table = rans.FrequencyTable(np.bincount(ids, minlength=5))
    words, points = rans.encode(ids, table)
    assert (rans.decode(words, points, count, table) == ids).all()
    for i, point in enumerate(points):
        assert (rans.decode(words, points, count, table, first=i) == ids[point.first_id:]).all()
    if count > 200:
        assert len(words) < 4 * count
        points[-1].checksum ^= 1
        with pytest.raises(ValueError, match="checksum"):
            rans.decode(words, points, count, table)


def test_one_token_alphabet():
    ids = np.full(1000, 7, np.uint32)
    table = rans.FrequencyTable(np.bincount(ids))
    assert (rans.decode(*rans.encode(ids, table), 1000, table) == ids).all()


def test_file_holds_the_librarys_ids(spark, scratch_dir):
    library = Tokenizer.from_file(_definition())
    docs = spark.createDataFrame([(i * 3 % 17, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string")
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_file(docs.repartition(3), path, _definition())
    start = 0
    for row, (doc_id, text) in zip(token_files.read_token_file(spark, path).orderBy("doc_id").collect(),
                                   sorted((i * 3 % 17, t) for i, t in enumerate(TEXTS)), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), crc32(ids.tobytes()))
        assert bytes(row.ids) == ids.tobytes()
        start += len(ids)


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_file(docs, path, _definition())
    assert token_files.read_token_file(spark, path).count() == 0
