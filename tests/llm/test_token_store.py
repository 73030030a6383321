from __future__ import annotations

import io
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    nulls_last,
    reference_token_ids,
    generate_text,
    get_tokenizer_path,
)
from tests.support import in_order, records, read_table_records, to_sorted_tuples
from tonemill.llm.encoding import Encoder
from tonemill.llm.jobs import stored_token_ids
from tonemill.llm.token_store import read_token_store, write_token_store


@pytest.fixture(scope="module")
def tokenizer():
    return get_tokenizer_path("word_bpe_49k.json")


def unpack_token_ids(record: dict) -> list[int]:
    return np.frombuffer(record["token_ids"], "<u4").tolist()


def test_edge_case_rows_round_trip_in_id_order(
    spark, odd_docs, tokenizer, tmp_path, either_join
):
    store_dir = str(tmp_path / "a store")
    write_token_store(odd_docs, store_dir, Encoder(tokenizer, 2))
    stored = records(read_token_store(spark, store_dir).orderBy("start"))
    expected = reference_token_ids(tokenizer, [row[1] for row in EDGE_CASE_ROWS], 2)
    assert in_order((r["doc_id"], unpack_token_ids(r)) for r in stored) == in_order(
        zip([row[0] for row in EDGE_CASE_ROWS], expected)
    )
    assert [r["doc_id"] for r in stored] == sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=nulls_last
    )
    assert [r["start"] for r in stored] == [
        0,
        *accumulate(r["n_tokens"] for r in stored[:-1]),
    ]


def test_job_round_trips_every_document(
    spark, medium_tables, tokenizer, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store_dir = tmp_path / "store"
    result = stored_token_ids(spark, medium_tables, str(store_dir)).toArrow()
    docs = sorted(
        read_table_records(medium_tables, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected_ids = reference_token_ids(tokenizer, [doc["text"] for doc in docs], 2)
    assert to_sorted_tuples(
        result.select(["doc_id", "start", "n_tokens", "ids_crc32"])
    ) == [
        (doc["doc_id"], start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc, token_ids, start in zip(
            docs, expected_ids, accumulate(map(len, expected_ids), initial=0)
        )
    ]

    # Any Zstandard reader with the dictionary can decompress the shards into one array.
    dictionary = zstandard.ZstdCompressionDict((store_dir / "dictionary").read_bytes())
    shards = sorted((store_dir / "shards").iterdir())
    content = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        content, read_across_frames=True
    )
    assert len(shards) > 1 and dictionary.dict_id()
    assert reader.readall() == np.concatenate(expected_ids).astype("<u2").tobytes()

    short_payloads = [
        np.array(token_ids, "<u2").tobytes()
        for token_ids in expected_ids
        if len(token_ids) < 300
    ]
    size_with_dictionary = sum(
        r["n_bytes"] for r in records(result) if r["n_tokens"] < 300
    )
    assert size_with_dictionary < 0.85 * sum(
        len(zstandard.compress(payload)) for payload in short_payloads
    )


def test_lookup_reads_only_matching_frames(spark, tokenizer, tmp_path):
    store_dir = tmp_path / "store"
    texts = [generate_text(seed, 40) for seed in range(5)]
    write_token_store(
        documents(spark, list(enumerate(texts))), str(store_dir), Encoder(tokenizer, 2)
    )
    middle_row = read_token_store(spark, str(store_dir), col("doc_id") == 2).first()
    with open(store_dir / "shards" / middle_row.shard, "r+b") as shard:
        # Deliberately corrupt the middle document's frame.
        shard.seek(middle_row.offset + middle_row.n_bytes - 6)
        shard.write(b"broken")
    adjacent_records = records(
        read_token_store(spark, str(store_dir), col("doc_id").isin(1, 3)).sort("start")
    )
    assert [
        unpack_token_ids(record) for record in adjacent_records
    ] == reference_token_ids(tokenizer, texts[1:4:2], 2)
    with pytest.raises(PythonException, match="ZstdError"):
        read_token_store(spark, str(store_dir)).collect()


def test_empty_store_is_readable_and_rejects_overwrite_and_wrong_dictionary(
    spark, no_docs, tokenizer, tmp_path
):
    store_dir = tmp_path / "store"
    write_token_store(no_docs, str(store_dir), Encoder(tokenizer, 2))
    assert read_token_store(spark, str(store_dir)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(no_docs, str(store_dir), Encoder(tokenizer, 2))
    (store_dir / ".dictionary.crc").unlink()
    (store_dir / "dictionary").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="does not match"):
        read_token_store(spark, str(store_dir))
