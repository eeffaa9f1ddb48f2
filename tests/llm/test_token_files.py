import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from trendscore.llm.encoding import DocumentEncoder, tokenizer_path
from trendscore.llm.reports import (
    EXPORT_VOCABULARY,
    PACKING_VOCABULARY,
    exported_tokens,
    read_table,
)
from trendscore.llm.token_files import (
    TokenShard,
    pack_bits,
    read_token_files,
    unpack_bits,
    write_token_files,
)


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_bit_packing_is_little_endian_and_round_trips(bits):
    for size in (0, 1, 8, 77):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, size).astype(np.uint32)
        expected = sum(
            int(token_id) << position * bits for position, token_id in enumerate(ids)
        )
        assert pack_bits(ids, bits).tobytes() == expected.to_bytes(
            (size * bits + 7) // 8, "little"
        )
        assert (
            unpack_bits(pack_bits(ids, bits).tobytes(), bits, size).tolist()
            == ids.tolist()
        )


@pytest.mark.parametrize(
    "vocabulary", [EXPORT_VOCABULARY, PACKING_VOCABULARY, "with a prefix space"]
)
def test_cached_word_encoding_matches_full_text_encoding(spark, tmp_path, vocabulary):
    path = tokenizer_path(vocabulary)
    if not vocabulary.endswith(".json"):
        tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_VOCABULARY))
        path = str(tmp_path / "other.json")
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
        tokenizer.save(path)
    rng = random.Random(7)
    fragments = [
        *"     \n\n\t\r.,'sStaé1- \u0085 　́\x1cΣ語",
        "'re",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    encoder = DocumentEncoder(spark, path, end_id=2)
    for batch in (texts[:700], texts[500:], [None]):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(path, batch)


def test_edge_cases_round_trip_and_support_random_access(spark, tmp_path):
    path = tokenizer_path(EXPORT_VOCABULARY)
    output_dir = str(tmp_path / "my tokens")
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS, -3), *[(20, "twice")] * 2]
    rows += [(21, generate_text(1, 1_500_000, 9)), (22, "last")]
    docs = with_conflicting_columns(table(spark, rows[::-1]), "variant", "origin")
    encoder = DocumentEncoder(spark, path, 2)
    write_token_files(docs, output_dir, encoder, shard_tokens=1000)
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    ids, offsets = encoder.encode(pa.array([text for _, text in rows]))
    assert [(row.doc_id, row.start) for row in actual] == [
        (row[0], start) for row, start in zip(rows, offsets)
    ]
    assert b"".join(row.ids for row in actual) == ids.tobytes()

    shards = sorted((tmp_path / "my tokens").glob("*.bin"))
    assert len(shards) > 1 and sum(
        shard.stat().st_size for shard in shards
    ) < 2.01 * len(ids)
    with TokenShard(str(shards[0])) as small_shard, TokenShard(
        str(shards[1])
    ) as large_shard:
        assert (
            small_shard.bits == 16
            and small_shard.document(0).tolist()
            == reference_token_ids(path, ["no id"])[0]
        )
        assert (
            large_shard.tokens(8000, 8400).tolist()
            == ids[small_shard.n_tokens :][8000:8400].tolist()
        )
        with pytest.raises(IndexError):
            small_shard.tokens(0, small_shard.n_tokens + 1)
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, encoder)


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        table(spark, []),
        str(tmp_path),
        DocumentEncoder(spark, tokenizer_path(EXPORT_VOCABULARY), 2),
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_report_matches_reference_tokenizer(spark, tiny, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = read_table(spark, tiny, "documents").orderBy("doc_id").collect()
    encoded = reference_token_ids(
        tokenizer_path(EXPORT_VOCABULARY), [doc.text for doc in docs]
    )
    starts = accumulate(map(len, encoded), initial=0)
    assert sorted(exported_tokens(spark, tiny).collect()) == [
        (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, start, ids in zip(docs, starts, encoded)
    ]
