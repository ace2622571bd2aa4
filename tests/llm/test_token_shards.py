import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tidemill.llm import token_shards
from tidemill.llm.byte_pairs import DEFAULT_RANKS_FILE, BytePairVocabulary
from tidemill.llm.feistel import FeistelPermutation
from tidemill.llm.token_shards import (
    read_token_shards,
    iter_training_sequences,
    write_token_shards,
)
from tidemill.llm.tokenizer_files import read_tokenizer_file
from tidemill.sources.file_tasks import Location
from tidemill.sources.tables import read_table

SMALL_CONFIG = {"sequence_length": 64, "shard_sequences": 300}
TEXTS = [(doc_id, generate_text(doc_id, doc_id * 3)) for doc_id in range(40)]
TEXTS += [
    (40, None),
    *[(41, "<|endoftext|> 🦩")] * 2,
    (None, generate_text("long", 30_000)),
]


@pytest.fixture(scope="module")
def encoding():
    return BytePairVocabulary(read_tokenizer_file(DEFAULT_RANKS_FILE)).encoding()


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards") / "my tokens"
    docs_df = with_conflicting_columns(
        create_documents_df(spark, TEXTS[::-1]), "tokens", "file", "slot"
    )
    return shard_dir, write_token_shards(docs_df, str(shard_dir), **SMALL_CONFIG)


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin"))]


def read_corpus_tokens(spark, shard_dir):
    sorted_sequences = rows(
        read_token_shards(spark, str(shard_dir)), "sequence_no", "tokens"
    )
    return np.frombuffer(
        b"".join(tokens for _, tokens in sorted_sequences), "<u2"
    ).tolist()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1_000, 2**14 + 1])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)
    with pytest.raises(ValueError, match="only the numbers"):
        permutation.forward(np.array([size]))


def test_permutation_is_pseudorandom_and_key_dependent():
    indices = np.arange(10_000)
    permuted_a, permuted_b = (
        FeistelPermutation(10**13, key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, permuted_a, permuted_b, np.roll(permuted_a, 1)])
            - np.eye(4)
        ).max()
        < 0.04
    )


def test_shards_contain_every_document_token_exactly_once(spark, written, encoding):
    shard_dir, layout = written
    document_tokens = [
        [*encoding.encode_ordinary(text or ""), 50_256] for _, text in TEXTS
    ]
    expected = [token for tokens in document_tokens for token in tokens]
    assert read_corpus_tokens(spark, shard_dir) == expected + [50_256] * (
        -len(expected) % 64
    )
    assert [len(shard) for shard in read_shard_bytes(shard_dir)[:-1]] == [300 * 128] * (
        layout.n_shards - 1
    )
    index = rows(read_table(spark, f"{shard_dir}/documents"))
    assert [
        expected[offset : offset + count] for _, offset, count in index
    ] == document_tokens


def test_reads_in_slot_order_and_resumes_from_any_slot(spark, written):
    shard_dir, layout = written
    content = b"".join(read_shard_bytes(shard_dir))
    for slot in (0, 299, 300, 777, layout.n_sequences):
        sequences = iter_training_sequences(Location(shard_dir.as_uri()), slot)
        assert (
            b"".join(sequence.tobytes() for sequence in sequences)
            == content[slot * 128 :]
        )
    remaining_df = read_token_shards(spark, str(shard_dir), 777)
    slots, sequence_numbers = zip(
        *rows(remaining_df, "slot", "sequence_no"), strict=True
    )
    assert slots == tuple(range(777, layout.n_sequences)) and list(
        sequence_numbers
    ) != sorted(sequence_numbers)


def test_interrupted_write_resumes_with_byte_identical_output(
    spark, written, tmp_path, monkeypatch
):
    docs_df = create_documents_df(spark, TEXTS).repartition(3)
    original_write_wave = token_shards._write_wave
    written_batches = []

    def fail_after_first_batch(*args):
        original_write_wave(*args)
        written_batches.append(args[-1])
        if len(written_batches) == 1:
            raise InterruptedError

    monkeypatch.setattr(token_shards, "_write_wave", fail_after_first_batch)
    with pytest.raises(InterruptedError):
        write_token_shards(docs_df, str(tmp_path), **SMALL_CONFIG)
    with pytest.raises(FileNotFoundError, match="no complete set"):
        read_token_shards(spark, str(tmp_path))
    write_token_shards(docs_df, str(tmp_path), **SMALL_CONFIG)
    assert len(written_batches) == 2 and read_shard_bytes(tmp_path) == read_shard_bytes(
        written[0]
    )
    with pytest.raises(ValueError, match="other documents or settings"):
        write_token_shards(docs_df, str(tmp_path), key="other", **SMALL_CONFIG)


def test_very_long_whitespace_run_round_trips(spark, tmp_path, encoding):
    text = " " * 1_200_000 + "end"
    layout = write_token_shards(create_documents_df(spark, [(1, text)]), str(tmp_path))
    assert (
        encoding.decode(read_corpus_tokens(spark, tmp_path)[: layout.n_tokens - 1])
        == text
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_token_shards(create_documents_df(spark, []), str(tmp_path)).n_shards == 0
    )
    assert not rows(read_token_shards(spark, str(tmp_path)))
