import numpy as np
import pytest
import zstandard

from barmart.llm.id_packing import pack, unpack
from barmart.llm.ragged import RaggedArray


def generate_zipf_ids(count, vocab_size):
    rng = np.random.default_rng(count)
    return rng.permutation(vocab_size)[rng.zipf(1.2, count) % vocab_size]


@pytest.mark.parametrize(("dtype", "vocabulary"), [("<u2", 1 << 16), ("<u4", 200_000)])
def test_pack_unpack_round_trip(dtype, vocabulary):
    cases = [
        [],
        [0],
        [vocabulary - 1] * 9,
        range(255),
        range(256),
        range(vocabulary),
        generate_zipf_ids(300_000, vocabulary),
    ]
    ids = RaggedArray.from_lengths(
        np.concatenate(cases).astype(dtype), list(map(len, cases))
    )
    unpacked = unpack(pack(ids), dtype)
    assert unpacked.dtype == dtype and np.array_equal(unpacked, ids.values)


def test_packing_compresses_skewed_ids_better_than_plain_zstd():
    ids = (generate_zipf_ids(30_000, 4000) * 12).astype("<u2")
    (frame,) = pack(RaggedArray.from_lengths(ids, [len(ids)])).to_pylist()
    assert len(frame) < len(zstandard.compress(ids.tobytes(), 3))
